"""Many shards, many files and weights for some of the sources, on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import mixing, sharding
from tessera.llm.file_order import FILE, ROW, in_order


def test_ten_thousand_shards(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 7 % 90), "old", "f") for i in range(20_000)], "doc_id long, text string, shard string, file string")
    docs = docs.repartition(6, "doc_id")
    places = {r.doc_id: r for r in sharding.shard_places(docs, 10_000).collect()}
    total = sum(r["size"] for r in places.values())
    shards = Counter()
    for r in places.values():
        shards[r.shard] += r["size"]
    assert len(places) == 20_000 and set(shards) <= set(range(10_000))
    assert all(abs(size - total / 10_000) <= 91 for size in shards.values())
    slots = Counter((r.shard, r.slot) for r in places.values())
    assert max(slots.values()) == 1 and all(slot == 0 or (shard, slot - 1) in slots for shard, slot in slots)


def test_shards_follow_the_files(spark, tmp_path):
    spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 40).cast("int")).alias("text"), F.lit("k").alias("file")).repartition(4).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    placed = sharding.with_shards(docs, 50)
    assert placed.columns == ["doc_id", "text", "file", "shard"]
    found = {r.doc_id: r.shard for r in placed.collect()}
    order = [r.doc_id for r in docs.select("doc_id", F.col(FILE).alias("path"), F.col(ROW).alias("row")).orderBy("path", "row").collect()]
    assert [found[i] for i in order] == sorted(found.values()) and len(set(found.values())) == 50
    assert found == {r.doc_id: r.shard for r in sharding.shard_places(docs, 50).collect()}


def test_files_sort_by_their_number(spark):
    names = ["a/part-00002-x.parquet", "a/part-99999-x.parquet", "a/part-100000-x.parquet", "a/part-1000000-x.parquet", "b/part-00001.parquet", "b/part-00001a.parquet"]
    paths = spark.createDataFrame([(f"s3://t/{n}",) for n in reversed(names)], "path string")
    assert [r.path for r in paths.orderBy(in_order(F.col("path"))).collect()] == [f"s3://t/{n}" for n in names]


def test_named_sources_keep_their_shares(spark):
    np.testing.assert_allclose(mixing.target_shares({"a": 10**12, "b": 10**12, "c": 4 * 10**12, None: 10**12}, {"a": 0.5, "b": 0.2}), [0.5, 0.2, 0.2, 0.1])
    np.testing.assert_allclose(mixing.target_shares({"a": 5, "b": 5}, {"a": 1.0}), [1, 0])
    rows = [(i, "abc"[i % 3], "x" * 99) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), {"a": 0.5, "b": 0.3}, block_bytes=1000)
    blocks = {(r.source, r.block): r.slot for r in mixed.collect()}
    first = Counter(source for (source, _), slot in blocks.items() if slot < 100)
    assert all(abs(first[source] - share) <= 1 for source, share in {"a": 50, "b": 30, "c": 20}.items())
