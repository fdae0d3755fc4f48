"""Data alerts, input spreading and idempotent snapshot writes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.sources.sinks import read_generation, read_snapshots, write_snapshots
from tessera.workspace import cut_lineage, path_exists


def test_snapshot_rewrites_replace_only_their_generation(spark):
    path = tempfile.mkdtemp(prefix="snapshots-") + "/grid"
    rows = [(1, 1, 0, True), (2, 2, 0, True), (5, 5, 1, True)]
    df = spark.createDataFrame(rows, "x long, y long, generation long, alive boolean")
    write_snapshots(df, path)
    write_snapshots(df, path)
    assert sorted(read_snapshots(spark, path).collect()) == sorted(df.collect())
    write_snapshots(spark.createDataFrame([(9, 9, 1, True)], df.schema), path)
    got = {(r.x, r.y, r.generation) for r in read_snapshots(spark, path).collect()}
    assert got == {(1, 1, 0), (2, 2, 0), (9, 9, 1)}
    assert {(r.x, r.y) for r in read_generation(spark, path, 0).collect()} == {(1, 1), (2, 2)}


def test_cut_lineage_writes_below_the_checkpoint_folder(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    files = cut.inputFiles()
    assert files and all(path_exists(spark, f) for f in files)
    assert all(spark.sparkContext.getCheckpointDir().rstrip("/").split(":")[-1] in f for f in files)
