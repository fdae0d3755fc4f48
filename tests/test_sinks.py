"""Sinks and named operators: publishing records, change logs, emission and codecs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import gridsim
from tessera.operators.iteration import iterate_filter
from tessera.operators.neighborhood import neighborhood_filter
from tessera.sources.log import read_log
from tessera.streaming.runner import read_batches
from tessera.streaming.sinks import emit_results, publish_stream, write_changelog
from tessera.streaming.running import running_counts

BLINKER = {(1, 1), (1, 2), (1, 3)}


def cells_df(spark, cells, extra=()):
    return spark.createDataFrame(sorted(cells) + list(extra), "x long, y long")


def test_publish_stream_is_idempotent_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="to-publish-")
    pq.write_table(pa.table({"record_key": [b"key1-1", b"key1-2"], "payload": [b'{"x":1,"y":1}', b'{"x":1,"y":2}']}),
                   os.path.join(folder, "part-0.parquet"))
    out, checkpoint = tempfile.mkdtemp(prefix="stream-log-") + "/log", tempfile.mkdtemp(prefix="ckp-")
    for _ in range(2):
        stream = spark.readStream.schema("record_key binary, payload binary").parquet(folder)
        query = publish_stream(stream, out, checkpoint, "grid-initial", trigger={"availableNow": True})
        query.awaitTermination()
    assert read_log(spark, out).count() == 2


def test_write_changelog_drops_windows_and_nulls_tombstones(spark):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    classified = spark.createDataFrame(
        [(start, 1, 2, 3, True), (start, 4, 5, 3, False)],
        "window_start timestamp, x long, y long, generation long, upsert boolean")
    path = tempfile.mkdtemp(prefix="changelog-") + "/log"
    write_changelog(classified, path)
    rows = {r.record_key: r.payload for r in read_log(spark, path).collect()}
    assert rows[b"key4-5"] is None
    assert json.loads(bytes(rows[b"key1-2"])) == {"x": 1, "y": 2, "generation": 3, "alive": True, "neighborCount": 0}


def test_emit_results_in_update_mode_rebuilds_the_complete_table(spark):
    folder = tempfile.mkdtemp(prefix="cells-")
    for i, cells in enumerate([{(1, 1)}, {(1, 2), (1, 3)}]):
        pq.write_table(pa.table({"x": [c[0] for c in cells], "y": [c[1] for c in cells], "generation": [0] * len(cells)}),
                       os.path.join(folder, f"part-{i}.parquet"))
    stream = spark.readStream.schema("x long, y long, generation long").option("maxFilesPerTrigger", 1).parquet(folder)
    out, checkpoint = tempfile.mkdtemp(prefix="emitted-"), tempfile.mkdtemp(prefix="ckp-")
    emit_results(running_counts(stream), out, checkpoint, mode="update", trigger={"availableNow": True}).awaitTermination()
    changes = read_batches(spark, out).collect()
    latest = {}
    for r in sorted(changes, key=lambda r: r.batch_id):
        latest[(r.x, r.y)] = r.neighbor_count
    assert latest == dict(gridsim.counts(BLINKER))


def test_neighborhood_filter_ignores_inactive_and_repeated_input(spark):
    raw = spark.createDataFrame([(x, y, True) for x, y in sorted(BLINKER)] * 2 + [(0, 1, False), (None, 4, True)],
                                "x long, y long, alive boolean")
    got = {(r.x, r.y) for r in neighborhood_filter(raw).collect()}
    assert got == gridsim.step(BLINKER)


def test_iterate_filter_history_returns_every_generation(spark):
    rows = iterate_filter(cells_df(spark, BLINKER), passes=3, history=True).collect()
    history = gridsim.run(BLINKER, 3)
    assert {(r.generation, r.x, r.y) for r in rows} == {(g, x, y) for g in range(4) for x, y in history[g]}
