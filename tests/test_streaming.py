"""Streaming operators: same answers as batch across micro-batch splits, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import gridsim
from tessera.operators import changelog as cl
from tessera.sources.log import read_log_stream
from tessera.streaming import log_streams as ls
from tessera.streaming.refine import refine_passes
from tessera.streaming.running import running_counts
from tessera.streaming.runner import BATCH, batch_writer, read_batches, run_until_drained
from tessera.streaming.windowed import windowed_reduce
from tessera.plans import log_tables, stream_jobs


def split_log(data_root, parts: int) -> str:
    """Write the small log as ``parts`` files, in stored order, to a new folder."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "cell_log.parquet"))
    folder = tempfile.mkdtemp(prefix="log-parts-")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_latest_by_key_equals_batch(spark, data_root, parts):
    folder = split_log(data_root, parts)
    root = tempfile.mkdtemp(prefix="latest-")
    stream = read_log_stream(spark, folder, max_files_per_trigger=1)
    run_until_drained(ls.latest_by_key_stream(stream).writeStream.outputMode("update")
                      .foreachBatch(batch_writer(f"{root}/changes")), f"{root}/checkpoint")
    changes = read_batches(spark, f"{root}/changes")
    if parts > 1:
        assert changes.select(BATCH).distinct().count() == parts
    current = cl.latest_record(changes, order=(BATCH,)).where(F.col("payload").isNotNull())
    cols = ["topic", "record_key", "log_partition", "log_offset", "payload"]
    expected = log_tables.latest_by_key(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(current.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_stream_dedupe_survives_a_restart(spark, data_root):
    source = split_log(data_root, 3)
    live = tempfile.mkdtemp(prefix="live-log-")
    root = tempfile.mkdtemp(prefix="dedupe-")
    files = sorted(os.listdir(source))

    def run():
        stream = read_log_stream(spark, live)
        run_until_drained(ls.dedupe_stream(stream, "1 day").writeStream.format("parquet")
                          .option("path", f"{root}/out"), f"{root}/checkpoint")

    for name in files[:2]:
        os.link(os.path.join(source, name), os.path.join(live, name))
    run()
    # Made up for this test: the last file delivered again after the restart.
    os.link(os.path.join(source, files[1]), os.path.join(live, "again-" + files[1]))
    os.link(os.path.join(source, files[2]), os.path.join(live, files[2]))
    run()
    out = spark.read.parquet(f"{root}/out")
    positions = out.groupBy("topic", "log_partition", "log_offset").count()
    assert positions.where(F.col("count") > 1).count() == 0
    batch = log_tables.dedupe_log_records(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() == batch.count()


def test_running_counts_keep_generations_apart(spark):
    # Made up for this test: the blinker at generation 0 and its next state at generation 1.
    blinker = [(1, 1), (1, 2), (1, 3)]
    turned = [(0, 2), (1, 2), (2, 2)]
    folder = tempfile.mkdtemp(prefix="cells-")
    for i, (cells, g) in enumerate([(blinker, 0), (turned, 1), (blinker, 0)]):
        pq.write_table(pa.table({"x": [c[0] for c in cells], "y": [c[1] for c in cells], "generation": [g] * 3}),
                       os.path.join(folder, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="running-")
    stream = spark.readStream.schema("x long, y long, generation long").option("maxFilesPerTrigger", 1).parquet(folder)
    run_until_drained(running_counts(stream).writeStream.outputMode("complete")
                      .foreachBatch(batch_writer(f"{root}/out")), f"{root}/checkpoint")
    batches = read_batches(spark, f"{root}/out")
    last = batches.agg(F.max(BATCH)).first()[0]
    rows = batches.where(F.col(BATCH) == last).collect()
    for g, cells in ((0, set(blinker)), (1, set(turned))):
        got = {(r.x, r.y): r.neighbor_count for r in rows if r.generation == g}
        assert len(got) == 15
        assert got == dict(gridsim.counts(cells))


def test_windowed_reduce_drops_rows_later_than_the_lateness(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    folder = tempfile.mkdtemp(prefix="counts-")

    def contributions(cells, second, gen=0):
        rows = []
        for x, y in cells:
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    centre = dx == 0 and dy == 0
                    rows.append((x + dx, y + dy, gen, centre, 0 if centre else 1, base + dt.timedelta(seconds=second)))
        return rows

    # Made up for this test: the blinker at 1 s, a far cell at 40 s and 41 s, then a late row at 2 s.
    batches = [contributions([(1, 1), (1, 2), (1, 3)], 1), contributions([(500, 500)], 40),
               contributions([(500, 500)], 41), contributions([(0, 1)], 2)]
    for i, rows in enumerate(batches):
        pq.write_table(pa.table({
            "x": [r[0] for r in rows], "y": [r[1] for r in rows], "generation": [r[2] for r in rows],
            "alive": [r[3] for r in rows], "neighbor_count": [r[4] for r in rows],
            "event_time": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC"))}),
            os.path.join(folder, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="windows-")
    stream = (spark.readStream.schema("x long, y long, generation long, alive boolean, neighbor_count long, "
                                      "event_time timestamp").option("maxFilesPerTrigger", 1).parquet(folder))
    run_until_drained(windowed_reduce(stream, "10 seconds", "5 seconds").writeStream.format("parquet")
                      .option("path", f"{root}/out"), f"{root}/checkpoint")
    out = spark.read.parquet(f"{root}/out")
    first = {(r.x, r.y): (r.alive, r.neighbor_count) for r in out.where(F.col("window_start") == base).collect()}
    counts = gridsim.counts({(1, 1), (1, 2), (1, 3)})
    assert first == {p: (p in {(1, 1), (1, 2), (1, 3)}, n) for p, n in counts.items()}
    survivors = {p for p, (alive, n) in first.items() if (n in (2, 3) if alive else n == 3)}
    assert survivors == gridsim.step({(1, 1), (1, 2), (1, 3)})


def test_refine_resumes_without_duplicates(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    start = (spark.read.parquet(os.path.join(folder, "initial_cells.parquet"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y").distinct())
    cells = {(r.x, r.y) for r in start.collect()}
    root = tempfile.mkdtemp(prefix="refine-")
    refine_passes(spark, start, f"{root}/log", f"{root}/checkpoint", passes=3)
    resumed = refine_passes(spark, start, f"{root}/log", f"{root}/checkpoint", passes=5)
    rows = resumed.collect()
    assert len(rows) == len({(r.generation, r.x, r.y) for r in rows})
    history = gridsim.run(cells, 5)
    assert {(r.generation, r.x, r.y) for r in rows} == {(g, x, y) for g in range(1, 6) for x, y in history[g]}


def test_streaming_jobs_match_their_batch_twins(spark, data_root):
    folder = os.path.join(data_root, "odd")
    cols = ["topic", "record_key", "log_partition", "log_offset", "payload"]
    assert sorted(stream_jobs.stream_latest_by_key(spark, folder).select(*cols).collect()) == \
        sorted(log_tables.latest_by_key(spark, folder).select(*cols).collect())
    streamed = stream_jobs.stream_decode_log(spark, folder)
    batch = log_tables.decode_log_payloads(spark, folder).dropDuplicates(["topic", "log_partition", "log_offset"])
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    assert stream_jobs.read_log_stream(spark, folder).count() == \
        spark.read.parquet(os.path.join(folder, "cell_log.parquet")).count()


def test_windows_are_classified_once_complete(spark):
    from tessera.streaming.windowed import classify_windows

    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    folder = tempfile.mkdtemp(prefix="partial-")

    def contributions(cells, second):
        rows = []
        for x, y in cells:
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    centre = dx == 0 and dy == 0
                    rows.append((x + dx, y + dy, 0, centre, 0 if centre else 1, base + dt.timedelta(seconds=second)))
        return rows

    # Made up for this test: three corners first, the fourth later in the same window,
    # then far cells whose times move the watermark past the window.
    batches = [contributions([(0, 0), (2, 0), (0, 2)], 1), contributions([(2, 2)], 2),
               contributions([(900, 900)], 40), contributions([(900, 900)], 60)]
    for i, rows in enumerate(batches):
        pq.write_table(pa.table({
            "x": [r[0] for r in rows], "y": [r[1] for r in rows], "generation": [r[2] for r in rows],
            "alive": [r[3] for r in rows], "neighbor_count": [r[4] for r in rows],
            "event_time": pa.array([r[5] for r in rows], pa.timestamp("us", tz="UTC"))}),
            os.path.join(folder, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="classified-")
    stream = (spark.readStream.schema("x long, y long, generation long, alive boolean, neighbor_count long, "
                                      "event_time timestamp").option("maxFilesPerTrigger", 1).parquet(folder))
    classified = classify_windows(windowed_reduce(stream, "10 seconds", "5 seconds"))
    run_until_drained(classified.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    rows = spark.read.parquet(f"{root}/out").where(F.col("window_start") == base).collect()
    centre = [r for r in rows if (r.x, r.y) == (1, 1)]
    assert len(centre) == 1 and centre[0].neighbor_count == 4 and not centre[0].upsert
    assert not any(r.upsert for r in rows if not r.alive)


@pytest.mark.parametrize("job", [stream_jobs.read_log_stream, stream_jobs.stream_dedupe_log, stream_jobs.stream_decode_log,
                                 stream_jobs.stream_latest_by_key, stream_jobs.running_neighbor_counts, stream_jobs.stream_running_density_job])
def test_jobs_resume_from_their_folder(spark, data_root, tmp_path, job):
    source, live = split_log(data_root, 2), tmp_path / "tables" / "cell_log.parquet"
    live.mkdir(parents=True)
    state = str(tmp_path / "state")
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), live / name)
        resumed = job(spark, str(tmp_path / "tables"), state)
    whole = job(spark, str(tmp_path / "tables"))
    assert resumed.count() == whole.count() > 0
    assert resumed.exceptAll(whole).count() == 0


def test_open_windows_are_emitted_by_a_later_call(spark, data_root, tmp_path):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "cell_counts.parquet")).sort_by("event_time")
    live, half = tmp_path / "cell_counts.parquet", rows.num_rows // 2
    live.mkdir()
    pq.write_table(rows.slice(0, half), live / "first.parquet")
    before = stream_jobs.windowed_reduce_stream(spark, str(tmp_path), str(tmp_path / "state")).collect()
    pq.write_table(rows.slice(half), live / "second.parquet")
    after = stream_jobs.windowed_reduce_stream(spark, str(tmp_path), str(tmp_path / "state"))
    assert set(before) < set(after.collect())
    end = spark.read.parquet(str(live)).agg(F.max("event_time") - F.expr("interval 5 seconds")).first()[0]
    closed = windowed_reduce(spark.read.parquet(str(live)), "10 seconds").where(F.col("window_start") + F.expr("interval 10 seconds") <= F.lit(end))
    assert sorted(map(str, after.collect())) == sorted(map(str, closed.select(*after.columns).collect()))
