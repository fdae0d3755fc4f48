"""Grids that die out, rewritten snapshots, restarts in mid-pass, committed positions and late records."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from tessera.operators.iteration import write_generations
from tessera.plans import log_tables, stream_jobs
from tessera.sources.sinks import read_snapshots, write_snapshots
from tessera.streaming import refine

CELLS = "x long, y long, generation long, alive boolean"
OFFSETS = "group_id string, topic string, log_partition int, committed_offset long, committed_at timestamp"
LOG = "record_key binary, payload binary, topic string, log_partition int, log_offset long, log_time timestamp, time_type int"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="tessera-test-")


def record(offset: int, day: int):
    return (b"key1-1", None, "grid-world", 0, offset, datetime.datetime(2024, 3, day), 0)


@pytest.mark.parametrize(("cells", "expected"), [([(5, 5)], [(5, 5, 0)]), ([], [])])
def test_history_of_a_grid_that_dies_out(spark, folder, cells, expected):
    write_generations(spark.createDataFrame(cells, "x long, y long"), f"{folder}/history", passes=3)
    assert [(r.x, r.y, r.generation) for r in read_snapshots(spark, f"{folder}/history").collect()] == expected


def test_rewriting_a_generation_as_empty_removes_its_rows(spark, folder):
    write_snapshots(spark.createDataFrame([(1, 1, 0, True), (2, 2, 1, True)], CELLS), f"{folder}/s")
    write_snapshots(spark.createDataFrame([], CELLS), f"{folder}/s", generations=[1])
    assert [r.generation for r in read_snapshots(spark, f"{folder}/s").collect()] == [0]


def test_snapshots_of_an_empty_grid(spark, folder):
    write_snapshots(spark.createDataFrame([], CELLS), f"{folder}/s")
    assert read_snapshots(spark, f"{folder}/s").count() == 0


def test_pass_stopped_between_publish_and_commit(spark, folder, monkeypatch):
    """The batch that published generation 2 is repeated after the stop, and all later generations still come out."""
    start = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "x long, y long")
    publish = refine.publish_generation

    def stop_after_second(cells, log_dir, generation):
        publish(cells, log_dir, generation)
        if generation == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(refine, "publish_generation", stop_after_second)
    with pytest.raises(Exception, match="stopped for the test"):
        refine.refine_passes(spark, start, f"{folder}/log", f"{folder}/checkpoint", passes=4)
    monkeypatch.setattr(refine, "publish_generation", publish)
    rows = refine.refine_passes(spark, start, f"{folder}/log", f"{folder}/checkpoint", passes=4).collect()
    assert sorted({r.generation for r in rows}) == [1, 2, 3, 4]
    assert len(rows) == len({(r.x, r.y, r.generation) for r in rows}) == 12


def test_passes_go_on_after_the_grid_is_empty(spark, folder):
    start = spark.createDataFrame([(0, 0)], "x long, y long")
    assert refine.refine_passes(spark, start, f"{folder}/log", f"{folder}/checkpoint", passes=3).count() == 0


def test_fully_read_partition_keeps_its_position(spark, folder, monkeypatch):
    now = datetime.datetime(2024, 3, 6)
    spark.createDataFrame([record(0, 5), record(1, 5)], LOG).write.parquet(f"{folder}/cell_log.parquet")
    spark.createDataFrame([("reader", "grid-world", 0, 2, now)], OFFSETS).write.parquet(f"{folder}/consumer_offsets.parquet")
    monkeypatch.setattr(log_tables, "job_dir", lambda spark, label: f"{folder}/{label}")
    assert log_tables.resume_from_committed_offsets(spark, folder, "reader").count() == 0
    positions = spark.read.parquet(f"{folder}/resume-reader/committed_offsets").collect()
    assert [(r.log_partition, r.committed_offset) for r in positions] == [(0, 2)]


def test_record_two_days_late_comes_out_once(spark, folder):
    """A first file has newer records; the second one brings an older record, twice."""
    log = f"{folder}/cell_log.parquet"
    spark.createDataFrame([record(0, 5), record(1, 9)], LOG).coalesce(1).write.parquet(log)
    spark.createDataFrame([record(2, 7), record(2, 7)], LOG).coalesce(1).write.mode("append").parquet(log)
    assert sorted(r.log_offset for r in stream_jobs.stream_dedupe_log(spark, folder).collect()) == [0, 1, 2]
