"""Logs with a list of commits: repeated and half-written appends, and the jobs that write to one."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark
from tessera.plans import counted_cells
from tessera.sources.committed import append_once, committed_appends, publish_once, read_committed


def test_appends_are_committed_once(spark, tmp_path):
    log = str(tmp_path / "log")
    assert read_committed(spark, log) is None
    assert append_once(spark.range(3), log, "first")
    assert not append_once(spark.range(100), log, "first")
    assert append_once(spark.range(3, 5), log, "second")
    assert sorted(r.id for r in read_committed(spark, log).collect()) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        append_once(spark.range(1), log, "a/b")


def test_half_written_appends_are_never_read(spark, tmp_path):
    log = str(tmp_path / "log")
    append_once(spark.range(3), log, "first")
    spark.range(50).write.parquet(f"{log}/append-left-by-a-stopped-writer")
    assert read_committed(spark, log).count() == 3


def test_two_attempts_at_one_append_count_once(spark, tmp_path):
    log = str(tmp_path / "log")
    append_once(spark.range(3), log, "first")
    spark.range(3).write.parquet(f"{log}/append-zz")
    open(f"{log}/commits/first=append-zz", "w").close()
    assert read_committed(spark, log).count() == 3 and committed_appends(spark, log)["first"] != "append-zz"


def test_offsets_of_a_key_follow_the_order(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = [(f"k{i % 7}".encode(), str(i).encode(), -i) for i in range(200)]
    for name in ("first", "second"):
        publish_once(spark.createDataFrame(rows, "record_key binary, payload binary, at int").repartition(5), log, name, "t", "at")
    written = read_committed(spark, log).orderBy("log_offset").collect()
    assert len({r.log_offset for r in written}) == 400
    for key in {r[0] for r in rows}:
        values = [int(r.payload) for r in written if bytes(r.record_key) == key]
        assert values == sorted(values[: len(values) // 2], reverse=True) * 2


def test_second_run_onto_the_same_log_changes_nothing(spark, sf_small, tmp_path):
    log = str(tmp_path / "log")
    grid = rows_of_spark(counted_cells.grid_from_windowed_counts_job(spark, sf_small, log))
    written = sorted(rows_of_spark(read_committed(spark, log)), key=repr)
    assert sorted(rows_of_spark(counted_cells.grid_from_windowed_counts_job(spark, sf_small, log))) == sorted(grid)
    assert sorted(rows_of_spark(read_committed(spark, log)), key=repr) == written
