"""State that streams keep as tables: change tables, seen offsets and live density changes, against plain Python."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tessera.plans import stream_jobs
from tessera.sources.committed import read_committed
from tessera.streaming import seen_offsets
from tessera.streaming.change_table import read_changes_since_snapshot, read_current, write_changes


def test_change_table_reads_one_snapshot_and_later_changes(spark, tmp_path):
    path, expected, history = str(tmp_path), {}, []
    random.seed(1)
    for batch in range(9):
        rows = {random.randrange(12): random.choice([None, batch]) for _ in range(4)}
        expected |= rows
        history.append(dict(expected))
        for _ in range(2 if batch in (3, 5) else 1):  # Some batches are replayed.
            write_changes(spark.createDataFrame(list(rows.items()), "k int, v int"), path, batch, ["k"], "v", merge_every=4)
    assert {r.batch_id for r in read_changes_since_snapshot(spark, path).collect()} == {7, 8}
    for before in (None, 9, 8, 5, 4, 1):
        wanted = {k: v for k, v in history[(before or 9) - 1].items() if v is not None}
        assert {r.k: r.v for r in read_current(spark, path, ["k"], "v", before).collect()} == wanted
    assert read_current(spark, path, ["k"], before=0) is None


def test_seen_offsets_are_kept_as_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen_offsets, "CHUNK_OFFSETS", 100)
    random.seed(4)
    seen, path = set(), str(tmp_path)
    for batch in range(5):
        rows = [("t", p, random.randrange(60 * (batch + 1)), b"x") for p in (0, 1) for _ in range(80)]
        records = spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, payload binary")
        new = seen_offsets.new_records(records, batch, path)
        found = [(r.log_partition, r.log_offset) for r in new.collect()]
        assert sorted(found) == sorted({r[1:3] for r in rows} - seen)
        assert new.columns == records.columns
        seen_offsets.remember(new, batch, path)
        seen |= set(found)
    chunks = read_current(spark, path, seen_offsets.CHUNK).collect()
    assert {(c.log_partition, o) for c in chunks for r in c.ranges for o in range(r["first"], r["end"])} == seen
    gaps = sum((p, o + 1) not in seen or (o + 1) % 100 == 0 for p, o in seen)
    assert sum(len(c.ranges) for c in chunks) == gaps


def plain_changes(rows):
    """Change of each contribution in the order of arrival, recounting all rows of its coordinate every time."""
    received, active, found = {}, {}, []
    for r in sorted(rows, key=lambda r: r["arrival_id"]):
        cell = (r["x"], r["y"])
        received.setdefault(cell, []).append(r)
        newest = max(o["generation"] for o in received[cell])
        counted = [o for o in received[cell] if o["generation"] == newest]
        count = sum(o["neighbor_count"] for o in counted)
        now = newest if count == 3 or (count == 2 and any(o["alive"] for o in counted)) else None
        before = active.get(cell)
        if now != before:
            found.append((r["arrival_id"], *cell, "insert" if before is None else "delete" if now is None else "update", newest))
        active[cell] = now
    return found, {cell: g for cell, g in active.items() if g is not None}


@pytest.mark.parametrize("pieces", [1, 3])
def test_live_changes_do_not_depend_on_batches(spark, odd_dir, tmp_path, pieces):
    rows = pq.read_table(f"{odd_dir}/cell_counts.parquet")
    rows = rows.sort_by("arrival_id")
    expected, grid = plain_changes(rows.to_pylist())
    table = spark.read.parquet(f"{odd_dir}/cell_counts.parquet")
    bounds = [rows["arrival_id"][len(rows) * k // pieces].as_py() if k < pieces else 1 << 60 for k in range(pieces + 1)]
    for first, last in zip(bounds[:-1], bounds[1:]):
        table.where(f"arrival_id >= {first} and arrival_id < {last}").repartition(3).write.mode("append").parquet(f"{tmp_path}/cell_counts.parquet")
        changes = stream_jobs.live_density_changes_job(spark, str(tmp_path), f"{tmp_path}/state", f"{tmp_path}/log").collect()
    assert sorted(map(tuple, changes)) == expected
    assert {change for *_, change, _ in expected} == {"insert", "delete", "update"}
    written = read_committed(spark, f"{tmp_path}/log").orderBy("log_offset").collect()
    last = {bytes(r.record_key): r.payload for r in written}
    assert len(written) == len(expected)
    assert {k for k, payload in last.items() if payload is not None} == {f"key{x}-{y}".encode() for x, y in grid}
