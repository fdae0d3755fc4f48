"""Catching up from read positions and version histories, against plain Python over the same rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.history import states_at_positions, version_history
from tessera.plans import log_tables
from test_log_jobs import decode, reason_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(folder):
    """Usable records of the world by key, in order."""
    by_key = defaultdict(dict)
    for r in pq.read_table(os.path.join(folder, "cell_log.parquet")).to_pylist():
        if r["topic"] == "grid-world" and reason_of(r["payload"]) is None:
            by_key[r["record_key"]][r["log_offset"], r["log_partition"]] = (r["log_time"], r["payload"] and decode(r["payload"]))
    return {key: sorted(rows.items()) for key, rows in by_key.items()}


def test_net_changes_match_plain_python(spark, folder, records):
    offsets = pq.read_table(os.path.join(folder, "consumer_offsets.parquet")).to_pylist()
    committed = {(r["group_id"], r["log_partition"]): r["committed_offset"] for r in offsets if r["topic"] == "grid-world"}
    expected = {}
    for group in {r["group_id"] for r in offsets}:
        for key, rows in records.items():
            seen = [cell for (offset, partition), (_, cell) in rows if offset < committed.get((group, partition), -1)]
            old, new = (cells[-1] if cells and cells[-1] and cells[-1][3] else None for cells in (seen, [cell for _, (_, cell) in rows]))
            if new and (not old or (old[2], old[4]) != (new[2], new[4])):
                expected[group, key] = ("update" if old else "insert", new[0], new[1], new[2], new[4])
            elif old and not new:
                expected[group, key] = ("delete", old[0], old[1], None, None)
    rows = log_tables.net_changes_since_commit_job(spark, folder).collect()
    assert {(r[0], bytes(r[1])): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)
    assert {change[0] for change in expected.values()} == {"insert", "delete", "update"}


def test_readers_of_keys_in_several_partitions(spark):
    random.seed(5)
    log = [(f"k{random.randrange(8)}", p, o, random.choice([None, 1, 2])) for p in range(3) for o in range(40)]
    committed = {(f"r{r}", p): random.randrange(0, 42) for r in range(4) for p in range(3) if random.random() < 0.8}
    states = states_at_positions(
        spark.createDataFrame(log, "record_key string, log_partition int, log_offset long, s int").withColumn("state", F.when(F.col("s").isNotNull(), F.struct("s"))),
        spark.createDataFrame([(r, p, c) for (r, p), c in committed.items()], "reader string, log_partition int, committed long"))
    found = {(r.record_key, r.reader): (r.old and r.old.s, r.new and r.new.s) for r in states.collect()}
    for key in {r[0] for r in log}:
        rows = sorted((o, p, s) for k, p, o, s in log if k == key)
        for reader in {r for r, _ in committed}:
            seen = [s for o, p, s in rows if o < committed.get((reader, p), -1)]
            old, new = seen[-1] if seen else None, rows[-1][2]
            assert found.get((key, reader), (new, new)) == (old, new)


def plain_versions(rows):
    """(state, content, valid_from, valid_to) of each run; rows are (time, state, content) in order."""
    runs, latest = [], None
    for time, state, content in rows:
        latest = time if latest is None else max(latest, time)
        if not runs or runs[-1][0] != state:
            if runs:
                runs[-1][3] = latest
            runs.append([state, content, latest, None])
    return [tuple(r) for r in runs if r[0] is not None]


def test_version_history_matches_plain_python(spark, folder, records):
    rows = log_tables.cell_version_history_job(spark, folder).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.version):
        found[bytes(r.record_key)].append((r.version, (r.generation, (r.x, r.y), r.valid_from, r.valid_to)))
    expected = {}
    for key, history in records.items():
        versions = plain_versions([(time.replace(tzinfo=None), cell[2] if cell and cell[3] else None, cell and cell[:2]) for _, (time, cell) in history])
        if versions:
            expected[key] = list(enumerate(versions, 1))
    assert found == expected


@pytest.mark.parametrize("chunk_offsets", [1, 7, 64, 1 << 22])
def test_chunks_do_not_change_the_history(spark, chunk_offsets):
    random.seed(2)
    log = [(random.choice("aaab"), o % 2, o // 2, o + random.choice([0, 0, -30, 5]), random.choice([None, 1, 1, 2])) for o in range(300)]
    rows = spark.createDataFrame(log + log[:50], "record_key string, log_partition int, log_offset long, log_time long, state int")
    found = defaultdict(list)
    for r in version_history(rows, chunk_offsets=chunk_offsets).orderBy("version").collect():
        found[r.record_key].append((r.state, None, r.valid_from, r.valid_to))
    for key in "ab":
        assert found[key] == plain_versions([(t, s, None) for k, p, o, t, s in sorted(log, key=lambda r: (r[2], r[1])) if k == key])
