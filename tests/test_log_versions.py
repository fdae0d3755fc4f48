"""Daily versions of the world, moved logs and cluster tracks, against plain Python over the same rows."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

import gridsim
from tessera.operators.repartitioning import repartition_log
from tessera.plans import counted_cells, log_tables
from test_log_jobs import decode, reason_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def new_dir():
    return tempfile.mkdtemp(prefix="tessera-test-") + "/out"


def test_daily_versions_match_plain_python(spark, folder):
    records = {}
    for r in table(folder, "cell_log"):
        if r["topic"] == "grid-world" and reason_of(r["payload"]) is None:
            cell = decode(r["payload"]) if r["payload"] is not None else None
            day = r["log_time"].astimezone(timezone.utc).date()
            records[r["log_offset"], r["log_partition"]] = (day, r["record_key"], cell and cell[3] and (cell[0], cell[1], cell[2], cell[4]) or None)
    expected, versions, before = [], [], {}
    for number, day in enumerate(sorted({d for d, _, _ in records.values()}), 1):
        state = {key: cell for _, (d, key, cell) in sorted(records.items()) if d <= day}
        state = {key: cell for key, cell in state.items() if cell}
        both = state.keys() & before.keys()
        expected.append((number, day, len(state), len(state) - len(both), sum(state[k][2:] != before[k][2:] for k in both), len(before) - len(both)))
        versions.append(state)
        before = state
    out = new_dir()
    assert sorted(tuple(r) for r in log_tables.daily_grid_versions_job(spark, folder, out).collect()) == expected
    for number in (1, len(versions)):
        found = {bytes(r.record_key): tuple(r)[1:] for r in log_tables.world_at_version(spark, out, number).collect()}
        assert {k: v[2:] for k, v in found.items()} == {k: v[2:] for k, v in versions[number - 1].items()}


def test_moved_log_and_positions_match_plain_python(spark, folder):
    moved = defaultdict(list)
    for topic, offset, partition, key in sorted({(r["topic"], r["log_offset"], r["log_partition"], r["record_key"]) for r in table(folder, "cell_log")}):
        moved[topic, zlib.crc32(key) % 48].append((offset, partition, key))
    committed = {(r["group_id"], r["topic"], r["log_partition"]): r["committed_offset"] for r in table(folder, "consumer_offsets")}
    expected = {}
    for group, topic in {k[:2] for k in committed}:
        for (of, partition), rows in moved.items():
            if of == topic:
                read = [offset < committed.get((group, topic, old), -1) for offset, old, _ in rows]
                first = read.index(False) if False in read else len(read)
                expected[group, topic, partition] = (first, sum(read[first:]))
    out = new_dir()
    rows = log_tables.change_partition_count_job(spark, folder, log_dir=out).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)
    written = Counter((r.topic, r.log_partition, r.log_offset, bytes(r.record_key)) for r in spark.read.parquet(f"{out}/log").collect())
    assert written == Counter((topic, partition, i, key) for (topic, partition), of in moved.items() for i, (_, _, key) in enumerate(of))


@pytest.mark.parametrize("chunk_offsets", [1, 13])
def test_chunks_do_not_change_a_moved_log(spark, chunk_offsets):
    log = spark.createDataFrame([("t", i % 3, i // 3, f"k{i % 7}") for i in range(200)], "topic string, log_partition int, log_offset long, record_key string")
    assert Counter(repartition_log(log, 4, chunk_offsets).collect()) == Counter(repartition_log(log, 4).collect())


def test_cluster_tracks_match_breadth_first_search(spark, folder):
    layers = defaultdict(set)
    for r in table(folder, "cell_counts"):
        if r["alive"]:
            layers[r["generation"]].add((r["x"], r["y"]))
    label = {(g, *cell): (g, *first) for g, cells in layers.items() for cell, (first, _) in gridsim.clusters(cells).items()}
    sizes = Counter(label.values())
    after, before = defaultdict(set), defaultdict(set)
    for (g, x, y), cluster in label.items():
        if (g + 1, x, y) in label:
            after[cluster].add(label[g + 1, x, y])
            before[label[g + 1, x, y]].add(cluster)
    track = {}
    for cluster in sorted(sizes):
        todo = [cluster] if cluster not in track else []
        while todo:
            at = todo.pop()
            if at not in track:
                track[at] = cluster
                todo += after[at] | before[at]
    rows = counted_cells.cluster_tracks_job(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == {c: (n, len(before[c]), len(after[c]), *track[c]) for c, n in sizes.items()}
    assert len(rows) == len(sizes) and any(after.values())
