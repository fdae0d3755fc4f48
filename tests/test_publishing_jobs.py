"""Jobs that write to a log the caller names, and emission on a trigger, against plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridsim import step
from tessera.plans import grid_jobs, stream_jobs
from test_log_jobs import decode, reason_of


@pytest.fixture(scope="module")
def log_rows(sf_small):
    rows = pq.read_table(f"{sf_small}/cell_log.parquet").to_pylist()
    return sorted((r for r in rows if reason_of(r["payload"]) is None), key=lambda r: (r["log_offset"], r["log_time"], r["log_partition"]))


def plain_changes(world: dict) -> dict:
    """Next generation and outcome of every coordinate near an active cell; ``world`` maps cells to generations."""
    counts: dict = {}
    for (x, y), generation in world.items():
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                counts.setdefault((x + dx, y + dy), []).append((generation + 1, dx == dy == 0))
    found = {}
    for cell, sent in counts.items():
        newest = max(g for g, _ in sent)
        own, others = (sum(g == newest and centre == c for g, c in sent) for centre in (True, False))
        found[cell] = (newest, others == 3 or (own > 0 and others == 2))
    return found


def test_starting_grid_is_published_to_a_named_log(spark, sf_small, tmp_path):
    cells = {(r["x"], r["y"]) for r in pq.read_table(f"{sf_small}/initial_cells.parquet").to_pylist() if r["x"] is not None and r["y"] is not None}
    rows = grid_jobs.publish_initial_grid_job(spark, sf_small, str(tmp_path / "log")).collect()
    assert Counter((r.x, r.y) for r in rows) == Counter(cells)
    for r in rows:
        assert json.loads(bytes(r.payload)) == {"x": r.x, "y": r.y, "generation": 0, "alive": True}
        assert bytes(r.record_key) == f"key{r.x}-{r.y}".encode()


def test_complete_result_on_a_trigger(spark, sf_small, tmp_path, log_rows):
    cells = {decode(r["payload"])[:3] for r in log_rows if r["topic"] == "grid-initial" and r["payload"] and decode(r["payload"])[3]}
    expected = set()
    for generation in {g for _, _, g in cells}:
        expected |= {(x, y, generation + 1) for x, y in step({(x, y) for x, y, g in cells if g == generation})}
    try:
        rows = stream_jobs.stream_running_density_job(spark, sf_small, str(tmp_path), {"processingTime": "1 second"}).collect()
        assert spark.streams.active
    finally:
        for query in spark.streams.active:
            query.stop()
    assert {(r.x, r.y, r.generation) for r in rows} == expected and len(rows) == len(expected)


def test_change_by_change_emission_counts_all_neighbours(spark, sf_small, log_rows):
    cells = {decode(r["payload"])[:3] for r in log_rows if r["topic"] == "grid-initial" and r["payload"] and decode(r["payload"])[3]}
    counts = Counter()
    for x, y, g in cells:
        counts.update((x + dx, y + dy, g) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy)
    expected = {key: (key in cells, counts[key]) for key in {*counts, *cells}}
    for job in (stream_jobs.emit_streaming_results, stream_jobs.running_neighbor_counts):
        rows = job(spark, sf_small).collect()
        assert {(r.x, r.y, r.generation): (r.alive, r.neighbor_count) for r in rows} == expected and len(rows) == len(expected)
