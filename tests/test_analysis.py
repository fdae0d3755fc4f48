"""Grid analyses checked against plain-Python computations on the same cells."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import gridsim
from tessera.operators.clusters import cell_clusters
from tessera.plans import grid_analysis, log_tables, rules


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def start(folder):
    rows = pq.read_table(os.path.join(folder, "initial_cells.parquet"), columns=["x", "y"]).to_pylist()
    return {(r["x"], r["y"]) for r in rows if r["x"] is not None and r["y"] is not None}


def test_clusters_match_breadth_first_search(spark, folder, start):
    expected = gridsim.clusters(start)
    got = {(r.x, r.y): ((r.cluster_x, r.cluster_y), r.cluster_size)
           for r in grid_analysis.cell_clusters(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("tile_bits", [1, 2])
def test_clusters_cross_many_tiles(spark, tile_bits):
    # A long diagonal snake, a ring and isolated cells, around negative coordinates.
    cells = {(i, -i) for i in range(-20, 20)} | {(i, -i + 1) for i in range(-20, 20, 3)}
    cells |= {(x, y) for x in range(30, 36) for y in (-5, 0)} | {(30, y) for y in range(-5, 1)}
    cells |= {(35, y) for y in range(-5, 1)} | {(100, 100), (-100, 7)}
    df = spark.createDataFrame(sorted(cells), "x long, y long")
    got = {(r.x, r.y): ((r.cluster_x, r.cluster_y), r.cluster_size)
           for r in cell_clusters(df, tile_bits=tile_bits).collect()}
    assert got == gridsim.clusters(cells)


def test_rule_sweep_passes_match_simulation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(folder, "initial_cells.parquet"), columns=["x", "y"]).to_pylist()
    start = {(r["x"], r["y"]) for r in rows if r["x"] is not None and r["y"] is not None}
    stored = pq.read_table(os.path.join(folder, "density_rules.parquet")).to_pylist()
    reasons = {r.rule_id: r.reason for r in rules.validate_density_rules(spark, folder).collect()}
    expected = set()
    for rule in stored:
        if reasons[rule["rule_id"]] is not None:
            continue
        passes = 9 if rule["passes"] is None else rule["passes"]
        final = gridsim.run(start, passes, tuple(set(rule["birth"])), tuple(set(rule["survive"])))[-1]
        expected |= {(rule["rule_id"], x, y, passes) for x, y in final}
    got = {tuple(r) for r in rules.rule_sweep_passes(spark, folder).collect()}
    assert got == expected


def test_rule_sweeps_take_any_number_of_rules(spark, tmp_path):
    ids = range(10_001)
    block = {"x": [0, 0, 1, 1], "y": [0, 1, 0, 1]}
    pq.write_table(pa.table(block), tmp_path / "initial_cells.parquet")
    pq.write_table(pa.table({"rule_id": ids, "birth": [[3]] * len(ids), "survive": [[2, 3, 3]] * len(ids), "passes": [1] * len(ids)}),
                   tmp_path / "density_rules.parquet")
    for sweep in (rules.rule_sweep_pass, rules.rule_sweep_passes):
        swept = sweep(spark, str(tmp_path))
        assert swept.count() == 4 * len(ids)
        assert swept.where("rule_id = 10000 and generation = 1 and x in (0, 1) and y in (0, 1)").count() == 4


def test_rule_validation_reasons(spark, data_root):
    got = {r.rule_id: (r.valid, r.reason, r.passes_used)
           for r in rules.validate_density_rules(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert got[1] == (True, None, 9)
    assert got[7][1] == "birth_zero" and got[8][1] == "out_of_range" and got[10][1] == "null_list"
    assert got[9][0] and got[3][0]


def test_until_stable_matches_simulation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(folder, "initial_cells.parquet"), columns=["x", "y"]).to_pylist()
    grids = [{(r["x"], r["y"]) for r in rows if r["x"] is not None and r["y"] is not None}]
    stop = "limit"
    while len(grids) - 1 < 50:
        grids.append(gridsim.step(grids[-1]))
        n = len(grids) - 1
        if grids[n] == grids[n - 1]:
            stop = "fixed"
            break
        if n >= 2 and grids[n] == grids[n - 2]:
            stop = "period2"
            break
    got = grid_analysis.iterate_until_stable(spark, folder).collect()
    assert {(r.x, r.y) for r in got} == grids[-1]
    assert {(r.generation, r.stopped_by) for r in got} <= {(len(grids) - 1, stop)}


def test_histogram_and_transition_laws(spark, folder, start):
    counts = gridsim.counts(start)
    hist = {r.neighbor_count: (r.cells, r.empty) for r in grid_analysis.density_histogram(spark, folder).collect()}
    assert sorted(hist) == list(range(9))
    for n in range(9):
        assert hist[n] == (sum(1 for p, c in counts.items() if c == n and p in start),
                           sum(1 for p, c in counts.items() if c == n and p not in start))
    fitted = {(r.alive, r.neighbor_count): r.predicted for r in grid_analysis.fit_transition_rule(spark, folder).collect()}
    for (alive, n), predicted in fitted.items():
        assert predicted == (n in (2, 3) if alive else n == 3)


def test_population_law(spark, folder):
    rows = sorted(grid_analysis.pass_population_changes(spark, folder).collect())
    for before, now in zip(rows, rows[1:]):
        assert now.population == before.population + now.born - now.died
        assert now.survived == before.population - now.died


def test_approximate_counts_stay_within_bounds(spark, folder, start):
    got = grid_analysis.approx_distinct_coordinates(spark, folder).collect()[0].approx_cells
    assert abs(got - len(start)) <= 0.05 * len(start)
    log = pq.read_table(os.path.join(folder, "cell_log.parquet")).to_pylist()
    keys = Counter()
    for r in log:
        keys[r["topic"]] += 0
    exact = {t: len({r["record_key"] for r in log if r["topic"] == t}) for t in keys}
    for r in log_tables.approx_distinct_keys(spark, folder).collect():
        assert abs(r.approx_keys - exact[r.topic]) <= 0.05 * exact[r.topic]


def test_heavy_keys_bounds(spark, folder):
    log = pq.read_table(os.path.join(folder, "cell_log.parquet")).to_pylist()
    positions = {(r["topic"], r["log_partition"], r["log_offset"]): r["record_key"] for r in log}
    per_topic = Counter(t for t, _, _ in positions)
    per_key = Counter((t, k) for (t, _, _), k in positions.items())
    got = {(r.topic, r.record_key): r.est_records for r in log_tables.approx_heavy_keys(spark, folder).collect()}
    for (topic, key), n in per_key.items():
        share = n / per_topic[topic]
        if share >= 0.01:
            assert (topic, key) in got
        if share < 0.005:
            assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - per_key[(topic, key)]) <= 0.005 * per_topic[topic]


def test_quantiles_rank_bounds(spark, folder, start):
    counts = gridsim.counts(start)
    values = sorted(counts[p] for p in start)
    for r in grid_analysis.approx_neighbor_count_quantiles(spark, folder).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
