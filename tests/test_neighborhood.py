"""Neighbourhood operators on small hand-built grids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import gridsim
from tessera.functions.rules import DEFAULT_RULE, DensityRule
from tessera.operators import cells as C
from tessera.operators import neighborhood as N
from tessera.operators.iteration import iterate_filter, iterate_until_stable, run_history
from tessera.plans import grid_jobs

BLINKER = {(1, 1), (1, 2), (1, 3)}
TOAD = {(1, 2), (2, 2), (2, 3), (3, 2), (3, 3), (4, 3)}
GLIDER = {(1, 1), (2, 1), (2, 3), (3, 1), (3, 2)}


def grid(spark, cells):
    return spark.createDataFrame(sorted(cells), "x long, y long")


def as_set(df):
    return {(r["x"], r["y"]) for r in df.select("x", "y").collect()}


def test_expand_neighborhood_emits_nine_rows_with_source(spark):
    rows = N.expand_neighborhood(spark.createDataFrame([(1, 1, 1, True)], "x long, y long, generation long, alive boolean")).collect()
    assert len(rows) == 9
    assert {(r.x, r.y) for r in rows} == {(x, y) for x in range(3) for y in range(3)}
    assert all((r.src_x, r.src_y, r.generation, r.alive) == (1, 1, 1, True) for r in rows)


def test_contributions_weight_zero_at_centre_only(spark):
    rows = N.contributions(spark.createDataFrame([(2, 2, 0, True)], "x long, y long, generation long, alive boolean")).collect()
    assert len(rows) == 9
    centre = [r for r in rows if (r.x, r.y) == (2, 2)]
    assert len(centre) == 1 and centre[0].weight == 0 and centre[0].alive
    assert all(r.weight == 1 and not r.alive for r in rows if (r.x, r.y) != (2, 2))


@pytest.mark.parametrize("alive,n,expected", [
    (True, 0, False), (True, 1, False), (True, 2, True), (True, 3, True), (True, 4, False),
    (True, 5, False), (True, 6, False), (True, 7, False), (True, 8, False),
    (False, 0, False), (False, 1, False), (False, 2, False), (False, 3, True), (False, 4, False),
    (False, 5, False), (False, 6, False), (False, 7, False), (False, 8, False),
])
def test_classify_rule_table(spark, alive, n, expected):
    counts = spark.createDataFrame([(7, -9, alive, n)], "x long, y long, alive boolean, neighbor_count long")
    row = N.classify(counts, DEFAULT_RULE, generation=5).collect()[0]
    assert (row.x, row.y, row.generation, row.alive) == (7, -9, 5, expected)


def test_blinker_counts_match_the_published_table(spark):
    counts = {(r.x, r.y): (r.alive, r.neighbor_count) for r in N.neighbor_counts(grid(spark, BLINKER)).collect()}
    expected = {(0, 0): 1, (0, 1): 2, (0, 2): 3, (0, 3): 2, (0, 4): 1,
                (1, 0): 1, (1, 1): 1, (1, 2): 2, (1, 3): 1, (1, 4): 1,
                (2, 0): 1, (2, 1): 2, (2, 2): 3, (2, 3): 2, (2, 4): 1}
    assert {k: v[1] for k, v in counts.items()} == expected
    assert {k for k, v in counts.items() if v[0]} == BLINKER
    assert sum(v[1] for v in counts.values()) == 8 * len(BLINKER)


@pytest.mark.parametrize("tile_bits", [None, 1, 5])
@pytest.mark.parametrize("pattern", [BLINKER, TOAD, GLIDER], ids=["blinker", "toad", "glider"])
def test_patterns_over_passes(spark, pattern, tile_bits):
    history = gridsim.run(pattern, 9)
    for passes in (1, 2, 4, 9):
        if tile_bits is None:
            cells = grid(spark, pattern)
            for _ in range(passes):
                cells = N.density_pass(cells, tile_bits=None).select("x", "y")
            got = as_set(cells)
        else:
            got = as_set(iterate_filter(grid(spark, pattern), passes=passes, tile_bits=tile_bits, checkpoint_every=2))
        assert got == history[passes], (passes, tile_bits)


def test_glider_reaches_negative_coordinates(spark):
    got = as_set(iterate_filter(grid(spark, GLIDER), passes=9))
    assert got == {(3, 0), (4, -2), (4, -1), (5, -1), (5, 0)}


def test_empty_and_stable_grids(spark):
    empty = spark.createDataFrame([], "x long, y long")
    assert N.density_pass(empty).count() == 0
    block = {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert as_set(N.density_pass(grid(spark, block))) == block


def test_translation_and_mirroring_commute_with_a_pass(spark):
    base = TOAD | {(10, 10), (10, 11), (11, 10)}
    shifted = {(x - 1_000_000_007, y + 3) for x, y in base}
    mirrored = {(-x, y) for x, y in base}
    once = as_set(N.density_pass(grid(spark, base)))
    assert as_set(N.density_pass(grid(spark, shifted))) == {(x - 1_000_000_007, y + 3) for x, y in once}
    assert as_set(N.density_pass(grid(spark, mirrored))) == {(-x, y) for x, y in once}


def test_inactive_and_duplicate_inputs_go_through_to_cells(spark):
    raw = spark.createDataFrame(
        [(x, y, 0, True) for x, y in BLINKER] * 3 + [(0, 1, 0, False), (None, 5, 0, True)],
        "x long, y long, generation long, alive boolean")
    active = C.keep_active(C.conform_cells(raw))
    assert as_set(N.density_pass(C.to_cells(active))) == gridsim.step(BLINKER)


def test_overflow_fails_instead_of_wrapping(spark):
    df = spark.createDataFrame([(9223372036854775807, 0)], "x long, y long")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW|overflow"):
        N.neighbor_counts(df).collect()


def test_gather_neighbors_lists_agree_with_counts(spark):
    cells = grid(spark, TOAD | GLIDER)
    gathered = {(r.x, r.y): (r.is_cell, [(n.x, n.y) for n in r.neighbors]) for r in N.gather_neighbors(cells).collect()}
    counts = {(r.x, r.y): (r.alive, r.neighbor_count) for r in N.neighbor_counts(cells).collect()}
    assert gathered.keys() == counts.keys()
    for k, (is_cell, neighbours) in gathered.items():
        assert neighbours == sorted(neighbours)
        assert (is_cell, len(neighbours)) == counts[k]


def test_classify_changes_resets_counts_and_tombstones_the_rest(spark):
    counts = N.neighbor_counts(grid(spark, BLINKER))
    rows = N.classify_changes(counts).collect()
    for r in rows:
        assert r.generation == 1
        assert (r.neighbor_count == 0) if r.upsert else (r.neighbor_count is None)
    assert {(r.x, r.y) for r in rows if r.upsert} == gridsim.step(BLINKER)


def test_filter_density_uses_rule_bounds(spark):
    counts = N.neighbor_counts(grid(spark, BLINKER))
    kept = N.filter_density(counts, DensityRule(birth=(3, 6), survive=(2,)))
    assert all(2 <= r.neighbor_count <= 6 for r in kept.collect())


def test_rule_rejects_birth_zero_and_out_of_range():
    with pytest.raises(ValueError):
        DensityRule(birth=(0, 3))
    with pytest.raises(ValueError):
        DensityRule(survive=(9,))
    assert DensityRule(birth=(3, 3), survive=()).bounds == (3, 3)


def test_history_keeps_every_generation(spark):
    history = run_history(grid(spark, GLIDER), passes=4)
    expected = gridsim.run(GLIDER, 4)
    for g in range(5):
        assert as_set(history.generation(g)) == expected[g]


def test_until_stable_detects_fixed_point_and_period_two(spark):
    block = {(0, 0), (0, 1), (1, 0), (1, 1)}
    rows = iterate_until_stable(grid(spark, block)).collect()
    assert {r.stopped_by for r in rows} == {"fixed"} and {r.generation for r in rows} == {1}
    rows = iterate_until_stable(grid(spark, BLINKER)).collect()
    assert {r.stopped_by for r in rows} == {"period2"} and {r.generation for r in rows} == {2}
    assert as_set(iterate_until_stable(grid(spark, BLINKER))) == BLINKER
    rows = iterate_until_stable(grid(spark, GLIDER), max_passes=6).collect()
    assert {r.stopped_by for r in rows} == {"limit"} and {r.generation for r in rows} == {6}
    assert iterate_until_stable(spark.createDataFrame([], "x long, y long")).count() == 0


def test_one_pass_is_one_shuffle_after_tiling_and_runs_in_the_jvm(spark):
    tiled = N.tile_grid(grid(spark, TOAD))
    plan = N.tiled_pass(tiled)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # the initial tiling and the one shuffle of the pass
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_retiled_checkpoint_shuffles_cells_not_the_fan_out(spark):
    from tessera.workspace import cut_lineage
    tiled = N.retile(cut_lineage(N.tile_grid(grid(spark, TOAD))))
    plan = N.tiled_pass(tiled)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(_tile_x" in plan and ", x#" not in plan.split("Exchange hashpartitioning")[2].split(")")[0]


def test_wide_strips_agree_with_plain_counts_across_borders(spark):
    cells = {(x, y) for x in range(-70, 135) for y in range(-3, 4) if (x * x + 3 * y) % 7 < 3}
    counts = [sorted(map(tuple, N.neighbor_counts(grid(spark, cells), tile_bits=bits).collect())) for bits in (None, 0, 3, 6, 8)]
    assert all(c == counts[0] for c in counts)


def test_a_pass_moves_strips_of_cells_not_coordinates(spark):
    block = N.tile_grid(spark.range(64 * 64).selectExpr("id % 64 AS x", "id div 64 AS y"))
    assert block.count() == 64
    counted = N.strip_counts(block)
    assert counted.count() == 66 + 2 * 66  # the rows of the block and one above and below, and the strips beside them


def test_rules_given_as_functions_or_columns_agree(spark):
    rule = DensityRule(birth=(3, 6), survive=(2, 3, 8))
    cells = N.tile_grid(grid(spark, TOAD | GLIDER | {(x, y) for x in range(10, 14) for y in range(3)}))
    expected = as_set(N.grid_cells(N.tiled_pass(cells, rule)))
    assert as_set(N.grid_cells(N.tiled_pass(cells, N.rule_decider(rule)))) == expected
    sets = cells.withColumns({"born": F.lit(1 << 3 | 1 << 6).cast("long"), "kept": F.lit(1 << 2 | 1 << 3 | 1 << 8).cast("long")})
    assert as_set(N.grid_cells(N.tiled_pass(sets, ("born", "kept"), ["born", "kept"]), ["born", "kept"])) == expected


def test_a_pass_over_small_strips_still_uses_every_partition(spark):
    cells = spark.range(20_000).selectExpr("id * 64 AS x", "id % 7 AS y")
    tasks = N.strip_counts(N.tile_grid(cells)).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_of_a_stored_grid_follow_its_rows(spark):
    assert N.partitions_for(spark.range(0)) == 1
    assert N.partitions_for(spark.range(100 * N.MAX_TASK_ROWS + 1)) == 101


def test_distinct_cells_are_not_merged_into_few_tasks(spark):
    raw = spark.range(40_000).selectExpr("if(id % 2 = 0, 7, id) AS x", "if(id % 2 = 0, 7, id % 5) AS y")
    cells = C.to_cells(raw)
    assert cells.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert as_set(cells) == {(7, 7)} | {(i, i % 5) for i in range(1, 40_000, 2)}
    assert cells.count() == 20_001


def test_partitions_of_the_starting_grid_follow_its_records(spark, tmp_path, monkeypatch):
    # Squares of four cells, which a pass keeps, each in a tile of its own.
    raw = spark.range(4_000).selectExpr("id div 4 * 64 + id % 2 AS x", "id % 4 div 2 AS y", "0L AS generation", "true AS alive",
                                        "'squares' AS source_file")
    raw.write.parquet(f"{tmp_path}/initial_cells.parquet")
    monkeypatch.setattr(N, "MAX_TASK_ROWS", 100)
    for cells in (grid_jobs.starting_grid(spark, str(tmp_path)), grid_jobs.density_pass(spark, str(tmp_path))):
        per_task = cells.groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count")).head()
        assert per_task[0] > 30 and per_task[1] < 400
        assert as_set(cells) == as_set(raw)


def test_stable_cells_are_held_by_every_generation_of_their_group(spark):
    square = {(60 + x, y) for x in (3, 4) for y in (0, 1)}
    cells = grid(spark, BLINKER | square).selectExpr("x < 60 AS blinks", "x", "y")
    both = run_history(cells, passes=3, by=["blinks"]).stable()
    assert {(r.blinks, r.x, r.y) for r in both.collect()} == {(True, 1, 2)} | {(False, *c) for c in square}
    assert as_set(run_history(grid(spark, TOAD), passes=0).stable()) == TOAD
