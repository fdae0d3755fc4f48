"""The physical plans keep the shapes the jobs are designed for."""

from __future__ import annotations

import os

import pytest

from tessera.plans import activity, counted_cells, grid_analysis, grid_jobs, log_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_pass_is_tile_local_then_one_shuffle(spark, folder):
    p = plan(activity.activity_density_pass(spark, folder))
    # distinct cells, tiling, and the single shuffle of partial sums
    assert p.count("Exchange") == 3
    assert "ReadSchema: struct<ts:timestamp_ntz,user_id:bigint>" in p
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(ts)]" in p
    assert "Python" not in p


def test_top_keys_limit_groups_before_the_shuffle(spark, folder):
    p = plan(log_tables.hot_keys_top10(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_cells_use_a_per_task_top_k(spark, folder):
    assert "TakeOrderedAndProject" in plan(grid_analysis.dense_cells_topk(spark, folder))


@pytest.mark.parametrize("query", [log_tables.latest_by_key, log_tables.log_partition_summary,
                                   counted_cells.reduce_newest_generation, counted_cells.merge_cells_by_coord,
                                   activity.activity_latest_by_user_day])
def test_reductions_aggregate_before_shuffling(spark, folder, query):
    p = plan(query(spark, folder))
    assert "partial_" in p


def test_scans_read_only_needed_columns(spark, folder):
    p = plan(grid_jobs.neighbor_counts(spark, folder))
    assert "ReadSchema: struct<x:bigint,y:bigint>" in p
    p = plan(log_tables.hot_keys_top10(spark, folder))
    assert "payload" not in p.split("ReadSchema")[1].split("\n")[0]


def test_chunked_look_backs_partition_windows_by_chunk(spark, folder):
    p = plan(log_tables.late_log_records(spark, folder))
    assert "_chunk" in p.split("Window [")[1]
