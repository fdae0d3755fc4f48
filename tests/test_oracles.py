"""Each query with reference SQL must return exactly the rows DuckDB returns over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from tessera.plans import activity, counted_cells, grid_analysis, grid_jobs, log_tables, rules

MODULES = [activity, counted_cells, log_tables, grid_jobs, grid_analysis, rules]


def _cases():
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                yield pytest.param(getattr(module, query), getattr(module, name), id=query)


CASES = list(_cases())


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duck(os.path.join(data_root, folder)) for folder in ("sf0.001", "odd")}


def test_every_reference_statement_has_a_query():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_reference_sql(spark, data_root, connections, folder, query, sql):
    df = query(spark, os.path.join(data_root, folder))
    columns, expected = rows_of_duck(connections[folder], sql)
    assert df.columns == columns
    problem = diff(rows_of_spark(df), expected)
    assert problem is None, problem
