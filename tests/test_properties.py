"""Property checks on random small grids."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import gridsim
from tessera.operators import neighborhood as N

coords = st.tuples(st.integers(-6, 6), st.integers(-6, 6))
grids = st.sets(coords, min_size=0, max_size=40)
shifts = st.tuples(st.integers(-(2 ** 40), 2 ** 40), st.integers(-(2 ** 40), 2 ** 40))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=grids, shift=shifts, tile_bits=st.sampled_from([None, 1, 3, 6]))
def test_pass_matches_plain_python_and_commutes_with_translation(spark, cells, shift, tile_bits):
    dx, dy = shift
    moved = {(x + dx, y + dy) for x, y in cells}
    df = spark.createDataFrame(sorted(moved), "x long, y long")
    counts = N.neighbor_counts(df, tile_bits=tile_bits).collect()
    assert sum(r.neighbor_count for r in counts) == 8 * len(cells)
    assert all(r.alive or r.neighbor_count > 0 for r in counts)
    got = {(r.x - dx, r.y - dy) for r in N.density_pass(df, tile_bits=tile_bits).collect()}
    assert got == gridsim.step(cells)
