"""Builders of DuckDB SQL text that states grid results declaratively.

The density pass is written as a fan-out over a 3 x 3 offset range and an
aggregate; a multi-pass history is a chain of materialised CTEs, one per
generation.  The statements read the stored tables registered as views under
their table names and serve as reference results for the Spark jobs.
"""

from __future__ import annotations

# Grid of distinct coordinates of the raw starting cells.
INITIAL_GRID = "SELECT DISTINCT x, y FROM initial_cells WHERE x IS NOT NULL AND y IS NOT NULL"

# Grid of distinct (user, 4-hour slot) cells of the event table.
EVENTS_GRID = ("SELECT DISTINCT user_id AS x, epoch_us(ts) // 14400000000 AS y FROM events "
               "WHERE user_id IS NOT NULL AND ts IS NOT NULL")

# Conformed, active starting records (defaults applied, alive true).
CONFORMED_ACTIVE_GRID = ("SELECT DISTINCT x, y FROM initial_cells "
                         "WHERE x IS NOT NULL AND y IS NOT NULL AND coalesce(alive, false)")


def counts(grid: str) -> str:
    """Per coordinate in or next to ``grid`` (a relation of x, y): alive and neighbour count."""
    return f"""
SELECT x + dx AS x, y + dy AS y, bool_or(dx = 0 AND dy = 0) AS alive,
       CAST(count(*) FILTER (WHERE dx <> 0 OR dy <> 0) AS BIGINT) AS neighbor_count
FROM ({grid}) g, range(-1, 2) a(dx), range(-1, 2) b(dy)
GROUP BY 1, 2"""


def next_grid(grid: str) -> str:
    """One default pass: survive at 2 or 3 neighbours, birth at exactly 3."""
    return f"SELECT x, y FROM ({counts(grid)}) c WHERE neighbor_count = 3 OR (alive AND neighbor_count = 2)"


def history_ctes(start: str, passes: int) -> str:
    """``WITH g0 AS MATERIALIZED (...), g1 ..., g<passes>`` for a default-rule history."""
    parts = [f"g0 AS MATERIALIZED ({start})"]
    for k in range(1, passes + 1):
        parts.append(f"g{k} AS MATERIALIZED ({next_grid(f'SELECT x, y FROM g{k - 1}')})")
    return "WITH " + ",\n".join(parts)


def final_grid(start: str, passes: int) -> str:
    """The grid after ``passes`` default passes as (x, y, generation, alive)."""
    return (history_ctes(start, passes)
            + f"\nSELECT x, y, CAST({passes} AS BIGINT) AS generation, true AS alive FROM g{passes}")


def all_generations(start: str, passes: int) -> str:
    """Every generation 0..passes as (x, y, generation, alive)."""
    union = "\nUNION ALL\n".join(
        f"SELECT x, y, CAST({k} AS BIGINT) AS generation, true AS alive FROM g{k}" for k in range(passes + 1))
    return history_ctes(start, passes) + "\n" + union


def transitions(start: str, passes: int) -> str:
    """Transition rows (generation, x, y, alive, neighbor_count, next) of a default history."""
    union = "\nUNION ALL\n".join(
        f"""SELECT CAST({k} AS BIGINT) AS generation, c.x, c.y, c.alive, c.neighbor_count,
       EXISTS (SELECT 1 FROM g{k + 1} n WHERE n.x = c.x AND n.y = c.y) AS next
FROM ({counts(f'SELECT x, y FROM g{k}')}) c""" for k in range(passes))
    return history_ctes(start, passes) + ",\nt AS (\n" + union + "\n)"
