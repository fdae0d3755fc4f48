"""Unwindowed running neighbour counts over a stream of cells.

State is keyed by generation as well as coordinate, so cells of different
generations never add to each other's counts.  The counts of a coordinate are
provisional until its whole generation has arrived: the density rule is not
monotonic (3 neighbours activate a coordinate, 4 do not), so results of these
operators are emitted as complete tables and never fed back as changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rules import DEFAULT_RULE, DensityRule, next_alive
from tessera.operators.neighborhood import plain_counts


def running_counts(cells: DataFrame) -> DataFrame:
    """Per generation, neighbour counts over every distinct cell seen so far.

    ``cells`` holds active cells (x, y, generation); repeats count once.
    Columns: generation, x, y, alive, neighbor_count.
    """
    unique = cells.select("x", "y", "generation").dropDuplicates(["x", "y", "generation"])
    return plain_counts(unique, by=["generation"])


def running_density(cells: DataFrame, rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """Cells of the next generation under ``rule``, recomputed over everything seen so far."""
    counts = running_counts(cells)
    kept = counts.where(next_alive("alive", "neighbor_count", rule))
    return kept.select("x", "y", (F.col("generation") + 1).alias("generation"), F.lit(True).alias("alive"))
