"""Multi-pass density filtering.

A pass depends on the whole previous grid, so passes run as a loop of
DataFrame plans on the driver; no data passes through the driver.  Every
pass is one shuffle (see ``neighborhood``), and the grid is checkpointed to
the shared checkpoint folder every few passes so that the plan stays short and
a lost executor only recomputes the passes since the last cut.  A checkpoint
forgets how its rows were partitioned, so the grid is re-tiled after each cut:
that moves one row per strip of up to 64 coordinates, not the fan-out of a pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.functions.grid import DEFAULT_TILE_BITS
from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE
from tessera.operators.neighborhood import (
    BITS, TX, TY, Rule, count_coordinates, grid_cells, partitions_for, retile, strip_counts, tile_grid, tiled_pass, with_bits,
    with_next)
from tessera.sources.sinks import read_generation, write_generation
from tessera.workspace import cut_lineage, remove_cut, write_cut

# Passes between two lineage cuts when only the final grid is wanted.
DEFAULT_CHECKPOINT_EVERY = 3


def _finish(cells: DataFrame, by: Sequence[str], generation: int) -> DataFrame:
    return cells.select(*by, "x", "y", F.lit(generation).cast("long").alias("generation"),
                       F.lit(True).alias("alive"))


def iterate_filter(cells: DataFrame, passes: int = DEFAULT_PASSES, rule: Rule = DEFAULT_RULE,
                   by: Sequence[str] = (), start_generation: int = 0,
                   tile_bits: int = DEFAULT_TILE_BITS,
                   checkpoint_every: int | None = DEFAULT_CHECKPOINT_EVERY, history: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Apply the density pass ``passes`` times (no convergence test); return the final grid.

    ``cells`` holds distinct active coordinates (per ``by`` group).  The
    result is stamped with generation ``start_generation + passes``.  With
    ``history=True`` every generation from the input on is returned, each
    materialised once in the shared checkpoint folder.  ``partitions`` are those of
    the passes before the first cut; later ones follow the rows of the cut.
    """
    if passes < 0:
        raise ValueError("passes must not be negative")
    by = list(by)
    if history:
        cells_by_generation = run_history(cells, passes, rule, by, tile_bits, partitions).cells()
        return cells_by_generation.withColumn("generation", F.col("generation") + F.lit(start_generation))
    grid = tile_grid(cells, by, tile_bits, partitions)
    spark = cells.sparkSession
    last_cut = None
    for k in range(1, passes + 1):
        grid = tiled_pass(grid, rule, by, tile_bits, partitions)
        if checkpoint_every and k % checkpoint_every == 0 and k < passes:
            written, path = write_cut(grid, "iterate-grid")
            partitions = partitions_for(written)
            grid = retile(written, by, partitions)
            if last_cut:
                # Only the newest cut is read from here on.
                remove_cut(spark, last_cut)
            last_cut = path
    return _finish(grid_cells(grid, by, tile_bits), by, start_generation + passes)


@dataclass
class History:
    """Materialised transitions of a multi-pass run.

    ``counted[g]`` holds the strips in or next to generation ``g`` with their
    cells, their neighbour counts and ``next``, the cells of g + 1.  ``final``
    is the last grid, also as strips.
    """

    counted: list[DataFrame]
    final: DataFrame
    by: list[str]
    passes: int
    tile_bits: int = DEFAULT_TILE_BITS

    @property
    def transitions(self) -> list[DataFrame]:
        """For every coordinate in or next to generation ``g``: ``alive`` (a cell of g),
        ``neighbor_count`` and ``next`` (a cell of g + 1), with ``generation`` = g."""
        return [count_coordinates(c, self.by, self.tile_bits, ["next"]).withColumn("generation", F.lit(g).cast("long"))
                for g, c in enumerate(self.counted)]

    def generation(self, g: int) -> DataFrame:
        """Cells of generation ``g`` as (by, x, y)."""
        return grid_cells(self.final if g == self.passes else self.counted[g], self.by, self.tile_bits)

    def cells(self) -> DataFrame:
        """Every generation as rows (by, x, y, generation, alive)."""
        parts = [_finish(self.generation(g), self.by, g) for g in range(self.passes + 1)]
        return reduce(DataFrame.unionByName, parts)

    def stable(self) -> DataFrame:
        """Cells (by, x, y) that every generation holds, compared strip by strip."""
        if not self.counted:
            return self.generation(0)
        key = [*self.by, TX, TY, "y"]
        kept = [c.selectExpr(*key, f"{BITS} & next AS {BITS}").where(f"{BITS} <> 0") for c in self.counted]
        strips = retile(reduce(DataFrame.unionByName, kept), self.by, partitions_for(self.counted[0]))
        held = strips.groupBy(*key).agg(F.bit_and(BITS).alias(BITS), F.count(F.lit(1)).alias("_passes"))
        return grid_cells(held.where(F.col("_passes") == self.passes), self.by, self.tile_bits)

    def all_transitions(self) -> DataFrame:
        cols = [*self.by, "generation", "x", "y", "alive", "neighbor_count", "next"]
        if not self.counted:
            return self.generation(0).select(*self.by, F.lit(0).cast("long").alias("generation"), "x", "y",
                                             F.lit(True).alias("alive"), F.lit(0).cast("long").alias("neighbor_count"),
                                             F.lit(False).alias("next")).where(F.lit(False))
        return reduce(DataFrame.unionByName, [t.select(*cols) for t in self.transitions])


def run_history(cells: DataFrame, passes: int = DEFAULT_PASSES, rule: Rule = DEFAULT_RULE,
                by: Sequence[str] = (), tile_bits: int = DEFAULT_TILE_BITS, partitions: int | None = None) -> History:
    """Run ``passes`` passes, the first in ``partitions``, and checkpoint every transition table."""
    by = list(by)
    grid = tile_grid(cells, by, tile_bits, partitions)
    counted = []
    for _ in range(passes):
        counts = cut_lineage(with_next(strip_counts(grid, by, tile_bits, partitions), rule, "next"))
        counted.append(counts)
        partitions = partitions_for(counts)
        grid = retile(with_bits(counts, [*by, TX, TY, "y"], "next"), by, partitions)
    return History(counted, grid, by, passes, tile_bits)


def write_generations(cells: DataFrame, path: str, passes: int = DEFAULT_PASSES,
                      rule: Rule = DEFAULT_RULE, tile_bits: int = DEFAULT_TILE_BITS) -> None:
    """Write generations 0..``passes`` of ``cells`` (distinct x, y) as a snapshot table.

    Each generation is written into its own partition of the table and read
    back as the input of the next pass, so the snapshot write is also the
    lineage cut: a restart or a lost executor never recomputes more than one
    pass, and nothing is written twice.
    """
    spark = cells.sparkSession
    write_generation(_finish(cells.select("x", "y"), (), 0), path, 0)
    for g in range(1, passes + 1):
        previous = read_generation(spark, path, g - 1)
        partitions = partitions_for(previous)
        grid = tiled_pass(tile_grid(previous, (), tile_bits, partitions), rule, (), tile_bits, partitions)
        write_generation(_finish(grid_cells(grid, (), tile_bits), (), g), path, g)


def _population(bits: Column) -> Column:
    return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0))


def iterate_until_stable(cells: DataFrame, max_passes: int = 50, rule: Rule = DEFAULT_RULE,
                         tile_bits: int = DEFAULT_TILE_BITS, partitions: int | None = None) -> DataFrame:
    """Repeat the pass until the grid is unchanged, repeats with period two, or ``max_passes``.

    Returns (x, y, generation, stopped_by) for the grid where it stopped;
    ``stopped_by`` is ``fixed``, ``period2`` or ``limit``, in that priority.
    Each pass is one job: it writes the next grid to the shared checkpoint
    folder and, through an observation on the same job, counts the cells
    that changed and the new population.  Two grids are compared strip by strip
    only when their sizes match.  ``partitions`` are those of the first grid.
    """
    spark = cells.sparkSession
    written, path = write_cut(tile_grid(cells, (), tile_bits, partitions), "stable-grid")
    partitions = partitions_for(written)
    grid = retile(written, (), partitions)
    paths = [path]
    previous = None
    previous_size = None
    size = written.agg(_population(F.col(BITS))).head()[0]
    n = 0
    stopped_by = "limit"
    while n < max_passes:
        counts = with_next(strip_counts(grid, (), tile_bits, partitions), rule)
        stats = Observation(f"pass-{n + 1}")
        observed = counts.observe(stats, _population(F.col(BITS).bitwiseXOR(F.col("_next"))).alias("changed"),
                                  _population(F.col("_next")).alias("size"))
        written, path = write_cut(with_bits(observed, [TX, TY, "y"], "_next"), "stable-grid")
        partitions = partitions_for(written)
        new_grid = retile(written, (), partitions)
        paths.append(path)
        if len(paths) > 3:
            # The current and the two previous grids are still compared; older ones are not.
            remove_cut(spark, paths.pop(0))
        changed, new_size = stats.get["changed"], stats.get["size"]
        n += 1
        if changed == 0:
            stopped_by = "fixed"
        elif previous is not None and new_size == previous_size and \
                new_grid.join(previous, [TX, TY, "y", BITS], "left_anti").limit(1).count() == 0:
            stopped_by = "period2"
        previous, previous_size = grid, size
        grid, size = new_grid, new_size
        if stopped_by != "limit":
            break
    return grid_cells(grid, (), tile_bits).select("x", "y", F.lit(n).cast("long").alias("generation"),
                                                  F.lit(stopped_by).alias("stopped_by"))
