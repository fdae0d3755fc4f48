"""Neighbourhood operators over sparse grids.

Every coordinate's neighbourhood is its 3 x 3 block (Chebyshev distance 1).
Counting is a fan-out followed by an aggregate: each cell sends a weight-0 row
to itself and a weight-1 row to each of its 8 neighbours, and the rows are
summed per coordinate.  This reaches empty coordinates next to a cell, which a
self-join of the cells could not, and needs no join at all.

Strips
------
A plain fan-out makes nine rows per cell, and a task that sums them needs memory
for every coordinate they reach.  The tiled plan packs up to 64 coordinates of a
row of the grid into a strip: one row whose ``bits`` say which of them are
cells.  A strip sends its bits to the strips above, at and below it, and only
its outer bits to the strips beside those.  Neighbours are then added for all
coordinates of a strip at once, as four digits of a binary number per
coordinate, so memory and shuffles grow with the strips and not with the
coordinates.  Only results that list coordinates unpack them.

Strips are hash-partitioned by square tiles of ``2**tile_bits`` coordinates (at
most 64 wide).  What the strips of a tile send is merged there without an
exchange, and only that moves to the tiles of its coordinates.  The result comes
out partitioned by its own tile, which is exactly what the next pass needs, so a
chain of passes costs one shuffle per pass.  A tile holds at most ``2**tile_bits``
strips, so no task can receive an unbounded group however the cells cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import DEFAULT_TILE_BITS, checked_add, tile_of
from tessera.functions.rules import DEFAULT_RULE, MAX_NEIGHBORS, DensityRule, next_alive
from tessera.operators.cells import distinct_coordinates

Decide = Callable[[Column, Column], Column]
# A rule for all rows, a function of state and count, or the names of two columns that hold
# the counts for birth and for survival as bits.
Rule = DensityRule | Decide | tuple[str, str]

# The nine offsets of a 3 x 3 neighbourhood, the centre included.
OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

TX, TY = "_tile_x", "_tile_y"
# Bit i of a strip stands for its i-th coordinate in x.
BITS = "_bits"
STRIP_BITS = 6
# Binary digits of the neighbour counts, lowest first, each for all coordinates of a strip.
DIGITS = ["_ones", "_twos", "_fours", "_eights"]
# Rows of a stored grid that are worth a task of their own, and the most that one task should get.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 250_000


def _offsets() -> Column:
    return F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                     for dx, dy in OFFSETS])


def rule_decider(rule: DensityRule | Decide) -> Decide:
    if isinstance(rule, DensityRule):
        return lambda alive, n: next_alive(alive, n, rule)
    return rule


# ---------------------------------------------------------------------------
# Fan-out


def expand_neighborhood(cells: DataFrame) -> DataFrame:
    """Nine rows per cell keyed by ``(x + dx, y + dy)``, each carrying the source cell.

    The source coordinates become ``src_x`` and ``src_y``; other columns of the
    cell are carried unchanged.  A step past the 64-bit range fails the job.
    """
    other = [c for c in cells.columns if c not in ("x", "y")]
    fan = cells.select(F.col("x").alias("src_x"), F.col("y").alias("src_y"), *other, F.inline(_offsets()))
    return fan.select(checked_add("src_x", "dx").alias("x"), checked_add("src_y", "dy").alias("y"),
                      "src_x", "src_y", *other)


def contributions(cells: DataFrame) -> DataFrame:
    """Additive fan-out: the centre gets (own state, weight 0), the 8 neighbours (inactive, weight 1).

    Columns: x, y, src_x, src_y, generation, alive, weight.  A missing
    ``alive`` column means the cells are active; a missing ``generation``
    means generation 0.
    """
    own = F.col("alive") if "alive" in cells.columns else F.lit(True)
    gen = F.col("generation") if "generation" in cells.columns else F.lit(0).cast("long")
    base = cells.select("x", "y", gen.alias("generation"), own.alias("_own"))
    fan = expand_neighborhood(base)
    centre = (F.col("x") == F.col("src_x")) & (F.col("y") == F.col("src_y"))
    return fan.select("x", "y", "src_x", "src_y", "generation",
                      F.when(centre, F.col("_own")).otherwise(F.lit(False)).alias("alive"),
                      F.when(centre, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("weight"))


def gather_neighbors(cells: DataFrame, tile_bits: int | None = DEFAULT_TILE_BITS) -> DataFrame:
    """Per coordinate reached by the fan-out: whether it is a cell and its sorted neighbour list.

    The list holds at most 8 ``(x, y)`` structs, so a group never grows with
    the data.  With tiles, partial lists are built inside each source tile
    and only those move to the coordinate's tile.
    """
    if tile_bits is None:
        fan = expand_neighborhood(cells.select("x", "y"))
        centre = (F.col("x") == F.col("src_x")) & (F.col("y") == F.col("src_y"))
        neighbour = F.when(~centre, F.struct(F.col("src_x").alias("x"), F.col("src_y").alias("y")))
        return (fan.groupBy("x", "y")
                .agg(F.bool_or(centre).alias("is_cell"),
                     F.sort_array(F.collect_list(neighbour)).alias("neighbors")))
    grid = (cells.select("x", "y", tile_of("x", tile_bits).alias(TX), tile_of("y", tile_bits).alias(TY))
            .repartition(TX, TY))
    fan = grid.select(TX, TY, F.col("x").alias("src_x"), F.col("y").alias("src_y"), F.inline(_offsets()))
    centre = (F.col("dx") == 0) & (F.col("dy") == 0)
    fan = fan.select(TX, TY, checked_add("src_x", "dx").alias("x"), checked_add("src_y", "dy").alias("y"),
                     centre.alias("centre"),
                     F.when(~centre, F.struct(F.col("src_x").alias("x"), F.col("src_y").alias("y"))).alias("n"))
    # Partial lists inside the source tile; the grid is already partitioned by it.
    local = fan.groupBy(TX, TY, "x", "y").agg(F.bool_or("centre").alias("c"), F.collect_list("n").alias("ns"))
    moved = (local.select(tile_of("x", tile_bits).alias(TX), tile_of("y", tile_bits).alias(TY), "x", "y", "c", "ns")
             .repartition(TX, TY))
    merged = moved.groupBy(TX, TY, "x", "y").agg(
        F.bool_or("c").alias("is_cell"), F.sort_array(F.flatten(F.collect_list("ns"))).alias("neighbors"))
    return merged.select("x", "y", "is_cell", "neighbors")


# ---------------------------------------------------------------------------
# Counting


def _strip_bits(tile_bits: int) -> int:
    return min(tile_bits, STRIP_BITS)


def _bit(bits: str, i: int | str) -> str:
    return f"(shiftright({bits}, {i}) & 1L)"


def _unpacked(strips: DataFrame, present: Sequence[str], tile_bits: int) -> DataFrame:
    """One row per coordinate that has a bit in one of the columns ``present``; adds ``x`` and its place ``_i``."""
    width = _strip_bits(tile_bits)
    rows = strips.selectExpr("*", f"explode(sequence(0, {(1 << width) - 1})) AS _i")
    return rows.where(f"{_bit(f'({" | ".join(present)})', '_i')} = 1").selectExpr("*", f"shiftleft({TX}, {width}) + _i AS x")


def partitions_for(stored: DataFrame) -> int:
    """Partitions for making a stored table distinct and for passes over a grid, so that a task's
    memory does not grow with the rows.  A stored table is counted without reading its columns."""
    rows = stored.count()
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, rows // MIN_TASK_ROWS), -(-rows // MAX_TASK_ROWS))


def _by_tile(rows: DataFrame, by: Sequence[str], partitions: int | None) -> DataFrame:
    """Hash-partition rows by tile (and ``by``), by default into ``spark.sql.shuffle.partitions`` partitions.

    The number is given so that adaptive execution does not merge them: strips
    compress well, and a task of the size it aims for would hold many times
    that in its aggregates while other cores have nothing to do.
    """
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *by, TX, TY)


def tile_grid(cells: DataFrame, by: Sequence[str] = (), tile_bits: int = DEFAULT_TILE_BITS,
              partitions: int | None = None) -> DataFrame:
    """Strips of the cells, hash-partitioned by tile (and ``by``), ready for tiled passes."""
    width = _strip_bits(tile_bits)
    tiled = cells.select(*by, tile_of("x", width).alias(TX), tile_of("y", tile_bits).alias(TY), "y",
                         F.expr(f"shiftleft(1L, cast(x & {(1 << width) - 1} AS int))").alias(BITS))
    return _by_tile(tiled, by, partitions).groupBy(*by, TX, TY, "y").agg(F.bit_or(BITS).alias(BITS))


def grid_cells(grid: DataFrame, by: Sequence[str] = (), tile_bits: int = DEFAULT_TILE_BITS) -> DataFrame:
    """The cells of a grid of strips as rows (by, x, y)."""
    return _unpacked(grid, [BITS], tile_bits).select(*by, "x", "y")


def retile(grid: DataFrame, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Re-establish the tile partitioning of a grid whose plan no longer knows it.

    A reliable checkpoint or a table read back loses the partitioning, and
    the pass would then shuffle its fan-out; re-partitioning the strips
    themselves costs one row per strip instead.
    """
    return _by_tile(grid, by, partitions)


def _sum3(a: str, b: str, c: str, low: str, high: str) -> list[str]:
    """Lower and higher digit of the sum of three bits, for all bits at once."""
    return [f"{a} ^ {b} ^ {c} AS {low}", f"({a} & {b}) | ({c} & ({a} ^ {b})) AS {high}"]


def strip_counts(grid: DataFrame, by: Sequence[str] = (), tile_bits: int = DEFAULT_TILE_BITS,
                 partitions: int | None = None) -> DataFrame:
    """Neighbour counts of a tile-partitioned grid, as binary digits for all coordinates of a strip.

    Columns: *by, tile columns, y, ``BITS`` (the cells) and ``DIGITS``; partitioned
    by the tile of each strip.
    """
    by, width = list(by), _strip_bits(tile_bits)
    last = (1 << width) - 1
    whole = -1 if width == STRIP_BITS else (1 << (last + 1)) - 1
    key, rows = [*by, TX, TY, "y"], ["_above", BITS, "_below"]
    # The outer bit of a strip is known beside it by one flag: 1, 2, 4 from the left, 8, 16, 32 from the right.
    sent = ", ".join(f"struct({dx}L AS dx, {dy}L AS dy, {0 if dx == 0 else (1 if dx > 0 else 8) << (1 - dy)}L AS _beside)"
                     for dx, dy in OFFSETS)
    fan = grid.selectExpr(*key, f"{BITS} AS _sent", f"inline(array({sent}))")
    fan = fan.where(f"dx = 0 OR (dx < 0 AND {_bit('_sent', 0)} = 1) OR (dx > 0 AND {_bit('_sent', last)} = 1)")
    # The step is made from the outer coordinate, so that one past the 64-bit range is noticed.
    outer = F.expr(f"shiftleft({TX}, {width}) + if(dx > 0, {last}L, 0L)")
    fan = fan.select(*by, TX, TY, tile_of(checked_add(outer, "dx"), width).alias("_to_x"), checked_add("y", "dy").alias("y"),
                     *[F.expr(f"if(dx = 0 AND dy = {d}, _sent, 0L) AS {row}") for d, row in zip((1, 0, -1), rows, strict=True)],
                     "_beside")
    merged = [F.bit_or(c).alias(c) for c in (*rows, "_beside")]
    # Merge inside the source tile; the grid is already partitioned by it, so no exchange.
    local = fan.groupBy(*by, TX, TY, "_to_x", "y").agg(*merged)
    moved = local.select(*by, F.col("_to_x").alias(TX), tile_of("y", tile_bits).alias(TY), "y", *rows, "_beside")
    near = _by_tile(moved, by, partitions).groupBy(*key).agg(*merged)

    # Each row moved by one coordinate either way, with the outer bits of the strips beside it.
    near = near.selectExpr(*key, *rows, *[moved for i, row in enumerate(rows) for moved in (
        f"(shiftleft({row}, 1) & {whole}L) | {_bit('_beside', i)} AS _left{i}",
        f"shiftrightunsigned({row}, 1) | shiftleft({_bit('_beside', i + 3)}, {last}) AS _right{i}")])
    near = near.selectExpr(*key, BITS, *_sum3("_left0", "_above", "_right0", "_low0", "_high0"),
                           "_left1 ^ _right1 AS _low1", "_left1 & _right1 AS _high1",
                           *_sum3("_left2", "_below", "_right2", "_low2", "_high2"))
    near = near.selectExpr(*key, BITS, *_sum3("_low0", "_low1", "_low2", "_ones", "_carried"),
                           *_sum3("_high0", "_high1", "_high2", "_high", "_higher"))
    return near.selectExpr(*key, BITS, "_ones", "_carried ^ _high AS _twos", "_higher ^ (_carried & _high) AS _fours",
                           "_higher & _carried & _high AS _eights")


def next_bits(rule: DensityRule | tuple[str, str]) -> Column:
    """The coordinates of a counted strip that are cells after the pass."""
    if isinstance(rule, DensityRule):
        births, survivals = ([f"{-(n in counts)}L" for n in range(MAX_NEIGHBORS + 1)] for counts in (rule.birth, rule.survive))
    else:
        births, survivals = ([f"(-{_bit(name, n)})" for n in range(MAX_NEIGHBORS + 1)] for name in rule)
    found = []
    for n in range(MAX_NEIGHBORS + 1):
        if (births[n], survivals[n]) != ("0L", "0L"):
            exactly = " & ".join(d if n >> k & 1 else f"~{d}" for k, d in enumerate(DIGITS))
            # An empty coordinate without neighbours never becomes a cell.
            born = f"(~{BITS} & {births[n]})" if n else "0L"
            found.append(f"({exactly} & (({BITS} & {survivals[n]}) | {born}))")
    return F.expr(" | ".join(found) or "0L")


def with_next(counts: DataFrame, rule: Rule = DEFAULT_RULE, name: str = "_next") -> DataFrame:
    """Counted strips with one more column: the coordinates that are cells after the pass."""
    if not callable(rule):
        return counts.withColumn(name, next_bits(rule))
    states = {"_births": False, "_survivals": True}
    sets = {c: reduce(Column.__add__, [F.when(rule(F.lit(alive), F.lit(n).cast("long")), F.lit(1 << n)).otherwise(F.lit(0))
                                       for n in range(MAX_NEIGHBORS + 1)]).cast("long") for c, alive in states.items()}
    return counts.withColumns(sets).withColumn(name, next_bits(("_births", "_survivals"))).drop(*sets)


def with_bits(strips: DataFrame, columns: Sequence[str], bits: str) -> DataFrame:
    """``columns`` of the strips with a bit in ``bits``, which become the cells of a grid.

    A generator drops the others: a filter would be moved below the sums and
    repeat them.
    """
    return strips.selectExpr(*columns, f"explode(if({bits} <> 0, array({bits}), array())) AS {BITS}")


def count_coordinates(counts: DataFrame, by: Sequence[str] = (), tile_bits: int = DEFAULT_TILE_BITS,
                      more: Sequence[str] = ()) -> DataFrame:
    """Counted strips as one row per cell and per empty coordinate next to one.

    Columns: *by, x, y, alive, neighbor_count, and a boolean for each column of bits in ``more``.
    """
    count = " + ".join(f"shiftleft({_bit(d, '_i')}, {k})" for k, d in enumerate(DIGITS))
    return _unpacked(counts, [BITS, *DIGITS], tile_bits).selectExpr(
        *by, "x", "y", f"{_bit(BITS, '_i')} = 1 AS alive", f"{count} AS neighbor_count", *[f"{_bit(c, '_i')} = 1 AS {c}" for c in more])


def plain_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Neighbour counts with a plain fan-out and hash aggregate (usable in streaming)."""
    by = list(by)
    fan = cells.select(*by, "x", "y", F.inline(_offsets()))
    fan = fan.select(*by, checked_add("x", "dx").alias("x"), checked_add("y", "dy").alias("y"),
                     ((F.col("dx") != 0) | (F.col("dy") != 0)).cast("long").alias("w"))
    return (fan.groupBy(*by, "x", "y")
            .agg((F.min("w") == 0).alias("alive"), F.sum("w").alias("neighbor_count")))


def neighbor_counts(cells: DataFrame, by: Sequence[str] = (),
                    tile_bits: int | None = DEFAULT_TILE_BITS, partitions: int | None = None) -> DataFrame:
    """For every cell and every empty coordinate next to one, the number of surrounding cells.

    ``cells`` must hold distinct coordinates (per ``by`` group).  Columns:
    *by, x, y, alive (the coordinate is a cell), neighbor_count (0 for an
    isolated cell, never null).  ``tile_bits=None`` selects the plain plan.
    ``partitions`` of the tiled plan bound the memory of a task (see ``partitions_for``).
    """
    by = list(by)
    if tile_bits is None:
        return plain_counts(cells, by)
    return count_coordinates(strip_counts(tile_grid(cells, by, tile_bits, partitions), by, tile_bits, partitions), by, tile_bits)


# ---------------------------------------------------------------------------
# Classification


def classify(counts: DataFrame, rule: DensityRule = DEFAULT_RULE, generation: int | None = 1) -> DataFrame:
    """Next state of every counted coordinate; rows that do not pass come back with alive false."""
    out = counts.withColumn("alive", next_alive("alive", "neighbor_count", rule))
    if generation is not None:
        out = out.withColumn("generation", F.lit(generation).cast("long"))
    return out.drop("neighbor_count")


def classify_changes(counts: DataFrame, rule: DensityRule = DEFAULT_RULE,
                     generation: int | None = 1) -> DataFrame:
    """The rule as a changelog: an upsert for each coordinate active next, a tombstone otherwise.

    Upserts carry ``neighbor_count`` 0 (reset); tombstones carry null, even for
    coordinates that never held a cell.
    """
    upsert = next_alive("alive", "neighbor_count", rule)
    out = counts.withColumns({
        "upsert": upsert,
        "neighbor_count": F.when(upsert, F.lit(0).cast("long")),
    })
    if generation is not None:
        out = out.withColumn("generation", F.lit(generation).cast("long"))
    return out.drop("alive")


def filter_density(counts: DataFrame, rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """Keep rows whose count could pass ``rule``: between its smallest and largest count."""
    bounds = rule.bounds
    if bounds is None:
        return counts.where(F.lit(False))
    lo, hi = bounds
    return counts.where(F.col("neighbor_count").between(lo, hi))


# ---------------------------------------------------------------------------
# One pass


def tiled_pass(grid: DataFrame, rule: Rule = DEFAULT_RULE, by: Sequence[str] = (),
               tile_bits: int = DEFAULT_TILE_BITS, partitions: int | None = None) -> DataFrame:
    """One density pass of a tile-partitioned grid; the result keeps the tile partitioning."""
    counts = with_next(strip_counts(grid, by, tile_bits, partitions), rule)
    return with_bits(counts, [*by, TX, TY, "y"], "_next")


def density_pass(cells: DataFrame, rule: DensityRule = DEFAULT_RULE, generation: int = 1,
                 by: Sequence[str] = (), tile_bits: int | None = DEFAULT_TILE_BITS,
                 partitions: int | None = None) -> DataFrame:
    """Add and drop cells by local density: one table-to-table pass.

    ``cells`` holds distinct active coordinates.  Cells whose count is in
    ``rule.survive`` stay and empty coordinates whose count is in
    ``rule.birth`` become cells.  Columns: *by, x, y, generation, alive.
    ``partitions`` as for ``neighbor_counts``.
    """
    by = list(by)
    if tile_bits is None:
        decide = rule_decider(rule)
        counts = plain_counts(cells, by)
        kept = counts.where(decide(F.col("alive"), F.col("neighbor_count")))
    else:
        kept = grid_cells(tiled_pass(tile_grid(cells, by, tile_bits, partitions), rule, by, tile_bits, partitions), by, tile_bits)
    return kept.select(*by, "x", "y", F.lit(generation).cast("long").alias("generation"),
                       F.lit(True).alias("alive"))


def neighborhood_filter(cells: DataFrame, rule: DensityRule = DEFAULT_RULE, generation: int = 1,
                        tile_bits: int | None = DEFAULT_TILE_BITS, partitions: int | None = None) -> DataFrame:
    """Add and drop cells by local density: active input cells (``alive`` true, when the
    column exists) become distinct coordinates and go through one ``density_pass``."""
    active = cells.where(F.col("alive")) if "alive" in cells.columns else cells
    return density_pass(distinct_coordinates(active, partitions), rule, generation=generation, tile_bits=tile_bits, partitions=partitions)
