"""Newest-generation reduction in tumbling event-time windows.

Counted-cell contributions are summed per (window, coordinate, generation),
and per (window, coordinate) only the newest generation is kept.  With a
watermark, each window is emitted once, in append mode, when the watermark
passes its end; rows later than the allowed lateness are dropped and counted
by Spark in ``numRowsDroppedByWatermark``.  Without one, a batch run over a
bounded table gives the same reduction over every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import record_key_bytes
from tessera.functions.payloads import encode_cell
from tessera.functions.rules import DEFAULT_RULE, DensityRule, next_alive
from tessera.operators.changelog import reduce_newest
from tessera.operators.ordered import null_safe_differs, running_max_before

#: Arrivals are searched for later ones in chunks of so many.
ARRIVALS_PER_CHUNK = 1 << 20


def windowed_reduce(rows: DataFrame, duration: str = "10 seconds", lateness: str | None = None,
                    time: str = "event_time") -> DataFrame:
    """Per tumbling window and coordinate: newest generation, its any-alive and summed count.

    Columns: window_start, window_end, x, y, generation, alive, neighbor_count.
    """
    if lateness is not None:
        rows = rows.withWatermark(time, lateness)
    per_gen = rows.groupBy(F.window(time, duration).alias("window"), "x", "y", "generation").agg(
        F.coalesce(F.bool_or("alive"), F.lit(False)).alias("alive"),
        F.coalesce(F.sum("neighbor_count"), F.lit(0).cast("long")).alias("neighbor_count"))
    if lateness is None:
        newest = reduce_newest(per_gen, keys=("window", "x", "y"))
    else:
        newest = per_gen.groupBy("window", "x", "y").agg(
            F.max(F.struct("generation", "alive", "neighbor_count")).alias("_n")).select(
            "window", "x", "y", "_n.generation", "_n.alive", "_n.neighbor_count")
    return newest.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "x", "y", "generation", "alive", "neighbor_count")


def classify_windows(reduced: DataFrame, rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """Each reduced window and coordinate as an upsert (active next) or a tombstone."""
    return reduced.withColumn("upsert", next_alive("alive", "neighbor_count", rule))


def late_corrections(rows: DataFrame, duration: str = "10 seconds", lateness: str = "5 seconds", rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """Windows whose published result changes once contributions that came too late are counted.

    ``rows`` arrive in the order of ``arrival_id``.  A row is late when an earlier one has an
    ``event_time`` at least ``lateness`` after the end of the row's window.  One row per window
    and coordinate whose generation or outcome differs, or whose rows are all late:
    ``generation`` and ``upsert`` with all rows, ``published_generation`` and
    ``published_upsert`` without the late ones (null if nothing was published), ``late_rows``.

    Both results come from one aggregate, which keeps the sums of all rows and of
    those in time side by side.
    """
    timed = running_max_before(rows, [], "arrival_id", "event_time", "_newest", ARRIVALS_PER_CHUNK)
    timed = timed.withColumn("window", F.window("event_time", duration))
    closed = F.col("window.end") + F.expr(f"INTERVAL {lateness}")
    in_time = F.col("_newest").isNull() | (F.col("_newest") < closed)

    def sums(of: Column) -> Column:
        return F.struct(F.coalesce(F.bool_or(F.when(of, F.col("alive"))), F.lit(False)).alias("alive"),
                        F.coalesce(F.sum(F.when(of, F.col("neighbor_count"))), F.lit(0)).alias("count"))

    per_generation = timed.groupBy("window", "x", "y", "generation").agg(
        sums(F.lit(True)).alias("corrected"), sums(in_time).alias("published"),
        F.count_if(in_time).alias("rows_in_time"), F.count_if(~in_time).alias("late_rows"))

    def newest(result: str, given: Column) -> Column:
        outcome = next_alive(f"{result}.alive", f"{result}.count", rule)
        return F.max(F.when(given, F.struct("generation", outcome.alias("upsert")))).alias(result)

    both = per_generation.groupBy("window", "x", "y").agg(
        newest("corrected", F.lit(True)), newest("published", F.col("rows_in_time") > 0), F.sum("late_rows").alias("late_rows"))
    return both.where(null_safe_differs(F.col("corrected"), F.col("published"))).select(
        F.col("window.start").alias("window_start"), "x", "y", "corrected.generation", "corrected.upsert",
        F.col("published.generation").alias("published_generation"), F.col("published.upsert").alias("published_upsert"), "late_rows")


def window_changelog(classified: DataFrame, *keep: str) -> DataFrame:
    """Keyed change records: the window is dropped, upserts carry an active cell with count 0,
    tombstones a null value.  Columns named in ``keep`` stay beside them."""
    payload = encode_cell("x", "y", "generation", F.lit(True), F.lit(0), present=F.col("upsert"))
    return classified.select(record_key_bytes("x", "y").alias("record_key"), payload.alias("payload"), *keep)
