"""Activity views of the event table.

Events are binned to a user-by-time grid: ``x`` is the user id and ``y`` a
time slot (4 hours by default).  Adjacent user ids and adjacent slots are
neighbours, so the density operators find bursts of activity shared by
neighbouring users and close gaps between them.  The same events also feed a
changelog view (per user and day) and a windowed newest-generation reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import FOUR_HOURS_US, ONE_DAY_US, epoch_micros, floor_long
from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE
from tessera.operators.changelog import reduce_newest
from tessera.operators.cells import to_cells
from tessera.operators.iteration import iterate_filter
from tessera.operators.neighborhood import density_pass, neighbor_counts, partitions_for
from tessera.plans import grid_sql
from tessera.schemas import EVENTS
from tessera.sources.tables import read_table

FIVE_DAYS_S = 5 * 24 * 3600


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def _micros(events: DataFrame):
    return epoch_micros("ts", events.schema["ts"].dataType if "ts" in events.columns else EVENTS["ts"].dataType)


def events_to_grid(events: DataFrame, slot_us: int = FOUR_HOURS_US, partitions: int | None = None) -> DataFrame:
    """Distinct (user, time slot) cells at generation 0."""
    binned = events.select(F.col("user_id").alias("x"), floor_long(_micros(events), slot_us).alias("y"))
    return to_cells(binned, partitions=partitions)


def _sized_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The grid of the stored events, and the partitions that passes over it need for their number."""
    partitions = partitions_for(read_table(spark, data_dir, "events"))
    return events_to_grid(_events(spark, data_dir), partitions=partitions), partitions


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-by-4-hour-slot grid of occupied cells."""
    return _sized_grid(spark, data_dir)[0]


def activity_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many occupied user-slot cells surround each cell and each empty neighbour."""
    cells, partitions = _sized_grid(spark, data_dir)
    return neighbor_counts(cells, partitions=partitions)


def activity_density_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One density pass over the activity grid: keep dense cells, fill surrounded gaps."""
    cells, partitions = _sized_grid(spark, data_dir)
    return density_pass(cells, DEFAULT_RULE, generation=1, partitions=partitions)


def activity_nine_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine density passes over the activity grid; the final grid at generation 9."""
    cells, partitions = _sized_grid(spark, data_dir)
    return iterate_filter(cells, passes=DEFAULT_PASSES, partitions=partitions)


def activity_latest_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog view of events: per (user, UTC day) the highest event id wins, an error deletes.

    A row is a tombstone when its type is null or exactly ``error``.  Among
    rows sharing the winning event id, one live row keeps the key.
    """
    events = _events(spark, data_dir)
    live = F.coalesce(F.col("event_type") != F.lit("error"), F.lit(False))
    keyed = events.select(F.col("user_id").alias("x"), floor_long(_micros(events), ONE_DAY_US).alias("y"),
                          "event_id", live.alias("live"))
    latest = keyed.groupBy("x", "y").agg(F.max(F.struct("event_id", "live")).alias("w"))
    return latest.where(F.col("w.live")).select(
        "x", "y", (F.col("w.event_id") % F.lit(3)).cast("long").alias("generation"))


def activity_windowed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-generation reduction of events in 5-day epoch-aligned windows.

    Key: (window start in epoch seconds, user, event-id parity); generation is
    the event id modulo 3.  Only the newest generation of a key counts.
    """
    events = _events(spark, data_dir)
    seconds = floor_long(_micros(events), 1_000_000)
    rows = events.select(
        (floor_long(seconds, FIVE_DAYS_S) * F.lit(FIVE_DAYS_S)).alias("window_start"),
        F.col("user_id").alias("x"),
        (F.col("event_id") % F.lit(2)).cast("long").alias("y"),
        (F.col("event_id") % F.lit(3)).cast("long").alias("generation"),
        F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False)).alias("alive"),
        F.lit(1).cast("long").alias("neighbor_count"),
    )
    reduced = reduce_newest(rows, keys=("window_start", "x", "y"))
    return reduced.select("window_start", "x", "y", "generation", "neighbor_count", "alive")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

ACTIVITY_GRID_SQL = f"SELECT x, y, CAST(0 AS BIGINT) AS generation, true AS alive FROM ({grid_sql.EVENTS_GRID})"

ACTIVITY_NEIGHBOR_COUNTS_SQL = grid_sql.counts(grid_sql.EVENTS_GRID)

ACTIVITY_DENSITY_PASS_SQL = grid_sql.final_grid(grid_sql.EVENTS_GRID, 1)

ACTIVITY_NINE_PASSES_SQL = grid_sql.final_grid(grid_sql.EVENTS_GRID, DEFAULT_PASSES)

ACTIVITY_LATEST_BY_USER_DAY_SQL = """
WITH k AS (
  SELECT user_id AS x, epoch_us(ts) // 86400000000 AS y, event_id,
         coalesce(event_type <> 'error', false) AS live
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT x, y, max(event_id) AS event_id FROM k GROUP BY 1, 2)
SELECT w.x, w.y, CAST(w.event_id % 3 AS BIGINT) AS generation FROM w
WHERE EXISTS (SELECT 1 FROM k WHERE k.x = w.x AND k.y = w.y AND k.event_id = w.event_id AND k.live)"""

ACTIVITY_WINDOWED_REDUCE_SQL = """
WITH g AS (
  SELECT epoch_us(ts) // 432000000000 * 432000 AS window_start, user_id AS x,
         event_id % 2 AS y, event_id % 3 AS generation,
         CAST(count(*) AS BIGINT) AS neighbor_count,
         bool_or(coalesce(event_type = 'purchase', false)) AS alive
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT window_start, x, y, generation, neighbor_count, alive FROM g
QUALIFY generation = max(generation) OVER (PARTITION BY window_start, x, y)"""
