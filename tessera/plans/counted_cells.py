"""Jobs over counted-cell contributions: merging, newest-generation reduction, windows.

Each contribution row says that a source cell counted towards a coordinate in
some generation.  Rows can arrive redelivered, late, or from an older
generation after a newer one; every job here is an order-independent
aggregate, so arrival order never changes its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.payloads import with_decoded
from tessera.operators.changelog import latest_by_key, merge_cells, reduce_newest
from tessera.operators.clusters import cluster_tracks
from tessera.sources.committed import publish_once, read_committed
from tessera.sources.tables import read_table
from tessera.streaming.windowed import classify_windows, late_corrections, window_changelog
from tessera.streaming.windowed import windowed_reduce as reduce_windows
from tessera.workspace import cut_lineage, job_dir

WINDOW = "10 seconds"
WORLD_TOPIC = "grid-world"


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_counts")


def merge_cells_by_coord(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of a coordinate merged: any-alive, largest generation, summed count."""
    return merge_cells(_counts(spark, data_dir)).select("x", "y", "alive", "generation", "combined_count")


def reduce_newest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coordinate only the newest generation counts: its any-alive and summed count."""
    return reduce_newest(_counts(spark, data_dir)).select("x", "y", "generation", "alive", "neighbor_count")


def windowed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-generation reduction per coordinate in 10 s epoch-aligned tumbling windows."""
    return reduce_windows(_counts(spark, data_dir), WINDOW)


def cluster_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of touching cells followed from generation to generation: new, continued, merged, split or gone."""
    return cluster_tracks(_counts(spark, data_dir).where("alive").select("generation", "x", "y").distinct())


def window_generation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where a coordinate got several generations, and the rows the newest-generation
    rule discards there."""
    rows = _counts(spark, data_dir)
    per_gen = rows.groupBy(F.window("event_time", WINDOW).alias("window"), "x", "y", "generation").agg(
        F.count(F.lit(1)).alias("rows"))
    per_key = per_gen.groupBy("window", "x", "y").agg(
        F.count(F.lit(1)).alias("generations"),
        F.max("generation").alias("newest"),
        F.sum("rows").alias("all_rows"),
        F.max_by("rows", "generation").alias("newest_rows"))
    return per_key.where(F.col("generations") >= 2).select(
        F.col("window.start").alias("window_start"), "x", "y", "generations", "newest",
        (F.col("all_rows") - F.col("newest_rows")).alias("discarded_rows"))


def _publish_windows(windows: DataFrame, log_dir: str) -> None:
    """Write classified windows to the log, oldest first; the same windows again change nothing."""
    count, content = windows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*windows.columns))).head()
    publish_once(window_changelog(windows, "window_start"), log_dir, f"windows-{count}-{(content or 0) & (2**64 - 1):016x}", WORLD_TOPIC, "window_start")


def late_window_corrections_job(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Correct the published result of every 10 s window that late contributions change.

    The corrections go to the log in ``log_dir`` as upserts and tombstones keyed by coordinate.
    """
    corrections = cut_lineage(late_corrections(_counts(spark, data_dir), WINDOW), "corrections")
    _publish_windows(corrections, log_dir or job_dir(spark, "correction-log"))
    return corrections


def grid_from_windowed_counts_job(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Turn contributions into changes of 10 s windows, write them to the log in ``log_dir``, and build the grid from it.

    Every contribution counts, late and redelivered ones too.  Running the job again onto
    the log that it wrote appends nothing and gives the same grid.
    """
    log_dir = log_dir or job_dir(spark, "window-log")
    windows = classify_windows(reduce_windows(_counts(spark, data_dir), WINDOW))
    _publish_windows(cut_lineage(windows.select("window_start", "x", "y", "generation", "upsert"), "window-changes"), log_dir)
    log = read_committed(spark, log_dir)
    return with_decoded(latest_by_key(log)).select("x", "y", "generation", "alive")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

MERGE_CELLS_BY_COORD_SQL = """
SELECT x, y, bool_or(alive) AS alive, max(generation) AS generation,
       CAST(sum(neighbor_count) AS BIGINT) AS combined_count
FROM cell_counts GROUP BY 1, 2"""

REDUCE_NEWEST_GENERATION_SQL = """
SELECT x, y, generation, bool_or(alive) AS alive, CAST(sum(neighbor_count) AS BIGINT) AS neighbor_count
FROM cell_counts c
WHERE generation = (SELECT max(generation) FROM cell_counts m WHERE m.x = c.x AND m.y = c.y)
GROUP BY 1, 2, 3"""

WINDOWED_REDUCE_SQL = """
WITH r AS (SELECT epoch_us(event_time) // 10000000 AS w, * FROM cell_counts),
g AS (SELECT w, x, y, generation, bool_or(alive) AS alive, CAST(sum(neighbor_count) AS BIGINT) AS neighbor_count
      FROM r GROUP BY 1, 2, 3, 4
      QUALIFY generation = max(generation) OVER (PARTITION BY w, x, y))
SELECT to_timestamp(w * 10) AS window_start, to_timestamp(w * 10 + 10) AS window_end,
       x, y, generation, alive, neighbor_count FROM g"""

WINDOW_GENERATION_CONFLICTS_SQL = """
WITH r AS (SELECT epoch_us(event_time) // 10000000 AS w, * FROM cell_counts),
g AS (SELECT w, x, y, generation, count(*) AS n FROM r GROUP BY 1, 2, 3, 4),
k AS (SELECT w, x, y, CAST(count(*) AS BIGINT) AS generations, max(generation) AS newest,
             CAST(sum(n) - arg_max(n, generation) AS BIGINT) AS discarded_rows
      FROM g GROUP BY 1, 2, 3)
SELECT to_timestamp(w * 10) AS window_start, x, y, generations, newest, discarded_rows
FROM k WHERE generations >= 2"""


LATE_WINDOW_CORRECTIONS_JOB_SQL = """
WITH r AS (SELECT *, epoch_us(event_time) // 10000000 AS w,
                  max(epoch_us(event_time)) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM cell_counts),
l AS (SELECT *, coalesce(newest >= (w + 1) * 10000000 + 5000000, false) AS late FROM r),
a AS (SELECT w, x, y, generation, bool_or(alive) AS alive, sum(neighbor_count) AS n FROM l GROUP BY 1, 2, 3, 4
      QUALIFY generation = max(generation) OVER (PARTITION BY w, x, y)),
p AS (SELECT w, x, y, generation, bool_or(alive) AS alive, sum(neighbor_count) AS n FROM l WHERE NOT late GROUP BY 1, 2, 3, 4
      QUALIFY generation = max(generation) OVER (PARTITION BY w, x, y)),
c AS (SELECT w, x, y, CAST(count_if(late) AS BIGINT) AS late_rows FROM l GROUP BY ALL),
o AS (SELECT a.w, a.x, a.y, a.generation, a.n = 3 OR (a.alive AND a.n = 2) AS upsert,
             p.generation AS published_generation, p.n = 3 OR (p.alive AND p.n = 2) AS published_upsert, late_rows
      FROM a JOIN c USING (w, x, y) LEFT JOIN p USING (w, x, y))
SELECT to_timestamp(w * 10) AS window_start, x, y, generation, upsert, published_generation, published_upsert, late_rows
FROM o WHERE (generation, upsert) IS DISTINCT FROM (published_generation, published_upsert)"""

GRID_FROM_WINDOWED_COUNTS_JOB_SQL = """
WITH r AS (SELECT epoch_us(event_time) // 10000000 AS w, * FROM cell_counts),
g AS (SELECT w, x, y, generation, bool_or(alive) AS alive, sum(neighbor_count) AS n FROM r GROUP BY 1, 2, 3, 4
      QUALIFY generation = max(generation) OVER (PARTITION BY w, x, y)),
l AS (SELECT * FROM g QUALIFY w = max(w) OVER (PARTITION BY x, y))
SELECT x, y, generation, true AS alive FROM l WHERE n = 3 OR (alive AND n = 2)"""
