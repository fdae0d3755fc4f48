"""Jobs over the raw starting cells: building, checking and evolving a grid.

The starting grid ``G`` is the set of distinct ``(x, y)`` of the raw records
with both coordinates; the stored ``alive`` and ``generation`` of a raw record
only matter to the jobs that conform records to the cell schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import coord_key, record_key, record_key_bytes
from tessera.functions.payloads import encode_cell, with_decoded
from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE, next_alive
from tessera.operators import cells as C
from tessera.operators import neighborhood as N
from tessera.operators.iteration import iterate_filter, write_generations
from tessera.plans import grid_sql
from tessera.sources.log import publish_table, read_log
from tessera.sources.sinks import read_snapshots, write_quarantine, write_snapshots
from tessera.sources.tables import read_table
from tessera.workspace import job_dir

INITIAL_TOPIC = "grid-initial"


def _initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "initial_cells")


def sized_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The starting grid, and the partitions that passes over it need for its number of raw records."""
    raw = _initial(spark, data_dir)
    partitions = N.partitions_for(raw)
    return C.to_cells(raw, partitions=partitions), partitions


def starting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coordinates of the raw records as active cells at generation 0."""
    return sized_grid(spark, data_dir)[0]


def starting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts of the starting grid."""
    cells, partitions = sized_grid(spark, data_dir)
    return N.neighbor_counts(cells, partitions=partitions)


def _coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return starting_grid(spark, data_dir).select("x", "y")


# ---------------------------------------------------------------------------
# Cell tables


def active_cells_from_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any table with two integer coordinates as distinct active cells at generation 0."""
    return starting_grid(spark, data_dir)


def conform_initial_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with schema defaults filled; records without coordinates are quarantined."""
    raw = _initial(spark, data_dir)
    write_quarantine(C.invalid_cells(raw), job_dir(spark, "initial-quarantine"))
    return C.conform_cells(raw)


def keep_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose alive flag is true, unchanged."""
    return C.keep_active(_initial(spark, data_dir))


def stamp_next_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with coordinates at one more than its stored generation (unset counts as -1)."""
    conformed = C.conform_cells(_initial(spark, data_dir))
    return C.stamp_generation(conformed).select("x", "y", "generation", "alive")


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log message key ``key<x>-<y>`` of each starting coordinate."""
    return _coords(spark, data_dir).select("x", "y", record_key("x", "y").alias("record_key"))


def coord_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-column grouping key ``x,y`` of each starting coordinate."""
    return _coords(spark, data_dir).select("x", "y", coord_key("x", "y").alias("coord"))


# ---------------------------------------------------------------------------
# Neighbourhoods


def expand_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine rows per starting cell, one per coordinate of its 3 x 3 block."""
    return N.expand_neighborhood(_coords(spark, data_dir)).select("x", "y", "src_x", "src_y")


def neighbor_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fan-out of the starting grid: (own state, 0) to itself and (inactive, 1) around."""
    return N.contributions(starting_grid(spark, data_dir))


def gather_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reached coordinate: whether it is a cell and the sorted list of neighbouring cells."""
    return N.gather_neighbors(_coords(spark, data_dir))


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour count of every starting cell and of every empty coordinate next to one."""
    return starting_counts(spark, data_dir)


def density_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted coordinates whose count lies within the default rule's bounds."""
    return N.filter_density(starting_counts(spark, data_dir), DEFAULT_RULE)


def classify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next state of every counted coordinate under the default rule."""
    counts = starting_counts(spark, data_dir)
    return N.classify(counts, DEFAULT_RULE, generation=1).select("x", "y", "generation", "alive")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rule as a changelog: upserts for cells active next, tombstones elsewhere."""
    counts = starting_counts(spark, data_dir)
    return N.classify_changes(counts, DEFAULT_RULE, generation=1).select(
        "x", "y", "generation", "upsert", "neighbor_count")


def density_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One default density pass of the starting grid."""
    cells, partitions = sized_grid(spark, data_dir)
    return N.density_pass(cells, DEFAULT_RULE, generation=1, partitions=partitions)


def iterate_density_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine default passes of the starting grid; the final grid at generation 9."""
    cells, partitions = sized_grid(spark, data_dir)
    return iterate_filter(cells, passes=DEFAULT_PASSES, partitions=partitions)


# ---------------------------------------------------------------------------
# Histories written as snapshot tables


def _write_history(spark: SparkSession, coords: DataFrame, label: str) -> DataFrame:
    path = job_dir(spark, label)
    write_generations(coords, path, passes=DEFAULT_PASSES, rule=DEFAULT_RULE)
    return read_snapshots(spark, path)


def grid_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine default passes of the starting grid, all ten generations written as snapshots."""
    return _write_history(spark, _coords(spark, data_dir), "grid-history")


def conformed_grid_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw records, quarantine the invalid ones, keep active cells, write nine passes."""
    raw = _initial(spark, data_dir)
    write_quarantine(C.invalid_cells(raw), job_dir(spark, "history-quarantine"))
    active = C.keep_active(C.conform_cells(raw))
    return _write_history(spark, C.distinct_coordinates(active, N.partitions_for(raw)), "conformed-grid-history")


def write_generation_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write conformed active records as a snapshot table partitioned by generation, read back."""
    active = C.keep_active(C.conform_cells(_initial(spark, data_dir)))
    cells = active.select("x", "y", "generation", "alive").distinct()
    path = job_dir(spark, "snapshots")
    write_snapshots(cells, path)
    return read_snapshots(spark, path)


def publish_initial_grid_job(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Publish the starting grid as keyed JSON cell records to the log in ``log_dir``, by default a new one.

    The write fails as a whole on any task error.  The result is the
    log read back, with the coordinates decoded from each payload.
    """
    coords = _coords(spark, data_dir)
    records = coords.select(
        record_key_bytes("x", "y").alias("record_key"),
        encode_cell("x", "y", F.lit(0), F.lit(True), None).alias("payload"))
    path = log_dir or job_dir(spark, "published-grid")
    publish_table(records, path, INITIAL_TOPIC)
    published = with_decoded(read_log(spark, path))
    return published.select("record_key", "payload", "x", "y")



def generation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One default pass expressed as its real changes: upserts for new cells, tombstones for
    removed ones; unchanged cells give no row."""
    counts = starting_counts(spark, data_dir)
    upsert = next_alive("alive", "neighbor_count", DEFAULT_RULE)
    return counts.where(F.col("alive") != upsert).select(
        "x", "y", F.lit(1).cast("long").alias("generation"), upsert.alias("upsert"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

_G = grid_sql.INITIAL_GRID
_COUNTS = grid_sql.counts(_G)
_RULE = "(neighbor_count = 3 OR (alive AND neighbor_count = 2))"

ACTIVE_CELLS_FROM_INITIAL_SQL = f"SELECT x, y, CAST(0 AS BIGINT) AS generation, true AS alive FROM ({_G})"

CONFORM_INITIAL_CELLS_SQL = """
SELECT x, y, coalesce(generation, -1) AS generation, coalesce(alive, false) AS alive
FROM initial_cells WHERE x IS NOT NULL AND y IS NOT NULL"""

KEEP_ACTIVE_CELLS_SQL = "SELECT x, y, generation, alive, source_file FROM initial_cells WHERE alive"

STAMP_NEXT_GENERATION_SQL = """
SELECT x, y, coalesce(generation, -1) + 1 AS generation, coalesce(alive, false) AS alive
FROM initial_cells WHERE x IS NOT NULL AND y IS NOT NULL"""

RECORD_KEYS_SQL = f"SELECT x, y, 'key' || CAST(x AS VARCHAR) || '-' || CAST(y AS VARCHAR) AS record_key FROM ({_G})"

COORD_KEYS_SQL = f"SELECT x, y, CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR) AS coord FROM ({_G})"

EXPAND_NEIGHBORHOOD_SQL = f"""
SELECT x + dx AS x, y + dy AS y, x AS src_x, y AS src_y
FROM ({_G}) g, range(-1, 2) a(dx), range(-1, 2) b(dy)"""

NEIGHBOR_CONTRIBUTIONS_SQL = f"""
SELECT x + dx AS x, y + dy AS y, x AS src_x, y AS src_y, CAST(0 AS BIGINT) AS generation,
       (dx = 0 AND dy = 0) AS alive, CAST(CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE 1 END AS BIGINT) AS weight
FROM ({_G}) g, range(-1, 2) a(dx), range(-1, 2) b(dy)"""

GATHER_NEIGHBORS_SQL = f"""
SELECT x + dx AS x, y + dy AS y, bool_or(dx = 0 AND dy = 0) AS is_cell,
       coalesce(list({{'x': x, 'y': y}} ORDER BY x, y) FILTER (WHERE dx <> 0 OR dy <> 0), []) AS neighbors
FROM ({_G}) g, range(-1, 2) a(dx), range(-1, 2) b(dy)
GROUP BY 1, 2"""

NEIGHBOR_COUNTS_SQL = _COUNTS

DENSITY_PREFILTER_SQL = f"SELECT * FROM ({_COUNTS}) WHERE neighbor_count BETWEEN 2 AND 3"

CLASSIFY_COUNTS_SQL = f"SELECT x, y, CAST(1 AS BIGINT) AS generation, {_RULE} AS alive FROM ({_COUNTS})"

CLASSIFY_CHANGES_SQL = f"""
SELECT x, y, CAST(1 AS BIGINT) AS generation, {_RULE} AS upsert,
       CASE WHEN {_RULE} THEN CAST(0 AS BIGINT) END AS neighbor_count
FROM ({_COUNTS})"""

DENSITY_PASS_SQL = grid_sql.final_grid(_G, 1)

ITERATE_DENSITY_FILTER_SQL = grid_sql.final_grid(_G, DEFAULT_PASSES)

GRID_HISTORY_JOB_SQL = grid_sql.all_generations(_G, DEFAULT_PASSES)

CONFORMED_GRID_HISTORY_JOB_SQL = grid_sql.all_generations(grid_sql.CONFORMED_ACTIVE_GRID, DEFAULT_PASSES)

WRITE_GENERATION_SNAPSHOTS_SQL = """
SELECT DISTINCT x, y, coalesce(generation, -1) AS generation, true AS alive
FROM initial_cells WHERE x IS NOT NULL AND y IS NOT NULL AND alive"""

GENERATION_CHANGES_SQL = f"""
SELECT x, y, CAST(1 AS BIGINT) AS generation, {_RULE} AS upsert
FROM ({_COUNTS}) WHERE alive <> {_RULE}"""
