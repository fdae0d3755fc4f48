"""Analyses of the starting grid and of its default nine-pass history.

Density statistics (histogram, quantiles, top-k, isolated cells, gap-fill
candidates), history statistics (population changes, stable cells, extents),
convergence, connected clusters, approximate counts, and learning the rule
back from observed passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.rules import DEFAULT_PASSES, DEFAULT_RULE
from tessera.operators import neighborhood as N
from tessera.operators.clusters import cell_clusters as clusters_of
from tessera.operators.iteration import History, iterate_until_stable as until_stable, run_history
from tessera.plans import grid_sql
from tessera.plans.grid_jobs import sized_grid, starting_counts, starting_grid
from tessera.sources.tables import read_table


def _coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return starting_grid(spark, data_dir).select("x", "y")


def default_history(spark: SparkSession, data_dir: str) -> History:
    cells, partitions = sized_grid(spark, data_dir)
    return run_history(cells, passes=DEFAULT_PASSES, rule=DEFAULT_RULE, partitions=partitions)


# ---------------------------------------------------------------------------
# Density of the starting grid


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and empty neighbours per neighbour count 0..8, zeros included."""
    per_count = starting_counts(spark, data_dir).groupBy("neighbor_count").agg(
        F.count_if(F.col("alive")).alias("cells"), F.count_if(~F.col("alive")).alias("empty"))
    all_counts = spark.range(0, 9).select(F.col("id").alias("neighbor_count"))
    return (all_counts.join(per_count, "neighbor_count", "left")
            .select("neighbor_count", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
                    F.coalesce("empty", F.lit(0)).cast("long").alias("empty")))


def isolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with no other cell in their 3 x 3 block."""
    counts = starting_counts(spark, data_dir)
    return counts.where(F.col("alive") & (F.col("neighbor_count") == 0)).select("x", "y")


def gap_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty coordinates with exactly three neighbouring cells, listed with those cells."""
    gathered = N.gather_neighbors(_coords(spark, data_dir))
    return gathered.where(~F.col("is_cell") & (F.size("neighbors") == 3)).select("x", "y", "neighbors")


def dense_cells_topk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` densest coordinates by neighbour count, then x, then y.

    The limit runs as a per-task top-k before a single small merge.
    """
    order = [F.col("neighbor_count").desc(), F.col("x").asc(), F.col("y").asc()]
    top = starting_counts(spark, data_dir).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "x", "y", "alive", "neighbor_count")


def approx_distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct cells of the starting grid."""
    initial = read_table(spark, data_dir, "initial_cells").where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return initial.agg(F.approx_count_distinct(F.struct("x", "y"), 0.01).cast("double").alias("approx_cells"))


def approx_neighbor_count_quantiles(spark: SparkSession, data_dir: str,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the neighbour count over the cells of the starting grid."""
    cells = starting_counts(spark, data_dir).where(F.col("alive"))
    qs = list(quantiles)
    approx = cells.agg(F.percentile_approx("neighbor_count", qs, 10_000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return approx.select(F.inline(pairs)).select(F.col("q").cast("double").alias("q"),
                                                 F.col("value").cast("long").alias("value"))


# ---------------------------------------------------------------------------
# The default nine-pass history


def pass_population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generation 0..9: population and the cells born, died and surviving since the previous one.

    Read off the transition tables: a coordinate in or next to generation g
    knows whether it is a cell of g and of g + 1.
    """
    history = default_history(spark, data_dir)
    t = history.all_transitions()
    per_pass = t.groupBy("generation").agg(
        F.count_if(F.col("alive")).alias("population_before"),
        F.count_if(F.col("next")).alias("population"),
        F.count_if(F.col("next") & ~F.col("alive")).alias("born"),
        F.count_if(F.col("alive") & ~F.col("next")).alias("died"),
        F.count_if(F.col("alive") & F.col("next")).alias("survived"))
    later = per_pass.select((F.col("generation") + 1).alias("generation"), "population", "born", "died", "survived")
    first = _coords(spark, data_dir).agg(F.count(F.lit(1)).alias("population")).select(
        F.lit(0).cast("long").alias("generation"), "population", F.col("population").alias("born"),
        F.lit(0).cast("long").alias("died"), F.lit(0).cast("long").alias("survived"))
    generations = spark.range(1, DEFAULT_PASSES + 1).select(F.col("id").alias("generation"))
    filled = generations.join(later, "generation", "left").select(
        "generation", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("population", "born", "died", "survived")])
    return first.unionByName(filled)


def stable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates holding a cell in every generation 0..9 of the default history."""
    return default_history(spark, data_dir).stable()


def bounding_box_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and extent of each non-empty generation of the default history."""
    cells = default_history(spark, data_dir).cells()
    return cells.groupBy("generation").agg(
        F.count(F.lit(1)).alias("cells"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))


def fit_transition_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the rule from observed passes: share of coordinates active next per (state, count)."""
    t = default_history(spark, data_dir).all_transitions()
    fitted = t.groupBy("alive", "neighbor_count").agg(
        F.count(F.lit(1)).alias("support"), F.avg(F.col("next").cast("double")).alias("next_active_share"))
    return fitted.withColumn("predicted", F.col("next_active_share") >= F.lit(0.5))


def iterate_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default passes until the grid is fixed or repeats with period two, at most 50."""
    cells, partitions = sized_grid(spark, data_dir)
    return until_stable(cells, max_passes=50, rule=DEFAULT_RULE, partitions=partitions)


def cell_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each starting cell with its connected cluster (smallest cell) and cluster size."""
    return clusters_of(_coords(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

_G = grid_sql.INITIAL_GRID
_COUNTS = grid_sql.counts(_G)

DENSITY_HISTOGRAM_SQL = f"""
WITH c AS ({_COUNTS})
SELECT n AS neighbor_count,
       CAST((SELECT count(*) FROM c WHERE c.neighbor_count = n AND c.alive) AS BIGINT) AS cells,
       CAST((SELECT count(*) FROM c WHERE c.neighbor_count = n AND NOT c.alive) AS BIGINT) AS empty
FROM range(0, 9) r(n)"""

ISOLATED_CELLS_SQL = f"SELECT x, y FROM ({_COUNTS}) WHERE alive AND neighbor_count = 0"

GAP_FILL_CANDIDATES_SQL = f"""
SELECT x, y, neighbors FROM ({grid_sql.counts(_G).replace(
    "CAST(count(*) FILTER (WHERE dx <> 0 OR dy <> 0) AS BIGINT) AS neighbor_count",
    "CAST(count(*) FILTER (WHERE dx <> 0 OR dy <> 0) AS BIGINT) AS neighbor_count, "
    "list({'x': x, 'y': y} ORDER BY x, y) FILTER (WHERE dx <> 0 OR dy <> 0) AS neighbors")})
WHERE NOT alive AND neighbor_count = 3"""

DENSE_CELLS_TOPK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY neighbor_count DESC, x, y) AS INTEGER) AS rank,
       x, y, alive, neighbor_count
FROM ({_COUNTS}) ORDER BY neighbor_count DESC, x, y LIMIT 100"""

_HISTORY = grid_sql.all_generations(_G, DEFAULT_PASSES)

BOUNDING_BOX_BY_GENERATION_SQL = f"""
SELECT generation, CAST(count(*) AS BIGINT) AS cells, min(x) AS min_x, max(x) AS max_x,
       min(y) AS min_y, max(y) AS max_y
FROM ({_HISTORY}) h GROUP BY generation"""

STABLE_CELLS_SQL = f"""
SELECT x, y FROM ({_HISTORY}) h GROUP BY x, y HAVING count(*) = {DEFAULT_PASSES + 1}"""

PASS_POPULATION_CHANGES_SQL = f"""
WITH h AS ({_HISTORY}),
gens AS (SELECT CAST(g AS BIGINT) AS generation FROM range(0, {DEFAULT_PASSES + 1}) r(g))
SELECT gens.generation,
  CAST((SELECT count(*) FROM h WHERE h.generation = gens.generation) AS BIGINT) AS population,
  CAST((SELECT count(*) FROM h WHERE h.generation = gens.generation AND NOT EXISTS
        (SELECT 1 FROM h p WHERE p.generation = gens.generation - 1 AND p.x = h.x AND p.y = h.y)) AS BIGINT) AS born,
  CAST((SELECT count(*) FROM h p WHERE p.generation = gens.generation - 1 AND NOT EXISTS
        (SELECT 1 FROM h WHERE h.generation = gens.generation AND p.x = h.x AND p.y = h.y)) AS BIGINT) AS died,
  CAST((SELECT count(*) FROM h WHERE h.generation = gens.generation AND EXISTS
        (SELECT 1 FROM h p WHERE p.generation = gens.generation - 1 AND p.x = h.x AND p.y = h.y)) AS BIGINT)
        AS survived
FROM gens"""

FIT_TRANSITION_RULE_SQL = grid_sql.transitions(_G, DEFAULT_PASSES) + """
SELECT alive, neighbor_count, CAST(count(*) AS BIGINT) AS support,
       avg(CAST(next AS DOUBLE)) AS next_active_share, avg(CAST(next AS DOUBLE)) >= 0.5 AS predicted
FROM t GROUP BY 1, 2"""


# Regions of 64 x 64 coordinates for the regional view of a history.
REGION_BITS = 6


def grid_density_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generation of the default nine-pass history and 64 x 64 region: population, and the
    cells born and died since the previous generation; regions with no cell and no change in a
    generation give no row."""
    t = default_history(spark, data_dir).all_transitions()
    region = [F.shiftright("x", REGION_BITS).alias("region_x"), F.shiftright("y", REGION_BITS).alias("region_y")]
    later = t.groupBy((F.col("generation") + 1).alias("generation"), *region).agg(
        F.count_if(F.col("next")).alias("population"),
        F.count_if(F.col("next") & ~F.col("alive")).alias("born"),
        F.count_if(F.col("alive") & ~F.col("next")).alias("died"))
    first = (_coords(spark, data_dir).groupBy(*region).agg(F.count(F.lit(1)).alias("population"))
             .select(F.lit(0).cast("long").alias("generation"), "region_x", "region_y", "population",
                     F.col("population").alias("born"), F.lit(0).cast("long").alias("died")))
    later = later.where((F.col("population") > 0) | (F.col("born") > 0) | (F.col("died") > 0))
    return first.unionByName(later)


GRID_DENSITY_BY_REGION_SQL = f"""
WITH h AS ({_HISTORY}),
r AS (SELECT generation, x >> {REGION_BITS} AS region_x, y >> {REGION_BITS} AS region_y, x, y FROM h),
keys AS (SELECT DISTINCT generation, region_x, region_y FROM r
         UNION SELECT DISTINCT generation + 1, region_x, region_y FROM r WHERE generation < {DEFAULT_PASSES})
SELECT k.generation, k.region_x, k.region_y,
  CAST((SELECT count(*) FROM r WHERE r.generation = k.generation AND r.region_x = k.region_x
        AND r.region_y = k.region_y) AS BIGINT) AS population,
  CAST((SELECT count(*) FROM r WHERE r.generation = k.generation AND r.region_x = k.region_x
        AND r.region_y = k.region_y AND NOT EXISTS (SELECT 1 FROM r p WHERE p.generation = k.generation - 1
        AND p.x = r.x AND p.y = r.y)) AS BIGINT) AS born,
  CAST((SELECT count(*) FROM r p WHERE p.generation = k.generation - 1 AND p.region_x = k.region_x
        AND p.region_y = k.region_y AND NOT EXISTS (SELECT 1 FROM r WHERE r.generation = k.generation
        AND p.x = r.x AND p.y = r.y)) AS BIGINT) AS died
FROM keys k"""


def region_hotspots_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` 64 x 64 regions with the most births over the default nine-pass history, with
    their deaths and their population at the start and the end; ties by region_x, region_y."""
    regions = grid_density_by_region(spark, data_dir)
    totals = regions.groupBy("region_x", "region_y").agg(
        F.sum(F.when(F.col("generation") >= 1, F.col("born")).otherwise(F.lit(0))).alias("births"),
        F.sum("died").alias("deaths"),
        F.sum(F.when(F.col("generation") == 0, F.col("population")).otherwise(F.lit(0))).alias("start_population"),
        F.sum(F.when(F.col("generation") == DEFAULT_PASSES, F.col("population")).otherwise(F.lit(0)))
        .alias("final_population"))
    order = [F.col("births").desc(), F.col("region_x").asc(), F.col("region_y").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "region_x", "region_y",
                      F.col("births").cast("long").alias("births"), F.col("deaths").cast("long").alias("deaths"),
                      F.col("start_population").cast("long").alias("start_population"),
                      F.col("final_population").cast("long").alias("final_population"))


REGION_HOTSPOTS_TOPK_SQL = f"""
WITH g AS ({GRID_DENSITY_BY_REGION_SQL}),
t AS (SELECT region_x, region_y,
             CAST(sum(CASE WHEN generation >= 1 THEN born ELSE 0 END) AS BIGINT) AS births,
             CAST(sum(died) AS BIGINT) AS deaths,
             CAST(sum(CASE WHEN generation = 0 THEN population ELSE 0 END) AS BIGINT) AS start_population,
             CAST(sum(CASE WHEN generation = {DEFAULT_PASSES} THEN population ELSE 0 END) AS BIGINT) AS final_population
      FROM g GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY births DESC, region_x, region_y) AS INTEGER) AS rank,
       region_x, region_y, births, deaths, start_population, final_population
FROM t ORDER BY births DESC, region_x, region_y LIMIT 20"""
