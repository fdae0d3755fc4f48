"""Stored density rules: validation and sweeps of the starting grid under each rule.

Rules stay a table of any length.  A list of counts is kept as a number whose
bit ``n`` says that ``n`` neighbours are in it, so a rule travels with its rows
as a few plain columns, and many rules run side by side in one grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rules import DEFAULT_PASSES, rule_rejection
from tessera.operators import neighborhood as N
from tessera.operators.iteration import DEFAULT_CHECKPOINT_EVERY
from tessera.operators.joins import join_hot_keys
from tessera.plans import grid_sql
from tessera.plans.grid_jobs import sized_grid, starting_counts
from tessera.sources.tables import read_table
from tessera.workspace import remove_cut, write_cut

def validated_rules(rules: DataFrame) -> DataFrame:
    """One row per stored rule: rule_id, valid, reason (first failed check), passes_used."""
    reason = rule_rejection("birth", "survive", "passes")
    return rules.select(
        "rule_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.coalesce(F.col("passes"), F.lit(DEFAULT_PASSES).cast("long")).alias("passes_used"),
    )


def validate_density_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored rule set and say why invalid ones are rejected."""
    return validated_rules(read_table(spark, data_dir, "density_rules"))


# What strips carry while they evolve: the two count sets and the last pass of any rule that has them.
SETS = ["births", "survivals", "last"]


def _bits(counts: str) -> Column:
    return F.expr(f"aggregate({counts}, 0L, (bits, n) -> bits | shiftleft(1L, cast(n as int)))")


def usable_rules(rules: DataFrame) -> DataFrame:
    """The valid rules with their lists read as sets; invalid rules are rejected here."""
    valid = rules.where(rule_rejection("birth", "survive", "passes").isNull())
    passes = F.coalesce(F.col("passes"), F.lit(DEFAULT_PASSES)).cast("long")
    return valid.select("rule_id", _bits("birth").alias("births"), _bits("survive").alias("survivals"), passes.alias("passes")).distinct()


def _next_alive(alive: Column, n: Column) -> Column:
    """Whether the rule in the same row makes a coordinate active."""
    bits = F.when(alive, F.col("survivals")).otherwise(F.col("births"))
    return F.call_function("shiftright", bits, n.cast("int")).bitwiseAND(1) == 1


def rule_sweep_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of the starting grid under every valid stored rule.

    Neighbour counts do not depend on the rule, so they are computed once and
    joined to the rules by state and count, of which there are 18 pairs.
    """
    rules = usable_rules(read_table(spark, data_dir, "density_rules"))
    counts = starting_counts(spark, data_dir)
    states = F.expr("explode(array(true, false))").alias("alive")
    cases = rules.select("*", states).select("*", F.explode(F.sequence(F.lit(0), F.lit(8)).cast("array<bigint>")).alias("neighbor_count"))
    active = cases.where(_next_alive(F.col("alive"), F.col("neighbor_count"))).select("alive", "neighbor_count", "rule_id")
    return join_hot_keys(counts, active, ["alive", "neighbor_count"]).select(
        "rule_id", "x", "y", F.lit(1).cast("long").alias("generation"))


def rule_sweep_passes(spark: SparkSession, data_dir: str,
                      checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY) -> DataFrame:
    """Each valid stored rule run for its own number of passes; each final grid.

    All rules evolve together in one grid whose strips carry their count sets;
    rules with the same sets share their strips and differ only in when they
    stop.  A cut of the grid that no result reads is deleted once a newer one
    exists.
    """
    rules = usable_rules(read_table(spark, data_dir, "density_rules"))
    cells, partitions = sized_grid(spark, data_dir)
    evolving = rules.groupBy("births", "survivals").agg(F.max("passes").alias("last"))
    # Every rule starts from the whole grid.
    grid = N.retile(N.tile_grid(cells, partitions=partitions).crossJoin(evolving), SETS)
    ends = {r.passes for r in rules.select("passes").distinct().collect()}
    out = rules.select("rule_id", *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "generation")]).where(F.lit(False))
    since_cut, unread, partitions = 0, None, None
    for k in range(max(ends, default=-1) + 1):
        if k in ends or (checkpoint_every and since_cut >= checkpoint_every):
            written, path = write_cut(grid, "rule-sweep")
            if unread:
                remove_cut(spark, unread)
            partitions = N.partitions_for(written)
            grid, since_cut, unread = N.retile(written, SETS, partitions), 0, None if k in ends else path
            if k in ends:
                stopped = join_hot_keys(written, rules.where(F.col("passes") == k), ["births", "survivals"])
                out = out.unionByName(N.grid_cells(stopped, ["rule_id"]).withColumn("generation", F.lit(k).cast("long")))
        if k < max(ends):
            grid = N.tiled_pass(grid.where(F.col("last") > k), ("births", "survivals"), SETS, partitions=partitions)
            since_cut += 1
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views) stating each result.

_REASON = """CASE
  WHEN birth IS NULL OR survive IS NULL OR list_count(birth) < len(birth) OR list_count(survive) < len(survive)
    THEN 'null_list'
  WHEN len(list_filter(birth, lambda v: v < 0 OR v > 8)) > 0 OR len(list_filter(survive, lambda v: v < 0 OR v > 8)) > 0
    THEN 'out_of_range'
  WHEN list_contains(birth, 0) THEN 'birth_zero'
  WHEN passes < 0 THEN 'bad_passes'
END"""

VALIDATE_DENSITY_RULES_SQL = f"""
SELECT rule_id, ({_REASON}) IS NULL AS valid, {_REASON} AS reason,
       coalesce(passes, {DEFAULT_PASSES}) AS passes_used
FROM density_rules"""

RULE_SWEEP_PASS_SQL = f"""
WITH r AS (SELECT rule_id, birth, survive FROM density_rules WHERE ({_REASON}) IS NULL),
c AS ({grid_sql.counts(grid_sql.INITIAL_GRID)})
SELECT r.rule_id, c.x, c.y, CAST(1 AS BIGINT) AS generation
FROM c JOIN r ON CASE WHEN c.alive THEN list_contains(r.survive, c.neighbor_count)
                      ELSE list_contains(r.birth, c.neighbor_count) END"""
