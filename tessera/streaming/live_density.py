"""Density changes published at once, and taken back when a later contribution proves them wrong.

The density rule is not monotonic: a third neighbour makes a coordinate active, a fourth
one does not.  After every contribution the new state of its coordinate is compared
with the one before, so the changes so far always add up to the complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rules import DEFAULT_RULE, DensityRule, next_alive
from tessera.operators.ordered import previous_row, running_max_before, running_sums

KEYS = ["x", "y"]
STATE = [*KEYS, "generation", "alive_rows", "neighbor_count"]
#: Stands for the arrival of all rows of earlier batches.
BEFORE_ALL = -(1 << 62)
#: The rows of a coordinate are handled in chunks of so many arrivals.
CHUNK_ARRIVALS = 1 << 22


def density_states(rows: DataFrame, state: DataFrame | None, rule: DensityRule = DEFAULT_RULE) -> DataFrame:
    """State of a coordinate after each contribution that belongs to its newest generation so far.

    ``rows`` are contributions with a unique ``arrival_id``; ``state`` holds the columns STATE of
    each coordinate before them.  Older generations change nothing and are left out.
    """
    rows = rows.select("arrival_id", *KEYS, "generation", F.col("alive").cast("long").alias("alive_rows"), "neighbor_count")
    if state is not None:
        known = state.join(rows.select(*KEYS).distinct(), KEYS, "left_semi")
        rows = rows.unionByName(known.select(F.lit(BEFORE_ALL).alias("arrival_id"), *STATE))
    newest = running_max_before(rows, KEYS, "arrival_id", "generation", "_newest", CHUNK_ARRIVALS)
    counting = newest.where(F.col("_newest").isNull() | (F.col("generation") >= F.col("_newest"))).drop("_newest")
    summed = running_sums(counting, [*KEYS, "generation"], "arrival_id", ["alive_rows", "neighbor_count"], CHUNK_ARRIVALS)
    return summed.withColumn("active", next_alive(F.col("alive_rows") > 0, "neighbor_count", rule))


def density_changes(states: DataFrame) -> DataFrame:
    """The contributions that insert, update or delete an active coordinate."""
    compared = previous_row(states, KEYS, "arrival_id", ["active", "generation"], chunk_size=CHUNK_ARRIVALS)
    was_active = F.coalesce("prev_active", F.lit(False))
    change = (F.when(F.col("active") & ~was_active, "insert").when(~F.col("active") & was_active, "delete")
              .when(F.col("active") & (F.col("generation") > F.col("prev_generation")), "update"))
    changes = compared.where(F.col("arrival_id") != BEFORE_ALL).select("arrival_id", *KEYS, change.alias("change"), "generation")
    return changes.where(F.col("change").isNotNull())


def last_states(states: DataFrame) -> DataFrame:
    """The columns STATE of each coordinate after all its contributions."""
    last = F.max_by(F.struct("generation", "alive_rows", "neighbor_count"), "arrival_id").alias("last")
    return states.groupBy(*KEYS).agg(last).select(*KEYS, "last.*")
