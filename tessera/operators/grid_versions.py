"""A table with one readable version per day, built from a keyed log.

The table stores only what each version changed.  A version is read by taking the last
change of every key up to it, so old versions cost no more room than their changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = ("insert", "update", "delete")


def daily_changes(log: DataFrame, compared: Sequence[str], keys: Sequence[str] = ("record_key",)) -> DataFrame:
    """What each day of ``log`` changed in its table: the keys, ``day``, ``change`` and ``state``.

    ``log`` has ``keys``, ``day``, ``log_offset``, ``log_partition`` and a struct ``state``, null
    where the record deletes its key.  At the end of a day a key has the state of its last
    record, by offset and then partition, that is stamped on that day or earlier.  A key
    counts as updated if one of the fields ``compared`` differs.  A deletion has a null state.

    Only the last record of each key and day takes part, so even a hot key has no more rows than days.
    """
    keys = list(keys)
    order = F.struct("log_offset", "log_partition")
    last = log.groupBy(*keys, "day").agg(F.max_by(F.struct(order.alias("order"), "state"), order).alias("last"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    newest = F.max_by("last.state", "last.order")
    old, new = newest.over(by_day.rowsBetween(Window.unboundedPreceding, -1)), newest.over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    states = last.select(*keys, "day", old.alias("old"), new.alias("state"))
    differs = F.struct(*(F.col("old")[c] for c in compared)) != F.struct(*(F.col("state")[c] for c in compared))
    change = (F.when(F.col("old").isNull() & F.col("state").isNotNull(), "insert").when(F.col("old").isNotNull() & F.col("state").isNull(), "delete")
              .when(F.col("old").isNotNull() & differs, "update"))
    return states.withColumn("change", change).where("change is not null").select(*keys, "day", "change", "state")


def table_at(changes: DataFrame, version: int, keys: Sequence[str] = ("record_key",)) -> DataFrame:
    """The table as of ``version``, from the changes of all versions: the keys and ``state``."""
    latest = changes.where(F.col("version") <= version).groupBy(*keys).agg(F.max_by("state", "version").alias("state"))
    return latest.where("state is not null")


def version_report(days: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version, one for each of ``days``: version, day, cells, inserted, updated and deleted."""
    counts = changes.groupBy("day").agg(*(F.count_if(F.col("change") == c).alias(c) for c in CHANGES))
    inserted, updated, deleted = (F.coalesce(c, F.lit(0)) for c in CHANGES)
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(counts, "day", "left").select(
        "version", "day", F.sum(inserted - deleted).over(so_far).alias("cells"), inserted.alias("inserted"), updated.alias("updated"), deleted.alias("deleted"))
