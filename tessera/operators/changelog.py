"""Keyed change logs: compaction, latest values, newest-generation reduction.

A change log is a sequence of records per key.  The last record of a key is
its current value and a null value (a tombstone) deletes the key.  Order is
given by the log position: the offset, then the record time and the
partition as tie-breakers for the rare key written to several partitions.

All reductions here are aggregates with a map-side partial step
(``max_by``, ``max``, ``sum``, ``bool_or``), so a key holding a large share
of the log is collapsed in every map task before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import null_safe_differs, previous_row, running_max_before

LOG_KEY = ("topic", "record_key")
LOG_POSITION = ("topic", "log_partition", "log_offset")
# Order of records of one key: offset, then record time, then partition.
LOG_ORDER = ("log_offset", "log_time", "log_partition")


def dedupe_positions(log: DataFrame, position: Sequence[str] = LOG_POSITION,
                     identical_copies: bool = True) -> DataFrame:
    """One row per log position.

    A record read twice sits at one position with identical content, so by
    default whole rows are de-duplicated: a hash aggregate on all columns,
    without the sort that keeping arbitrary first values of binary columns
    would need.  ``identical_copies=False`` keeps one row per position even
    when rows there differ.
    """
    if identical_copies:
        return log.distinct()
    return log.dropDuplicates(list(position))


def drop_tombstones(log: DataFrame, value: str = "payload") -> DataFrame:
    """Upserts only: records with a null value are dropped and nothing earlier is retracted."""
    return log.where(F.col(value).isNotNull())


def latest_record(log: DataFrame, keys: Sequence[str] = LOG_KEY,
                  order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The last record of each key by ``order``, tombstones included, with all its columns."""
    keys = list(keys)
    rest = [c for c in log.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_w")
    return log.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def compact_log(log: DataFrame, keys: Sequence[str] = LOG_KEY, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Compacted log: the last record of each key, kept even when it is a tombstone.

    Compacting the output again changes nothing, and the latest values of
    the output equal those of the input.
    """
    return latest_record(log, keys, order)


def latest_by_key(log: DataFrame, keys: Sequence[str] = LOG_KEY, order: Sequence[str] = LOG_ORDER,
                  value: str = "payload") -> DataFrame:
    """Materialise a change log: the last record per key wins; a tombstone deletes the key.

    Tombstones are dropped after the reduction, so an older value never
    resurfaces once its key was deleted.
    """
    return drop_tombstones(latest_record(log, keys, order), value)


def collapse_unchanged(log: DataFrame, keys: Sequence[str] = LOG_KEY, order: str = "log_offset",
                       value: str = "payload") -> DataFrame:
    """Keep the first record of each key and every record whose value differs from the previous one.

    Values are compared byte for byte; two nulls are equal.  Input positions
    must be unique (see ``dedupe_positions``).
    """
    with_prev = previous_row(log, keys, order, [value], prefix="_prev_")
    keep = ~F.col("_prev_exists") | null_safe_differs(F.col(value), F.col(f"_prev_{value}"))
    return with_prev.where(keep).drop(f"_prev_{value}", "_prev_exists")


def stale_records(records: DataFrame, keys: Sequence[str] = LOG_KEY, order: str = "log_offset",
                  generation: str = "generation") -> DataFrame:
    """Records whose generation is below the largest generation of earlier records of the key.

    Adds ``newest_before``.  Input positions must be unique per key.
    """
    with_max = running_max_before(records, keys, order, generation, "newest_before")
    return with_max.where(F.col(generation) < F.col("newest_before"))


def late_records(log: DataFrame, group: Sequence[str] = ("topic", "log_partition"),
                 order: str = "log_offset", time: str = "log_time",
                 tolerance_us: int = 30_000_000) -> DataFrame:
    """Records whose time is more than ``tolerance_us`` behind the latest time before them.

    Adds ``lateness_us``.  Input positions must be unique.
    """
    with_max = running_max_before(log, group, order, time, "_max_before")
    lateness = F.unix_micros(F.col("_max_before")) - F.unix_micros(F.col(time))
    return (with_max.withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > F.lit(tolerance_us))
            .drop("_max_before"))


# ---------------------------------------------------------------------------
# Counted cells


def merge_cells(df: DataFrame, keys: Sequence[str] = ("x", "y")) -> DataFrame:
    """Merge all records of a key: any-alive, largest generation and summed count."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.bool_or("alive"), F.lit(False)).alias("alive"),
        F.max("generation").alias("generation"),
        F.coalesce(F.sum("neighbor_count"), F.lit(0).cast("long")).alias("combined_count"),
    )


def reduce_newest(df: DataFrame, keys: Sequence[str] = ("x", "y"), generation: str = "generation",
                  alive: str = "alive", count: str = "neighbor_count") -> DataFrame:
    """Per key only the highest generation counts: OR its ``alive`` and sum its counts.

    Two aggregates, both with map-side partial steps: first per (key,
    generation), then the newest generation per key.  The result does not
    depend on the order of the rows.
    """
    keys = list(keys)
    per_gen = df.groupBy(*keys, generation).agg(
        F.coalesce(F.bool_or(alive), F.lit(False)).alias(alive),
        F.coalesce(F.sum(count), F.lit(0).cast("long")).alias(count))
    newest = per_gen.groupBy(*keys).agg(
        F.max(F.struct(F.col(generation), F.col(alive), F.col(count))).alias("_n"))
    return newest.select(*keys, F.col(f"_n.{generation}").alias(generation),
                         F.col(f"_n.{alive}").alias(alive), F.col(f"_n.{count}").alias(count))
