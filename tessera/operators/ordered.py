"""Ordered look-backs within a group that stay balanced when one group is huge.

A window ``PARTITION BY key ORDER BY offset`` sends every row of a key to one
task, so a key holding a third of the log would stall the job.  Here each
group is cut into chunks of consecutive offsets (``offset div chunk_size``).
Windows run per (group, chunk), which bounds a window partition by the chunk
size when offsets are unique in the group, and a small table of one row per
(group, chunk) carries the state across chunk borders.  That table is joined
back on (group, chunk); adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import floor_long

# Offsets per chunk: large enough that the carry table stays small, small
# enough that a window partition fits comfortably in one task.
DEFAULT_CHUNK = 1 << 16

CHUNK = "_chunk"


def _with_chunk(df: DataFrame, order: str, chunk_size: int) -> DataFrame:
    return df.withColumn(CHUNK, floor_long(order, chunk_size))


def running_max_before(df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
                       chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a lower ``order``.

    Null when there is no earlier row (or all earlier values are null).
    ``order`` must be unique within a group.
    """
    group = list(group)
    chunked = _with_chunk(df, order, chunk_size)
    within = Window.partitionBy(*group, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_in_chunk", F.max(value).over(within))
    carry = chunked.groupBy(*group, CHUNK).agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(*group, CHUNK, F.max("_chunk_max").over(earlier).alias("_before_chunk"))
    joined = chunked.join(carry, on=[*group, CHUNK], how="left")
    return (joined.withColumn(out, F.greatest("_in_chunk", "_before_chunk"))
            .drop("_in_chunk", "_before_chunk", CHUNK))


def running_sums(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows of the group up to this one.

    ``order`` must be unique within a group.
    """
    group = list(group)
    chunked = _with_chunk(df, order, chunk_size)
    within = Window.partitionBy(*group, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunked.groupBy(*group, CHUNK).agg(*(F.sum(v).alias(v) for v in values))
    carry = carry.select(*group, CHUNK, F.struct(*(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(v) for v in values)).alias("_carry"))
    joined = chunked.withColumns({v: F.sum(v).over(within) for v in values}).join(carry, on=[*group, CHUNK])
    return joined.withColumns({v: F.col(v) + F.col("_carry")[v] for v in values}).drop("_carry", CHUNK)


def previous_row(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                 prefix: str = "prev_", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values`` from the preceding row of the group, and
    ``<prefix>exists`` telling whether there is one.

    ``order`` must be unique within a group.
    """
    group, values = list(group), list(values)
    chunked = _with_chunk(df, order, chunk_size)
    w = Window.partitionBy(*group, CHUNK).orderBy(order)
    packed = F.struct(*[F.col(v) for v in values])
    chunked = chunked.withColumn("_lag", F.lag(packed).over(w))
    last = (chunked.groupBy(*group, CHUNK)
            .agg(F.max_by(packed, F.col(order)).alias("_last")))
    earlier = Window.partitionBy(*group).orderBy(CHUNK)
    carry = last.select(*group, CHUNK, F.lag("_last").over(earlier).alias("_carry"))
    joined = chunked.join(carry, on=[*group, CHUNK], how="left")
    prev = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_carry"))
    out = joined.withColumn("_prev", prev)
    cols = {f"{prefix}{v}": F.col("_prev")[v] for v in values}
    cols[f"{prefix}exists"] = F.col("_prev").isNotNull()
    return out.withColumns(cols).drop("_lag", "_carry", "_prev", CHUNK)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when ``a`` and ``b`` differ, treating two nulls as equal."""
    return ~a.eqNullSafe(b)
