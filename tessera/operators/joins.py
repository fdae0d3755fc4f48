"""Joins for tables in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join that adaptive execution can split where a key of ``left`` is hot.

    Spark splits the partitions of a join only where both sides are shuffled for
    that join.  A side that was just aggregated by the same key is not; joining
    on one more column derived from the key makes Spark shuffle it again.
    """
    extra = "__key_hash"
    joined = left.withColumn(extra, F.xxhash64(*on)).join(right.withColumn(extra, F.xxhash64(*on)), [*on, extra], how)
    return joined.drop(extra)
