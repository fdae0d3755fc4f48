"""Bit tables of fixed size that tell which 64-bit values may belong to a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: However large the set, its table has so many bits; a fuller table only lets more other values pass.
BITS = 1 << 24


def bit_table(values: DataFrame) -> np.ndarray:
    """Packed table of the values in the first column of ``values``."""
    at = values.select(F.col(values.columns[0]).bitwiseAND(BITS - 1).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values pass the table: all of its set, and few others."""
    at = values.view(np.uint64) & np.uint64(BITS - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
