"""Column expressions for coordinates, tiles and time bins.

All arithmetic stays on 64-bit integers: no double rounding, and a coordinate
step past the 64-bit range raises an error instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Side of a square tile as a power of two: tiles of 64 x 64 coordinates.
DEFAULT_TILE_BITS = 6


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a + b`` on longs that fails the job on overflow, whatever the ANSI setting."""
    a, b = col(a), col(b)
    overflow = F.raise_error(F.lit("ARITHMETIC_OVERFLOW: coordinate leaves the 64-bit range"))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.try_add(a, b), overflow.cast("long")))


def floor_long(a: ColumnOrName, divisor: int) -> Column:
    """Exact ``floor(a / divisor)`` for a long ``a`` and a positive integer ``divisor``."""
    a = col(a)
    d = F.lit(int(divisor)).cast("long")
    # a - pmod(a, d) is a multiple of d, so integral division is exact.
    return F.call_function("div", a - F.pmod(a, d), d)


def tile_of(c: ColumnOrName, bits: int = DEFAULT_TILE_BITS) -> Column:
    """Index of the tile holding coordinate ``c``: floor(c / 2**bits), exact for negatives."""
    return F.shiftright(col(c), bits)


def epoch_micros(ts: ColumnOrName, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC.

    A ``TIMESTAMP_NTZ`` value is read as UTC wall time, so the result does not
    depend on the session time zone.
    """
    ts = col(ts)
    if isinstance(dtype, T.TimestampNTZType):
        # Built from calendar fields, which a TIMESTAMP_NTZ value carries
        # without any zone, rather than from a cast through the session zone.
        day_us = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        clock_us = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * F.lit(1_000_000)
        second_us = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
        return day_us + clock_us + second_us
    return F.unix_micros(ts)


# Widths of the time bins used by the activity views, in microseconds.
FOUR_HOURS_US = 4 * 3600 * 1_000_000
ONE_DAY_US = 24 * 3600 * 1_000_000
