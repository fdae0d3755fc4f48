"""Density rules: which neighbour counts keep or create an active cell.

A rule is a pair of count sets.  An inactive coordinate turns active when its
count is in ``birth``; an active one stays active when its count is in
``survive``.  The default is birth {3}, survive {2, 3}.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.grid import ColumnOrName, col

# The default rule: birth at exactly 3 neighbours, survival at 2 or 3.
DEFAULT_BIRTH = (3,)
DEFAULT_SURVIVE = (2, 3)
# Number of passes a multi-pass job runs when none is given.
DEFAULT_PASSES = 9
MAX_NEIGHBORS = 8


@dataclass(frozen=True)
class DensityRule:
    birth: tuple[int, ...] = DEFAULT_BIRTH
    survive: tuple[int, ...] = DEFAULT_SURVIVE

    def __post_init__(self):
        object.__setattr__(self, "birth", tuple(sorted(set(int(v) for v in self.birth))))
        object.__setattr__(self, "survive", tuple(sorted(set(int(v) for v in self.survive))))
        for v in self.birth + self.survive:
            if not 0 <= v <= MAX_NEIGHBORS:
                raise ValueError(f"neighbour count {v} is outside 0..{MAX_NEIGHBORS}")
        if 0 in self.birth:
            raise ValueError("0 in birth would activate every coordinate of the unbounded grid")

    @property
    def bounds(self) -> tuple[int, int] | None:
        """Smallest and largest count that can pass, or None when nothing can."""
        values = self.birth + self.survive
        return (min(values), max(values)) if values else None


DEFAULT_RULE = DensityRule()


def _in_set(n: Column, values: Iterable[int]) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return n.isin(values)


def next_alive(alive: ColumnOrName, n: ColumnOrName, rule: DensityRule = DEFAULT_RULE) -> Column:
    """State after one pass: survive-rule for active rows, birth-rule for the others."""
    alive, n = col(alive), col(n)
    return F.when(alive, _in_set(n, rule.survive)).otherwise(_in_set(n, rule.birth))


def rule_rejection(birth: ColumnOrName, survive: ColumnOrName, passes: ColumnOrName) -> Column:
    """Why a stored rule cannot be used, or null when it is valid.

    Checked in order: a missing list or null entry, a count outside 0..8, a 0
    in ``birth`` (it would fill the unbounded grid), a negative pass count.
    """
    birth, survive, passes = col(birth), col(survive), col(passes)

    def has_null(a: Column) -> Column:
        return a.isNull() | F.exists(a, lambda v: v.isNull())

    def out_of_range(a: Column) -> Column:
        return F.exists(a, lambda v: (v < 0) | (v > MAX_NEIGHBORS))

    return (F.when(has_null(birth) | has_null(survive), F.lit("null_list"))
            .when(out_of_range(birth) | out_of_range(survive), F.lit("out_of_range"))
            .when(F.array_contains(birth, F.lit(0).cast("long")), F.lit("birth_zero"))
            .when(passes.isNotNull() & (passes < 0), F.lit("bad_passes")))
