"""Cell tables: building a grid from coordinates and enforcing the cell schema.

A grid is a sparse set of active cells ``(x, y)``; an absent coordinate is an
inactive cell.  These operators are stateless and work on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import ColumnOrName, col
from tessera.schemas import DEFAULT_ALIVE, DEFAULT_GENERATION, DEFAULT_NEIGHBOR_COUNT


def has_coordinates(x: ColumnOrName = "x", y: ColumnOrName = "y"):
    return col(x).isNotNull() & col(y).isNotNull()


def distinct_coordinates(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The distinct ``(x, y)`` of the rows that have both, as longs.

    A coordinate repeated in a large share of the rows is collapsed before the
    shuffle, in batches, so that a task never keeps all it has read.  The shuffle
    has ``partitions``, by default the ``spark.sql.shuffle.partitions`` that are set:
    coordinates compress well, and adaptive execution would merge millions of them
    into one task.  A task keeps its distinct coordinates in memory, so ``partitions``
    should follow the number of rows (see ``neighborhood.partitions_for``).
    """
    def once_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(["x", "y"], use_threads=False).aggregate([]).to_batches()

    coords = df.select(F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y")).where(has_coordinates())
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return coords.mapInArrow(once_per_batch, "x long, y long").repartition(partitions, "x", "y").distinct()


def to_cells(df: DataFrame, x: ColumnOrName = "x", y: ColumnOrName = "y",
             generation: int = 0, partitions: int | None = None) -> DataFrame:
    """Distinct active cells at ``generation`` from any table with two integer coordinates.

    Rows with a null coordinate are left out; repeated coordinates give one
    cell.  ``partitions`` is that of ``distinct_coordinates``.
    """
    coords = distinct_coordinates(df.select(col(x).alias("x"), col(y).alias("y")), partitions)
    return coords.select("x", "y", F.lit(generation).cast("long").alias("generation"),
                         F.lit(True).alias("alive"))


def conform_cells(df: DataFrame) -> DataFrame:
    """Cells with the schema defaults filled in; rows without both coordinates are dropped.

    Bag in, bag out: repeated rows stay repeated and inactive rows are kept.
    Use ``invalid_cells`` for the rows this drops.
    """
    return df.where(has_coordinates()).select(
        F.col("x").cast("long").alias("x"),
        F.col("y").cast("long").alias("y"),
        F.coalesce(F.col("generation").cast("long"), F.lit(DEFAULT_GENERATION).cast("long")).alias("generation"),
        F.coalesce(F.col("alive").cast("boolean"), F.lit(DEFAULT_ALIVE)).alias("alive"),
    )


def invalid_cells(df: DataFrame) -> DataFrame:
    """Raw rows that cannot be cells because a coordinate is missing, unchanged."""
    return df.where(~has_coordinates())


def keep_active(df: DataFrame, alive: ColumnOrName = "alive") -> DataFrame:
    """Rows whose ``alive`` is true; false and null are dropped, everything else untouched."""
    return df.where(col(alive) == F.lit(True))


def stamp_generation(df: DataFrame, to: int | None = None) -> DataFrame:
    """Set ``generation`` to ``to``, or to the stored value plus one (unset counts as -1)."""
    if to is None:
        current = F.coalesce(F.col("generation"), F.lit(DEFAULT_GENERATION).cast("long"))
        value = current + F.lit(1).cast("long")
    else:
        value = F.lit(int(to)).cast("long")
    return df.withColumn("generation", value)


def default_fields(df: DataFrame) -> DataFrame:
    """Fill unset ``generation``, ``alive`` and ``neighbor_count`` with their defaults."""
    out = df
    defaults = {"generation": F.lit(DEFAULT_GENERATION).cast("long"),
                "alive": F.lit(DEFAULT_ALIVE),
                "neighbor_count": F.lit(DEFAULT_NEIGHBOR_COUNT).cast("long")}
    for name, default in defaults.items():
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), default))
    return out


def project_cells(df: DataFrame, struct_col: str | None = None,
                  with_count: bool = False) -> DataFrame:
    """Flatten to the cell schema, reading fields from ``struct_col`` when given."""
    prefix = f"{struct_col}." if struct_col else ""
    names = ["x", "y", "generation", "alive"] + (["neighbor_count"] if with_count else [])
    return df.select(*[F.col(prefix + n).alias(n) for n in names])
