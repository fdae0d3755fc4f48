"""Table sinks: generation snapshots, quarantines and keyed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SNAPSHOT_SCHEMA = "x long, y long, alive boolean, generation long"


def write_snapshots(cells: DataFrame, path: str, generations: Iterable[int] = ()) -> None:
    """Write a grid as a table partitioned by ``generation``.

    Generations present in ``cells`` replace their partitions; other
    generations already in the table are kept.  A generation named in
    ``generations`` is replaced even when ``cells`` has no row of it.  Writing the
    same input twice leaves the same table.
    """
    named = list(generations)
    for generation in named:
        write_generation(cells.where(F.col("generation") == generation), path, generation)
    rest = cells.where(~F.col("generation").isin(named)) if named else cells
    rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("generation").parquet(path)


def write_generation(cells: DataFrame, path: str, generation: int) -> None:
    """Write one whole generation of a snapshot table, which may be empty, in place of its old rows."""
    cells.drop("generation").write.mode("overwrite").parquet(f"{path}/generation={generation}")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot table back with the cell column order."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select("x", "y", "generation", "alive")


def read_generation(spark: SparkSession, path: str, generation: int) -> DataFrame:
    """Cells (x, y) of one generation of a snapshot table, read from its partition folder only."""
    return spark.read.schema("x long, y long").parquet(f"{path}/generation={generation}")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected records, unchanged, to a quarantine table for inspection."""
    rejected.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
