"""A keyed table kept by a stream: snapshots, and the changes of each micro-batch after them.

Every micro-batch writes the rows of the keys that it changed.  From time to time the
newest snapshot and the changes after it are merged into a new one, so a read touches one
snapshot and few changes, however long the stream has run.  A replayed batch replaces
its own changes, and reading the table as it was before a batch gives the same rows
each time, which lets a stream keep its state here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changelog import latest_record
from tessera.streaming.runner import BATCH
from tessera.workspace import names_in, path_exists

#: Batches from one snapshot to the next.
MERGE_EVERY = 16


def _finished(spark: SparkSession, folder: str) -> list[int]:
    numbers = (int(name.split("=")[1]) for name in names_in(spark, folder) if name.startswith(f"{BATCH}="))
    return sorted(n for n in numbers if path_exists(spark, f"{folder}/{BATCH}={n}/_SUCCESS"))


def read_changes_since_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot and all later changes, with the ``batch_id`` of each row; None for a new table."""
    snapshots, changes = ([n for n in _finished(spark, f"{path}/{kind}") if before is None or n < before] for kind in ("snapshots", "changes"))
    base = max(snapshots, default=-1)
    folders = [f"{path}/snapshots/{BATCH}={base}"] * (base >= 0) + [f"{path}/changes/{BATCH}={n}" for n in changes if n > base]
    numbers = [base] * (base >= 0) + [n for n in changes if n > base]
    tables = [spark.read.parquet(folder).withColumn(BATCH, F.lit(n).cast("long")) for folder, n in zip(folders, numbers, strict=True)]
    return reduce(DataFrame.unionByName, tables) if tables else None


def read_current(spark: SparkSession, path: str, keys: Sequence[str], value: str | None = None, before: int | None = None) -> DataFrame | None:
    """The newest row of each key, as it was before batch ``before`` if given; None for a new table.

    A row whose ``value`` is null deletes its key.
    """
    rows = read_changes_since_snapshot(spark, path, before)
    if rows is None:
        return None
    current = latest_record(rows, keys, (BATCH,)).drop(BATCH)
    return current.where(F.col(value).isNotNull()) if value else current


def write_changes(changes: DataFrame, path: str, batch_id: int, keys: Sequence[str], value: str | None = None, merge_every: int = MERGE_EVERY) -> None:
    """Write the rows that a micro-batch changed, one for each key, and a snapshot after every ``merge_every`` batches."""
    changes.write.mode("overwrite").parquet(f"{path}/changes/{BATCH}={batch_id}")
    if (batch_id + 1) % merge_every == 0:
        read_current(changes.sparkSession, path, keys, value, batch_id + 1).write.mode("overwrite").parquet(f"{path}/snapshots/{BATCH}={batch_id}")
