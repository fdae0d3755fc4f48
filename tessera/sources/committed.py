"""A log whose readers see only committed appends.

Every append writes its records into a folder of its own and then adds one file
to the list of commits, whose name holds the append's id and that folder.  Readers take
the folders that the list names and no others, so half-written records are never read,
on storage without atomic renames too.  An append whose id is already in the list is
skipped: a job that is run again, or retried after a failure, adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.log import next_offset, stamp_envelope
from tessera.workspace import file_system, names_in

_COMMITS = "commits"
_BETWEEN = "="


def committed_appends(spark: SparkSession, log_dir: str) -> dict[str, str]:
    """Folder of each committed append by its id.  The list is as long as the number of appends.

    Should two attempts at one append both have been committed, the first name counts for every reader.
    """
    names = reversed(names_in(spark, f"{log_dir}/{_COMMITS}"))
    return dict(name.split(_BETWEEN, 1) for name in names if _BETWEEN in name and not name.startswith("."))


def append_once(records: DataFrame, log_dir: str, append_id: str) -> bool:
    """Write ``records`` to the log and commit them, unless ``append_id`` was committed before."""
    if not append_id or set("=/:") & set(append_id):
        raise ValueError(f"{append_id!r} cannot be part of a file name")
    spark = records.sparkSession
    if append_id in committed_appends(spark, log_dir):
        return False
    attempt = f"append-{uuid.uuid4().hex}"
    records.write.parquet(f"{log_dir}/{attempt}")
    commit, files = file_system(spark, f"{log_dir}/{_COMMITS}/{append_id}{_BETWEEN}{attempt}")
    out = files.create(commit, False)
    out.write(append_id.encode())
    out.close()
    return True


def read_append(spark: SparkSession, log_dir: str, append_id: str) -> DataFrame:
    """The records of one committed append."""
    return spark.read.parquet(f"{log_dir}/{committed_appends(spark, log_dir)[append_id]}")


def read_commits(spark: SparkSession, log_dir: str) -> DataFrame:
    """The list of commits as a stream: the id of each append, as ``value``, once it is committed."""
    return spark.readStream.text(f"{log_dir}/{_COMMITS}")


def read_committed(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """All committed records of the log; None when it has none."""
    folders = committed_appends(spark, log_dir).values()
    return spark.read.parquet(*(f"{log_dir}/{folder}" for folder in folders)) if folders else None


def publish_once(records: DataFrame, log_dir: str, append_id: str, topic: str, order: str, first_offset: int = 0) -> bool:
    """Append keyed records (record_key, payload) in the log's envelope, those of a key in the order of ``order``.

    Offsets go on after the last committed one, and are ``first_offset`` at least.  One
    writer at a time may publish to a topic.
    """
    spark = records.sparkSession
    log = read_committed(spark, log_dir)
    # Within a task positions rise, and all records of a key are in one task.
    sorted_records = records.repartition("record_key").sortWithinPartitions(order)
    offset = max(first_offset, next_offset(log) if log is not None else 0)
    return append_once(stamp_envelope(sorted_records, topic, offset), log_dir, append_id)
