"""The keyed record log: reading it in batch or as a stream, and publishing to it.

The default log is a folder of Parquet files whose rows carry the envelope of
a message log export (key, value, topic, partition, offset, time).  Reading
it as a stream delivers every stored row once, in the order files arrive, and
a streaming checkpoint records which files were read.

A message broker can be used instead by passing ``format="kafka"`` and the
usual ``kafka.*`` options; Spark's Kafka connector must then be on the class
path.  Its envelope columns are renamed to the stored names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import CELL_LOG
from tessera.workspace import path_exists

# Kafka connector column names and the stored envelope names they map to.
KAFKA_ENVELOPE = {"key": "record_key", "value": "payload", "topic": "topic", "partition": "log_partition",
                  "offset": "log_offset", "timestamp": "log_time", "timestampType": "time_type"}

LOG_COLUMNS = [f.name for f in CELL_LOG.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_ENVELOPE.items()]).select(*LOG_COLUMNS)


def _file_source(path: str) -> tuple[str, dict[str, str]]:
    """Folder and options for a log stored as one Parquet file or a folder of them."""
    if path.endswith(".parquet") and os.path.isfile(path):
        return os.path.dirname(path) or ".", {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def read_log(spark: SparkSession, path: str | None = None, format: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Read the whole log in batch, every stored row as stored."""
    if format == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        return _from_kafka(reader.options(**(options or {})).load())
    return spark.read.schema(CELL_LOG).options(**(options or {})).parquet(path).select(*LOG_COLUMNS)


def read_log_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                    options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the log from its earliest records as a streaming DataFrame."""
    if format == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return _from_kafka(reader.options(**(options or {})).load())
    folder, extra = _file_source(path)
    reader = spark.readStream.schema(CELL_LOG).options(**extra).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_log(records: DataFrame, path: str, mode: str = "append", format: str = "parquet",
              options: dict[str, str] | None = None) -> None:
    """Write keyed records to the log and return only when every write succeeded.

    A Spark write job either commits all its tasks or fails as a whole, so a
    failed task never leaves a partial file visible to readers.
    """
    if format == "kafka":
        (records.select(F.col("record_key").alias("key"), F.col("payload").alias("value"),
                        *([F.col("topic")] if "topic" in records.columns else []))
         .write.format("kafka").options(**(options or {})).save())
        return
    records.write.mode(mode).options(**(options or {})).parquet(path)


def next_offset(log: DataFrame) -> int:
    """One past the largest offset in the log (0 for an empty log)."""
    row = log.agg(F.max("log_offset").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def stamp_envelope(records: DataFrame, topic: str, base_offset: int, partitions: int = 32) -> DataFrame:
    """Give keyed records (record_key, payload) the log envelope for appending.

    The partition is a hash of the key, so a key always lands in the same
    partition.  Offsets start at ``base_offset`` and increase within the
    write; log_time is the append time (time_type 1).
    """
    return records.select(
        "record_key", "payload",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("record_key"), F.lit(partitions)).cast("int").alias("log_partition"),
        (F.lit(base_offset).cast("long") + F.monotonically_increasing_id()).alias("log_offset"),
        F.current_timestamp().alias("log_time"),
        F.lit(1).cast("int").alias("time_type"),
    )


def publish_table(records: DataFrame, path: str, topic: str, format: str = "parquet",
                  options: dict[str, str] | None = None, partitions: int = 32) -> None:
    """Publish a bounded set of keyed records (record_key, payload) to the log.

    Offsets continue after the log's current end; the write commits as a
    whole or fails, so a failed publish leaves nothing half-written.
    """
    spark = records.sparkSession
    base = 0
    if format != "kafka" and path_exists(spark, path):
        base = next_offset(read_log(spark, path))
    write_log(stamp_envelope(records, topic, base, partitions), path, mode="append", format=format, options=options)
