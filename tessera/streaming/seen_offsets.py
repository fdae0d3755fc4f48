"""Which log positions a stream has seen, kept as ranges of offsets.

A log partition that was read without gaps needs one range for each chunk of offsets, not a
row for each record, so the state stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import floor_long
from tessera.operators.changelog import LOG_POSITION
from tessera.streaming.change_table import read_current, write_changes

#: A chunk's records and ranges are handled in one task.
CHUNK_OFFSETS = 1 << 20
CHUNK = ["topic", "log_partition", "chunk"]


def unseen_records(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One record for each position of ``batch`` that lies in no range of ``seen``."""
    records = batch.dropDuplicates(list(LOG_POSITION)).withColumn("chunk", floor_long("log_offset", CHUNK_OFFSETS))
    if seen is None:
        return records.drop("chunk")
    ranges = seen.join(records.select(*CHUNK).distinct(), CHUNK, "left_semi").select(*CHUNK, F.explode("ranges").alias("range"))
    ranges = ranges.select(*CHUNK, F.col("range.first").alias("log_offset"), F.col("range.end").alias("seen_to"))
    # Ranges do not overlap, so a record is in one if the last range before it has not ended.
    order = Window.partitionBy(*CHUNK).orderBy("log_offset", F.col("seen_to").isNull())
    marked = records.unionByName(ranges, allowMissingColumns=True).withColumn("covered_to", F.max("seen_to").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.where(F.col("seen_to").isNull() & (F.col("covered_to").isNull() | (F.col("covered_to") <= F.col("log_offset")))).drop("chunk", "seen_to", "covered_to")


def with_ranges(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """All ranges of the chunks that ``records`` lie in, once these are seen too."""
    parts = records.select("topic", "log_partition", floor_long("log_offset", CHUNK_OFFSETS).alias("chunk"), F.col("log_offset").alias("first"), (F.col("log_offset") + 1).alias("end"))
    if seen is not None:
        touched = seen.join(parts.select(*CHUNK).distinct(), CHUNK, "left_semi")
        parts = parts.unionByName(touched.select(*CHUNK, F.inline("ranges")))
    order = Window.partitionBy(*CHUNK).orderBy("first")
    begins = F.coalesce(F.col("first") > F.lag("end").over(order), F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("long")).withColumn("number", F.sum("begins").over(order))
    ranges = numbered.groupBy(*CHUNK, "number").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return ranges.groupBy(*CHUNK).agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("ranges"))


def new_records(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """The records of a micro-batch at positions that no earlier batch had; a replayed batch gives the same ones."""
    return unseen_records(batch, read_current(batch.sparkSession, state_dir, CHUNK, before=batch_id))


def remember(records: DataFrame, batch_id: int, state_dir: str) -> None:
    """Count the records of a micro-batch as seen from the next batch on."""
    write_changes(with_ranges(records, read_current(records.sparkSession, state_dir, CHUNK, before=batch_id)), state_dir, batch_id, CHUNK)
