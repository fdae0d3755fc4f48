"""Moving a keyed log to another number of partitions, with the positions of its readers.

A record's new partition depends on its key alone, and records keep their order, so
those of a key stay in order as long as they were in one partition before.  New offsets
count the records of a partition without gaps.  A reader's new position is its first
unread record: it may read some records again, but never misses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import floor_long

#: Old offsets that are numbered together; a small table carries the counts from one chunk to the next.
CHUNK_OFFSETS = 1 << 20
#: A read position after every offset.
ALL_READ = 1 << 62
OLD_POSITION = ("old_partition", "old_offset")


def repartition_log(log: DataFrame, partitions: int, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """``log`` with new values of ``log_partition`` and ``log_offset``, and the old ones as ``old_partition`` and ``old_offset``.

    ``log`` has one row per position.  The partition is the CRC-32 of the key modulo
    ``partitions``; within it, records are ordered by old offset, then old partition.
    Partitions are numbered in chunks of old offsets, so that none is ever one task.
    """
    moved = log.withColumnsRenamed(dict(zip(("log_partition", "log_offset"), OLD_POSITION, strict=True))).withColumns({
        "log_partition": (F.crc32("record_key") % partitions).cast("int"), "_chunk": floor_long("old_offset", chunk_offsets)})
    chunk = ["topic", "log_partition", "_chunk"]
    counts = moved.groupBy(*chunk).agg(F.count("*").alias("_records"))
    earlier = Window.partitionBy("topic", "log_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*chunk, F.coalesce(F.sum("_records").over(earlier), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy(*chunk).orderBy("old_offset", "old_partition")) - 1
    numbered = moved.withColumn("_number", number).join(starts, chunk)
    return numbered.withColumn("log_offset", F.col("_start") + F.col("_number")).select(*log.columns, *OLD_POSITION)


def carried_positions(moved: DataFrame, committed: DataFrame) -> DataFrame:
    """Positions of reader groups in a log that ``repartition_log`` has moved.

    ``committed`` has one row per ``group_id``, ``topic`` and old ``log_partition`` with
    ``committed_offset``, the next offset to read; a partition without one is unread.
    One row per group, topic that it reads, and new partition: ``committed_offset``, and
    ``reread``, how many records from there on the group has read before.

    The positions of all groups cut an old partition into intervals that a group has
    read whole or not at all.  Records are first reduced to one row per interval and new
    partition, and only these rows meet the groups.
    """
    cuts = committed.groupBy("topic", F.col("log_partition").alias("old_partition")).agg(F.collect_set("committed_offset").alias("cuts"))
    seen_from = F.coalesce(F.array_min(F.filter("cuts", lambda c: c > F.col("old_offset"))), F.lit(ALL_READ))
    intervals = moved.join(F.broadcast(cuts), ["topic", "old_partition"], "left").groupBy("topic", "log_partition", "old_partition", seen_from.alias("seen_from")).agg(
        F.count("*").alias("records"), F.min("log_offset").alias("first"))

    readers = committed.select("group_id", "topic").distinct()
    positions = committed.select("group_id", "topic", F.col("log_partition").alias("old_partition"), "committed_offset")
    views = intervals.join(readers, "topic").join(positions, ["group_id", "topic", "old_partition"], "left")
    read = F.coalesce(F.col("committed_offset") >= F.col("seen_from"), F.lit(False))
    found = views.groupBy("group_id", "topic", "log_partition").agg(
        F.min(F.when(~read, F.col("first"))).alias("unread"), F.sum("records").alias("records"), F.sum(F.when(read, F.col("records")).otherwise(0)).alias("read"))
    position = F.coalesce("unread", "records")
    return found.select("group_id", "topic", "log_partition", position.alias("committed_offset"), (F.col("read") - position).alias("reread"))
