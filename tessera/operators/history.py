"""The past of a keyed log: its table at many read positions, and the versions of every key.

Both operators reduce the log before anything is compared or joined.  A log holds
``keys``, ``log_partition``, ``log_offset`` and a nullable struct ``state``; a null
state means that the key is absent from that record on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import floor_long
from tessera.operators.ordered import null_safe_differs
from tessera.workspace import cut_lineage

#: A read position before and one after every offset.
NOTHING_READ, ALL_READ = -(1 << 62), 1 << 62
#: Offsets per chunk of a key.  A large chunk still fits in a task and keeps the table of chunks small.
CHUNK_OFFSETS = 1 << 22


def states_at_positions(log: DataFrame, positions: DataFrame, keys: Sequence[str] = ("record_key",)) -> DataFrame:
    """For every key and reader whose views of the log may differ, the state that the reader saw and the newest one.

    ``positions`` has one row per ``reader`` and ``log_partition`` with ``committed``, the
    next offset to read; a partition without one is unread.  Adds ``reader``, ``old``
    and ``new`` to the keys; both states are null where the key is absent.

    The positions of a partition cut its offsets into intervals.  Only the last record
    of each key and interval is kept, by an aggregate with a map-side step, so a key has
    at most one more row per partition than there are readers.  A reader then finds its
    state as the one row whose interval was the last it had read.
    """
    keys = list(keys)
    cuts = positions.groupBy("log_partition").agg(F.collect_set("committed").alias("cuts"))
    # A record is seen by the readers that stand at `seen_from` or later.
    seen_from = F.coalesce(F.array_min(F.filter("cuts", lambda c: c > F.col("log_offset"))), F.lit(ALL_READ))
    order = F.struct("log_offset", "log_partition")
    last = log.join(cuts, "log_partition", "left").groupBy(*keys, "log_partition", seen_from.alias("seen_from")).agg(
        F.max_by(F.struct(order.alias("order"), "state"), order).alias("last"))

    of_key = Window.partitionBy(*keys)
    in_order = Window.partitionBy(*keys, "log_partition").orderBy("seen_from")
    last = last.select(
        *keys, "log_partition", "seen_from", "last",
        F.lead("seen_from", 1, ALL_READ + 1).over(in_order).alias("until"), F.row_number().over(in_order).alias("number"),
        F.max_by("last.state", "last.order").over(of_key).alias("new"),
        (F.min("log_partition").over(of_key) == F.max("log_partition").over(of_key)).alias("in_one_partition"),
    )
    # Before its first record a key is absent.
    absent = F.struct(F.lit(NOTHING_READ).alias("seen_from"), F.col("seen_from").alias("until"), F.lit(None).cast(last.schema["last"].dataType).alias("last"))
    present = F.struct("seen_from", "until", "last")
    views = last.select(*keys, "log_partition", "new", "in_one_partition", F.explode(
        F.when(F.col("number") == 1, F.array(absent, present)).otherwise(F.array(present))).alias("view"))
    # In the usual case of one partition, equal states need no reader.
    views = views.where(~F.col("in_one_partition") | null_safe_differs(F.col("view.last.state"), F.col("new")))

    everywhere = positions.select("reader").distinct().crossJoin(log.select("log_partition").distinct())
    readers = everywhere.join(positions, ["reader", "log_partition"], "left").select(
        F.col("reader"), F.col("log_partition").alias("read_partition"), F.coalesce("committed", F.lit(NOTHING_READ)).alias("committed"))
    seen = views.join(readers, (F.col("log_partition") == F.col("read_partition"))
                      & (F.col("committed") >= F.col("view.seen_from")) & (F.col("committed") < F.col("view.until")))
    return seen.groupBy(*keys, "reader").agg(F.max_by("view.last.state", "view.last.order").alias("old"), F.first("new").alias("new"))


def version_history(log: DataFrame, keys: Sequence[str] = ("record_key",), content: Sequence[str] = (),
                    chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Runs of equal states of each key, with the time from which and until which they held.

    One row per run with a state: the keys, ``version`` (counted from 1), ``state``, the
    columns ``content`` of its first record, ``valid_from`` and ``valid_to``, which is null
    for the newest run.  A record holds from the latest ``log_time`` of its key so far, so
    time never runs back.  Rows at one position must be copies.

    A key is scanned in chunks of ``chunk_offsets`` offsets.  A table of one row per key and
    chunk carries the state, the latest time and the number of versions across them, so a
    key that holds a large part of the log is spread over many tasks.
    """
    keys, content = list(keys), list(content)
    part, at = [*keys, "chunk"], ["log_offset", "log_partition"]
    rows = log.select(*keys, *at, "log_time", F.struct("state").alias("now"), *content).dropDuplicates([*keys, *at])
    rows = rows.withColumn("chunk", floor_long("log_offset", chunk_offsets))
    scan, chunks = Window.partitionBy(*part).orderBy(*at), Window.partitionBy(*keys).orderBy("chunk")
    so_far, earlier = scan.rowsBetween(Window.unboundedPreceding, 0), chunks.rowsBetween(Window.unboundedPreceding, -1)

    summary = rows.groupBy(*part).agg(F.max_by("now", F.struct(*at)).alias("now"), F.max("log_time").alias("latest"))
    carried = summary.select(*part, F.lag("now").over(chunks).alias("carried"), F.max("latest").over(earlier).alias("carried_time"))
    scanned = rows.withColumns({"before": F.lag("now").over(scan), "time": F.max("log_time").over(so_far)})
    possible = scanned.where(F.col("before").isNull() | null_safe_differs(F.col("before.state"), F.col("now.state")))
    starts = possible.join(carried, part).withColumn("before", F.coalesce("before", "carried"))
    starts = starts.where(F.col("before").isNull() | null_safe_differs(F.col("before.state"), F.col("now.state")))
    starts = cut_lineage(starts.select(*part, *at, F.col("now.state").alias("state"), F.greatest("time", "carried_time").alias("valid_from"), *content), "version_starts")

    has_state = F.col("state").isNotNull().cast("long")
    summary = starts.groupBy(*part).agg(F.sum(has_state).alias("versions"), F.min("valid_from").alias("first"))
    carried = summary.select(*part, F.coalesce(F.sum("versions").over(earlier), F.lit(0)).alias("versions"), F.lead("first").over(chunks).alias("next_first"))
    return starts.join(carried, part).select(
        *keys, (F.col("versions") + F.sum(has_state).over(so_far)).alias("version"), "state", *content, "valid_from",
        F.coalesce(F.lead("valid_from").over(scan), "next_first").alias("valid_to"),
    ).where(F.col("state").isNotNull())

