"""Mix sources in the proportions of target weights.

Think of all sources as flowing at once, each at the speed of its weight; when one
runs out, the others go on in the same proportions.  A block may get a slot as soon
as its source's flow reaches it, and is due when the flow has passed it.  Giving every
slot to the waiting block that is due first keeps each source within one block of
its flow at every moment, however long the schedule is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.file_order import FILE, ROW, from_files, in_order
from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

BLOCK_BYTES = 1 << 16
RUN_ROWS = 4096
#: A task schedules so many slots at a time.
PERIOD_SLOTS = 1 << 18
#: Times closer than this to a whole slot count as whole.
ROUNDING = 1e-6


class Flow(NamedTuple):
    """All sources flowing at once: ``times`` are the slots filled when a source of weight 1 has flowed for ``reach`` blocks."""

    blocks: np.ndarray
    weights: np.ndarray
    reach: np.ndarray
    times: np.ndarray


def flow_of(blocks: np.ndarray, weights: np.ndarray) -> Flow:
    """The flow of sources with so many blocks each; sources without a positive weight come last."""
    weights = np.where(weights > 0, weights, 1e-9 * np.min(weights[weights > 0], initial=1))
    ends = blocks / weights
    order = np.argsort(ends)
    later = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)[: len(blocks)]
    return Flow(blocks, weights, np.append(0, ends[order]), np.append(0, np.cumsum(blocks[order]) + ends[order] * later))


def slot_sources(flow: Flow, had: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The source that gets each slot from ``start`` to ``stop``, if each source has had ``had`` blocks before."""
    blocks, weights, reach, times = flow
    reached = np.minimum(np.ceil(weights * np.interp(stop, times, reach) - ROUNDING).astype(np.int64), blocks)
    count = np.maximum(reached - had, 0)
    source = np.repeat(np.arange(len(blocks)), count)
    block = np.arange(len(source)) + np.repeat(had + count - np.cumsum(count), count)
    release = np.floor(np.interp(block / weights[source], reach, times) + ROUNDING)
    due = np.ceil(np.interp((block + 1) / weights[source], reach, times) - ROUNDING).astype(np.int64)
    by_release = np.argsort(release, kind="stable")
    releases, entries = release[by_release].tolist(), (due * len(blocks) + source)[by_release].tolist()
    waiting: list[int] = []
    at, given = 0, []
    for slot in range(start, stop):
        while at < len(entries) and (releases[at] <= slot or not waiting):
            heapq.heappush(waiting, entries[at])
            at += 1
        given.append(heapq.heappop(waiting) % len(blocks))
    return np.array(given, np.int64)


def periods(flow: Flow, slots: int = PERIOD_SLOTS) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of each period of slots, and the blocks that each source has had before it."""
    total, had = int(flow.blocks.sum()), np.zeros(len(flow.blocks), np.int64)
    for start in range(0, total, slots):
        stop = min(start + slots, total)
        yield start, stop, had
        had = had + np.bincount(slot_sources(flow, had, start, stop), minlength=len(had))


def period_blocks(flow: Flow, start: int, stop: int, had: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, number and slot of each block that gets a slot from ``start`` to ``stop``."""
    source = slot_sources(flow, had, start, stop)
    slot = np.argsort(source, kind="stable")
    source = source[slot]
    return source, had[source] + np.arange(len(source)) - np.searchsorted(source, source), start + slot


def _schedule(spark: SparkSession, keys: list[int], flow: Flow) -> DataFrame:
    """The slot of every block of every source; tasks schedule one period after another from what was given before it."""
    names = np.array(keys, np.int64)

    def blocks(batches):
        for batch in batches:
            for row in batch.to_pylist():
                source, block, slot = period_blocks(flow, row["start"], row["stop"], np.array(row["had"], np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(names[source]), pa.array(block), pa.array(slot)], names=["__key", "block", "slot"])

    starts = spark.createDataFrame([(start, stop, had.tolist()) for start, stop, had in periods(flow)], "start bigint, stop bigint, had array<bigint>")
    return cut_lineage(starts.mapInArrow(blocks, "__key bigint, block bigint, slot bigint"), "schedule")


def target_shares(sizes: dict[str | None, int], weights: dict[str, float]) -> np.ndarray:
    """The share of each source: that in ``weights``, or its part of what these leave over, by the root of its size."""
    roots = {source: size**0.5 for source, size in sizes.items() if source not in weights}
    left = max(0.0, 1 - sum(weights.values()))
    return np.array([weights[source] if source in weights else left * roots[source] / sum(roots.values()) for source in sizes], float)


def _sized_runs(rows: DataFrame) -> DataFrame:
    """For each source and run of rows, the bytes of the source before it."""
    runs = rows.groupBy("__key", "__file", "__run").agg(F.sum("__size").alias("bytes"), F.first("__path").alias("path"), F.first("__source").alias("source"))
    before = Window.partitionBy("__key").orderBy(in_order(F.col("path")), "__run").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))


def _mixed(docs: DataFrame, weights: dict[str, float] | None, source_col: str, text_col: str, keep: tuple[str, ...], block_bytes: int) -> DataFrame:
    """Every row's block, slot and offset, beside a struct of the columns ``keep``."""
    docs = from_files(docs)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("__doc"), F.col(source_col).alias("__source"), F.xxhash64(source_col).alias("__key"), size.alias("__size"),
        F.col(FILE).alias("__path"), F.xxhash64(FILE).alias("__file"), F.col(ROW).alias("__row"), F.floor(F.col(ROW) / RUN_ROWS).alias("__run"),
    )
    runs = cut_lineage(_sized_runs(rows.drop("__doc")), "source_runs")
    totals = runs.groupBy("__key").agg(F.first("source").alias("source"), F.sum("bytes").alias("bytes")).orderBy("source").collect()
    blocks = np.array([-(-r.bytes // block_bytes) for r in totals], np.int64)
    target = target_shares({r.source: r.bytes for r in totals}, weights or {})
    slots = _schedule(docs.sparkSession, [r["__key"] for r in totals], flow_of(blocks, target))

    # Each run of rows takes the slots of the blocks that it reaches into, so the rows themselves move only once.
    run = ["__key", "__file", "__run"]
    first, last = (F.floor(c / block_bytes) for c in (F.col("before"), F.col("before") + F.col("bytes") - 1))
    reached = runs.select(*run, "before", F.explode(F.sequence(first, last)).alias("block")).join(slots, ["__key", "block"])
    reached = reached.groupBy(*run, "before").agg(F.array_sort(F.collect_list("slot")).alias("__slots"))

    begin = F.col("before") + F.sum("__size").over(Window.partitionBy(*run).orderBy("__row")) - F.col("__size")
    placed = join_hot_keys(rows.drop("__path", "__source"), reached, run).withColumn("__begin", begin)
    placed = placed.withColumn("block", F.floor(F.col("__begin") / block_bytes))
    slot = F.get("__slots", (F.col("block") - F.floor(F.col("before") / block_bytes)).cast("int"))
    return placed.select("__doc", "block", slot.alias("slot"), F.pmod("__begin", F.lit(block_bytes)).alias("offset"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source", text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id", "source"), block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` of every row with its ``block``, ``slot`` and ``offset`` in the mixed order.

    Sorting by ``slot`` and ``offset`` mixes the sources: after every slot, each has had
    its share of blocks to within one block.  When a source runs out, the others share
    its slots in proportion to their weights.  A row belongs to the block in which it
    begins.  Sources are a configuration-sized set: their totals pass through the driver,
    and what each has had before every period of slots.  ``weights`` name the target shares of sources, from 0 to 1; the others split what is left over in
    proportion to the square roots of their sizes, and come last if nothing is.  A null source is a source
    of its own; a null text has one byte.
    """
    return _mixed(docs, weights, source_col, text_col, keep, block_bytes).select("__doc.*", "block", "slot", "offset")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` in the mixed order, columns unchanged: writing the result keeps the order across its files."""
    mixed = _mixed(docs, weights, source_col, text_col, tuple(docs.columns), BLOCK_BYTES)
    return mixed.repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset").select("__doc.*")
