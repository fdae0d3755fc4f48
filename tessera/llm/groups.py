"""Work on the rows of a key together, in bounded pieces, and classes of linked rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.operators.joins import join_hot_keys

CELL_ROWS = 512


def pair_cells(entries: DataFrame, key: str, member: str) -> DataFrame:
    """Split each key's members into cells, such that every two members of a key meet in exactly one.

    A key of up to CELL_ROWS members is one cell.  The members of a larger key
    are dealt into blocks of about that size, and each two blocks make a cell,
    so no task gets more than two blocks at a time.  Keys of one member are left
    out.  Adds ``cell`` and, as ``side``, the block of the member.
    """
    sizes = entries.groupBy(key).agg(F.count("*").alias("__members")).where("__members > 1")
    blocks = F.ceil(F.col("__members") / CELL_ROWS).cast("int")
    side = F.when(blocks > 1, F.pmod(F.xxhash64(member), blocks)).otherwise(0).cast("int")
    others = F.sequence(F.lit(0), F.col("__blocks") - 1)
    return (
        join_hot_keys(entries, sizes, [key])
        .withColumns({"__blocks": blocks, "side": side})
        .withColumn("__other", F.explode(others))
        .withColumn("cell", F.xxhash64(key, F.least("side", "__other"), F.greatest("side", "__other")))
        .withColumn("across", F.col("side") != F.col("__other"))
        .drop("__members", "__blocks", "__other")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join sorted record batches so that no group of equal keys is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].combine_chunks() if table[key].num_chunks != 1 else table[key].chunk(0)
        last = pc.index(keys, keys[-1]).as_py() if len(keys) else 0
        rest = table.slice(last)
        if last:
            yield table.slice(0, last).combine_chunks()
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def neighbours(keys: np.ndarray, longest: np.ndarray | None = None, sizes: np.ndarray | None = None, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal keys, in bounded portions; ``keys`` are sorted.

    With ``sizes``, which then ascend within a key, the second position of a pair
    has at most the size ``longest`` allows for the first.
    """
    left, right, held = [], [], 0
    near, distance = np.arange(len(keys)), 1
    while len(near := near[near + distance < len(keys)]):
        near = near[keys[near] == keys[near + distance]]
        if sizes is not None:
            near = near[sizes[near + distance] <= longest[near]]
        left.append(near)
        right.append(near + distance)
        held += len(near)
        if held >= most:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
        distance += 1
    if held:
        yield np.concatenate(left), np.concatenate(right)


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


LINKS_SQL = "node bigint, peer bigint, links bigint"


def link_batch(nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Links between positions of ``nodes`` in short: each linked node, a node it is joined to, and how many rows it links to."""
    links = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
    linked = np.flatnonzero(links)
    peers = nodes[local_roots(len(nodes), left, right)]
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(peers[linked]), pa.array(links[linked].astype(np.int64))], names=["node", "peer", "links"])


def linked_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with ``group_best``, the smallest ``best`` of all classes that links connect, and ``n_links`` of a row.

    ``classes`` has ``node``, ``copies`` and ``best``; the other copies of a row count as links.
    """
    roots = components(links).withColumnRenamed("root", "group")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = classes.join(roots, "node", "left").join(counted, "node", "left").withColumn("group", F.coalesce("group", "node"))
    best = members.groupBy("group").agg(F.min("best").alias("group_best"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return join_hot_keys(members, best, ["group"]).withColumn("n_links", n_links).drop("group", "links")
