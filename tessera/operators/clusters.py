"""Connected clusters of touching cells (8-connectivity).

Label propagation over single cells needs as many shuffles as the widest
cluster is long.  Instead the work is split in two:

1. Inside each tile (at most ``4**tile_bits`` cells, so a unit of work is
   bounded however the cells cluster) touching cells are joined into local
   components, labelled by their smallest cell.  Tiles are hash-partitioned
   and sorted, and one vectorised pandas call handles a partition's tiles.
2. Local components that touch across a tile border form a much smaller
   graph, whose connected components are the clusters.

A cluster's label is its smallest cell by (x, y); its size is summed from the
local components, so no step ever groups all cells of a big cluster together.

Cells can lie in layers, such as the generations of a grid: only cells of one layer touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import checked_add, tile_of
from tessera.operators.components import components
from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

LOCAL_SCHEMA = "layer long, x long, y long, lx long, ly long"
TILE = ["layer", "tx", "ty"]
LONG_MAX, LONG_MIN = np.iinfo(np.int64).max, np.iinfo(np.int64).min
# Tiles of 128 x 128 coordinates: at most 16384 cells per local union-find.
CLUSTER_TILE_BITS = 7
# Half of the 8 neighbour offsets; with union-find, checking these suffices.
HALF_OFFSETS = [(1, -1), (1, 0), (1, 1), (0, 1)]


def local_components(pdf: pd.DataFrame) -> pd.DataFrame:
    """Components of touching cells within each tile, each labelled by its smallest cell.

    ``pdf`` holds whole tiles (columns layer, x, y, tx, ty).  Vectorised: edges come
    from merging the cells with their shifted copies inside the same tile,
    and labels settle by min-label propagation with pointer jumping.
    """
    cells = pdf[["x", "y", *TILE]].sort_values(["x", "y"]).reset_index(drop=True)
    n = len(cells)
    xs, ys = cells["x"].to_numpy(dtype=np.int64), cells["y"].to_numpy(dtype=np.int64)
    if n and (xs.max() == LONG_MAX or xs.min() == LONG_MIN or ys.max() == LONG_MAX or ys.min() == LONG_MIN):
        raise ArithmeticError("ARITHMETIC_OVERFLOW: coordinate leaves the 64-bit range")
    indexed = cells.assign(i=np.arange(n, dtype=np.int64))
    src, dst = [], []
    for dx, dy in HALF_OFFSETS:
        shifted = indexed.assign(x=xs + dx, y=ys + dy)
        pairs = shifted.merge(indexed, on=["x", "y", *TILE], suffixes=("_a", "_b"))
        src.append(pairs["i_a"].to_numpy())
        dst.append(pairs["i_b"].to_numpy())
    src, dst = np.concatenate(src), np.concatenate(dst)
    labels = np.arange(n, dtype=np.int64)
    while len(src):
        low = np.minimum(labels[src], labels[dst])
        updated = labels.copy()
        np.minimum.at(updated, src, low)
        np.minimum.at(updated, dst, low)
        updated = updated[updated]
        if np.array_equal(updated, labels):
            break
        labels = updated
    # Rows are sorted by (x, y), so the smallest index of a component is its smallest cell.
    return pd.DataFrame({"layer": cells["layer"], "x": xs, "y": ys, "lx": xs[labels], "ly": ys[labels]})


def components_of_sorted_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run ``local_components`` over a partition whose rows arrive sorted by tile.

    Complete tiles are processed batch by batch; only the last, possibly
    unfinished tile is carried into the next batch, so memory stays within a
    batch plus one tile.
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        in_last = (pdf[TILE] == pdf[TILE].iloc[-1]).all(axis=1)
        carry = pdf[in_last]
        if (~in_last).any():
            yield local_components(pdf[~in_last])
    if carry is not None and not carry.empty:
        yield local_components(carry)


def layered_clusters(cells: DataFrame, layer: str, tile_bits: int = CLUSTER_TILE_BITS) -> DataFrame:
    """Label each distinct cell (``layer``, x, y) with its cluster's smallest cell and the cluster size.

    Columns: the layer, x, y, cluster_x, cluster_y, cluster_size.
    """
    g = cells.select(F.col(layer).cast("long").alias("layer"), "x", "y", tile_of("x", tile_bits).alias("tx"), tile_of("y", tile_bits).alias("ty"))
    local = g.repartition(*TILE).sortWithinPartitions(*TILE).mapInPandas(components_of_sorted_tiles, LOCAL_SCHEMA)
    local = cut_lineage(local, "cluster-local")
    part = F.struct("layer", F.col("lx").alias("x"), F.col("ly").alias("y"))

    # Only cells on the first or last row or column of their tile can touch
    # another tile, so only those are fanned out and joined.
    side = 1 << tile_bits
    on_border = (F.pmod("x", F.lit(side)).isin(0, side - 1) | F.pmod("y", F.lit(side)).isin(0, side - 1))
    border = local.where(on_border).select("layer", "x", "y", part.alias("part"))
    offsets = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                        for dx, dy in HALF_OFFSETS])
    fan = border.select("*", F.inline(offsets)).select(
        "layer", checked_add("x", "dx").alias("nx"), checked_add("y", "dy").alias("ny"), F.col("part").alias("node"), "x", "y")
    crossing = fan.where((tile_of("nx", tile_bits) != tile_of("x", tile_bits))
                         | (tile_of("ny", tile_bits) != tile_of("y", tile_bits)))
    other = border.select("layer", F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("part").alias("peer"))
    roots = components(crossing.join(other, ["layer", "nx", "ny"]).select("node", "peer"))

    parts = local.groupBy("layer", "lx", "ly").agg(F.count(F.lit(1)).alias("cells")).withColumn("node", part)
    parts = parts.join(roots, "node", "left").select("layer", "lx", "ly", "cells", F.coalesce("root", "node").alias("label"))
    sizes = parts.groupBy("label").agg(F.sum("cells").alias("cluster_size"))
    parts = join_hot_keys(parts, sizes, ["label"]).select("layer", "lx", "ly", "label", "cluster_size")
    return join_hot_keys(local, parts, ["layer", "lx", "ly"]).select(
        F.col("layer").alias(layer), "x", "y", F.col("label.x").alias("cluster_x"), F.col("label.y").alias("cluster_y"), "cluster_size")


def cell_clusters(cells: DataFrame, tile_bits: int = CLUSTER_TILE_BITS) -> DataFrame:
    """Label each distinct cell (x, y) with its cluster's smallest cell and the cluster size.

    Columns: x, y, cluster_x, cluster_y, cluster_size.
    """
    return layered_clusters(cells.select(F.lit(0).alias("layer"), "x", "y"), "layer", tile_bits).drop("layer")


def cluster_tracks(cells: DataFrame) -> DataFrame:
    """Follow the clusters of a grid through its generations.

    ``cells`` holds distinct (generation, x, y).  Clusters of neighbouring generations are
    linked if they share a coordinate, and a track is all clusters that links connect.
    One row per cluster: generation, x and y (its smallest cell), cells, the numbers of
    ``predecessors`` and ``successors``, and ``track_generation``, ``track_x`` and
    ``track_y``, the track's first cluster.
    """
    labelled = cut_lineage(layered_clusters(cells, "generation"), "clusters")
    cluster = F.struct("generation", F.col("cluster_x").alias("x"), F.col("cluster_y").alias("y"))
    members = labelled.select("generation", "x", "y", cluster.alias("node"))
    after = members.select((F.col("generation") - 1).alias("generation"), "x", "y", F.col("node").alias("peer"))
    links = cut_lineage(members.join(after, ["generation", "x", "y"]).select("node", "peer").distinct(), "cluster-links")

    clusters = labelled.where("x = cluster_x and y = cluster_y").select(cluster.alias("node"), F.col("cluster_size").alias("cells"))
    successors = links.groupBy("node").agg(F.count("*").alias("successors"))
    predecessors = links.groupBy(F.col("peer").alias("node")).agg(F.count("*").alias("predecessors"))
    tracked = clusters.join(predecessors, "node", "left").join(successors, "node", "left").join(components(links), "node", "left")
    first = F.coalesce("root", "node")
    return tracked.select(
        "node.generation", "node.x", "node.y", "cells", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("predecessors", "successors")),
        first["generation"].alias("track_generation"), first["x"].alias("track_x"), first["y"].alias("track_y"))
