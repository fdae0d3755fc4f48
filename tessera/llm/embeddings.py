"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are spread over the sphere; a vector belongs to every filter
whose direction it is close enough to, and near-duplicate vectors share filters.
The directions of a code are all combinations of two codebooks, one for each half
of a randomly rotated space, so that the filters of a vector are found from the
scores of its halves without looking at every direction.  Vectors that share a
filter are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import LINKS_SQL, link_batch, linked_classes, pair_cells, whole_groups
from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

THRESHOLD = 0.95
#: Twelve codes of three filters each let a pair at the threshold meet 9,995 times in 10,000.
CODES = 12
FILTERS_PER_CODE = 3
#: Directions per vector in a code; fewer make the caps wider and the groups larger.
VECTORS_PER_DIRECTION = 16
SCORED_ROWS = 1024


def cap_height(dims: int, share: float) -> float:
    """The cosine that a random direction reaches with a fixed one in ``share`` of all cases."""
    x = np.linspace(1, -1, 400_001)
    density = np.maximum(1 - x * x, 0) ** ((dims - 3) / 2) if dims > 2 else np.ones_like(x)
    reached = np.cumsum(density)
    return float(x[np.searchsorted(reached / reached[-1], min(share, 1.0))])


@lru_cache(maxsize=2 * CODES)
def product_code(number: int, dims: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the unit codewords of its two halves."""
    random = np.random.default_rng((number, dims, words))
    rotation = np.linalg.qr(random.normal(size=(dims, dims)))[0]
    first, second = (random.normal(size=(words, width)) for width in (dims // 2, dims - dims // 2))
    return rotation, first / np.linalg.norm(first, axis=1, keepdims=True), second / np.linalg.norm(second, axis=1, keepdims=True)


def unit_vectors(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are filled up with zeros."""
    flat, offsets = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy())))
    lengths = np.diff(offsets)
    out = np.zeros((len(vectors), dims))
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(offsets[:-1], lengths)] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def filters_of(units: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filters of all vectors: every direction above the cap, and at least the closest of each code."""
    dims = units.shape[1]
    least = sqrt(2) * cap_height(dims, FILTERS_PER_CODE / words**2)
    rows, filters = [], []
    for start in range(0, len(units), SCORED_ROWS):
        for number in range(CODES):
            rotation, first, second = product_code(number, dims, words)
            turned = units[start : start + SCORED_ROWS] @ rotation
            a, b = turned[:, : dims // 2] @ first.T, turned[:, dims // 2 :] @ second.T
            best_a, best_b = a.max(1, keepdims=True), b.max(1, keepdims=True)
            bar = np.minimum(least, best_a + best_b - 1e-12)
            row_a, word_a = np.nonzero(a >= bar - best_b)
            row_b, word_b = np.nonzero(b >= bar - best_a)
            per_row = np.bincount(row_b, minlength=len(turned))
            first_b = np.cumsum(per_row) - per_row
            repeats = per_row[row_a]
            i = np.repeat(np.arange(len(row_a)), repeats)
            j = np.arange(len(i)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first_b[row_a[i]]
            above = a[row_a[i], word_a[i]] + b[row_b[j], word_b[j]] >= bar[row_a[i], 0]
            rows.append(row_a[i[above]] + start)
            filters.append((number * words + word_a[i[above]]) * words + word_b[j[above]])
    return (np.concatenate(rows), np.concatenate(filters)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def cap_filters(vector: Column, dims: int, words: int) -> Column:
    """Array of the filters of a vector, in ascending order."""

    @F.arrow_udf("array<bigint>")
    def decode(vectors: pa.Array) -> pa.Array:
        rows, filters = filters_of(unit_vectors(vectors, dims), words)
        order = np.lexsort((filters, rows))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[order], np.arange(len(vectors) + 1)), pa.int32()), pa.array(filters[order]))

    return decode(vector)


def _first_shared(filters: list[np.ndarray], current: int) -> np.ndarray:
    """Which pairs share no filter before ``current``."""
    earlier = [f[f < current] for f in filters]
    names, number = np.unique(np.concatenate(earlier), return_inverse=True)
    rows = np.repeat(np.arange(len(filters)), [len(f) for f in earlier])
    common = np.flatnonzero(np.bincount(number, minlength=len(names)) > 1)
    column = np.full(len(names), -1)
    column[common] = np.arange(len(common))
    has = column[number] >= 0
    table = np.zeros((len(filters), len(common)), np.float32)
    table[rows[has], column[number[has]]] = 1
    return table @ table.T == 0


def _close_vectors(batches, dims: int, threshold: float):
    """Exact comparison of the vectors of each cell; a pair counts in the first filter it shares."""
    for table in whole_groups(batches, "cell"):
        cells, nodes, copies, side, across, current = (table[c].to_numpy() for c in ("cell", "node", "copies", "side", "across", "filter"))
        units = unit_vectors(table["vector"].chunk(0), dims)
        filters = table["filters"].chunk(0)
        bounds = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            group = slice(start, end)
            close = np.triu(units[group] @ units[group].T >= threshold, 1)
            if across[start]:
                close &= side[group, None] != side[None, group]
            involved = np.flatnonzero(close.any(0) | close.any(1))
            if len(involved):
                lists = [filters[int(start + i)].values.to_numpy() for i in involved]
                i, j = np.nonzero(close[np.ix_(involved, involved)] & _first_shared(lists, current[start]))
                left.append(involved[i] + start)
                right.append(involved[j] + start)
        left, right = np.concatenate(left), np.concatenate(right)
        if len(left):
            yield link_batch(nodes, copies, left, right)


def similar_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Component and number of links of every vector; two vectors are linked when their cosine reaches ``threshold``.

    One row per input row: the id, ``n_links`` (other vectors linked directly, equal
    ones included), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is the row's own id).  Vectors that are null, zero or empty, or hold
    a null, infinite or undefined component, are linked with nothing.  Other columns
    are ignored.
    """
    vectors = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = F.coalesce(finite, F.lit(False))
    classes = vectors.where(valid).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("best"))
    classes = cut_lineage(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count, longest = classes.agg(F.count("*"), F.max(F.size("vector"))).head()
    dims = max(4, longest or 0)
    words = max(8, ceil(sqrt(count / VECTORS_PER_DIRECTION)))

    decoded = cut_lineage(classes.select("node", "copies", "vector", cap_filters(F.col("vector"), dims, words).alias("filters")), "filters")
    cells = pair_cells(decoded.select("node", F.explode("filters").alias("filter")), "filter", "node")
    compared = cells.join(decoded, "node").repartition("cell").sortWithinPartitions("cell")
    links = cut_lineage(compared.mapInArrow(lambda batches: _close_vectors(batches, dims, threshold), LINKS_SQL), "links")

    linked = join_hot_keys(vectors.where(valid), linked_classes(classes, links), ["vector"]).select("id", "n_links", F.col("group_best").alias("component_id"))
    alone = vectors.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
