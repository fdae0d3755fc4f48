"""Near duplicates by the Jaccard similarity of word shingles.

Each text gets MinHash values of its set of shingles.  Texts with equal sets
form one class.  Classes that agree on a band of values become candidates, and
each pair is compared value by value: once the posterior probability that its
similarity reaches the threshold falls below a tolerance, the pair is dropped.
What is left is verified on the whole sets.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.file_order import FILE, ROW, from_files
from tessera.llm.groups import LINKS_SQL, link_batch, linked_classes, neighbours, pair_cells, whole_groups
from tessera.llm.words import distinct_in_groups, in_slices, mix, shingles_of, words_of
from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: With 30 bands of 5 values, a pair at the threshold misses every band once in 150,000 times.
BANDS, BAND_VALUES = 30, 5
VALUES = BANDS * BAND_VALUES
STEP_VALUES = 30
TOLERANCE = 1e-6

_FACTORS = np.random.default_rng(5).integers(1 << 30, 1 << 32, (VALUES, 2), dtype=np.uint32) | np.uint32(1)
_SECOND = np.uint64(0xD6E8FEB86659FD93)
SKETCH_SQL = "struct<first: bigint, second: bigint, values: binary>"
_SKETCH = [pa.field("first", pa.int64()), pa.field("second", pa.int64()), pa.field("values", pa.binary())]


@lru_cache(maxsize=8)
def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that leave a pair its chance to reach the threshold.

    With a uniform prior, the similarity is at least t with the probability that
    a binomial of n + 1 trials of chance t has at most the observed matches.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def sketch_texts(texts: pa.Array) -> pa.Array:
    """Two checksums of each text's shingle set, and its MinHash values of 16 bits each; null without words."""
    shingles, bounds = distinct_in_groups(*shingles_of(*words_of(texts), SHINGLE_WORDS))
    filled = np.flatnonzero(np.diff(bounds))
    starts = bounds[filled]
    checks = [np.zeros(len(texts), np.uint64) for _ in range(2)]
    values = np.zeros((len(texts), VALUES), np.uint16)
    if len(filled):
        checks[0][filled] = np.add.reduceat(shingles, starts)
        checks[1][filled] = np.add.reduceat(mix(shingles ^ _SECOND), starts)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i, (factor, shift) in enumerate(_FACTORS):
            low = np.minimum.reduceat(short * factor + shift, starts)
            values[filled, i] = (low * np.uint32(0x9E3779B1)) >> np.uint32(16)
    rows = np.frombuffer(values.tobytes(), f"V{2 * VALUES}").tolist() if len(texts) else []
    columns = [pa.array(checks[0].view(np.int64)), pa.array(checks[1].view(np.int64)), pa.array(rows, pa.binary())]
    return pa.StructArray.from_arrays(columns, fields=_SKETCH, mask=pa.array(np.diff(bounds) == 0))


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, place, and sketch."""

    @F.arrow_udf(SKETCH_SQL)
    def sketch(texts: pa.Array) -> pa.Array:
        return in_slices(sketch_texts, texts)

    placed = docs.select(F.col(id_col).alias("id"), F.xxhash64(FILE).alias("file"), F.col(ROW).alias("row"), sketch(F.col(text_col)).alias("sketch"))
    return cut_lineage(placed.select("id", "file", "row", "sketch.*"), "sketches")


def _values_of(table: pa.Table) -> np.ndarray:
    column = table["values"].chunk(0)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _likely_pairs(batches, threshold: float, tolerance: float):
    """For each cell and class with a likely partner: the class and its partners of higher position."""
    for table in whole_groups(batches, "cell"):
        cells, nodes, band = (table[c].to_numpy() for c in ("cell", "node", "band"))
        side, across, values = table["side"].to_numpy(), table["across"].to_numpy(), _values_of(table)
        kept = []
        for left, right in neighbours(cells):
            met = (side[left] != side[right]) | ~across[left]
            left, right = left[met], right[met]
            matches = np.zeros(len(left), np.int32)
            for done in range(0, VALUES, STEP_VALUES):
                step = slice(done, done + STEP_VALUES)
                matches += (values[left, step] == values[right, step]).sum(1, dtype=np.int32)
                likely = matches >= fewest_matches(done + STEP_VALUES, threshold, tolerance)
                left, right, matches = left[likely], right[likely], matches[likely]
            agree = (values[left] == values[right]).reshape(-1, BANDS, BAND_VALUES).all(2)
            first = agree.argmax(1) == band[left]  # a pair that shares several bands counts in the first of them
            kept.append((left[first], right[first]))
        if not kept:
            continue
        left, right = np.concatenate([a for a, _ in kept]), np.concatenate([b for _, b in kept])
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        rows = np.unique(np.concatenate((left, right)))
        bounds = np.append(np.searchsorted(left, rows), len(left))
        partners = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(nodes[right]))
        yield pa.RecordBatch.from_arrays([pa.array(cells[rows]), pa.array(nodes[rows]), partners], names=["cell", "node", "partners"])


def _verified(batches, threshold: float):
    """Exact similarity of the likely pairs of each cell; per class its links, and a class it is joined to."""
    for table in whole_groups(batches, "cell"):
        cells, nodes, copies = (table[c].to_numpy() for c in ("cell", "node", "copies"))
        shingles, bounds = distinct_in_groups(*shingles_of(*words_of(table["text"].chunk(0)), SHINGLE_WORDS))
        sizes = np.diff(bounds)
        names, shingles = np.unique(shingles, return_inverse=True)
        partners = table["partners"].chunk(0)
        flags = np.zeros(len(names), bool)
        groups = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
        left, right = [], []
        for start, end in zip(groups[:-1], groups[1:], strict=True):
            at = dict(zip(nodes[start:end].tolist(), range(start, end), strict=True))
            for i in range(start, end):
                others = np.array([at[n] for n in partners[i].as_py() or ()], np.int64)
                if len(others):
                    own = shingles[bounds[i] : bounds[i + 1]]
                    flags[own] = True
                    shared = np.array([np.count_nonzero(flags[shingles[bounds[j] : bounds[j + 1]]]) for j in others])
                    flags[own] = False
                    others = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
                    left.append(np.full(len(others), i))
                    right.append(others)
        if left:
            left, right = np.concatenate(left), np.concatenate(right)
            yield link_batch(nodes, copies, left, right)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``docs``.

    Two texts are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; a class holds all texts that links connect.
    Columns: the id, ``file`` and ``row`` (the row's place in the table), ``class_id``
    (smallest id of the class), ``n_links`` (other rows linked directly, copies
    included) and ``kept`` (true for one row of each class, the one of smallest
    id).  Texts without words are linked with nothing.  Texts of fewer than five
    words are compared as one shingle.  Null ids sort last; a class in which
    every id is null has a null class id.
    """
    docs = from_files(docs)
    sketches = _sketches(docs, id_col, text_col)
    same = ["first", "second"]
    classes = sketches.where("values is not null").groupBy(*same).agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("best"), F.first("values").alias("values")
    )
    classes = cut_lineage(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    width = 2 * BAND_VALUES
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("values", i * width + 1, width)) for i in range(BANDS)))
    cells = pair_cells(classes.select("node", F.posexplode(bands).alias("band", "bucket")), "bucket", "node")
    cells = cells.select("cell", "band", "side", "across", "node").join(classes.select("node", "values"), "node")
    likely = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _likely_pairs(batches, threshold, tolerance), "cell bigint, node bigint, partners array<bigint>"
    )
    likely = cut_lineage(likely, "likely_pairs")

    wanted = likely.join(classes.select("node", "copies", "best.file", "best.row"), "node")
    texts = docs.select(F.xxhash64(FILE).alias("file"), F.col(ROW).alias("row"), F.col(text_col).alias("text"))
    links = wanted.join(texts, ["file", "row"]).select("cell", "node", "copies", "partners", "text").repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _verified(batches, threshold), LINKS_SQL
    )
    links = cut_lineage(links, "links")

    members = linked_classes(classes.select(*same, "node", "copies", "best"), links).select(*same, "group_best", "n_links")
    is_best = (F.col("file") == F.col("group_best.file")) & (F.col("row") == F.col("group_best.row"))
    linked = join_hot_keys(sketches.where("values is not null").drop("values"), members, same).select(
        F.col("id").alias(id_col), "file", "row", F.col("group_best.id").alias("class_id"), "n_links", is_best.alias("kept")
    )
    alone = sketches.where("values is null").select(F.col("id").alias(id_col), "file", "row", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    return linked.union(alone)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, columns unchanged."""
    docs = from_files(docs)
    dropped = similar_documents(docs, id_col, text_col).where("not kept").select(F.col("file").alias("__file"), F.col("row").alias("__row"))
    place = (F.xxhash64(FILE) == F.col("__file")) & (F.col(ROW) == F.col("__row"))
    return docs.join(dropped, place, "left_anti")
