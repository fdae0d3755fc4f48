"""Benchmark decontamination: find short test items inside long documents.

The threshold on the share of an item's shingles that a document must hold
fixes how many of the item's smallest hash values have to be searched: a
document without any of them holds too few shingles.  Items are therefore
partitioned by size, and each size has its own depth of MinHash sketch.
Documents are read once; only shingles that some item may hold leave the scan.
Each candidate is then verified on the item's whole shingle set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bit_tables import bit_table, may_hold
from tessera.llm.words import distinct_in_groups, in_slices, shingles_of, words_of
from tessera.operators.joins import join_hot_keys

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def shingles(text: Column) -> Column:
    """Distinct hashes of a text's runs of five words; a shorter text is one run, one without words has none."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _as_lists(*distinct_in_groups(*shingles_of(*words_of(texts), SHINGLE_WORDS)))

    return hashes(text)


def _known_shingles(text: Column, table: np.ndarray) -> Column:
    """The distinct shingles of a text that pass the table."""

    @F.arrow_udf("array<bigint>")
    def known(texts: pa.Array) -> pa.Array:
        return in_slices(search, texts)

    def search(texts: pa.Array) -> pa.Array:
        hashes, bounds = shingles_of(*words_of(texts), SHINGLE_WORDS)
        passed = np.flatnonzero(may_hold(table, hashes))
        return _as_lists(*distinct_in_groups(hashes[passed], np.searchsorted(passed, bounds)))

    return known(text)


def contained_items(docs: DataFrame, items: DataFrame, item_col: str = "item_id", item_text: str = "text", text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), threshold: float = CONTAINMENT) -> DataFrame:
    """One row for each row of ``docs`` and each item it contains.

    An item is contained when the document holds at least ``threshold`` of its
    distinct five-word shingles.  An item of fewer than five words is one shingle by
    itself, so only texts of exactly its words contain it.  Returns the columns
    ``keep`` of the document, the item's id, ``n_shingles`` of the item and
    ``containment``.  Items and documents without words match nothing; null ids are
    carried along, and repeated rows each give their own matches.
    """
    items = items.select(F.col(item_col).alias("__item"), shingles(F.col(item_text)).alias("shingles")).where(F.size("shingles") > 0)
    size = F.size("shingles")
    depth = size - F.ceil(size * F.lit(threshold) - 1e-9) + 1
    sketches = items.withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), depth.cast("int"))).withColumn("shingle", F.explode("sketch"))

    table = bit_table(items.select(F.explode("shingles")))
    found = docs.select(F.struct(*keep).alias("doc"), _known_shingles(F.col(text_col), table).alias("known")).where(F.size("known") > 0)
    pairs = join_hot_keys(found.withColumn("shingle", F.explode("known")), sketches, ["shingle"])
    once = pairs.where(F.array_min(F.array_intersect("sketch", "known")) == F.col("shingle"))
    share = F.size(F.array_intersect("shingles", "known")) / size
    return once.select("doc.*", F.col("__item").alias(item_col), size.alias("n_shingles"), share.alias("containment")).where(F.col("containment") >= threshold - 1e-9)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, columns unchanged."""
    digest = F.sha2(F.col(text_col), 256)
    leaked = contained_items(docs.select(F.col(text_col).alias("text"), digest.alias("__digest")), items, keep=("__digest",)).select("__digest").distinct()
    return docs.join(leaked, digest == F.col("__digest"), "left_anti")
