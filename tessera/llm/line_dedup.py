"""Remove lines that repeat an earlier line, exactly or nearly, anywhere in a corpus.

An exact set-similarity join.  Each line is the set of its words, ordered from
rare to frequent.  Two similar lines share a word among their first few, so
lines meet only on those words; the lengths of two lines, the places of the shared
word and a small bitmap of each line then rule out most pairs.  A line goes as
soon as one earlier line is similar, so each line is first verified against its
closest earlier candidate alone, and only lines that this leaves open are compared
with others.  The work therefore grows with the lines, not with the pairs among them.
Lines of equal sets are settled first: only the first one takes part in the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.bit_tables import bit_table, may_hold
from tessera.llm.file_order import FILE, ROW, from_files, numbered_files
from tessera.llm.groups import neighbours, whole_groups
from tessera.llm.words import distinct, hash_words, mix, slices, text_bytes
from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage, remove_cut, write_cut

THRESHOLD = 0.8
#: Word frequencies are kept in a table of fixed size; words that share an entry count as equally frequent.
FREQUENCIES = 1 << 20
FREQUENCY_BLOCK = 1 << 12
#: A word is known by so many bits of its hash.
HASH_BITS = 40
TOKEN_BYTES = HASH_BITS // 8
LINES_AT_ONCE = 1 << 19
SETS_AT_ONCE = 1 << 14
#: A line's place is its file and one number: the row in the higher bits, the line within the text in the lower.
PLACE = ["file", "at"]
NEAR = ["near_file", "near_at"]
LINE_BITS = 31
#: So many candidates of a line are kept for each word; lines that need more of them look for them again.
KEPT_CANDIDATES = 16
#: Lines that meet on one word are split into blocks of about so many.
BLOCK_LINES = 4096
#: Blocks for a word of each class of rarity.
_BLOCKS = np.maximum(1, np.ceil((2 ** ((np.arange(256) + 1) / 8)) / BLOCK_LINES)).astype(np.int64)
NEWLINE = 10
_SHIFT, _TOKEN = np.uint64(HASH_BITS), np.uint64((1 << HASH_BITS) - 1)


def _entry_of(tokens: np.ndarray) -> np.ndarray:
    """Where the frequency of each word stands in the table."""
    return (tokens & np.uint64(FREQUENCIES - 1)).astype(np.int64)


def _count_words(batches):
    """In how many sets of a partition each word stands, in blocks of the table."""
    table = np.zeros(FREQUENCIES, np.int64)
    for batch in batches:
        table += np.bincount(_entry_of(_tokens(batch.column(0))[0]), minlength=FREQUENCIES)
    for number, block in enumerate(table.reshape(-1, FREQUENCY_BLOCK)):
        if block.any():
            yield pa.RecordBatch.from_pydict({"block": [number], "counts": [block.tobytes()]})


def _sum_counts(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.int64)
    for number, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"block": [number], "counts": [counts.tobytes()]})


def word_frequencies(sets: DataFrame) -> np.ndarray:
    """In how many of all sets each word stands, by the last bits of its hash."""
    schema = "block bigint, counts binary"
    table = np.zeros((FREQUENCIES // FREQUENCY_BLOCK, FREQUENCY_BLOCK), np.int64)
    for row in sets.select("tokens").mapInArrow(_count_words, schema).repartition("block").mapInArrow(_sum_counts, schema).collect():
        table[row.block] = np.frombuffer(row.counts, np.int64)
    return table.ravel()


def _rarity(frequencies: np.ndarray) -> np.ndarray:
    """Classes from rare to frequent, eight to each doubling."""
    return np.minimum(8 * np.log2(1 + frequencies), 255).astype(np.uint8)


def line_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every line, the distinct words of all lines, and each line's bounds among them."""
    starts = distinct(np.concatenate((bounds[:-1], np.flatnonzero(data == NEWLINE) + 1)))
    words, at = hash_words(data, bounds)
    line = np.repeat(np.arange(len(starts)), np.diff(np.append(np.searchsorted(at, starts), len(at))))
    tokens = words >> np.uint64(64 - HASH_BITS)
    sets, lines = [], []
    edges = np.append(np.searchsorted(line, np.arange(0, len(starts), LINES_AT_ONCE)), len(line))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        if last > first:
            base = line[first]
            packed = distinct(((line[first:last] - base).astype(np.uint64) << _SHIFT) | tokens[first:last])
            lines.append((packed >> _SHIFT).astype(np.int64) + base)
            sets.append(packed & _TOKEN)
    joined, owner = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((sets, np.uint64), (lines, np.int64)))
    return starts, joined, np.searchsorted(owner, np.arange(len(starts) + 1))


def _read_lines(texts: pa.Array) -> pa.Array:
    """Digest of each line's set (null without words), and the sets that are new in this column."""
    data, bounds = text_bytes(texts)
    filled = np.flatnonzero(np.diff(bounds))  # an empty text has no lines
    starts, tokens, edges = line_sets(data, np.append(bounds[filled], len(data))) if len(filled) else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(1, np.int64))
    sizes = np.diff(edges)
    worded = np.flatnonzero(sizes)
    nodes = np.zeros(len(starts), np.uint64)
    if len(worded):
        nodes[worded] = np.add.reduceat(mix(tokens + np.uint64(1)), edges[worded])
    fresh = worded[np.sort(np.unique(nodes[worded], return_index=True)[1])]
    raw = tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()
    of_text = np.searchsorted(starts, bounds, "left")
    line = fresh - of_text[np.searchsorted(of_text, fresh, "right") - 1]
    blobs = pa.array([raw[edges[i] * TOKEN_BYTES : edges[i + 1] * TOKEN_BYTES] for i in fresh.tolist()], pa.binary())
    sets = pa.StructArray.from_arrays([pa.array(line), blobs], names=["line", "tokens"])
    lists = [
        pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(nodes.view(np.int64), mask=sizes == 0)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(fresh, of_text), pa.int32()), sets),
    ]
    return pa.StructArray.from_arrays(lists, names=["nodes", "sets"])


def _read_documents(batches):
    """The lines of a few megabytes of documents at a time, each from one file: a task may read its files in any order."""
    for batch in batches:
        files = batch["file"].to_numpy()
        edges = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
        of_files = [batch.slice(start, end - start) for start, end in zip(edges[:-1], edges[1:], strict=True)]
        for part in (rows.slice(first, last - first) for rows in of_files for first, last in slices(rows["text"])):
            lines = _read_lines(part["text"])
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *lines.flatten()], names=["id", "file", "row", "nodes", "sets"])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of stored sets, and each set's bounds among them."""
    blobs = column.to_pylist()
    raw = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, TOKEN_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :TOKEN_BYTES] = raw
    return wide.view(np.uint64).ravel(), np.concatenate(([0], np.cumsum([len(b) // TOKEN_BYTES for b in blobs], dtype=np.int64)))


def _place_key(file: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(file.view(np.uint64) + mix(at.view(np.uint64)))


def _entries(batches, rarity: np.ndarray, threshold: float, asked_places: np.ndarray | None = None, cells: np.ndarray | None = None):
    """One row for each line and each word on which it can meet a similar line.

    Without ``asked_places``, a bit table, matches are asked for all lines.  With it, the
    entries of other lines are kept only where they fall into the bit table ``cells``.
    """
    for batch in (whole.slice(i, SETS_AT_ONCE) for whole in batches for i in range(0, len(whole), SETS_AT_ONCE)):
        file, at = batch["file"].to_numpy(), batch["at"].to_numpy()
        asked = np.ones(len(at), bool) if asked_places is None else may_hold(asked_places, _place_key(file, at))
        if asked_places is not None and cells is None:
            batch, file, at, asked = batch.filter(pa.array(asked)), file[asked], at[asked], asked[asked]
        tokens, bounds = _tokens(batch["tokens"])
        sizes = np.diff(bounds)
        ranks = np.repeat(np.arange(len(at), dtype=np.uint64), sizes) << np.uint64(8) | rarity[_entry_of(tokens)]
        ranked = np.sort(ranks << _SHIFT | tokens)  # within each line from rare to frequent
        tokens, classes = ranked & _TOKEN, (ranked >> _SHIFT).astype(np.uint8)
        bits = np.zeros((2, len(at)), np.uint64)
        if len(tokens):
            hashes = mix(tokens)
            bit, half = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(63)
            bits = np.stack([np.bitwise_or.reduceat(np.where(half == h, bit, np.uint64(0)), bounds[:-1]) for h in (0, 1)])
        prefix = sizes - np.ceil(sizes * threshold - 1e-9).astype(np.int64) + 1
        row = np.repeat(np.arange(len(at)), prefix)
        place = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
        token = tokens[bounds[row] + place]
        blocks = _BLOCKS[classes[bounds[row] + place]]
        copy = np.repeat(np.arange(len(row)), blocks)
        other = np.arange(len(copy)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        row, place, token, blocks = row[copy], place[copy], token[copy], blocks[copy]
        side = (_place_key(file, at)[row] % blocks.astype(np.uint64)).astype(np.int64)
        pair = np.minimum(side, other) * blocks + np.maximum(side, other)
        cell = mix(token + mix(pair.astype(np.uint64)))
        if cells is not None:
            kept = may_hold(cells, cell)
            cell, row, place, side, other = cell[kept], row[kept], place[kept], side[kept], other[kept]
        shape = sizes[row] << 33 | place << 3 | asked[row].astype(np.int64) << 2 | (side > other) << 1 | (side != other)
        columns = [cell.view(np.int64), shape, file[row], at[row], bits[0, row].view(np.int64), bits[1, row].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cell", "shape", *PLACE, "bits", "more_bits"])


def _earlier_candidates(table: pa.Table, threshold: float):
    """Positions of asked lines and of earlier lines that length, shared word and bitmaps do not rule out, with the distance of the bitmaps."""
    cells, shape, file, at = (table[c].to_numpy() for c in ("cell", "shape", *PLACE))
    bits, more = (table[c].to_numpy().view(np.uint64) for c in ("bits", "more_bits"))
    across, upper, asked, place, sizes = shape & 1 == 1, shape >> 1 & 1, shape >> 2 & 1 == 1, shape >> 3 & 0x3FFFFFFF, shape >> 33
    for a, b in neighbours(cells, np.floor(sizes / threshold + 1e-9), sizes):
        total = sizes[a] + sizes[b]
        needed = np.ceil(threshold / (1 + threshold) * total - 1e-9)
        possible = np.minimum(sizes[a] - place[a], sizes[b] - place[b]) >= needed
        possible &= ~across[a] | (upper[a] != upper[b])
        a, b, slack = a[possible], b[possible], (total - 2 * needed)[possible]
        distance = np.bitwise_count(bits[a] ^ bits[b]).astype(np.int64) + np.bitwise_count(more[a] ^ more[b])
        a, b, distance = (x[distance <= slack] for x in (a, b, distance))
        ordered = (file[a] < file[b]) | ((file[a] == file[b]) & (at[a] < at[b]))
        later, earlier = np.where(ordered, b, a), np.where(ordered, a, b)
        yield later[asked[later]], earlier[asked[later]], distance[asked[later]]


def _candidates(batches, threshold: float, most: float = np.inf):
    """Asked lines with earlier candidates: all, or about the ``most`` closest of a group, with ``more`` where others were left out."""
    for table in whole_groups(batches, "cell"):
        file, at = (table[c].to_numpy() for c in PLACE)
        n = len(at)
        seen = np.zeros(n, np.int64)
        for later, earlier, distance in _earlier_candidates(table, threshold):
            # Equally close lines take different partners, so that none of a large group is everyone's partner.
            order = np.lexsort(((earlier - later) % n, distance, later))
            later, earlier, distance = later[order], earlier[order], distance[order]
            rank = np.arange(len(later)) - np.searchsorted(later, later)
            kept = (seen[later] + rank < most) | (rank == 0)
            seen += np.bincount(later, minlength=n)
            later, earlier, distance = later[kept], earlier[kept], distance[kept]
            columns = [file[later], at[later], file[earlier], at[earlier], distance, seen[later] > most]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*PLACE, *NEAR, "distance", "more"])


def _verify(left: pa.Array, right: pa.Array, threshold: float) -> pa.Array:
    (a, a_bounds), (b, b_bounds) = _tokens(left), _tokens(right)
    pair = np.arange(len(left), dtype=np.uint64) << _SHIFT
    packed = np.sort(np.concatenate((np.repeat(pair, np.diff(a_bounds)) | a, np.repeat(pair, np.diff(b_bounds)) | b)))
    twice = packed[1:][packed[1:] == packed[:-1]] >> _SHIFT
    shared = np.bincount(twice.astype(np.int64), minlength=len(left))
    return pa.array(shared >= threshold * (np.diff(a_bounds) + np.diff(b_bounds) - shared) - 1e-9)


def _key_of(file: str, at: str) -> Column:
    """One number for a place."""

    @F.arrow_udf("bigint")
    def key(files: pa.Array, ats: pa.Array) -> pa.Array:
        return pa.array(_place_key(files.to_numpy(), ats.to_numpy()).view(np.int64))

    return key(file, at)


class _Tables:
    """Tables that are deleted once the lines to remove are known."""

    def __init__(self):
        self.paths: list[str] = []

    def write(self, df: DataFrame, label: str) -> DataFrame:
        table, path = write_cut(df, label)
        self.paths.append(path)
        return table

    def remove(self, spark: SparkSession) -> None:
        for path in self.paths:
            remove_cut(spark, path)


def _ends(pairs: DataFrame, sets: DataFrame, tables: _Tables) -> DataFrame:
    """The sets of all lines in ``pairs``, and few others."""
    ends = bit_table(pairs.select(_key_of(*PLACE)).union(pairs.select(_key_of(*NEAR))))

    def chosen(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(ends, _place_key(batch["file"].to_numpy(), batch["at"].to_numpy()))))

    return tables.write(sets.mapInArrow(chosen, sets.schema), "paired_lines")


def _compared(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` with ``similar``: whether the Jaccard similarity of the whole sets reaches the threshold."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return _verify(left, right, threshold)

    both = join_hot_keys(pairs, sets.select(*PLACE, F.col("tokens").alias("left")), PLACE)
    both = join_hot_keys(both, sets.select(F.col("file").alias("near_file"), F.col("at").alias("near_at"), F.col("tokens").alias("right")), NEAR)
    return both.withColumn("similar", similar("left", "right")).drop("left", "right")


def _without_places(sets: DataFrame, places: DataFrame) -> DataFrame:
    """``sets`` but for those at ``places``.  Most other sets pass a bit table, and only the rest is joined."""
    listed = bit_table(places.select(_key_of(*PLACE)))

    def split(held: bool):
        def chosen(batches):
            for batch in batches:
                yield batch.filter(pa.array(may_hold(listed, _place_key(batch["file"].to_numpy(), batch["at"].to_numpy())) == held))

        return sets.mapInArrow(chosen, sets.schema)

    return split(False).union(split(True).join(places, PLACE, "left_anti"))


def _lines_with_earlier_match(sets: DataFrame, threshold: float) -> DataFrame:
    """Places of the lines whose set is similar to that of an earlier line; all sets differ."""
    tables = _Tables()
    rarity = _rarity(word_frequencies(sets))

    def entries(*bits: np.ndarray) -> DataFrame:
        return sets.mapInArrow(lambda b: _entries(b, rarity, threshold, *bits), "cell bigint, shape bigint, file bigint, at bigint, bits bigint, more_bits bigint")

    def candidates(met: DataFrame, most: float) -> DataFrame:
        met = met.repartition("cell").sortWithinPartitions("cell", "shape")
        pairs = met.mapInArrow(lambda b: _candidates(b, threshold, most), "file bigint, at bigint, near_file bigint, near_at bigint, distance bigint, more boolean")
        return tables.write(pairs.groupBy(*PLACE, *NEAR).agg(F.min("distance").alias("distance"), F.bool_or("more").alias("more")), "line_pairs")

    pairs = candidates(entries(), KEPT_CANDIDATES)
    paired = _ends(pairs, sets, tables)
    closest = pairs.groupBy(*PLACE).agg(F.min(F.struct("distance", *NEAR)).alias("best"), F.bool_or("more").alias("more"))
    checked = tables.write(_compared(closest.select(*PLACE, "best.near_file", "best.near_at", "more"), paired, threshold).select(*PLACE, "similar", "more"), "closest_lines")
    others = pairs.join(checked.where("not similar").select(*PLACE), PLACE)
    found = cut_lineage(checked.where("similar").select(*PLACE).union(_compared(others, paired, threshold).where("similar").select(*PLACE)).distinct(), "found_lines")

    left_open = checked.where("more and not similar").join(found, PLACE, "left_anti")
    if not left_open.isEmpty():
        asked = bit_table(left_open.select(_key_of(*PLACE)))
        cells = bit_table(entries(asked).select("cell"))
        rest = candidates(entries(asked, cells), np.inf)
        found = cut_lineage(found.union(_compared(rest, _ends(rest, sets, tables), threshold).where("similar").select(*PLACE)).distinct(), "found_lines")
    tables.remove(found.sparkSession)
    return found


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The lines of every document that repeat an earlier line of the table.

    A line repeats another when the Jaccard similarity of their sets of words is at
    least ``threshold``.  Lines are compared in the order in which they stand in the table,
    whose files follow each other by path; a line goes if any line before it is similar,
    whether that one stays or not.  Lines without words stay.  One row per input row: the
    id, ``file`` (its number in that order) and ``row``, ``n_lines``, ``n_removed`` and
    ``removed`` (line numbers from 0).  A null or empty text has no lines.
    """
    docs = from_files(docs)
    files = numbered_files(docs)
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(FILE).alias("file"), F.col(ROW).alias("row"), F.col(text_col).alias("text"))
    read = StructType([*docs.schema.fields[:3], *StructType.fromDDL("nodes array<bigint>, sets array<struct<line: bigint, tokens: binary>>").fields])
    # Joined after the reading, which needs the rows of a file in their order.
    numbered = docs.mapInArrow(_read_documents, read).join(files, "file").select("id", F.col("number").alias("file"), "row", "nodes", "sets")
    tables = _Tables()
    lines = tables.write(numbered, "lines")

    def at(line: str) -> Column:
        return F.shiftleft("row", LINE_BITS).bitwiseOR(F.col(line)).alias("at")

    each = lines.select("file", "row", F.posexplode("nodes").alias("line", "node")).where("node is not null").select("file", at("line"), "node")
    first = each.groupBy("node").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    equal = cut_lineage(join_hot_keys(each, first, ["node"]).where(F.struct(*PLACE) != F.col("first")).select(*PLACE), "equal_lines")
    sets = lines.select("file", "row", F.inline("sets")).select("file", at("line"), "tokens")
    counted = cut_lineage(lines.select(F.col("id").alias(id_col), "file", "row", F.size("nodes").alias("n_lines")), "line_counts")
    distinct_sets, of_sets = write_cut(_without_places(sets, equal), "distinct_lines")
    tables.remove(docs.sparkSession)
    similar = _lines_with_earlier_match(distinct_sets, threshold)
    remove_cut(docs.sparkSession, of_sets)
    goes = similar.union(equal).select("file", F.shiftright("at", LINE_BITS).alias("row"), F.col("at").bitwiseAND((1 << LINE_BITS) - 1).cast("int").alias("line"))
    removed = goes.groupBy("file", "row").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.join(removed, ["file", "row"], "left").select(id_col, "file", "row", "n_lines", F.size(removed_lines).alias("n_removed"), removed_lines.alias("removed"))


def without_repeated_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the texts, all rows and columns kept."""
    docs = from_files(docs)
    removed = repeated_lines(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id").where("n_removed > 0")
    files = numbered_files(docs).select(F.col("file").alias("__file"), F.col("number").alias("file"))
    removed = removed.join(files, "file").select("__file", F.col("row").alias("__row"), F.col("removed").alias("__removed"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__removed", i)), "\n")
    joined = docs.join(removed, (F.xxhash64(FILE) == F.col("__file")) & (F.col(ROW) == F.col("__row")), "left")
    return joined.withColumn(text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(kept)).drop("__file", "__row", "__removed")
