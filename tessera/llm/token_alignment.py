"""Align the tokens that two tokenizers make of the same texts.

Each tokenization is a row of end offsets in the text's bytes.  Where both end at the
same byte, the text can be cut into groups of tokens that cover the same bytes.  Most
tokens agree one to one, so the end offsets are compared at a fixed shift between the
two rows, in stretches that double as long as they are equal; where they stop being
equal, single steps lead to the next common end, which sets a new shift.

Corpus-wide counts of linked tokens are gathered over chunks of some megabytes of text:
a chunk has far fewer distinct pairs than links, so only those pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot_keys
from tessera.workspace import cut_lineage

#: Text in bytes whose links are counted together.
CHUNK_BYTES = 1 << 24
#: Rows are written in batches of about so much text.
BATCH_BYTES = 1 << 22
#: Ends of tokens are first compared so many at a time.
FIRST_STRETCH = 8
#: Texts of so many characters may hold runs of spaces that the faster call cannot handle.
LONG_TEXT = 1 << 18
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED_SQL = """id bigint, chunk bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string,
    pairs array<bigint>, times array<bigint>, is_total boolean"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ids of a text, and the bytes and decimal id of every token."""

    encode: Callable[[str], np.ndarray]
    token_bytes: np.ndarray
    lengths: np.ndarray

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens' bytes make up the text."""
        return int(self.lengths[ids].sum()) == len(text) and b"".join(self.token_bytes[ids].tolist()) == text


def _vocabulary(encode: Callable[[str], np.ndarray], tokens: list[bytes]) -> Vocabulary:
    table = np.empty(len(tokens), object)
    table[:] = tokens
    return Vocabulary(encode, table, np.array([len(t) for t in tokens], np.int64))


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from a ``.json`` file; a space is put before each text."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    values = byte_characters()
    special = {t["content"] for t in content["added_tokens"]}
    vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in content["model"]["merges"]]
    if [vocabulary[t] for t in merged] != sorted(vocabulary.values())[-len(merged) :]:
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    ranks = {bytes(values[c] for c in token): i for token, i in vocabulary.items()}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG_TEXT:
            return np.array(encoding.encode_ordinary(" " + text), np.int64)
        try:
            return encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        except ValueError:  # A run of millions of spaces is too long for its pattern; the other library is slower.
            return _encode_slowly(path, " " + text)

    return _vocabulary(encode, tokens)


def _encode_slowly(path: str, text: str) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Vocabulary:
    """A sentence-piece vocabulary from a ``.model`` file, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return _vocabulary(lambda text: np.array(model.encode(text, num_threads=1), np.int64), tokens)


def load_vocabulary(path: str) -> Vocabulary:
    return load_pieces(path) if path.endswith(".model") else load_byte_level(path)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all values that both have.

    Both hold positive 32-bit numbers, ascend strictly and end with the same value.
    """
    packed_a, packed_b = a.astype("<u4").tobytes(), b.astype("<u4").tobytes()
    list_a, list_b = a.tolist(), b.tolist()
    starts_a, starts_b, lengths = [], [], []
    i = j = 0
    while i < len(list_a):
        starts_a.append(i)
        starts_b.append(j)
        size = FIRST_STRETCH
        while (left := packed_a[4 * i : 4 * (i + size)]) == (right := packed_b[4 * j : 4 * (j + size)]) and left:
            i, j, size = i + len(left) // 4, j + len(left) // 4, 2 * size
        if left:
            # The lowest bit that differs lies in the first unequal value.
            differing = int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
            equal = ((differing & -differing).bit_length() - 1) // 32
            i, j = i + equal, j + equal
        lengths.append(i - starts_a[-1])
        while i < len(list_a) and list_a[i] != list_b[j]:
            if list_a[i] < list_b[j]:
                i += 1
            else:
                j += 1
    length = np.array(lengths, np.int64)
    steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(np.array(starts_a, np.int64), length) + steps, np.repeat(np.array(starts_b, np.int64), length) + steps


@lru_cache(maxsize=6)
def _written_ids(count: int, mark: str) -> np.ndarray:
    table = np.empty(count, object)
    table[:] = [f"{i}{mark}" for i in range(count)]
    return table


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
    """All groups as text, such as ``5,6|7;8|9,10``: ids of both sides in order."""
    parts = np.empty(len(ids_a) + len(ids_b), object)
    sizes_a, sizes_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
    at_a = np.arange(len(ids_a)) + np.repeat(ends_b + 1 - sizes_b, sizes_a)
    at_b = np.arange(len(ids_b)) + np.repeat(ends_a + 1, sizes_b)
    # Tables are rounded up in size, so that few of them exist.
    count = 1 << int(max(ids_a.max(), ids_b.max())).bit_length()
    for at, ids, ends, mark in ((at_a, ids_a, ends_a, "|"), (at_b, ids_b, ends_b, ";")):
        parts[at] = _written_ids(count, ",")[ids]
        parts[at[ends]] = _written_ids(count, mark)[ids[ends]]
    return "".join(parts.tolist())[:-1]


def _distinct_counts(values: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if times is None:
        return np.unique(values, return_counts=True)
    names, number = np.unique(values, return_inverse=True)
    return names, np.bincount(number, times, len(names)).astype(np.int64)


def _aligned(batches, path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """One row for each text with its distinct links, and one for the links of each chunk of texts."""
    first, second = load_vocabulary(path_a), load_vocabulary(path_b)
    schema = pa.schema([
        *((name, pa.int64()) for name in ("id", "chunk", "n_a", "n_b", "n_groups")), ("groups_sha256", pa.string()),
        ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("is_total", pa.bool_()),
    ])
    chunk = TaskContext.get().partitionId() << 32
    rows, held, seen = [], 0, 0
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    pending = [nothing]

    def summed():
        return _distinct_counts(np.concatenate([p for p, _ in pending]), np.concatenate([t for _, t in pending]))

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for texts in batches:
        for key, value in zip(texts["id"], texts["text"], strict=True):
            text = value.as_py() or ""
            raw = b" " + text.encode()
            ids_a, ids_b = (first.encode(text), second.encode(text)) if text else nothing
            if text and first.covers(ids_a, raw) and second.covers(ids_b, raw):
                at_a, at_b = common_ends(np.cumsum(first.lengths[ids_a]), np.cumsum(second.lengths[ids_b]))
                pairs, times = _distinct_counts(ids_a[at_a] * len(second.lengths) + ids_b[at_b])
                digest = hashlib.sha256(write_groups(ids_a, ids_b, at_a, at_b).encode()).hexdigest()
                rows.append((key.as_py(), chunk, len(ids_a), len(ids_b), len(at_a), digest, pairs, times, False))
                pending.append((pairs, times))
            else:
                rows.append((key.as_py(), chunk, 0, 0, 0, "", [], [], False))
            held, seen = held + len(raw), seen + len(raw)
            if held >= BATCH_BYTES:
                pending = [summed()]
                if seen >= CHUNK_BYTES:
                    rows.append((None, chunk, None, None, None, None, *pending[0], True))
                    pending, chunk, seen = [nothing], chunk + 1, 0
                yield batch(rows)
                rows, held = [], 0
    rows.append((None, chunk, None, None, None, None, *summed(), True))
    yield batch(rows)


def _weigh_links(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of the links of each text of one chunk."""
    pair, count, highest = (counts[c].to_numpy() for c in ("pair", "count", "highest"))
    order = np.argsort(pair)
    pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
    text = np.repeat(np.arange(len(texts)), pairs.value_lengths().to_numpy())
    at = order[np.searchsorted(pair, pairs.flatten().to_numpy(), sorter=order)] if len(pair) else np.zeros(0, np.int64)
    times = times.flatten().to_numpy()
    exact = np.zeros((2, len(texts)), np.int64)
    np.add.at(exact[0], text, times * (count[at] == highest[at]))
    np.add.at(exact[1], text, times * count[at])
    kept = texts.select(["id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return kept.append_column("n_best", pa.array(exact[0])).append_column("count_sum", pa.array(exact[1]))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies align in every text; one row per input row.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the smallest groups that cover the
    same bytes, and ``n_links`` the pairs of tokens that end at the same byte.  A pair
    of ids counts as often as it is linked in the whole table: ``count_sum`` adds up
    these counts over a text's links, and ``n_best`` counts the links whose pair is the
    most frequent one of its second id, ties included.  ``groups_sha256`` is the
    digest of all groups written as by ``write_groups``.

    The vocabulary files, byte-level ``.json`` or ``.model``, must be readable on every
    executor.  Null and empty texts, and texts that a vocabulary does not reproduce
    byte for byte, have no tokens: zeros and an empty digest.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = cut_lineage(texts.mapInArrow(lambda batches: _aligned(batches, path_a, path_b), ALIGNED_SQL), "aligned")
    linked = F.explode(F.arrays_zip("pairs", "times")).alias("link")
    chunks = aligned.where("is_total").select(F.col("chunk").alias("of_chunk"), linked).select("of_chunk", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = chunks.groupBy("pair").agg(F.sum("times").alias("count"))
    # The ids of the second vocabulary are the remainders; each has at most one row per id of the first.
    second = F.pmod("pair", F.lit(len(load_vocabulary(path_b).lengths)))
    counts = counts.withColumn("highest", F.max("count").over(Window.partitionBy(second)))
    weights = join_hot_keys(chunks.drop("times"), counts, ["pair"])
    weighed = aligned.where("not is_total").drop("is_total").groupBy("chunk").cogroup(weights.groupBy("of_chunk")).applyInArrow(
        _weigh_links, "id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return weighed.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
