"""Vectorised words and word shingles of whole Arrow string columns.

A word is a maximal run of digits, ASCII letters (lower-cased) and non-ASCII
characters.  Words are represented by 64-bit hashes: a polynomial hash of the
bytes is read off one running sum over the text, so no Python object is made
per word.  Texts are processed in slices of about one megabyte, cut between
words, which bounds the memory however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
COLUMN_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    upper = (code >= 65) & (code <= 90)
    is_word = ((code >= 48) & (code <= 57)) | ((code >= 97) & (code <= 122)) | upper | (code >= 128)
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[upper] = values[code[upper] + 32]
    return is_word, values


IS_WORD, _BYTE_VALUES = _byte_tables()


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least ``size`` positions; sizes are rounded up so that few tables exist."""
    rounded = max(SLICE_BYTES + 1, 1 << (size - 1).bit_length())
    return _powers(_BASE, rounded), _powers(_INVERSE, rounded)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each text starts, plus the end.

    A null text counts as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of whole texts of a few megabytes."""
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + COLUMN_BYTES, "right")) - 1)
        yield first, last
        first = last


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a row-wise function to a few megabytes of texts at a time, which bounds its working memory."""
    parts = [function(texts[first:last]) for first, last in slices(texts)]
    return pa.concat_arrays(parts) if parts else function(texts)


def _cut(data: np.ndarray, start: int) -> int:
    """Where a slice from ``start`` ends: after about SLICE_BYTES, never inside a word."""
    size = SLICE_BYTES
    while start + size < len(data):
        gaps = np.flatnonzero(~IS_WORD[data[start : start + size]])
        if len(gaps):
            return start + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def hash_words(data: np.ndarray, bounds: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hash and start offset of every word; words end at ``bounds``.

    For each length in ``prefixes`` one more array holds the hash of the word's
    first so many bytes, or 0 where the word is not longer than that.
    """
    found: list[list[np.ndarray]] = [[] for _ in range(2 + len(prefixes))]
    start = 0
    while start < len(data):
        end = _cut(data, start)
        part = data[start:end]
        inner = bounds[np.searchsorted(bounds, start, "left") : np.searchsorted(bounds, end, "left")] - start
        word = IS_WORD[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = inner[inner < len(part)]
        first[inner] = word[inner]
        before = inner[inner > 0] - 1
        last[before] = word[before]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverse = _power_tables(len(part) + 1)
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=running[1:])
        from_start, scale = running[begins], inverse[begins]
        found[0].append(mix((running[ends] - from_start) * scale))
        found[1].append(begins + start)
        for out, length in zip(found[2:], prefixes, strict=True):
            longer = ends - begins > length
            stop = np.where(longer, begins + length, begins)
            hashes = mix((running[stop] - from_start) * scale + np.uint64(length))
            out.append(np.where(longer, hashes, np.uint64(0)))
        start = end
    kinds = (np.uint64, np.int64, *(np.uint64 for _ in prefixes))
    return tuple(np.concatenate(x) if x else np.zeros(0, kind) for x, kind in zip(found, kinds, strict=True))


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives a text of exactly one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(data, np.array([0, len(data)]))[0][0])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words start among them, plus the end."""
    data, bounds = text_bytes(texts)
    hashes, starts = hash_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds, "left")


def shingles_of(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside each text, and their bounds by text.

    A text of fewer words has one shingle, all of its words; a text without
    words has none.
    """
    counts = np.diff(bounds)
    factors = _powers(_BASE, size + 2)[1:]
    whole = max(0, len(words) - size + 1)
    values = np.zeros(whole, np.uint64)
    for k in range(size):
        values += words[k : k + whole] * factors[k]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(per_text)))
    shifted = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    short = np.flatnonzero((counts > 0) & (counts < size))
    out = np.zeros(out_bounds[-1], np.uint64)
    full = np.ones(out_bounds[-1], bool)
    full[out_bounds[short]] = False
    out[full] = values[shifted[full]]
    for k in range(size - 1):
        has = short[counts[short] > k]
        out[out_bounds[has]] += words[bounds[has] + k] * factors[k]
    return mix(out), out_bounds


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order; on hashes, sorting is several times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def distinct_in_groups(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct values in ascending order, and the new bounds."""
    parts = [distinct(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    joined = np.concatenate(parts) if parts else values[:0]
    return joined, np.concatenate(([0], np.cumsum(sizes)))
