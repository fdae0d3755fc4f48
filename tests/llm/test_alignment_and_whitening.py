"""Token alignment and whitening against plain Python, on small made-up rows with nulls, repeats and clashing names."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import token_alignment, whitening


def plain_groups(ends_a, ends_b):
    """Token numbers of each group, by looking at every end."""
    groups, a, b = [], [], []
    for end in sorted({*ends_a, *ends_b}):
        a += [ends_a.index(end)] if end in ends_a else []
        b += [ends_b.index(end)] if end in ends_b else []
        if end in ends_a and end in ends_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_common_ends_match_set_intersection():
    random.seed(3)
    for _ in range(500):
        size = random.choice([1, 3, 40, 300])
        keep = random.choice([0.2, 0.9, 0.99])
        a, b = (sorted({*(e for e in range(size) if random.random() < keep), size}) for _ in range(2))
        i, j = token_alignment.common_ends(np.array(a), np.array(b))
        assert [a[k] for k in i] == [b[k] for k in j] == sorted({*a} & {*b})


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


#: Made up: odd spacing, special strings, rare characters and repeats.
TEXTS = [
    "The quick brown fox, the quick brown fox.", None, "", " ", "a  b\tc\n\nd ", "<|endoftext|> <s> </s>", "naïve Übergröße 漢字 🙂 é", "\x00\x01", "ﬁ ½ ２",
    "The quick brown fox, the quick brown fox.", "internationalisation " * 300, "x" * 5000, " " * 3000 + "end", "don't we'll I'm 1234567890",
]


def plain_alignment(texts, path_a, path_b):
    """The documented columns from the vocabularies' own libraries, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    first.encode_special_tokens = True
    bytes_of = token_alignment.byte_characters()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        raw = b" " + (text or "").encode()
        tokens_a = [bytes(bytes_of[c] for c in first.id_to_token(i)) for i in a]
        tokens_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(tokens_a) != raw or b"".join(tokens_b) != raw:
            found.append(([], [], []))
            continue
        ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (tokens_a, tokens_b)]
        found.append((a, b, [([a[i] for i in x], [b[i] for i in y]) for x, y in plain_groups(*ends)]))
    counts = Counter((x[-1], y[-1]) for _, _, groups in found for x, y in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for a, b, groups in found:
        linked = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (len(a), len(b), len(groups), len(groups), sum(counts[p] == highest[p[1]] for p in linked), sum(counts[p] for p in linked),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_matches_plain_python(spark, vocabularies, monkeypatch):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(TEXTS)] + [(None, "The end", 5, "x")], "doc_id long, text string, chunk int, id string")
    rows = token_alignment.align_tokens(docs.repartition(3), *vocabularies).collect()
    expected = dict(zip([*range(len(TEXTS)), None], plain_alignment([*TEXTS, "The end"], *vocabularies), strict=True))
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert len(rows) == len(expected)


def test_chunks_do_not_change_the_alignment(vocabularies, monkeypatch):
    import pyarrow as pa

    texts = [TEXTS[0], "two words", "The quick brown fox"] * 4
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 50)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100)
    monkeypatch.setattr(token_alignment.TaskContext, "get", lambda: type("Context", (), {"partitionId": lambda self: 0})())
    rows = [row for part in token_alignment._aligned([batch], *vocabularies) for row in part.to_pylist()]
    totals = [r for r in rows if r["is_total"]]
    assert len(totals) == 3 and len(rows) - len(totals) == len(texts)
    for total in totals:
        inside = Counter()
        for row in rows:
            if row["chunk"] == total["chunk"] and not row["is_total"]:
                inside.update(dict(zip(row["pairs"], row["times"])))
        assert inside == Counter(dict(zip(total["pairs"], total["times"])))


def test_very_long_runs_of_spaces_are_encoded(vocabularies):
    text = " " * 3_000_000 + "end"
    vocabulary = token_alignment.load_vocabulary(vocabularies[0])
    assert vocabulary.covers(vocabulary.encode(text), (" " + text).encode())


def test_alignment_of_an_empty_table(spark, vocabularies):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def made_up_vectors():
    random = np.random.default_rng(5)
    rows = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.5, 0.1] @ random.normal(size=(6, 6))).astype(np.float32).tolist()
    return rows + rows[:1] * 200 + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_matches_plain_numpy(spark, weigh_copies):
    vectors = made_up_vectors()
    table = spark.createDataFrame([(i, v, i, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x int, weight int").repartition(4)
    rows = {r.vec_id: r for r in whitening.whiten_vectors(table, components=4, weigh_copies=weigh_copies).collect()}
    assert sorted(rows) == list(range(500))
    x = np.floor(np.array(vectors[:500], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - fit.mean(0)) @ directions / np.sqrt(values)
    sums = fit.sum(0)
    for i, row in rows.items():
        assert row.n == len(fit)
        assert row.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        np.testing.assert_allclose(np.abs(row.whitened), np.abs(white[i, :4]), atol=1e-6)
        np.testing.assert_allclose(row.explained, values[:4] / values.sum(), rtol=1e-9)
        assert row.identity_error < 1e-9


def test_components_are_one_row_each(spark):
    table = spark.createDataFrame(list(enumerate(made_up_vectors())), "vec_id long, embedding array<float>")
    rows = whitening.whitened_components(table).collect()
    assert len(rows) == 500 * 6 and {r.component for r in rows} == set(range(1, 7))


def test_vectors_without_variation_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, schema)
        white = whitening.whiten_vectors(table).collect()
        assert [r.whitened for r in white] == ([[], []] if len(rows) == 2 else [])
        assert whitening.whitened_components(table).collect() == []


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[4_000_000_000], [0]])
    assert whitening.exact_deviations(x, 2, x.sum(0)) == [None, None]
    assert whitening.exact_deviations(x // 1000, 2, x.sum(0) // 1000) == [16 * 10**12] * 2
