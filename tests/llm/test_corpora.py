"""Corpus operators against plain Python, on small made-up texts with nulls, repeats and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import decontamination, embeddings, licenses, line_dedup, mixing, near_duplicates, personal_data, sharding, token_counts, toxicity, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The last columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, shard string, node string, row string, slot string, file string"


def words_in(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text):
    found = words_in(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def invented(seed: int, n: int) -> str:
    random.seed(seed)
    return " ".join(random.choice("abcdefghij") + str(random.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = invented(1, 120)
    edited = base.replace(base.split()[60], "changed", 1)
    return [base, edited, base, None, "", "...", "One two", "one, TWO!", invented(2, 80), invented(3, 50) + "\n" + base, base + " tail", invented(4, 4000), "ñandú é"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s" if i % 3 else None, "a", "b", "c", "d", "e") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "s", "a", "b", "c", "d", "e")], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_shingles_match_plain_python(texts):
    long_text = "x" * 3_000_000 + " " + invented(9, 1000)
    column = pa.array([*texts, long_text])
    hashes, bounds = words.words_of(column)
    names = {}
    for i, text in enumerate([*texts, long_text]):
        mine = hashes[bounds[i] : bounds[i + 1]].tolist()
        assert len(mine) == len(words_in(text))
        assert all(names.setdefault(w, h) == h for w, h in zip(words_in(text), mine, strict=True))
    assert len(set(names.values())) == len(names)
    _, per_text = words.distinct_in_groups(*words.shingles_of(hashes, bounds, 5))
    assert np.diff(per_text).tolist() == [len(shingle_set(t)) for t in [*texts, long_text]]


def test_licence_phrases_and_quoted_texts(spark, no_docs):
    mit = licenses.TEMPLATES[10][1]
    texts = ["x MIT License, mit license. GNU General\nPublic License", None, "the license", f"before {mit.upper()} after", "cc by cc by"]
    report = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in report] == [(3, 1, 5, "gpl,mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (2, 0, 2, "cc-by")]
    assert report[3].labels == "mit" and report[3].score > 0.9 and report[2].score == 0
    assert licenses.license_report(no_docs).count() == 0


def test_matching_statistics_against_brute_force():
    random.seed(3)
    sequences = [[random.randrange(3) for _ in range(30)] for _ in range(3)]
    text = [random.randrange(4) for _ in range(200)]
    runs = {tuple(s[i:j]) for s in sequences for i in range(30) for j in range(i + 1, 31)}
    for i, (_, length) in enumerate(licenses.SuffixAutomaton(sequences).matching_statistics(text)):
        assert length == max((n for n in range(1, min(i + 1, 30) + 1) if tuple(text[i + 1 - n : i + 1]) in runs), default=0)


def shares(blocks, weights):
    """Blocks that each source should have had after every slot, if all flow at the speed of their weights."""
    had = np.zeros(len(blocks))
    yield had.copy()
    for _ in range(int(blocks.sum())):
        left = 1.0
        while left > 1e-9:
            speed = np.where(had < blocks - 1e-7, weights, 0)
            speed = speed / speed.sum()
            step = min(left, np.min((blocks - had)[speed > 0] / speed[speed > 0]))
            had += step * speed
            left -= step
        yield had.copy()


def scheduled(blocks, weights, period):
    """The slots of each source's blocks, each period scheduled on its own."""
    flow = mixing.flow_of(blocks, weights)
    slots = [np.full(n, -1) for n in blocks]
    for start, stop, had in mixing.periods(flow, period):
        for source, block, slot in zip(*mixing.period_blocks(flow, start, stop, had), strict=True):
            slots[source][block] = slot
    return slots


@pytest.mark.parametrize("sources", [4, 20, 500])
def test_mixing_stays_within_one_block(sources):
    """One source has a third of all bytes; the schedule is made in many pieces."""
    if sources == 4:
        blocks, weights = np.array([40, 300, 7, 0]), np.array([0.5, 0.3, 0.15, 0.05])
    else:
        blocks = np.random.default_rng(sources).integers(1, 24_000 // sources, sources)
        blocks[7] = blocks.sum() // 2
        weights = blocks**0.5
    slots = scheduled(blocks, weights, 1000)
    assert [len(s) for s in slots] == blocks.tolist()
    assert sorted(np.concatenate(slots).tolist()) == list(range(blocks.sum()))
    owner = np.zeros(blocks.sum(), int)
    for source, mine in enumerate(slots):
        assert (np.diff(mine) > 0).all()
        owner[mine] = source
    given = np.zeros(sources)
    for slot, share in enumerate(shares(blocks, weights)):
        assert np.abs(given - share).max() < 1 + 1e-6
        if slot < len(owner):
            given[owner[slot]] += 1


def test_mixing_follows_the_given_weights():
    """A target of a third stays a third beside hundreds of sources; a source of weight 0 comes last."""
    blocks, weights = np.full(501, 1000), np.append(np.full(500, 2 / 3 / 499), 0)
    weights[0] = 1 / 3
    slots = scheduled(blocks, weights, 1 << 16)
    assert np.abs(np.searchsorted(slots[0], np.arange(3000)) - np.arange(3000) / 3).max() < 1 + 1e-6
    assert slots[500].min() >= 500 * 1000 - 1


def test_mixing_keeps_every_row_and_column(docs, no_docs):
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.collect())
    assert mixing.mix_sources(no_docs).count() == 0


def test_contained_items(docs, texts, spark, no_docs):
    items = [(1, " ".join(texts[0].split()[20:50])), (2, "one two"), (3, None), (None, texts[8]), (5, invented(77, 20))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, frame).collect())
    rows = [*enumerate(texts), (None, texts[0])]
    assert found == Counter((i, k) for i, t in rows for k, x in items if shingle_set(x) and len(shingle_set(x) & shingle_set(t)) >= 0.8 * len(shingle_set(x)))
    left = decontamination.without_leaks(docs, frame)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in found}
    assert decontamination.contained_items(no_docs, frame).count() == decontamination.contained_items(docs, frame.limit(0)).count() == 0


def test_items_under_five_words_match_only_equal_texts(spark):
    docs = spark.createDataFrame([(1, "One, two three FOUR"), (2, "one two three four five six"), (3, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four"), (2, "two three four five six")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()) == [(1, 1), (2, 2)]


def test_shards_are_contiguous_and_balanced(spark, docs, texts, no_docs):
    many = spark.createDataFrame([(i, "é" * (i % 50)) for i in range(3000)], "doc_id long, text string").repartition(5)
    rows = sharding.shard_places(many, 7).collect()
    assert len(rows) == 3000
    for shard in range(7):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - sum(r["size"] for r in rows) / 7) <= 100
    placed = {r.doc_id: r for r in sharding.shard_places(docs).collect()}
    assert all(placed[i]["size"] == len((t or "").encode()) + 1 and placed[i].text_crc32 == zlib.crc32((t or "").encode()) for i, t in enumerate(texts))
    assert sharding.with_shards(no_docs, 4).count() == 0


def test_token_counts_use_the_cache(docs, texts, no_docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, cache = SentencePieceProcessor(model_file=path), tempfile.mkdtemp(prefix="tessera-test-") + "/cache"
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(docs, path, cache).collect()}
        assert got == {i: len(model.encode(t or "")) for i, t in [*enumerate(texts), (None, texts[0])]}
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts.document_token_counts(no_docs, path).count() == 0


def test_similar_vectors_against_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 32))
    vectors = [*(centres[i % 40] + 0.12 * random.normal(size=32) for i in range(400)), centres[0], centres[0]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [])]
    got = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    degree = (units @ units.T >= 0.95).sum(1) - 1
    assert sum(got[i].n_links for i in range(402)) >= 0.995 * degree.sum() and all(got[i].n_links <= degree[i] for i in range(402))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def in_files(frame, files):
    """``frame`` such that it is written to so many files, in the order of ``doc_id``."""
    return frame.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")


@pytest.fixture
def one_task(spark):
    """One task reads all files of a table, the largest first."""
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("files", [1, 6])
def test_repeated_lines_against_all_pairs(spark, no_docs, one_task, files):
    line = "the quick brown fox jumps over one lazy dog today"
    texts = [f"{line}\n\n...\nshort one", None, f"{line} again\nshort one\nother words here", "", f"{line}\n{line}", "short one"]
    frame = in_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), files)
    seen, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for n, part in enumerate((text or "").split("\n")):
            own = set(words_in(part))
            if own and any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                expected[i].append(n)
            seen.append(own)
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame).collect()} == expected
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame).collect()}
    assert cleaned[0] == texts[0] and cleaned[1] is None and cleaned[2] == "other words here"
    assert line_dedup.repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("files", [1, 9])
def test_repeated_lines_whose_closest_candidate_is_not_similar(spark, files):
    """Made-up lines at and around the threshold, in which many candidates fail the exact comparison."""
    random.seed(12)
    base = [f"w{i}" for i in range(40)]
    lines = []
    for _ in range(300):
        kept = random.sample(base, random.randrange(32, 41))
        lines.append(" ".join([*kept, *(f"v{random.randrange(12)}" for _ in range(random.randrange(8)))]))
    frame = in_files(spark.createDataFrame([(i, "\n".join(lines[i * 3 : i * 3 + 3])) for i in range(100)], "doc_id long, text string"), files)
    sets = [set(line.split()) for line in lines]
    expected = [any(len(a & b) >= 0.9 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame, threshold=0.9).collect()}
    assert [n in got[i] for i in range(100) for n in range(3)] == expected
    assert 50 < sum(expected) < 290


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    """Made-up insults in made-up texts; one group is mentioned mostly in the toxic ones."""
    texts, toxic = [], []
    for i in range(600):
        bad = i % 4 == 0
        group = "muslims" if (bad and i % 3) or i % 50 == 1 else "christians" if i % 7 == 0 else ""
        texts.append(f"{invented(i, 30)} {group} {'grumblefool' + 'xyzw'[i % 3] if bad else ''}")
        toxic.append(bad)
    model = toxicity.fit_texts(pa.array(texts[:400]), np.array(toxic[:400]))
    assert np.mean((toxicity.score_texts(pa.array(texts[400:]), model) >= 0.5) == toxic[400:]) > 0.97
    neutral, other, unseen_form = toxicity.score_texts(pa.array(["muslims live here", "christians live here", "a grumblefoolw"]), model)
    assert abs(neutral - other) < 0.1 and neutral < 0.5 < unseen_form
    assert toxicity.score_texts(pa.array([None, ""]), model).max() < 0.5


def test_personal_data_spans():
    """Made-up addresses and numbers; the card and account numbers only have valid check digits."""
    text = "é a.b@mail.example.com, 10.0.0.255, 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999, IBAN GB82 WEST 1234 5698 7654 32, 123-45-6789 @x.y a@b"
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in personal_data.personal_spans(text)]
    expected = [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found == expected  # the last number could be anything without a word that supports it
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random.seed(8)
    for _ in range(3000):
        sample = "".join(random.choice("ab.@- 1") for _ in range(30))
        assert list(personal_data.emails(sample)) == [m.span() for m in pattern.finditer(sample)]
    assert personal_data.personal_spans("7" * 200_000) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
        ("DE89370400440532013000 EUR 50", ["DE89370400440532013000"]),
        ("REF AB12 DE89370400440532013000 GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947 OK", ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]),
        ("DE89 3704 0044 0532 0130 01 BIC, DE89370400440532013000EUR, DE89 3704", []),
        ("ZZ33 1234 5678 9012 345", ["ZZ33 1234 5678 9012 345"]),
    ],
)
def test_account_numbers_before_other_words(text, expected):
    """Made-up and published sample numbers; no country ZZ has fixed a length."""
    assert [text[s["start"] : s["end"]] for s in personal_data.personal_spans(text) if s["kind"] == "iban"] == expected


def test_personal_data_report(docs, no_docs):
    rows = personal_data.personal_data_report(docs).collect()
    assert len(rows) == docs.count() and {r.base_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
    assert personal_data.personal_data_report(no_docs).count() == 0


def test_near_duplicates_against_all_pairs(docs, texts, no_docs):
    rows = [*enumerate(texts), (None, texts[0])]
    sets = [shingle_set(t) for _, t in rows]
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    got = near_duplicates.similar_documents(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((i, n) for (i, _), n in zip(rows, links, strict=True))
    assert {r.class_id for r in got if r.doc_id in (0, 1, 2, 10, None)} == {0}
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5, 6, 8, 9, 11, 12]
    assert near_duplicates.similar_documents(no_docs).count() == 0
