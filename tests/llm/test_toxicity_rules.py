"""What the toxicity scores of documents may depend on, on made-up texts with made-up insults."""

from __future__ import annotations

import random
import zlib

import pytest

from tessera.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    random.seed(6)
    words = [f"w{i}" for i in range(60)]
    out = []
    for i in range(800):
        bad = i % 3 == 0
        out.append((i, " ".join([*random.sample(words, 12), *(["grumblefool"] if bad else [])]), int(bad)))
    return out


def scores(spark, rows, labels):
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, toxic string")
    return toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string")).collect()


def test_held_out_labels_change_no_score(spark, rows):
    kept_back = {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    found = scores(spark, rows, [(i, bad, "y") for i, _, bad in rows])
    turned = scores(spark, rows, [(i, 1 - bad if i in kept_back else bad, "y") for i, _, bad in rows])
    assert {r.doc_id: r.score for r in found} == pytest.approx({r.doc_id: r.score for r in turned}, abs=1e-9)
    assert {r.doc_id for r in found if r.held_out} == kept_back
    assert all(r.predicted == int(r.score >= 0.5) == rows[r.doc_id][2] for r in found)


def test_odd_documents_have_a_score(spark, rows):
    odd = [*rows, (900, None, 0), (901, "", 0), (0, rows[0][1], 0), (None, "grumblefool", 0)]
    found = scores(spark, odd, [(i, bad, "y") for i, _, bad in rows] + [(5, None, "y"), (None, 1, "y")])
    assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[900].score == by_id[901].score and by_id[900].predicted == 0
    assert by_id[None].held_out is False and by_id[None].predicted == 1
    assert len({r.score for r in found if r.doc_id == 0}) == 1


def test_empty_tables(spark, rows):
    assert scores(spark, [], [(i, bad, "y") for i, _, bad in rows]) == []
    assert {r.score for r in scores(spark, rows[:5], [])} == {0.5}
