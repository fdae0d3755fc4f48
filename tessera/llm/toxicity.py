"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression on words and word beginnings is fitted to labelled texts.
For every labelled text that mentions an identity term, a counterfactual copy
mentions another group instead, and the squared difference of the two scores
is penalised.  Neutral mentions of a group then keep the score of the rest of
the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import distinct, hash_word, hash_words, in_slices, text_bytes

#: Terms for groups of people; within a line each stands for another group of the same kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled"),
)

#: Besides the whole word, its first so many bytes are features; they carry over to other word forms.
PREFIXES = (4, 5, 6, 7, 8)
SAMPLE_PER_CLASS = 4000
MAX_FEATURES = 50_000
MIN_TEXTS = 4
TEXTS_AT_ONCE = 256
STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4
FAIRNESS = 1.0
MODEL_SQL = "features binary, weights binary, bias double"


@dataclass(frozen=True)
class Model:
    """Weights of hashed features, in ascending order of the hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of feature hashes per word (0: none), and where each text's words start."""
    words, starts, *beginnings = hash_words(data, bounds, PREFIXES)
    return np.stack([words, *beginnings], axis=1), np.searchsorted(starts, bounds, "left")


def _swaps() -> dict[int, np.ndarray]:
    """For the hash of each identity term, the feature row of the term that replaces it."""
    swaps = {}
    for terms in IDENTITY_TERMS:
        for term, other in zip(terms, (*terms[1:], terms[0]), strict=True):
            data = np.frombuffer(other.encode(), np.uint8)
            swaps[hash_word(term)] = _features(data, np.array([0, len(data)]))[0][0]
    return swaps


def _rows(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Distinct features of each text."""
    rows = [distinct(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return [row[row != 0] for row in rows]


def _counterfactuals(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Numbers of the texts that mention an identity term, and their features with the terms swapped."""
    swaps = _swaps()
    at = np.flatnonzero(np.isin(words[:, 0], np.fromiter(swaps, np.uint64, len(swaps))))
    swapped = words.copy()
    for i in at:
        swapped[i] = swaps[int(words[i, 0])]
    texts = np.unique(np.searchsorted(bounds, at, "right") - 1)
    return texts, [row[row != 0] for row in (distinct(swapped[bounds[i] : bounds[i + 1]]) for i in texts)]


def _counts(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all rows, and in how many rows each stands."""
    values = np.concatenate(rows)
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _select(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The features most strongly associated with the label, by the chi-square statistic."""
    names, seen = _counts(rows)
    names, seen = names[seen >= MIN_TEXTS], seen[seen >= MIN_TEXTS].astype(float)
    toxic_names, toxic_counts = _counts([r for r, t in zip(rows, toxic, strict=True) if t])
    frequent = np.isin(toxic_names, names)
    seen_toxic = np.zeros(len(names))
    seen_toxic[np.searchsorted(names, toxic_names[frequent])] = toxic_counts[frequent]
    texts, n_toxic = len(rows), toxic.sum()
    expected = seen * n_toxic / texts
    spread = expected * (1 - n_toxic / texts) * (1 - seen / texts) + 1e-9
    score = (seen_toxic - expected) ** 2 / spread
    chosen = np.argsort(-score, kind="stable")[:MAX_FEATURES]
    return np.sort(names[chosen[score[chosen] > 10.83]])


class _Matrix:
    """Sparse 0/1 matrix of texts by selected features."""

    def __init__(self, rows: list[np.ndarray], features: np.ndarray):
        at = [np.searchsorted(features, r) for r in rows]
        at = [i[features[np.minimum(i, len(features) - 1)] == r] if len(features) else i[:0] for i, r in zip(at, rows, strict=True)]
        self.text = np.repeat(np.arange(len(rows)), [len(i) for i in at])
        self.feature = np.concatenate(at) if at else np.zeros(0, np.int64)
        self.shape = (len(rows), len(features))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights=weights[self.feature], minlength=self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, weights=values[self.text], minlength=self.shape[1])


def fit_texts(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit the classifier to labelled texts; with one class only, every score is that class's share."""
    toxic = toxic.astype(float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    rows, mentions, swapped = [], [], []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        words, bounds = _features(*text_bytes(texts[start : start + TEXTS_AT_ONCE]))
        rows += _rows(words, bounds)
        found, changed = _counterfactuals(words, bounds)
        mentions += (found + start).tolist()
        swapped += changed
    features = _select(rows, toxic)
    x, x_mentions, x_swapped = _Matrix(rows, features), _Matrix([rows[i] for i in mentions], features), _Matrix(swapped, features)
    parameters = np.zeros(len(features) + 1)
    parameters[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights = parameters[:-1]
        error = 1 / (1 + np.exp(-np.clip(x.times(weights) + parameters[-1], -30, 30))) - toxic
        gradient = np.append(x.transposed_times(error) / len(toxic) + WEIGHT_DECAY * weights, error.mean())
        if len(mentions):
            change = (x_mentions.times(weights) - x_swapped.times(weights)) * 2 * FAIRNESS / len(mentions)
            gradient[:-1] += x_mentions.transposed_times(change) - x_swapped.transposed_times(change)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(features, parameters[:-1], float(parameters[-1]))


def balanced_sample(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """About ``per_class`` labelled ids of each class, chosen by a hash of the id; unlabelled rows are left out."""
    labels = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) > 0).alias(label_col))
    counts = {r[0]: r[1] for r in labels.groupBy(label_col).count().collect()}
    scale = 1 << 30
    share = {label: F.lit(per_class * scale // max(1, counts.get(label, 0))) for label in (True, False)}
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(scale)) < F.when(F.col(label_col), share[True]).otherwise(share[False]))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on all rows of ``labelled``, a bounded sample of texts with their labels.

    The sample is gathered in one task; only the weights come to the driver.  A
    null text counts as empty.  Without rows every score is one half.
    """

    def fit(batches):
        tables = [pa.Table.from_batches([b]) for b in batches]
        if tables:
            table = pa.concat_tables(tables)
            model = fit_texts(pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks]), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_pydict({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    sample = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("boolean").cast("int").alias("toxic"))
    row = sample.where("toxic is not null").repartition(1).mapInArrow(fit, MODEL_SQL).head()
    if row is None:
        return fit_texts(pa.array([], pa.string()), np.zeros(0))
    return Model(np.frombuffer(row.features, np.uint64), np.frombuffer(row.weights), row.bias)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; a text without known features gets the base rate."""
    data, bounds = text_bytes(texts)
    sums = np.full(len(texts), model.bias)
    if len(data) and len(model.features):
        mask = np.uint64((1 << 20) - 1)
        known = np.zeros(1 << 20, bool)
        known[model.features & mask] = True
        words, starts, *beginnings = hash_words(data, bounds, PREFIXES)
        found = []
        for hashes in (words, *beginnings):
            maybe = np.flatnonzero(known[hashes & mask])
            at = np.minimum(np.searchsorted(model.features, hashes[maybe]), len(model.features) - 1)
            hit = model.features[at] == hashes[maybe]
            text = np.searchsorted(bounds, starts[maybe[hit]], "right") - 1
            found.append(text * len(model.features) + at[hit])
        text, feature = np.divmod(distinct(np.concatenate(found)), len(model.features))
        sums += np.bincount(text, weights=model.weights[feature], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def toxicity_score(text: Column, model: Model) -> Column:
    """Score of a whole text from 0 to 1, higher for texts more likely to be toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(score_texts(part, model)), texts)

    return score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, that the classifier never learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    sample = balanced_sample(labels.select("doc_id", "toxic").where(~held_out()))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of every document; each input row gives one row."""
    model = fit_on_labels(docs, labels)
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
