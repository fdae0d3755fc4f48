"""Licence scan: find licence notices and quoted licence texts inside documents.

The words of all licence templates form one generalised suffix automaton.  A
document streams through it once, which gives its matching statistics: at each
word, the longest run ending there that also stands in some template.  Long
matches that follow each other in both the document and a template are chained,
and a chain that covers enough of its template is reported as a span.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, in_slices, words_of

#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Public licence notices and opening paragraphs: label and text.
TEMPLATES = (
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 12
MIN_COVERAGE = 0.7

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [("label", pa.string()), ("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]
                )
            ),
        ),
    ]
)
RESULT_SQL = (
    "struct<n_words: bigint, phrases: array<struct<label: string, start: bigint>>, "
    "spans: array<struct<label: string, template: int, start: bigint, end: bigint, coverage: double>>>"
)


@dataclass
class State:
    """Equivalence class of word runs that end at the same template places."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)


class SuffixAutomaton:
    """Generalised suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                self.states[last].ends.append((number, position))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends.extend(state.ends)

    def _clone(self, source: int, word: int, parent: int) -> int:
        """Split off the shorter runs of a state, those that ``parent`` extends by ``word``."""
        old = self.states[source]
        self.states.append(State(self.states[parent].length + 1, old.link, dict(old.next)))
        old.link = copy = len(self.states) - 1
        while parent >= 0 and self.states[parent].next.get(word) == source:
            self.states[parent].next[word] = copy
            parent = self.states[parent].link
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.states[last].next.get(word)
        if known is not None:
            return known if self.states[known].length == self.states[last].length + 1 else self._clone(known, word, last)
        self.states.append(State(self.states[last].length + 1, 0))
        new, parent = len(self.states) - 1, last
        while parent >= 0 and word not in self.states[parent].next:
            self.states[parent].next[word] = new
            parent = self.states[parent].link
        if parent >= 0:
            target = self.states[parent].next[word]
            fits = self.states[target].length == self.states[parent].length + 1
            self.states[new].link = target if fits else self._clone(target, word, parent)
        return new

    def matching_statistics(self, words: list[int]):
        """For each word, the state and length of the longest run ending there that some sequence holds."""
        state = length = 0
        for word in words:
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].next:
                state = self.states[state].next[word]
                length += 1
            yield state, length


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]))[0]


class LicenseIndex:
    """The automaton of all templates and phrases, with what a scan needs to know of them."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in templates]
        hashed = [_words(text) for _, text in templates] + [_words(text) for text, _ in phrases]
        self.vocabulary = np.unique(np.concatenate(hashed))
        sequences = [np.searchsorted(self.vocabulary, words).tolist() for words in hashed]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        size = len(self.vocabulary)
        self.pairs = np.zeros((size, size), bool)
        for s in sequences:
            self.pairs[s[:-1], s[1:]] = True
        self.phrases_at: dict[int, list[tuple[int, str]]] = defaultdict(list)
        states = self.automaton.states
        whole = {}
        for number, (_, label) in enumerate(phrases, len(templates)):
            state = 0
            for word in sequences[number]:
                state = states[state].next[word]
            whole[state] = [*whole.get(state, []), (len(sequences[number]), label)]
        for at in range(1, len(states)):
            suffix = at
            while suffix > 0:
                self.phrases_at[at] += whole.get(suffix, [])
                suffix = states[suffix].link

    def scan(self, runs: list[tuple[int, list[int]]]) -> tuple[list[dict], list[dict]]:
        """Phrases and covered template spans among runs of template words: (first word's number, words)."""
        phrases, matches = [], defaultdict(list)
        for start, words in runs:
            seen = list(self.automaton.matching_statistics(words))
            for i, (state, length) in enumerate(seen):
                for size, label in self.phrases_at.get(state, ()):
                    if size <= length:
                        phrases.append({"label": label, "start": start + i - size + 1})
                grows = i + 1 < len(seen) and seen[i + 1][1] > length
                if length >= MIN_MATCH_WORDS and not grows:
                    for template, end in self.automaton.states[state].ends:
                        if template < len(self.labels):
                            matches[template].append((start + i - length + 1, start + i + 1, end - length + 1, end + 1))
        return phrases, [span for template, found in matches.items() for span in self._chain(template, found)]

    def _chain(self, template: int, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        """Best chains of matches that follow each other in the text and in the template."""
        matches.sort()
        best: list[tuple[int, int]] = []  # words covered so far, start of the chain
        for i, (start, end, first, last) in enumerate(matches):
            covered, begin = end - start, start
            for j in range(i - 1, -1, -1):
                _, before, _, reached = matches[j]
                if start - before > MAX_GAP_WORDS * 2 + self.sizes[template]:
                    break
                overlap = max(0, before - start, reached - first)
                if start - before <= MAX_GAP_WORDS and overlap < end - start and last > reached and best[j][0] + end - start - overlap > covered:
                    covered, begin = best[j][0] + end - start - overlap, best[j][1]
            best.append((covered, begin))
        spans: dict[int, dict] = {}
        for (covered, begin), (_, end, _, _) in zip(best, matches, strict=True):
            coverage = covered / self.sizes[template]
            if coverage >= MIN_COVERAGE and coverage > spans.get(begin, {"coverage": 0})["coverage"]:
                spans[begin] = {"label": self.labels[template], "template": template, "start": begin, "end": end, "coverage": coverage}
        return list(spans.values())


@lru_cache(maxsize=4)
def license_index(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> LicenseIndex:
    return LicenseIndex(phrases, templates)


def scan_batch(texts: pa.Array, index: LicenseIndex) -> pa.Array:
    """Scan a column of texts; only runs of neighbouring template words reach the automaton."""
    hashes, bounds = words_of(texts)
    ids = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
    known = index.vocabulary[ids] == hashes
    joined = np.zeros(len(hashes), bool)  # this word and the one before it also stand together in a template
    both = np.flatnonzero(known[1:] & known[:-1]) + 1
    joined[both] = index.pairs[ids[both - 1], ids[both]]
    joined[bounds[:-1][bounds[:-1] < len(joined)]] = False
    edges = np.diff(np.concatenate(([0], joined.view(np.int8), [0])))
    runs = defaultdict(list)
    firsts, ends = np.flatnonzero(edges == 1) - 1, np.flatnonzero(edges == -1)
    for text, first, end in zip((np.searchsorted(bounds, firsts, "right") - 1).tolist(), firsts.tolist(), ends.tolist(), strict=True):
        runs[text].append((first - int(bounds[text]), ids[first:end].tolist()))
    empty: tuple[list[dict], list[dict]] = ([], [])
    found = [index.scan(runs[i]) if i in runs else empty for i in range(len(texts))]
    columns = [pa.array(np.diff(bounds)), pa.array([p for p, _ in found], RESULT.field("phrases").type), pa.array([s for _, s in found], RESULT.field("spans").type)]
    return pa.StructArray.from_arrays(columns, fields=list(RESULT))


def license_matches(text: Column, phrases: dict[str, str] | None = None, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> Column:
    """Struct of the number of words, every place of a phrase, and the covered template spans of a text.

    Word numbers start at 0 and ends are exclusive.  A null or empty text has
    no words and no matches.
    """
    named = tuple((PHRASES if phrases is None else phrases).items())

    @F.arrow_udf(RESULT_SQL)
    def scan(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: scan_batch(part, license_index(named, templates)), texts)

    return scan(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the struct ``license`` of ``license_matches``.

    Other columns are ignored whatever their names; repeated and null ids each
    keep their own row.
    """
    return docs.select(F.col(id_col), license_matches(F.col(text_col)).alias("license"))


def license_report(docs: DataFrame) -> DataFrame:
    """Licence labels of each document with the places of its licence phrases."""
    starts, phrases, spans = F.col("license.phrases.start"), F.col("license.phrases.label"), F.col("license.spans")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(docs).select(
        "doc_id",
        F.col("license.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.concat(phrases, spans["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)))).alias("score"),
    )
