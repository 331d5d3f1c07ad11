"""License notices in texts, found by patience alignment with templates.

A template and a stretch of text are anchored on the words that occur once in both. The longest
chain of anchors in the same order is kept, and the gaps between them are aligned in the same way.
The share of the template's words that find a partner is its coverage.

Only stretches that hold enough words of a template can reach the coverage asked for; the others are
passed over without an alignment. This loses nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.texts import Texts, byte_codes, hash_runs, text_slices
from multimodel.sources.tables import table_path

#: Notices by which works state their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Further notices in use, next to the full texts in the folder ``license_texts``.
MORE_TEMPLATES = [
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *((f"CC-{short}-4.0", notice) for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
      for notice in (f"Licensed under CC {short} 4.0.",
                     f"Licensed under the Creative Commons {long} 4.0 International License.")),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("ISC", "Licensed under the ISC License."),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("MIT", "Licensed under the MIT License."),
]
COVERAGE = 0.8
#: Words of its own that a short notice may hold; a longer one may hold a quarter of its length more.
MORE_WORDS = 3
#: Templates of more words are full texts, which name other licenses and number their clauses.
LONGEST_NOTICE = 60
#: Words that tell licenses apart. A notice has to hold those of its template, whatever its coverage.
NAMING = ("apache mit bsd isc general lesser affero mozilla by nc nd sa attribution noncommercial noderivatives "
          "sharealike cc0 unlicense 0 1 2 3 4")
#: The same for full texts.
NAMING_CLAUSES = "endorse promote"

_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_CODES = byte_codes(lower=True, zero=bytes(np.flatnonzero(~_IN_WORD).tolist()))


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words of letters and digits start, their hashes without case, and the bounds of texts."""
    inside = _IN_WORD[texts.data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    fresh[heads] = inside[heads]
    starts = np.flatnonzero(fresh)
    return starts, hash_runs(texts.data, starts, _CODES), np.searchsorted(starts, texts.bounds)


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal words, in order in both, by patience alignment."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = _longest_rise([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            pairs += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            piles.append(i)
        else:
            tops[pile], piles[pile] = place, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def find(words: np.ndarray, template: np.ndarray, coverage: float,
         named: frozenset[int] = frozenset()) -> Iterator[tuple[int, int, float]]:
    """First word, word after the last, and coverage for each notice in the words of one text.

    The template's words at the places ``named`` must be among those found, each right before the
    word that follows it in the template, and few other words may stand in between.
    """
    needed = int(np.ceil(coverage * len(template)))

    def fits(pairs: list[tuple[int, int]]) -> bool:
        at = {place: word for word, place in pairs}
        others = pairs[-1][0] - pairs[0][0] + 1 - len(pairs)
        return others <= MORE_WORDS + len(template) // 4 and all(
            p in at and (p + 1 == len(template) or at.get(p + 1) == at[p] + 1) for p in named)

    reach = 2 * len(template)
    if len(words) < needed:
        return
    shared = np.append(0, np.cumsum(np.isin(words, template)))
    ends = np.minimum(np.arange(len(words)) + reach, len(words))
    # A stretch starts with a word of the template and holds enough of them.
    starts = np.flatnonzero((shared[ends] - shared[:-1] >= needed) & (np.diff(shared) > 0))
    after, known = 0, template.tolist()
    distinct, places = np.unique(template, return_counts=True)
    for start in starts.tolist():
        if start < after:  # within the notice before
            continue
        if places[np.isin(distinct, words[start:start + reach + len(template)])].sum() < needed:
            continue
        pairs = align(words[start:start + reach + len(template)].tolist(), known)
        if len(pairs) >= needed and named <= {place for _, place in pairs}:
            first, end = start + pairs[0][0], start + pairs[-1][0] + 1
            # Words before the notice may have found partners too: the shortest stretch counts.
            while len(closer := align(words[first + 1:end].tolist(), known)) >= len(pairs):
                first, end, pairs = first + 1 + closer[0][0], first + 2 + closer[-1][0], closer
            if fits(pairs):
                after = end
                yield first, after, len(pairs) / len(template)


def _hashes(text: str) -> np.ndarray:
    return words_of(next(text_slices(pa.array([text]))))[1]


def all_templates() -> list[tuple[str, str]]:
    """Names and words of all notices and full texts."""
    folder = resources.files("multimodel.llm") / "license_texts"
    texts = sorted((x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in folder.iterdir())
    return [*TEMPLATES.items(), *MORE_TEMPLATES, *texts]


def _widest(found: list[tuple]) -> list[tuple]:
    """Without notices that lie within one of which more words were found, or as many of the same license."""
    return [x for i, x in enumerate(found) if not any(
        y[0] <= x[0] and x[1] <= y[1] and (y[4] > x[4] or (y[4] == x[4] and y[2] == x[2] and k < i))
        for k, y in enumerate(found))]


def scan(df: DataFrame, text: str = "text", templates: dict[str, str] | None = None,
         coverage: float = COVERAGE) -> DataFrame:
    """One row per notice found: the other columns of ``df``, ``license``, ``coverage``, ``start``, ``end``.

    ``start`` and ``end`` are byte positions. Texts without a notice, null and empty ones have no row.
    Of notices within each other, the one with most words found counts; equal ones have a row each.
    """
    found = ("license", "coverage", "start", "end")
    kept = [c for c in df.columns if c.lower() not in (text.lower(), *found)]
    df = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string"))
    out = df.drop(text).schema
    for name, kind in zip(found, ("string", "double", "long", "long")):
        out = out.add(name, kind)
    names = out.names
    notices = [(name, _hashes(notice)) for name, notice in (templates.items() if templates else all_templates())]
    named = [frozenset(np.flatnonzero(np.isin(x, _hashes(NAMING if len(x) <= LONGEST_NOTICE else NAMING_CLAUSES))).tolist())
             for _, x in notices]
    every = np.unique(np.concatenate([x for _, x in notices]))
    places = np.stack([np.bincount(np.searchsorted(every, x), minlength=len(every)) for _, x in notices], 1).astype("f4")
    needed = np.array([np.ceil(coverage * len(x)) for _, x in notices])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for part in text_slices(batch.column(len(kept))):
                starts, words, bounds = words_of(part)
                ends = np.append(starts[1:], len(part.data))
                place = np.minimum(np.searchsorted(every, words), len(every) - 1)
                hits = np.flatnonzero(every[place] == words)
                held = np.zeros((len(part), len(every)), "f4")
                held[np.searchsorted(bounds, hits, side="right") - 1, place[hits]] = 1
                possible = held @ places >= needed  # by the words that a text holds anywhere
                for i in np.flatnonzero(possible.any(axis=1)):
                    own = words[bounds[i]:bounds[i + 1]]
                    found = [(first, after, notices[k][0], share, round(share * len(notices[k][1])))
                             for k in np.flatnonzero(possible[i])
                             for first, after, share in find(own, notices[k][1], coverage, named[k])]
                    for first, after, name, share, _ in _widest(found):
                        start, end = starts[bounds[i] + first], min(ends[bounds[i] + after - 1], part.bounds[i + 1])
                        while not _IN_WORD[part.data[end - 1]]:
                            end -= 1
                        rows.append((part.first + i, name, share, start - part.bounds[i], end - part.bounds[i]))
            if rows:
                at, *values = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(at)).columns[:len(kept)], *map(pa.array, values)], names)

    return df.mapInArrow(run, out)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
