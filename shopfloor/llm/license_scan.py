"""License notices and license texts in documents, by patience alignment with known ones.

Around words that hint at a license, as far as a template is long, the words are aligned with the template: words that
occur once in both anchor the alignment, the longest increasing run of anchors is kept, and the gaps between them are aligned
in the same way.  The share of the template's words that find a partner is its coverage.
"""

from __future__ import annotations

import bisect
import importlib.resources
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.words import ALPHANUMERIC, code_points_before, column_words

# Usual wordings of public licenses, by SPDX-style name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "Reserved": "All rights reserved.",
}
# What the GNU licenses ask for at the top of each file: their title and version.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free "
    "Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program.")
# Standard file headers and longer notices.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
# Words without which no notice is expected.
HINTS = ("license", "licensed", "licence", "licenced", "reserved", "copyright", "permission", "warranty", "redistribution")
LEAST_COVERAGE = 0.75


def known_licenses() -> dict[str, list[str]]:
    """One-line notices, file headers and whole texts of the common licenses, by name."""
    out = {name: [text] for name, text in NOTICES.items()}
    for name, text in HEADERS.items():
        out.setdefault(name, []).append(text)
    for file in sorted(importlib.resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return out


@dataclass
class Template:
    """The words of one wording of a license, and how often it has each."""

    name: str
    words: list[int]
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, name: str, hashes: np.ndarray) -> Template:
        return cls(name, hashes.tolist(), *np.unique(hashes, return_counts=True))

    def shared(self, words: np.ndarray) -> int:
        """The most words that an alignment with ``words`` can pair."""
        at = np.minimum(np.searchsorted(self.values, words), len(self.values) - 1)
        return int(np.minimum(np.bincount(at[self.values[at] == words], minlength=len(self.values)), self.counts).sum())


    def stretches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """All of ``words``, and the ranges around each single occurrence of a word that they have more than once.

        In a repeated notice no word is unique, but between its neighbours each occurrence is the only one.  The three
        rarest of the words that the template has once are used, since a copy may lack one.
        """
        at = np.minimum(np.searchsorted(self.values, words), len(self.values) - 1)
        held = np.flatnonzero((self.values[at] == words) & (self.counts[at] == 1))
        often = np.bincount(at[held], minlength=len(self.values))
        repeated = np.flatnonzero(often > 1)
        out, reach = [(0, len(words))], len(self.words) + 4
        for word in repeated[np.argsort(often[repeated], kind="stable")][:3]:
            places = held[at[held] == word].tolist()
            out += [(max(a + 1, p - reach), min(b, p + reach)) for a, p, b in zip([-1, *places], places, [*places[1:], len(words)])]
        return out


def _hashes(texts: list[str]) -> list[np.ndarray]:
    return [words.hashes()[a:b] for _, _, words in column_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
            for a, b in zip(words.first[:-1], words.first[1:])]


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of one longest strictly increasing subsequence."""
    tails: list[int] = []
    at: list[int] = []
    back = []
    for i, v in enumerate(values):
        k = bisect.bisect_left(tails, v)
        back.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Aligned word positions (text, notice), increasing in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once = Counter(text[a:b])
        place = {w: a + i for i, w in enumerate(text[a:b]) if once[w] == 1}
        there = Counter(notice[c:d])
        shared = [(place[w], c + i) for i, w in enumerate(notice[c:d]) if there[w] == 1 and w in place]
        anchors = [shared[i] for i in longest_increasing([s[0] for s in shared])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(x[0] + 1, y[0], x[1] + 1, y[1]) for x, y in zip(edges, edges[1:])]
    return sorted(pairs)


def _regions(hints: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Word ranges that reach around hints; hints close to each other share one."""
    groups = np.split(hints, np.flatnonzero(np.diff(hints) > reach // 2) + 1) if len(hints) else []
    return [(int(g[0]) - reach, int(g[-1]) + reach) for g in groups]


def notices_in(words: np.ndarray, hints: np.ndarray, templates: list[Template], least: float) -> list[tuple[float, str, int, int]]:
    """Licenses as (coverage, name, first word, last word), in text order and without overlap; ``hints`` are word positions.

    Where several fit, the one with most words found less words missing counts: a whole license text comes before a notice
    that is part of it, and a notice before a longer one of which a part is missing.  What lies between those found is
    searched again.
    """
    found, todo = [], [(0, len(words))]
    while todo:
        a, b = todo.pop()
        own = hints[(hints >= a) & (hints < b)]
        options = []
        for t in templates:
            need = least * len(t.words)
            for lo, hi in _regions(own, len(t.words) + 4):
                lo, hi = max(lo, a), min(hi, b)
                if hi - lo < need or t.shared(words[lo:hi]) < need:
                    continue
                for x, y in t.stretches(words[lo:hi]):
                    if y - x >= need and len(p := align(words[lo + x:lo + y].tolist(), t.words)) >= need:
                        first, last = lo + x + p[0][0], lo + x + p[-1][0]
                        options.append((len(t.words) - 2 * len(p), last - first, first, last, t.name, len(p) / len(t.words)))
        taken: list[tuple[int, int]] = []
        for _, _, first, last, name, share in sorted(options):
            at = bisect.bisect(taken, (first, last))
            if (not at or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
                taken.insert(at, (first, last))
                found.append((share, name, first, last))
        if taken:
            edges = [(a, a - 1), *taken, (b, b)]
            todo += [(x[1] + 1, y[0]) for x, y in zip(edges, edges[1:]) if y[0] > x[1] + 1]
    return sorted(found, key=lambda x: x[2])


def scan_licenses(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, keep: list[str] | None = None,
                  least_coverage: float = LEAST_COVERAGE, text: str = "text") -> DataFrame:
    """``licenses`` of each document row: those found as (name, coverage, start, end) in text order, with the columns in ``keep``.

    ``notices`` has one or more wordings for each name; without it, all of :func:`known_licenses` are looked for.  ``start`` and
    ``end`` are code points, end exclusive.  At one place one license counts, see :func:`notices_in`.  Null and empty texts have none.  Without ``keep`` all other columns but the text stay; a column named like the
    result is replaced.
    """
    wordings = [(name, text) for name, texts in (known_licenses() if notices is None else notices).items()
                for text in ([texts] if isinstance(texts, str) else texts)]
    names = [c for c in (keep if keep is not None else docs.columns) if c not in (text, "licenses")]
    templates = [Template.of(name, words) for (name, _), words in zip(wordings, _hashes([text for _, text in wordings])) if len(words)]
    hints = np.sort(np.concatenate(_hashes(list(HINTS))))
    span = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, offsets, words in column_words(batch.column("__text"), ALPHANUMERIC, lower=True):
                hashes = words.hashes()
                at = np.flatnonzero(hints[np.minimum(np.searchsorted(hints, hashes), len(hints) - 1)] == hashes)
                of = np.searchsorted(words.first, at, side="right") - 1
                for d in np.unique(of):
                    first, last = int(words.first[d]), int(words.first[d + 1])
                    points = code_points_before(words.data[offsets[d]:offsets[d + 1]])
                    found[row + d] = [
                        {"name": name, "coverage": share, "start": int(points[words.start[first + x] - offsets[d]]), "end": int(points[words.end[first + y] - offsets[d]])}
                        for share, name, x, y in notices_in(hashes[first:last], at[of == d] - first, templates, least_coverage)]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in names} | {"licenses": pa.array(found, pa.list_(span))})

    columns = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names), "licenses array<struct<name: string, coverage: double, start: bigint, end: bigint>>"])
    return docs.select(*names, F.col(text).cast("string").alias("__text")).mapInArrow(scan, columns)
