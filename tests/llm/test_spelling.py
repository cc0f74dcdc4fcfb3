"""Spelling variants against all pairs of small made-up words."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from shopfloor.llm.spelling import group_spellings, word_runs


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_forms_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([6, 7, 7, 8, 9]))) for _ in range(250)]
    rows = [(w, i) for i, w in enumerate(words) for _ in range(rng.choice([1, 2, 3, 40, 900]))]
    rows += [(None, 0), ("aaaaaaab", 1), ("aaaaaaab", 1)]
    counts = collections.Counter(w for w, _ in rows if w and len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: o for w, o in best.items() if counts[o] >= 10 * counts[w]}
    expected = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    assert any(form.get(o) for o in form.values())  # some words are two steps from their root
    found = group_spellings(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_runs_of_letters(spark):
    texts = [("Ärztliche ÜBUNGEN, naïveté2Straße", 1), (None, 2), ("", 3), ("x" * 100_000, 4), ("kurz", 5)]
    rows = word_runs(spark.createDataFrame(texts, "text string, doc_id bigint"), keep=("doc_id",)).collect()
    assert sorted((r.doc_id, r.word) for r in rows) == [(1, "naïveté"), (1, "Ärztliche"), (1, "Übungen"), (4, "x" * 100_000)]


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert group_spellings(empty).collect() == []
    alone = spark.createDataFrame([("hallowelt",)] * 2, "word string")
    assert [tuple(r) for r in group_spellings(alone).select("word", "form", "root", F.col("n_near")).collect()] == [("hallowelt", None, "hallowelt", 0)]
