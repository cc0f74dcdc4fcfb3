"""Hard negatives against a full comparison of small made-up vectors, many of them tied."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import hard_negatives
from shopfloor.llm.hard_negatives import mine_hard_negatives

KIND = "vec_id bigint, embedding array<float>, label int, known string, shard int"


def expected(rows, scale=256):
    rows = [(i, label, np.floor(scale * np.array(v, dtype=np.float32).astype(float))) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own, label, anchor in rows:
        if own % 5:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, other, v in rows)
        for positive, i, _ in [s for s in scored if s[2] == label and s[1] != own][:5]:
            fits = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(own, i, k + 1, s[1], -positive, -s[0]) for k, s in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_equals_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 200)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.4) for _ in range(7)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, spread) for x in centres[rng.randrange(6)]], rng.randrange(4), "x", 1) for i in range(1500)]
    rows += [(2000 + i, centres[0], i % 3, None, None) for i in range(400)]  # very many equal vectors
    rows += [(3000, None, 1, "", 0), (3005, [1.0, None, *[0.0] * 5], 1, "", 0), (3010, [float("nan")] * 7, 1, "", 0), (3015, [float("inf")] * 7, 2, "", 0),
             (3020, centres[1], None, "", 0), (None, centres[1], 1, "", 0), (3025, [0.0] * 7, 1, "", 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, KIND), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_few_or_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).collect() == []
    rows = [(0, [1.0], 1, "", 0), (1, [1.0], 1, "", 0), (2, [0.75], 2, "", 0)]
    found = mine_hard_negatives(spark.createDataFrame([*rows, rows[0]], KIND), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]


def test_cells_come_by_their_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 6))
    books = [hard_negatives.fit_codebook(vectors[:, :3], 8), hard_negatives.fit_codebook(vectors[:, 3:], 8)]
    index = hard_negatives.MultiIndex(np.arange(5000), np.zeros(5000, dtype=int), vectors, books)
    left, seen = math.inf, 0
    for bound, places, scores in index.visit(vectors[0]):
        assert scores.max() <= left and bound <= left
        left, seen = bound, seen + len(places)
    assert seen == 5000
