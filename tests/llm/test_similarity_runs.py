"""Near-duplicate groups against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import collections
import random

import pyarrow as pa
import pytest

from shopfloor.llm import similarity_join
from shopfloor.llm.similarity_join import jaccard_groups, shared_runs


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("crowd", [2, 10**6])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity_join, "CROWD_CLASSES", crowd)
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " "]
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(2, 90))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randrange(1, 6)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(words))
    sets = [shingles(t, 3) for t in texts]
    linked = {(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])}
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    links = collections.Counter(x for pair in linked for x in pair)
    found = jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), width=3, at_least=(90, 100)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), root[i], links[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_runs_do_not_depend_on_batches(size):
    rng = random.Random(1)
    rows = sorted((rng.randrange(80), rng.randrange(6)) for _ in range(150))
    owners = collections.defaultdict(set)
    for signature, owner in rows:
        owners[signature].add(owner)
    batches = [pa.RecordBatch.from_pylist([{"signature": s, "class": c, "crowded": s == 3} for s, c in rows[i:i + size]]) for i in range(0, len(rows), size)]
    got = [(r["signature"], r["class"]) for b in shared_runs(iter(batches)) for r in b.to_pylist()]
    assert got == sorted({(s, c) for s, c in rows if len(owners[s]) > 1 or s == 3})
