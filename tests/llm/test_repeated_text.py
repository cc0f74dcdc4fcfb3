"""Removal of repeated passages against a count of all windows, on small made-up texts."""

from __future__ import annotations

import collections
import random

import numpy as np

from shopfloor.llm import repeated_text
from shopfloor.llm.repeated_text import IndexFamily, _match_runs, content_runs, remove_repeats, window_blocks

LENGTH = 80


def letters(rng: random.Random, n: int, alphabet: str = "abcdefghij é") -> str:
    return "".join(rng.choices(alphabet, k=n))


def expected(texts: list[str | None], length: int) -> list[tuple]:
    texts = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[s:s + length] for t in texts for s in range(len(t) - length + 1))
    out = []
    for t in texts:
        change = np.zeros(len(t) + 1, dtype=int)
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                change[s] += 1
                change[s + length] -= 1
        hit = np.cumsum(change)[:-1] > 0
        spans = int((np.diff(np.concatenate([[0], hit.astype(int)])) == 1).sum())
        out.append((len(t), int(hit.sum()), spans, bytes(np.frombuffer(t, dtype=np.uint8)[~hit])))
    return out


def test_spans_equal_all_windows(spark):
    rng = random.Random(11)
    passage, other = letters(rng, 300), letters(rng, LENGTH)
    texts = [letters(rng, rng.randrange(200)) + passage[rng.randrange(100):rng.randrange(150, 300)] + letters(rng, rng.randrange(200)) for _ in range(120)]
    texts += [None, "", "short", other[:-1], other[:-1], other, other + "!", "x" * 3000, "abc" * 500, "bca" * 50, letters(rng, LENGTH), passage + passage]
    texts += [texts[0], texts[0]]
    rows = [(None if i == 7 else i, t, "kept", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, ref string, start bigint")
    found = remove_repeats(docs, LENGTH, keep=["start"]).collect()
    want = expected([*texts, texts[3]], LENGTH)
    assert sorted((r.start, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in found) == sorted((i, *w) for i, w in zip([*range(len(texts)), 3], want))


def test_texts_longer_than_a_block(spark):
    rng = random.Random(2)
    passage = letters(rng, 700)
    long = letters(rng, 900_000) + passage + letters(rng, 700_000) + passage[50:] + letters(rng, 30_000)
    texts = [long, passage[:500], letters(rng, 5000)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in found) == [(i, *w) for i, w in enumerate(expected(texts, 400))]


def test_a_crowded_key_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TASK_WINDOWS", 50)
    rng = random.Random(4)
    passage = letters(rng, 120)
    texts = [letters(rng, 60, "ab") + passage + letters(rng, 60, "ab") for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, LENGTH).collect())
    assert found == [(i, *w) for i, w in enumerate(expected(texts, LENGTH))]


def test_windows_dealt_to_several_parts_make_few_spans():
    import pyarrow as pa
    prints = np.arange(0, 90, 3, dtype=np.uint64).tobytes()
    places = np.arange(0, 90, 3, dtype=np.int32).tobytes()
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2]), pa.array([10, 500]), pa.array([prints] * 2), pa.array([places] * 2)], names=["ref", "low", "prints", "starts"])
    found = [tuple(r.values()) for b in _match_runs(LENGTH, pa.int64())([batch]) for r in b.to_pylist()]
    assert found == [(1, 10, 10 + 87 + LENGTH), (2, 500, 500 + 87 + LENGTH)]


def test_no_texts(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_levels_stay_few_and_find_all():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 4000, size=6000).astype(np.uint64)
    family = IndexFamily()
    for part in np.array_split(values, 60):
        family.add(part)
    counts = collections.Counter(values.tolist())
    assert family.repeated().tolist() == [counts[v] > 1 for v in values.tolist()]
    assert len(family.levels) <= 8


def test_equal_windows_have_equal_keys():
    import pyarrow as pa
    rng = random.Random(8)
    passage = letters(rng, 200)
    keys = []
    for text in (letters(rng, 333) + passage, passage + letters(rng, 50)):
        at, own = len(text.encode()[:text.encode().index(passage.encode())]), {}
        for _, _, data, starts in window_blocks(pa.array([text]), LENGTH):
            for key, low, high, _, _ in zip(*content_runs(data, starts, LENGTH)):
                own |= {s - at: key for s in range(low, high + 1)}
        keys.append([own[s] for s in range(len(passage.encode()) - LENGTH + 1)])
    assert keys[0] == keys[1]
