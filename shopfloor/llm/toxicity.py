"""Toxic spans by a linear-chain conditional random field, and what they say about a document.

A sentence is a chain of words, each either ordinary or toxic.  A word's score comes from weights of its hashed features: the
word itself and its first four and six bytes, so that inflected forms share what is learned.  Forward-backward marginals
give each word's probability of being toxic; a document's score is a logistic function of the sum of their squares, in which
many doubtful words weigh less than one that is certain.

Only documents are labelled.  A word of a toxic document counts as a toxic token when one of its features is far more
frequent in toxic documents than in others of the same languages and sources, and too much so for chance; these token
labels train the field.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.samples import even_sample
from shopfloor.llm.words import ALPHANUMERIC, Words, code_points_before, column_words, mix

BUCKETS = 1 << 20
SAMPLE_ROWS = 1_000
_K = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(64 - 20)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", dtype=np.uint8))
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def word_features(words: Words) -> np.ndarray:
    """Three buckets for each word: the word, its first four bytes and its first six."""
    hashes = words.hashes()
    padded = np.concatenate([words.data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(words.data),), dtype="<u8", buffer=padded, strides=(1,))
    lead, size = eight[words.start] if len(hashes) else hashes, words.end - words.start
    four = mix((lead & np.uint64(0xFFFFFFFF)) + np.uint64(1 << 60))
    six = mix((lead & np.uint64(0xFFFFFFFFFFFF)) + np.uint64(1 << 61))
    return np.stack([hashes >> _TOP, np.where(size > 4, four, hashes) >> _TOP, np.where(size > 6, six, hashes) >> _TOP]).astype(np.int32)


def sentence_starts(words: Words) -> np.ndarray:
    """Positions of words that begin a sentence: after ``.``, ``!``, ``?`` or a new line, and at each text's first word."""
    if not len(words.start):
        return np.zeros(0, dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    begins = np.concatenate([[True], ends[words.start[1:]] > ends[words.end[:-1]]])
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    return np.flatnonzero(begins)


@dataclass
class SpanTagger:
    """Feature weights, what every word starts from, log-odds of a toxic start, and transition scores [from, to]."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, dtype=np.float32))
    bias: float = -6.0
    start: float = -1.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's toxic probability, and the forward and backward log-odds they come from.

        All sentences advance together, longest first, so each step works on those still running.
        """
        size = np.diff(np.append(starts, len(scores)))
        order = np.argsort(-size, kind="stable")
        begin, size = starts[order], size[order]
        running = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
        forward, backward = np.empty(len(scores)), np.zeros(len(scores))
        m = np.exp(self.moves)
        for t, k in enumerate(running):
            at = begin[:k] + t
            if t:
                odds = np.exp(np.clip(forward[at - 1], -50, 50))
                forward[at] = scores[at] + np.log((m[0, 1] + m[1, 1] * odds) / (m[0, 0] + m[1, 0] * odds))
            else:
                forward[at] = scores[at] + self.start
        for t in range(len(running) - 1, 0, -1):
            at = begin[:running[t]] + t
            odds = np.exp(np.clip(backward[at] + scores[at], -50, 50))
            backward[at - 1] = np.log((m[1, 0] + m[1, 1] * odds) / (m[0, 0] + m[0, 1] * odds))
        return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), forward, backward

    def document_scores(self, toxic_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(toxic_words + 1e-3) + self.offset, -50, 50)))


def _without_copies(rows: list) -> list:
    """Sampled rows less near copies of earlier ones, which would make a copied text's own words look telling.

    Of the eight least hashes of its three-word sequences, a copy shares more than half with earlier rows.
    """
    seen: set[int] = set()
    out = []
    for row in rows:
        words = np.frombuffer(row.buckets, np.int32).reshape(3, -1)[0].astype(np.uint64)
        least = set(np.unique(mix(mix(words[:-2] * _K + words[1:-1]) * _K + words[2:]))[:8].tolist()) if len(words) > 2 else set()
        if not least or 2 * len(least & seen) <= len(least):
            out.append(row)
        seen |= least
    return out


def _telling(texts: list[np.ndarray], toxic: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Buckets in at least four toxic texts and over 15 times as frequent there as in others of the same groups.

    By chance, less than one of all buckets would be in so many toxic texts (Chernoff's bound on the binomial tail).  The
    toxic share of a group counts as at most half, so that one with hardly any other texts still shows its insults.
    """
    _, group = np.unique(groups, return_inverse=True)
    shares = np.minimum(np.bincount(group, weights=toxic) / np.bincount(group), 0.5)[group]
    buckets = [np.unique(t) for t in texts]
    every, size = np.concatenate(buckets), [len(b) for b in buckets]
    seen = np.bincount(every, minlength=BUCKETS)
    seen_toxic = np.bincount(every, weights=np.repeat(toxic, size), minlength=BUCKETS)
    expected = np.bincount(every, weights=np.repeat(shares, size), minlength=BUCKETS)
    found = np.flatnonzero((seen_toxic >= 4) & (expected > 0))
    own, other, share = seen_toxic[found], (seen - seen_toxic)[found], (expected / np.maximum(seen, 1))[found]
    part = own / (own + other)
    chance = own * np.log(part / share) + other * np.log(np.maximum(1 - part, 1e-12) / (1 - share))
    lift = own / (other + 0.5) * (1 - share) / share
    return found[(lift > 15) & (chance > np.log(np.count_nonzero(seen)))]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS, steps: int = 40, rate: float = 0.5, groups: tuple[str, ...] = ("lang", "source")) -> SpanTagger:
    """Fit the field on about ``sample_rows`` toxic and as many other labelled documents, each read whole.

    Tasks turn the sampled texts into feature buckets; only those reach the driver, and near copies in the sample count once.  Small groups, by
    the columns in ``groups`` that there are, enter the sample whole, and large ones share the rest.  The document scores are calibrated
    for the shares of groups and toxic documents among all labelled ones.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)").distinct()
    group = F.xxhash64(F.lit(0), *(c for c in groups if c in docs.columns)).alias("group")
    grouped = docs.select(F.col(key).alias("key"), group).join(known, "key").distinct()
    # Both samples are bounded by sample_rows, so they fit a broadcast.
    chosen, rates = even_sample(grouped, sample_rows, "label", "group", "key")

    def features(batches):
        for batch in batches:
            rows = []
            for _, _, words in column_words(batch.column("text"), ALPHANUMERIC, lower=True):
                buckets, starts = word_features(words), sentence_starts(words)
                for a, b in zip(words.first[:-1], words.first[1:]):
                    own = starts[np.searchsorted(starts, a):np.searchsorted(starts, b)] - a
                    rows.append((np.ascontiguousarray(buckets[:, a:b]).tobytes(), own.astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "label", "group")), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                                             names=["key", "label", "group", "buckets", "starts"])

    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), group).join(F.broadcast(chosen), ["key", "group"]).select(
        F.xxhash64("key", "text").alias("key"), "label", "group", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        features, "key bigint, label int, group bigint, buckets binary, starts binary")
    rows = _without_copies(sorted(sample.collect(), key=lambda r: (r.key, r.label)))
    model = SpanTagger()
    toxic = np.array([r.label for r in rows], dtype=np.int64)
    if not 0 < toxic.sum() < len(rows):
        model.offset = 0.0 if not len(rows) else (10.0 if toxic.all() else -10.0)
        model.slope = 0.0
        return model
    texts = [np.frombuffer(r.buckets, np.int32).reshape(3, -1) for r in rows]
    first = np.concatenate([[0], np.cumsum([t.shape[1] for t in texts])])
    buckets = np.concatenate(texts, axis=1)
    starts = np.concatenate([np.frombuffer(r.starts, np.int32) + a for r, a in zip(rows, first)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), np.diff(first))

    telling = np.zeros(BUCKETS, dtype=bool)
    telling[_telling(texts, toxic, np.array([r.group for r in rows]))] = True
    token = telling[buckets].any(axis=0) & (toxic[owner] == 1)

    used, inverse = np.unique(buckets, return_inverse=True)
    inverse = inverse.reshape(3, -1)
    weights, pace = np.zeros(len(used)), np.full(len(used), 1e-2)
    inner = np.ones(len(token), dtype=bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    held = np.bincount(2 * token[inner - 1].astype(int) + token[inner], minlength=4).reshape(2, 2)
    for _ in range(steps):
        scores = weights[inverse].sum(axis=0) + model.bias
        chance, forward, backward = model.marginals(scores, starts)
        wrong = chance - token
        slope = sum(np.bincount(row, weights=wrong, minlength=len(used)) for row in inverse) + 0.01 * weights
        pace += slope**2
        weights -= rate * slope / np.sqrt(pace)
        model.bias -= rate * float(wrong.sum() / (token.sum() + 1))
        model.start -= rate * float(wrong[starts].sum() / (token[starts].sum() + 1))
        pair = np.zeros((len(inner), 2, 2))
        pair[:, 1, :] += np.clip(forward[inner - 1], -50, 50)[:, None]
        pair[:, :, 1] += np.clip(backward[inner] + scores[inner], -50, 50)[:, None]
        pair = np.exp(pair + model.moves - pair.max(axis=(1, 2), keepdims=True))
        expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        model.moves -= rate * (expected - held) / (held.sum(axis=1, keepdims=True) + 1)
    model.weights[used] = weights
    chance = model.marginals(weights[inverse].sum(axis=0) + model.bias, starts)[0]
    x = np.log(np.bincount(owner, weights=chance**2, minlength=len(rows)) + 1e-3)
    sampled = Counter((r.label, r.group) for r in rows)
    balance = np.array([rates[r.label, r.group] / sampled[r.label, r.group] for r in rows])
    balance = balance / balance.sum()
    slope, offset = 1.0, 0.0
    for _ in range(3000):
        off = balance * (1 / (1 + np.exp(-(slope * x + offset))) - toxic)
        slope -= 0.5 * (off @ x + 1e-4 * slope)
        offset -= 0.5 * off.sum()
    model.slope, model.offset = max(0.0, float(slope)), float(offset)
    return model


def score_toxicity(docs: DataFrame, model: SpanTagger, keep: list[str], text: str = "text") -> DataFrame:
    """``score`` (0 to 1), ``toxic_words`` (the sum of squared probabilities) and ``spans`` of each whole text, with the columns in ``keep``.

    Spans are runs of words more likely toxic than not, in code points, end exclusive.  A text that is null or has no words has
    no spans and the score of a text without toxic words.  Input columns named like a result are replaced.
    """
    keep = [c for c in keep if c not in ("score", "toxic_words", "spans")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), "score double, toxic_words double, spans array<struct<start: bigint, end: bigint>>"])

    def tag(column: pa.Array) -> Iterator[tuple[np.ndarray, list]]:
        tagger = shared.value
        for _, offsets, words in column_words(column, ALPHANUMERIC, lower=True):
            scores = tagger.weights[word_features(words)].sum(axis=0, dtype=np.float64) + tagger.bias
            chance = tagger.marginals(scores, sentence_starts(words))[0]
            total = np.concatenate([[0], np.cumsum(chance**2)])
            spans: list[list] = [[] for _ in range(len(offsets) - 1)]
            hits = np.flatnonzero(chance > 0.5)
            of = np.searchsorted(words.first, hits, side="right") - 1
            for d in np.unique(of):
                own = hits[of == d]
                points = code_points_before(words.data[offsets[d]:offsets[d + 1]])
                runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
                spans[d] = [{"start": int(points[words.start[r[0]] - offsets[d]]), "end": int(points[words.end[r[-1]] - offsets[d]])} for r in runs]
            yield np.maximum(total[words.first[1:]] - total[words.first[:-1]], 0), spans

    def score(batches):
        for batch in batches:
            parts = list(tag(batch.column("__text")))
            if parts:
                toxic = np.concatenate([p[0] for p in parts])
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | {
                    "score": pa.array(shared.value.document_scores(toxic)), "toxic_words": pa.array(toxic),
                    "spans": pa.array([s for p in parts for s in p[1]], pa.list_(_SPAN))})

    return docs.select(*keep, F.col(text).cast("string").alias("__text")).mapInArrow(score, columns)
