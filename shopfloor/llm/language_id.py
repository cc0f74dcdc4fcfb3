"""Language of texts by averaged hashed subword embeddings.

A text is the average of the embeddings of its words' character sequences (three and four bytes, word ends marked) and whole
words, each hashed to a bucket.  A linear softmax gives the languages' probabilities.  Embeddings and weights are trained
together by stochastic gradient descent on a bounded sample of labelled documents, and a temperature fitted on part of that
sample calibrates the probabilities.

The softmax has to choose a known language, and is often sure of a text in none of them.  Rejection therefore asks how common
a text's subwords are in the language chosen.  The threshold is calibrated on the same part of the sample: against the other
languages' profiles, its texts show what one in an unknown language looks like.

To predict, embeddings times weights are folded into one table of bucket scores, so a text costs one lookup for each
subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.samples import even_sample
from shopfloor.llm.words import ALPHANUMERIC, column_words

BUCKETS = 1 << 15
DIMENSIONS = 16
SAMPLE_ROWS = 4_000
PART_BYTES = 1 << 17
UNKNOWN = "und"
# A subword never seen counts as this part of an average one.
UNSEEN = 0.1
# A text's familiarity is an average over its subwords; short ones get the benefit of so many standard errors' worth.
SPREAD = 3.0
_K = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(64 - 15)


def _subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets, first): the subword buckets of text i are ``buckets[first[i]:first[i + 1]]``."""
    for _, offsets, words in column_words(column, ALPHANUMERIC, lower=True, block_bytes=2 << 20):
        # Words side by side, one space between them.
        size = (words.end - words.start + 1).astype(np.int32)
        place = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        at = np.repeat((words.start - place[:-1]).astype(np.int32), size)
        at += np.arange(int(place[-1]), dtype=np.int32)
        run = np.append(words.data, np.uint8(32))[np.minimum(at, len(words.data), out=at)]
        run[place[1:] - 1] = 32
        padded = np.concatenate([run, np.full(8, 32, dtype=np.uint8)])
        del at, run
        whole, first = words.hashes() >> _TOP, place[words.first]
        # Buckets take many times the bytes of their text, so only those of a few texts are held at once.
        begin, count = 0, len(offsets) - 1
        while begin < count:
            end = max(begin + 1, int(np.searchsorted(first, first[begin] + PART_BYTES, side="right")) - 1)
            texts = slice(begin, end + 1)
            yield _text_buckets(padded[first[begin]:first[end] + 8], whole[words.first[begin]:words.first[end]], first[texts] - first[begin], words.first[texts] - words.first[begin])
            begin = end


def _text_buckets(padded: np.ndarray, whole: np.ndarray, first: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets by text, from words side by side (eight more bytes follow) and the buckets of whole words."""
    four = np.ndarray((len(padded) - 8,), dtype="<u4", buffer=padded, strides=(1,)).astype(np.uint64)
    grams = np.stack([(((four & np.uint64(0xFFFFFF)) + np.uint64(1 << 40)) * _K) >> _TOP, (four * _K) >> _TOP], axis=1).reshape(-1)
    buckets = np.concatenate([grams, whole]).astype(np.int64)
    texts = np.arange(len(first) - 1)
    owner = np.concatenate([np.repeat(texts, 2 * np.diff(first)), np.repeat(texts, np.diff(first_word))])
    return buckets[np.argsort(owner, kind="stable")], 2 * first + first_word


@dataclass
class LanguageModel:
    """Bucket scores and profile of each language, the temperature and the rejection threshold.

    ``profiles`` holds the logarithm of how much more common a bucket is in the language than an average bucket.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    profiles: np.ndarray
    temperature: float = 1.0
    threshold: float = -np.inf

    def logits(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        e = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each text, and whether its subwords are too rare in the likeliest one."""
        chances, strange = [np.zeros((0, len(self.languages)))], [np.zeros(0, dtype=bool)]
        for buckets, first in _subwords(column):
            counts = np.diff(first)
            sums, known = np.zeros((len(counts), len(self.languages))), np.zeros(len(counts))
            full = np.flatnonzero(counts)
            if len(full):
                for k in range(len(self.languages)):
                    sums[full, k] = np.add.reduceat(self.table[k][buckets], first[:-1][full])
            found = self.probabilities(self.logits(sums, counts))
            if len(full):
                known[full] = np.add.reduceat(self.profiles[np.repeat(found.argmax(axis=1), counts), buckets], first[:-1][full])
            chances.append(found)
            strange.append(familiarity(known / np.maximum(counts, 1), counts) < self.threshold)
        return np.concatenate(chances), np.concatenate(strange)


def familiarity(mean: np.ndarray, subwords: np.ndarray) -> np.ndarray:
    return mean + SPREAD / np.sqrt(np.maximum(subwords, 1))


def train(texts: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS,
          epochs: int = 12, rate: float = 4.0, reject: float = 0.005, seed: int = 1) -> LanguageModel:
    """Fit a model on about ``sample_rows`` labelled rows, each text read whole.

    Languages take equal parts of the sample, and rare ones are taken whole.  Tasks turn the texts into bucket counts; only
    those reach the driver.  One row in five calibrates: it sets the temperature, and the threshold midway between texts in
    unknown languages and all but ``reject`` of the known ones, and never above those.  Without labelled rows the model knows no
    language but ``und``, and with a single language it has no example of an unknown one.
    """
    labelled = texts.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.lit(0).alias("all"), F.col(language).alias("lang"), F.col(key).alias("id"), F.col(text).alias("text"))
    rows, _ = even_sample(labelled, sample_rows, "all", "lang", "id")

    def count(batches):
        for batch in batches:
            packed = []
            for buckets, first in _subwords(batch.column("text")):
                for a, b in zip(first[:-1], first[1:]):
                    which, times = np.unique(buckets[a:b], return_counts=True)
                    packed.append((which.astype(np.int32).tobytes(), (times / max(1, b - a)).astype(np.float32).tobytes(), int(b - a)))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("key"), pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary()),
                                              pa.array([p[2] for p in packed], pa.int64())], names=["lang", "key", "buckets", "shares", "subwords"])

    features = rows.select("lang", F.xxhash64("id", "text").alias("key"), "text").mapInArrow(
        count, "lang string, key bigint, buckets binary, shares binary, subwords bigint").collect()
    features = sorted((r for r in features if r.buckets), key=lambda r: (r.key, r.lang))
    names = sorted({r.lang for r in features}) or [UNKNOWN]
    n = len(names)
    data = [(names.index(r.lang), np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in features]
    fit, check = [d for i, d in enumerate(data) if i % 5], [d for i, d in enumerate(data) if not i % 5]
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, n)), np.zeros(n)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(fit)):
            label, buckets, shares = fit[i]
            mean = shares @ embedding[buckets]
            p = np.exp((z := mean @ weights + bias) - z.max())
            p /= p.sum()
            p[label] -= 1
            embedding[buckets] -= step * np.outer(shares, weights @ p)
            weights -= step * 0.1 * np.outer(mean, p)
            bias -= step * 0.01 * p
    profiles = np.zeros((n, BUCKETS))
    for label, buckets, shares in fit:
        profiles[label, buckets] += shares
    profiles = np.log(profiles / np.maximum(profiles.sum(axis=1, keepdims=True), 1) * BUCKETS + UNSEEN)
    model = LanguageModel(names, np.ascontiguousarray((embedding @ weights).T), bias, profiles)
    if check:
        logits = np.array([model.table[:, b] @ s for _, b, s in check]) + bias
        labels = np.array([d[0] for d in check])

        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(np.maximum(model.probabilities(logits)[np.arange(len(check)), labels], 1e-12)).mean()

        model.temperature = min((0.25 * 1.25**k for k in range(20)), key=loss)
        subwords = np.array([r.subwords for i, r in enumerate(features) if not i % 5])
        known = np.array([profiles[:, b] @ s for _, b, s in check])
        chosen = known[np.arange(len(check)), logits.argmax(axis=1)]
        model.threshold = float(np.quantile(familiarity(chosen, subwords), reject))
        if n > 1:
            known[np.arange(len(check)), labels] = -np.inf
            model.threshold = min(model.threshold, (model.threshold + float(np.quantile(familiarity(known.max(axis=1), subwords), 0.95))) / 2)
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``lang_pred``, ``score`` (calibrated, 0 to 1) and ``rejected`` for each document row, with the columns in ``keep`` (all, if None).

    A text that is null or has no letter is ``und`` with score 0 and rejected; others get a learned language and are rejected
    if too few of their subwords are common in it.  Input columns named like a result are replaced.
    """
    names = [c for c in (keep if keep is not None else docs.columns) if c not in ("lang_pred", "score", "rejected")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, strange: boolean>")
    def guess(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found, strange = shared.value.predict(column)
            best = found.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array([shared.value.languages[i] for i in best], pa.string()), pa.array(found.max(axis=1)), pa.array(strange)],
                                             names=["lang", "score", "strange"])

    letters: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*names, guess(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("_guess"), letters.alias("_letters"))
    score = F.when(F.col("_letters"), F.col("_guess.score")).otherwise(0.0)
    return rows.select(*names, F.when(F.col("_letters"), F.col("_guess.lang")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("score"),
                       (~F.col("_letters") | F.col("_guess.strange")).alias("rejected"))
