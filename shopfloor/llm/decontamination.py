"""Benchmark passages in training documents, found by an FM-index for each shard.

Every batch of documents that a task reads is indexed in shards of bounded
size.  A shard's words become symbols of the phrases' vocabulary; words that no
phrase holds, and runs too short for any phrase, cannot be part of an
occurrence and act as separators, which keeps the index small and loses
nothing.  The Burrows-Wheeler transform of the shard lies in a wavelet matrix;
all phrases are searched backwards at once by its ranks, occurrences are located
by walking to sampled suffix positions, and overlapping ones merge into removal
spans.

The phrases are read in blocks of bounded size; each block is one pass over the
documents, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.words import ALPHANUMERIC, code_points_before, column_words

WINDOW = 10
SHARD_WORDS = 1 << 20
PHRASE_BLOCK_CHARS = 16_000_000
_SAMPLE = 8

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])
_HITS = "__hit_words"


class FMIndex:
    """Full-text index of a symbol string; symbol 0 separates runs and is never searched."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        """``text`` ends with a separator."""
        order = _suffix_array(text)
        n = len(text)
        self.levels = max(1, int(n_symbols).bit_length())
        self.less = np.zeros(n_symbols + 2, dtype=np.int64)
        np.cumsum(np.bincount(text, minlength=n_symbols + 1), out=self.less[1:])
        self.ones, self.zeros = [], []
        level = text[order - 1]
        starts = level == 0  # a run begins here: nothing to walk to
        for bit in range(self.levels - 1, -1, -1):
            is_one = (level >> bit) & 1
            ones = np.zeros(n + 1, dtype=np.int32)
            np.cumsum(is_one, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(n - int(ones[-1]))
            level = np.concatenate([level[is_one == 0], level[is_one == 1]])
        symbols = np.arange(n_symbols + 1)
        self.base = self._down(symbols, np.zeros(len(symbols), dtype=np.int64))
        known = starts | (order % _SAMPLE == 0)
        self.known, self.sampled = known, order[known]
        self.known_before = np.cumsum(known) - known

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, bit in enumerate(range(self.levels - 1, -1, -1)):
            ones = self.ones[k][at]
            at = np.where((symbols >> bit) & 1, self.zeros[k] + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        return self._down(symbols, at) - self.base[symbols]

    def back(self, rows: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one symbol earlier."""
        at, symbol = rows, np.zeros(len(rows), dtype=np.int64)
        for k in range(self.levels):
            ones = self.ones[k][at]
            is_one = self.ones[k][at + 1] - ones
            at = np.where(is_one, self.zeros[k] + ones, at - ones)
            symbol = 2 * symbol + is_one
        return self.less[symbol] + at - self.base[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of right-aligned phrases (padded with 0 on the left)."""
        lo = np.zeros(len(phrases), dtype=np.int64)
        hi = np.full(len(phrases), len(self.known), dtype=np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            step = alive[symbols > 0]
            symbols = symbols[symbols > 0]
            lo[step] = self.less[symbols] + self.rank(symbols, lo[step])
            hi[step] = self.less[symbols] + self.rank(symbols, hi[step])
            alive = alive[lo[alive] < hi[alive]]
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the next sampled one."""
        out, steps, open_ = np.zeros(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            found = self.known[rows]
            out[open_[found]] = self.sampled[self.known_before[rows[found]]] + steps
            open_, rows = open_[~found], self.back(rows[~found])
            steps += 1
        return out


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling.  Each separator sorts apart from all others."""
    n = len(text)
    is_cut = text == 0
    cuts = int(is_cut.sum())
    rank = np.where(is_cut, np.cumsum(is_cut) - 1, text.astype(np.int64) + cuts)
    width = 1
    while True:
        nxt = np.zeros(n, dtype=np.int64)
        nxt[:n - width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + nxt
        order = np.argsort(key)
        new = np.empty(n, dtype=np.int64)
        sorted_key = key[order]
        new[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        if new[order[-1]] == n - 1:
            return order
        rank, width = new, width * 2


@dataclass
class Phrases:
    """A block of test phrases as symbols of their own vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 is word i
    windows: np.ndarray     # distinct phrases, right-aligned, 0 where shorter
    owner_first: np.ndarray
    owners: np.ndarray      # items of phrase i: owners[owner_first[i]:owner_first[i + 1]]
    items: list[str]
    shortest: int

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> "Phrases":
        names = sorted({name for name, _ in rows})
        number = {name: i for i, name in enumerate(names)}
        column = pa.array([text for _, text in rows], type=pa.large_string())
        hashes, owner = [np.zeros(0, dtype=np.uint64)], []
        for row, _, words in column_words(column, ALPHANUMERIC, lower=True):
            h = words.hashes()
            for i in range(len(words.first) - 1):
                own = h[words.first[i]:words.first[i + 1]]
                if len(own):
                    hashes.append(own)
                    owner.append(number[rows[row + i][0]])
        vocabulary = np.unique(np.concatenate(hashes))
        blocks, owners = [np.zeros((0, window), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for own, who in zip(hashes[1:], owner):
            symbols = np.searchsorted(vocabulary, own) + 1
            if len(symbols) < window:
                symbols = np.concatenate([np.zeros(window - len(symbols), dtype=np.int64), symbols])
            blocks.append(np.lib.stride_tricks.sliding_window_view(symbols, window))
            owners.append(np.full(len(blocks[-1]), who))
        windows, which = np.unique(np.concatenate(blocks), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owners)]), axis=1)
        return cls(vocabulary, windows, np.searchsorted(pairs[0], np.arange(len(windows) + 1)), pairs[1], names,
                   int((windows > 0).sum(axis=1).min()) if len(windows) else window)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Symbol of each word, 0 for words outside the vocabulary."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        filter_ = np.zeros(1 << 20, dtype=bool)
        filter_[(self.vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(filter_[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out = np.zeros(len(hashes), dtype=np.int64)
        out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out


def _long_runs(symbols: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of runs of vocabulary words, within one text, that can hold a phrase."""
    inside = np.zeros(len(symbols) + 2, dtype=np.int8)
    inside[1:-1] = symbols > 0
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(symbols))]
    cuts = np.unique(cuts[(symbols[cuts] > 0) & (symbols[cuts - 1] > 0)]) if len(cuts) else cuts
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    keep = ends - starts >= shortest
    return starts[keep], ends[keep]


def _occurrences(symbols: np.ndarray, first: np.ndarray, phrases: Phrases
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (phrase, first word, length) of all occurrences, shard by shard."""
    starts, ends = _long_runs(symbols, first, phrases.shortest)
    sizes = ends - starts
    total = np.cumsum(sizes + 1)
    at = 0
    while at < len(starts):
        base = total[at - 1] if at else 0
        last = max(at + 1, int(np.searchsorted(total, base + SHARD_WORDS, side="right")))
        run, size = starts[at:last], sizes[at:last]
        offset = np.concatenate([[0], np.cumsum(size + 1)])
        place = np.arange(offset[-1]) - np.repeat(offset[:-1], size + 1)
        source = np.repeat(run, size + 1) + place
        is_cut = place == np.repeat(size, size + 1)
        text = np.where(is_cut, 0, symbols[np.minimum(source, len(symbols) - 1)])
        index = FMIndex(text, len(phrases.vocabulary))
        lo, hi = index.search(phrases.windows)
        many = hi - lo
        phrase = np.repeat(np.arange(len(lo)), many)
        rows = np.repeat(lo, many) + np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
        yield phrase, source[index.locate(rows)], (phrases.windows[phrase] > 0).sum(axis=1)
        at = last


def _merge(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of word ranges as rows (start, end)."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[new], np.concatenate([ends[:-1][new[1:]], ends[-1:]])], axis=1)


def _search_batch(batch: pa.RecordBatch, phrases: Phrases, last: bool, cut: bool) -> pa.RecordBatch:
    text = batch.column("__text")
    n = batch.num_rows
    n_words, n_hit = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    items, hits = batch.column("items").to_pylist(), batch.column(_HITS).to_pylist()
    spans: list[list] = [[] for _ in range(n)]
    cleaned = {}
    for row, offsets, words in column_words(text, ALPHANUMERIC, lower=True):
        n_words[row:row + len(offsets) - 1] = words.counts()
        symbols = phrases.symbols(words.hashes())
        found = list(_occurrences(symbols, words.first, phrases))
        if found:
            phrase, start, length = (np.concatenate(x) for x in zip(*found))
            doc = np.searchsorted(words.first, start, side="right") - 1
            order = np.argsort(doc, kind="stable")
            edges = np.flatnonzero(np.diff(doc[order], prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                own, d = order[a:b], int(doc[order[a]])
                got = {phrases.items[o] for p in np.unique(phrase[own])
                       for o in phrases.owners[phrases.owner_first[p]:phrases.owner_first[p + 1]]}
                items[row + d] = sorted(got | set(items[row + d]))
                base = words.first[d]
                hits[row + d] += _merge(start[own] - base, start[own] + length[own] - base).reshape(-1).tolist()
        if not last:
            continue
        for i in range(len(offsets) - 1):
            if not hits[row + i]:
                continue
            ranges = np.array(hits[row + i]).reshape(-1, 2)
            ranges = _merge(ranges[:, 0], ranges[:, 1])
            n_hit[row + i] = int((ranges[:, 1] - ranges[:, 0]).sum())
            base, at = words.first[i], offsets[i]
            own = words.data[at:offsets[i + 1]]
            a, b = words.start[ranges[:, 0] + base] - at, words.end[ranges[:, 1] - 1 + base] - at
            points = code_points_before(own)
            spans[row + i] = [{"start": int(x), "end": int(y)} for x, y in zip(points[a], points[b])]
            if cut:
                whole = text[row + i].as_py()
                keep = [0, *(p for s in spans[row + i] for p in (s["start"], s["end"])), len(whole)]
                cleaned[row + i] = "".join(whole[keep[k]:keep[k + 1]] for k in range(0, len(keep), 2))
    out = {name: batch.column(name) for name in batch.schema.names if name not in ("__text", "items", _HITS)}
    out["items"] = pa.array(items, type=pa.list_(pa.string()))
    if last:
        if cut and cleaned:
            values = text.to_pylist()
            for k, v in cleaned.items():
                values[k] = v
            text = pa.array(values, type=text.type)
        out |= {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit),
                "spans": pa.array(spans, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
    else:
        out[_HITS] = pa.array(hits, type=pa.list_(pa.int64()))
    if not last or cut:
        out["__text"] = text
    return pa.RecordBatch.from_pydict(out)


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW,
               cut: bool = False, text: str = "text", item_id: str = "item_id",
               block_chars: int = PHRASE_BLOCK_CHARS) -> DataFrame:
    """Documents with the benchmark items whose phrases they hold.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and characters beyond ASCII.  A phrase is ``window``
    consecutive words of an item, or the whole item if it is shorter.  Returns one row for each document row: the
    columns in ``keep`` (all but the text, if None) and

    * ``n_words``: words of the text, ``n_hit``: those within an occurrence of a phrase,
    * ``items``: distinct ids of the items that the occurrences belong to, as strings in order,
    * ``spans``: merged occurrences in code points, end exclusive,
    * with ``cut``: the text column, with the spans removed.

    Null and empty texts have no words and no hits.  Items without id, text or words are left out; an item id given
    twice counts once.  Repeated documents give repeated rows.  An input column named like a result column is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).dropna()
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    names = [c for c in (keep if keep is not None else docs.columns)
             if c != text and c not in RESULT.fieldNames()]
    out = docs.select(*names, F.col(text).cast("string").alias("__text"),
                      F.array().cast("array<string>").alias("items"), F.array().cast("array<bigint>").alias(_HITS))
    kept = T.StructType([out.schema[c] for c in names])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).distinct().toLocalIterator()
        shared = spark.sparkContext.broadcast(Phrases.of([(r.i, r.t) for r in rows], window))
        last = block == blocks - 1
        schema = T.StructType([*kept.fields, *(RESULT.fields if last else [RESULT["items"]])])
        if not last:
            schema = schema.add(_HITS, T.ArrayType(T.LongType()))
        if not last or cut:
            schema = schema.add("__text", T.StringType())

        def search(batches, shared=shared, last=last, order=schema.fieldNames()):
            for batch in batches:
                yield _search_batch(batch, shared.value, last, cut).select(order)

        out = out.mapInArrow(search, schema)
    return out.withColumnRenamed("__text", text) if cut else out


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with benchmark passages cut out of their texts; all rows and columns stay.

    ``n_chars``, if there is such a column, is counted again.
    """
    names = docs.columns
    held = docs.select(F.struct(*names).dropFields("text").alias("row"), "text") if len(names) > 1 else docs
    out = find_leaks(held, benchmark, window=window, cut=True)
    columns = {c: F.col("row")[c] for c in names if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(columns[c].alias(c) for c in names))
