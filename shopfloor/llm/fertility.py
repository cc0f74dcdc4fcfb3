"""Text quality by how public tokenisers cut a text into tokens.

Ordinary text of a language takes a steady number of characters per token; symbol noise, shouting, word lists and garbled
text take fewer or more.  Each text is measured with two public vocabularies: characters per token in both, and in the
one with byte fallback the share of fallback tokens and the entropy of the tokens.  The bands beyond which a text
is rejected lie around each language's median over all documents, and are wider for short texts, whose averages vary more.
Languages with few documents are judged by their script.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.words import NOT_SPACE, Words, mix, split_words, text_blocks
from shopfloor.session import cut_lineage

PIECE_MODEL, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
# How the rank file's vocabulary splits text before merging.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 50
# Chosen by both errors: bad texts kept and good texts rejected.  Below it, each bad text more costs five good ones.
BAND = 3.0
LEAST_GROUP = 30
CACHED_WORDS = 400_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LINE = np.arange(256) != 10

# Scripts by the first byte of a letter in UTF-8; those that share first bytes go together.
SCRIPTS = {"latin": (0xC3, 0xC9), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD3), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB),
           "south asian": (0xE0, 0xE1), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
_SCRIPT_NAMES = np.array([None, *SCRIPTS], dtype=object)
_SCRIPT_OF = np.zeros(256, dtype=np.int64)
for _number, (_from, _to) in enumerate(SCRIPTS.values(), start=1):
    _SCRIPT_OF[_from:_to + 1] = _number
_SCRIPT_OF[[*range(65, 91), *range(97, 123)]] = 1

MEASURES = ["piece_chars", "byte_chars", "fallback", "entropy"]


class Vocabularies:
    """Token ids and counts of words, remembered between blocks up to ``CACHED_WORDS`` words."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_ranks.splitlines())}
        self.bytes = tiktoken.Encoding("ranks", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.fallback = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first, self.tokens, self.n_bytes = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def numbers(self, hashes: np.ndarray, word: Callable[[int], str]) -> np.ndarray:
        """Position of each word in the tables; ``word(i)`` gives the text of word i if it is new."""
        distinct, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        order = np.argsort(self.known)
        at = order[np.minimum(np.searchsorted(self.known, distinct, sorter=order), len(order) - 1)] if len(order) else np.zeros(len(distinct), dtype=np.int64)
        new = np.flatnonzero(self.known[at] != distinct) if len(order) else np.arange(len(distinct))
        if len(new):
            words = [word(i) for i in index[new]]
            pieces = self.pieces.encode(words, num_threads=1)
            counts = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            at[new] = len(self.known) + np.arange(len(new))
            self.known = np.concatenate([self.known, distinct[new]])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.tokens = np.concatenate([self.tokens, np.fromiter((t for p in pieces for t in p), dtype=np.int32, count=int(counts.sum()))])
            encode = self.bytes.encode_ordinary
            self.n_bytes = np.concatenate([self.n_bytes, np.fromiter((len(encode(" " + w)) for w in words), dtype=np.int64, count=len(words))])
        return at[inverse]


@functools.lru_cache(maxsize=1)
def _vocabularies(piece_model: bytes, byte_ranks: bytes) -> Vocabularies:
    return Vocabularies(piece_model, byte_ranks)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text has it more than once, and whether it came earlier in the text."""
    _, index, inverse, counts = np.unique(mix(hashes + mix(owner.astype(np.uint64)) * _ODD), return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(hashes), dtype=bool)
    earlier[index] = False
    return counts[inverse] > 1, earlier


def _repeated_words(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words that lie in a three-word window found more than once in their text."""
    out = np.zeros(len(hashes), dtype=bool)
    if len(hashes) > 2:
        windows = mix(mix(hashes[:-2] * _ODD + hashes[1:-1]) * _ODD + hashes[2:])
        same = np.flatnonzero(owner[:-2] == owner[2:])
        twice = same[_repeats(windows[same], owner[same])[0]]
        for k in range(3):
            out[twice + k] = True
    return out


def _scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The script of most letters in each text; None without letters."""
    texts, kinds = len(offsets) - 1, len(_SCRIPT_NAMES)
    owner = np.repeat(np.arange(texts) * kinds, np.diff(offsets))
    counts = np.bincount(owner + _SCRIPT_OF[data], minlength=texts * kinds).reshape(texts, kinds)
    counts[:, 0] = 0
    return _SCRIPT_NAMES[counts.argmax(axis=1)]


def _measure_block(data: np.ndarray, offsets: np.ndarray, vocabularies: Vocabularies) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    words = split_words(data, offsets, NOT_SPACE)
    hashes, owner = words.hashes(), np.repeat(np.arange(texts), words.counts())
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lengths = begins[words.end] - begins[words.start]
    lines = split_words(data, offsets, _LINE)
    filled = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    real = filled[lines.end] > filled[lines.start]
    lines = Words(data, lines.start[real], lines.end[real], np.searchsorted(lines.start[real], offsets))
    line_owner = np.repeat(np.arange(texts), lines.counts())
    out = {
        "n_words": words.counts(), "word_chars": _sums(lengths, words.first), "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[_repeats(lines.hashes(), line_owner)[1]], minlength=texts) if len(line_owner) else np.zeros(texts, dtype=np.int64),
        "n_repeat_words": _sums(_repeated_words(hashes, owner), words.first), "script": _scripts(data, offsets),
    }
    raw = data.tobytes()
    number = vocabularies.numbers(hashes, lambda i: raw[words.start[i]:words.end[i]].decode("utf-8", "replace"))
    many = vocabularies.first[number + 1] - vocabularies.first[number]
    at = np.repeat(vocabularies.first[number] - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
    tokens = vocabularies.tokens[at]
    n_tokens = _sums(many, words.first)
    pairs, counts = np.unique(np.repeat(owner, many) * len(vocabularies.fallback) + tokens, return_counts=True)
    text = pairs // len(vocabularies.fallback)
    plogp = np.bincount(text, weights=counts * np.log2(counts), minlength=texts)
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.log2(n_tokens)
        token_first = np.concatenate([[0], np.cumsum(n_tokens)])
        out |= {
            "n_tokens": n_tokens, "piece_chars": out["word_chars"] / n_tokens,
            "byte_chars": out["word_chars"] / _sums(vocabularies.n_bytes[number], words.first),
            "fallback": _sums(vocabularies.fallback[tokens], token_first) / n_tokens,
            "entropy": np.where(n_tokens > 1, (bits - plogp / n_tokens) / bits, 1.0),
        }
    return out


def measure_texts(docs: DataFrame, piece_model: bytes, byte_ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in ``keep`` with counts and tokeniser measures of each whole text.

    Words are runs without white space.  ``word_chars``: their code points; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier one; ``n_repeat_words``: words within a three-word window that
    the text has more than once; ``piece_chars``, ``byte_chars``: characters per token; ``fallback``: share of byte tokens;
    ``entropy``: token entropy from 0 (one token throughout) to 1 (all different); ``script``: that of most letters, null if none.  Texts without words, null included, have
    counts of 0 and null measures.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
    keep = [c for c in keep if c not in (*counts, *MEASURES, "script")]
    files = docs.sparkSession.sparkContext.broadcast((piece_model, byte_ranks))
    chosen = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} bigint" for c in counts), *(f"{c} double" for c in MEASURES), "script string"])

    def measure(batches):
        vocabularies = _vocabularies(*files.value)
        for batch in batches:
            parts = [_measure_block(data, offsets, vocabularies) for _, data, offsets in text_blocks(batch.column("__text"))]
            if parts:
                rows = {k: pa.array(np.concatenate([p[k] for p in parts]), pa.int64()) for k in counts}
                rows |= {k: pa.array(np.concatenate([p[k] for p in parts]), pa.float64(), from_pandas=True) for k in MEASURES}
                rows["script"] = pa.array(np.concatenate([p["script"] for p in parts]), pa.string())
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | rows)

    return chosen.mapInArrow(measure, schema)


def judge_fertility(docs: DataFrame, piece_model: bytes, byte_ranks: bytes, keep: list[str], language: str = "lang",
                    text: str = "text", band: float = BAND, min_words: int = MIN_WORDS) -> DataFrame:
    """:func:`measure_texts` with ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than half of the words repeat.  Other texts are kept while each
    measure lies within ``band`` spreads of its language's median.  A spread is the interquartile range over that language's
    documents of the distance times the square root of the tokens, so short texts get wider bands.  Medians and spreads come
    from all documents that pass the base rules.  A language with under ``LEAST_GROUP`` of them, or none given, is judged by
    those in the text's script.  Where that has too few as well there is nothing to compare with, and a text is kept if it has a
    letter.
    """
    measured = cut_lineage(measure_texts(docs, piece_model, byte_ranks, list(dict.fromkeys([*keep, language])), text), "measures")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def distance(m: str, middle: Column) -> Column:
        return (F.col(m) - middle[m]) * F.sqrt("n_tokens")

    # Every text counts for its language and for its script.
    kinds = F.array(F.struct(F.lit("language").alias("kind"), F.col(language).cast("string").alias("name")), F.struct(F.lit("script").alias("kind"), F.col("script").alias("name")))
    grouped = measured.where(~failed).select(F.explode(kinds).alias("group"), "n_tokens", *MEASURES).where("group.name is not null")
    # Both tables have a row for each group; as stored tables their size is known, so Spark sends small ones to the texts.
    middles = cut_lineage(grouped.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(m, 0.5, 10_000).alias(m) for m in MEASURES)).where(
        F.col("n") >= LEAST_GROUP).select("group", F.struct(*MEASURES).alias("middle")), "medians")
    quartiles = grouped.join(middles, "group").groupBy("group").agg(
        F.first("middle").alias("middle"), *(F.percentile_approx(distance(m, F.col("middle")), [0.25, 0.75], 10_000).alias(m) for m in MEASURES))
    bands = cut_lineage(quartiles.select("group", F.struct("middle", F.struct(*((F.element_at(m, 2) - F.element_at(m, 1)).alias(m) for m in MEASURES)).alias("spread")).alias("band")), "bands")

    def of(kind: str) -> DataFrame:
        return bands.where(F.col("group.kind") == kind).select(F.col("group.name").alias(f"__{kind}"), F.col("band").alias(f"__{kind}_band"))

    judged = measured.join(of("language"), F.col(language).cast("string") == F.col("__language"), "left").join(of("script"), F.col("script") == F.col("__script"), "left")
    own = F.coalesce("__language_band", "__script_band")
    inside = [F.abs(distance(m, own["middle"])) <= band * F.greatest(own["spread"][m], F.lit(0.05)) for m in MEASURES]
    fits = F.when(own.isNull(), F.col("script").isNotNull()).otherwise(functools.reduce(lambda a, b: a & b, inside))
    return judged.withColumns({"base_failed": failed, "kept": F.coalesce(~failed & fits, F.lit(False))}).drop(
        "__language", "__language_band", "__script", "__script_band")
