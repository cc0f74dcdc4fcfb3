"""Spelling variants: words one edit apart, tied to the form that is written most often.

Asymmetric chunks find the pairs.  The shorter word of a pair is cut into two disjoint chunks, of which one edit leaves
one whole; the other word is asked for the grams that can lie there, moved by at most one place.  Long words share their
beginnings with very many others, so the damaged chunk is halved once more and its whole half joins the key: two words
meet only where all but about a quarter of both is equal.  What meets is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, least_length: int = 7, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each longest run of Latin letters (U+00C0 to U+00FF included) of at least ``least_length``, A-Z lower-cased.

    Null texts have none.  Columns of ``keep`` go along; one called ``word`` must be renamed before.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(f"([a-zÀ-ÿ]{{{least_length},}})"), 1)
    return docs.select(*keep, F.explode(runs).alias("word"))


def _outside(word: Column, length: Column, shift: int) -> Column:
    """Hashes of what four words leave whole that are damaged in one quarter each; ``length`` is that of the word without ``shift``."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*(F.xxhash64(length, F.lit(k), F.substring(word, F.lit(1), cuts[k].cast("int")), F.substring(word, (cuts[k + 1] + shift + 1).cast("int"), F.length(word)))
                     for k in range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all ordered pairs of distinct ``words(word, n)`` that one inserted, deleted or replaced code point parts."""
    size = F.length("word")
    chunks = words.select("word", "n", F.explode(_outside(F.col("word"), size, 0)).alias("key"))
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(
        F.concat(_outside(F.col("word"), size, 0), _outside(F.col("word"), size - 1, 1))).alias("key"))
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    pairs = cut_lineage(pairs, "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms(word, form)``: each step doubles how far a word has followed its forms."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = cut_lineage(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def group_spellings(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each distinct ``word`` of enough code points and occurrences: word, form, root, n, n_near, form_n.

    ``n`` is the word's number of rows and ``n_near`` that of words one edit away.  ``form`` is the near word with the
    largest n (of equal ones the first in code-point order) if it is at least ``ratio`` times as frequent, else null;
    ``root`` is the last word on the way from form to form, the word itself if it has none.  Null words count for nothing,
    and other columns are left out.
    """
    words = cut_lineage(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "near")
    roots = _follow(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
