"""Small languages are judged by what is usual among themselves or in their script."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import fertility
from shopfloor.sources.tables import table_path
from tests.llm.test_language_rejection import WORDS


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (fertility.PIECE_MODEL, fertility.BYTE_RANKS)]


def _texts(spark, name: str, number: int, start: int, language: str | None = None):
    """Made-up texts of frequent words."""
    rng = random.Random(start)
    return spark.createDataFrame([(start + i, language, " ".join(w + rng.choice(["", "", "", ",", "."]) for w in rng.choices(WORDS[name], k=120))) for i in range(number)],
                                 "doc_id bigint, lang string, text string")


@pytest.mark.parametrize("name,language", [("ru", "ru"), ("ru", None), ("fi", "fi")])
def test_good_texts_of_a_small_language_are_kept(spark, sf001, vocabularies, name, language):
    stored = spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "lang", "text")
    small = _texts(spark, name, 100, 10**9, language)
    got = fertility.judge_fertility(stored.unionByName(small), *vocabularies, keep=["doc_id"]).where(F.col("doc_id") >= 10**9)
    assert got.count() == 100 and got.where("kept").count() >= 90


def test_a_handful_in_their_own_script_and_clashing_names(spark, vocabularies):
    noise = " ".join(["#%& 12", "$$ <>", "|| 7"] * 30 + [str(i) for i in range(200)])
    table = _texts(spark, "fi", 60, 0, "fi").unionByName(_texts(spark, "ru", 3, 100, "ru")).union(
        spark.createDataFrame([(200, None, noise), (201, None, None)], "doc_id bigint, lang string, text string"))
    clashing = table.withColumns({c: F.lit("x") for c in ("spread", "middle", "group", "band", "script", "name", "kind")})
    got = {r.doc_id: r for r in fertility.judge_fertility(clashing, *vocabularies, keep=clashing.columns).collect()}
    assert len(got) == 65 and all(got[i].kept and got[i].script == "cyrillic" and got[i].spread == "x" for i in (100, 101, 102))
    assert not got[200].kept and got[200].script is None and not got[201].kept
