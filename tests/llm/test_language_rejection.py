"""Languages that the classifier has not learned are rejected, and those it has learned are not."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import language_id
from shopfloor.llm.samples import held_out
from shopfloor.sources.tables import table_path

# Frequent words of languages that the stored documents do not have, for made-up texts.
WORDS = {
    "ru": "и в не на я быть он с что а по это она этот к но они мы весь который из у то за свой что весь год от так о для ты же все тот мочь вы человек такой его сказать".split(),
    "fi": "ja on ei se että hän oli mutta niin kuin minä sinä olla joka tämä kun myös vain mitä nyt sitten kaikki voi vielä jos jo ennen koska vuonna mukaan kanssa sekä".split(),
}


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(table_path(sf001, "documents")).where("text is not null").select("doc_id", "lang", "text").cache()


def _rejected(docs, model) -> float:
    return language_id.identify(docs, model).agg(F.avg(F.col("rejected").cast("int"))).first()[0]


@pytest.fixture(scope="module")
def model(docs):
    return language_id.train(docs.where(~held_out()))


def test_known_languages_stay(docs, model):
    assert _rejected(docs.where(held_out() & F.col("lang").isNotNull()), model) <= 0.02


@pytest.mark.parametrize("name", WORDS)
def test_made_up_texts_in_other_languages_go(spark, model, name):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[name], k=80))) for i in range(100)]
    assert _rejected(spark.createDataFrame(rows, "doc_id int, text string"), model) >= 0.95


@pytest.mark.parametrize("unknown", ["en", "de", "fr", "es"])
def test_each_language_goes_when_it_is_left_out(docs, unknown):
    model = language_id.train(docs.where(~held_out()).where(F.col("lang") != unknown))
    assert unknown not in model.languages
    assert _rejected(docs.where(F.col("lang") == unknown), model) > 0.8
    assert _rejected(docs.where(held_out() & (F.col("lang") != unknown)), model) <= 0.03


def test_rare_languages_are_learned(spark, docs):
    rng = random.Random(3)
    rare = spark.createDataFrame([(-i, "fi", " ".join(rng.choices(WORDS["fi"], k=80))) for i in range(1, 21)], "doc_id bigint, lang string, text string")
    model = language_id.train(docs.unionByName(rare), sample_rows=400)
    assert "fi" in model.languages and language_id.identify(rare, model).where("lang_pred <> 'fi'").isEmpty()


def test_subwords_of_few_texts_are_held_at_once():
    texts = pa.array([None, "", *(f"word{i} " * 1000 for i in range(300)), ""])
    parts = list(language_id._subwords(texts))
    assert max(len(buckets) for buckets, _ in parts) < 3 * language_id.PART_BYTES
    assert [n for _, first in parts for n in np.diff(first)] == [0, 0, *(2 * len(texts[i].as_py()) + 1000 for i in range(2, 302)), 0]
