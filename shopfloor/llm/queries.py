"""Corpus jobs over stored tables: ``job(spark, root)`` reads ``<root>/<table>.parquet`` and returns its result lazily.

Each job applies one operator with its production parameters to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, fertility, html_text, language_id, license_scan, mixing, personal_data, repeated_text, similarity_join, toxicity, warc
from shopfloor.llm.samples import held_out
from shopfloor.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and a digest of those items' ids."""
    found = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return html_text.extract_main_text(_table(spark, root, "pages"), keep=["page_id", "url"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of each document, by the sources' weights."""
    docs = _table(spark, root, "documents").withColumn("size", mixing.count_words("text"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives with a capture index and read every capture back through it."""
    return warc.archive_pages(_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_fertility(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Word and tokeniser measures of every document and whether they are in order.

    ``tokenizers`` is the folder of the public vocabularies, by default that in the variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (fertility.PIECE_MODEL, fertility.BYTE_RANKS):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return fertility.judge_fertility(_table(spark, root, "documents"), *files, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *fertility.MEASURES)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return similarity_join.jaccard_groups(_table(spark, root, "documents"), width=3, at_least=(90, 100))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen one document in four."""
    docs = _table(spark, root, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind, and all spans as ``kind:start:end``."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))

    def listed(spans: str):
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    counts = [F.size(F.filter("fixed_spans", _is_kind(k))).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(listed("fixed_spans"), ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(listed("fixed_spans"), listed("added_spans")), ",").alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def license_coverage(spark: SparkSession, root: str) -> DataFrame:
    """License notices that documents hold, whole or in part."""
    return license_scan.scan_licenses(_table(spark, root, "documents"), keep=["doc_id"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, by a model that has not seen one document in four."""
    docs = _table(spark, root, "documents")
    model = toxicity.train(docs.where(~held_out()), _table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what is left once every passage of 400 bytes or more that occurs twice in the corpus is cut out."""
    found = repeated_text.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
