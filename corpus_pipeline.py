"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the session, the documents that the one before has kept, and the folder of the stored tables; its result is
written and read again before the next.  All stages return the columns of ``documents``; the last adds how much the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, language_id, mixing, personal_data, similarity_join
from shopfloor.session import cut_lineage
from shopfloor.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects: no letters, or no language fits."""
    model = language_id.train(docs)
    names = docs.columns
    held = docs.select(F.struct(*names).alias("row"), F.col("text"))
    return language_id.identify(held, model, keep=["row"]).where("not rejected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least id.

    Documents without an id come after all others.  Rows equal in id and text are copies of each other, so one stays.
    """
    number = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    numbered = docs.withColumn("_id", number)
    groups = similarity_join.jaccard_groups(numbered.select("_id", "text"), doc_id="_id")
    linked = groups.where("n_links > 0").select(F.col("_id").alias("_other"), (F.col("_id") == F.col("component_id")).alias("_first")).distinct()
    marked = numbered.join(linked, F.col("_id") == F.col("_other"), "left")
    first = marked.where("_first").dropDuplicates(["_id"])
    return marked.where("_first is null").select(*docs.columns).unionByName(first.select(*docs.columns))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontamination.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kinds."""
    return personal_data.redact(docs, personal_data.fit_span_model(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the mix with all columns of their documents: repeated ones once for each ``copy``, the last one of a source cut.

    ``taken`` is the number of words that all copies of a document have together.
    """
    sized = docs.withColumn("size", mixing.count_words("text"))
    # Rows carry whole texts here, so fewer of them are sorted together.
    return mixing.take_mix(mixing.mix_sources(sized, keep=docs.columns, slice_rows=5_000))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
