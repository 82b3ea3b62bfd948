"""Training corpus from raw documents, in five stages.

Each stage reads what the one before it kept, as Parquet. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import byte_pairs, decontamination, language, near_duplicates, personal_data
from gustline.llm.jobs import ranks_path
from gustline.llm.staging import Staging, bound_batches
from gustline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; it fills a missing ``lang``."""
    bound_batches(spark)
    found = language.identify(docs, language.train(docs), to="_language")
    return (found.where("_language.is_learned")
            .withColumn("lang", F.coalesce("lang", "_language.lang")).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id."""
    bound_batches(spark)
    return near_duplicates.keep_one(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    bound_batches(spark)
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    bound_batches(spark)
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text they decode to."""
    bound_batches(spark)
    return (byte_pairs.encode(docs, ranks_path(), decoded="_decoded").withColumn("n_tokens", F.size("token_ids"))
            .withColumn("text", F.col("_decoded").cast("string")).drop("_decoded"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("personal data removal", no_personal_data),
    ("tokenization", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    stage = Staging(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir))
    return docs
