"""Corpus jobs over a folder of tables: each applies one operator to all documents.

Offsets and spans are digested here, so that a result stays small and can be
compared between runs; the operators return the spans, ids and texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import (byte_pairs, decontamination, language, licenses, main_text, near_duplicates, personal_data,
                          quality, secrets, token_alignment)
from gustline.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranks_path(folder: str | None = None) -> str:
    """The merge ranks in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return tokenizer_path(RANKS, folder)


def _remainder(parts: int) -> Column:
    """Share of the documents that a row is in, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder(4) == 2
    model = language.train(docs.where(~held_out))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document: ``doc_id, class_id, class_size, links``."""
    return near_duplicates.classes(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, give or take a few edits."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known licence notice that is an entire line, paragraph or document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in each document."""
    docs = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = personal_data.KINDS[:4]
    spans = F.col("personal_data")
    return docs.select(
        "doc_id", *[F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(_of_kinds(spans, *base)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in each document."""
    docs = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    docs = docs.select("doc_id", F.explode(F.array("secrets")).alias("secrets"))  # evaluated once, used often
    base = secrets.KINDS[:3]
    spans = F.col("secrets")
    return docs.select(
        "doc_id", *[F.size(_of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(_of_kinds(spans, *base)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode(docs, ranks_path(), decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _remainder(5) == 0
    model = quality.train(docs, labels.where(~held_out))
    return (quality.score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                    F.when(F.col("quality") >= 0.3, 1).otherwise(0).alias("predicted")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on each document, and how usual their pairs of tokens are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page: ``page_id, url, text, n_chars``."""
    return main_text.main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
