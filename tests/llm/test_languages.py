"""Language identification: held-out accuracy, and texts in a language that was not learned."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from gustline.llm import language

OTHERS = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
    "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "Watu wote wamezaliwa huru, hadhi na haki zao ni sawa. Wote wamejaliwa akili na dhamiri, hivyo yapasa watendeane "
    "kindugu.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    "qxv zzkw jjqpf wvxk qqzj xkcd vbnm zxqw pfkj wqzx kjhg qwzx vkqj xzpw",
]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    right, learned, n = found.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int")),
                                  F.avg(F.col("language.is_learned").cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.98 and learned >= 0.99, (right, learned, n)


def test_pipeline_stage_rejects_unlearned_languages_and_keeps_the_rest(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    made_up = spark.createDataFrame([(-i, text, None, "made up", len(text)) for i, text in enumerate(OTHERS, 1)]
                                    + [(-9, None, None, None, None), (-10, "", None, None, 0)],
                                    "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, known.unionByName(made_up), data_dir)
    assert kept.columns == known.columns
    missing = known.select("doc_id").subtract(kept.select("doc_id")).count()
    assert missing <= 0.01 * known.count()
    assert kept.where("doc_id < 0").count() == 0
