"""Operators on small tables with odd rows: nulls, empty texts, repeats, extra columns."""

from __future__ import annotations

from gustline.llm import archive_audit, decontamination, language, licenses, near_duplicates, quality, secrets
from tests.llm.test_kernels import prose

SCHEMA = "doc_id bigint, text string, lang string, node string, label string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "n", "l") for i, t in texts], SCHEMA)


def test_near_duplicates_and_kept_rows(spark):
    base = prose(1, 200)
    texts = [(1, base), (2, base), (2, base), (3, base + " extra end"), (4, prose(2, 200)), (5, None), (6, ""), (None, "")]
    table = docs(spark, texts)
    found = {(r["doc_id"], r["class_id"]) for r in near_duplicates.classes(table).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, None), (6, 6)} <= found
    kept = near_duplicates.keep_one(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]
    assert near_duplicates.classes(table.limit(0)).count() == 0


def test_licenses_in_lines_and_documents(spark):
    texts = [(1, "Some text.\nReleased under the MIT licence!\n"), (2, "Copyright 2020 A. B.\nLicensed under CC BY 4.0"),
             (3, None), (4, ""), (5, "not released under the MIT License at all")]
    got = {(r["doc_id"], r["license"], r["scope"]) for r in licenses.find_licenses(docs(spark, texts)).collect()}
    assert got == {(1, "MIT", "line"), (2, "CC-BY-4.0", "line")} or got == {(1, "MIT", "line"), (2, "CC-BY-4.0", "document")}


def test_secrets(spark):
    key = "Zk3vQ9xL2mNp7RtYw8Ks"  # made up
    texts = [(1, f"é token: '{key}' "), (2, None), (3, "token: short"), (4, f"call {key} now"), (5, "z" * 30)]
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs(spark, texts)).collect()}
    assert got == {1: [("assign", 2, 30), ("entropy", 10, 30)], 2: [], 3: [], 4: [("entropy", 5, 25)], 5: []}


def test_language_and_quality_without_labels(spark):
    table = docs(spark, [(1, "abc def"), (2, None), (3, "123")])
    model = language.train(table.limit(0))
    assert [r["language"]["lang"] for r in language.identify(table, model).collect()] == ["und"] * 3
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["quality"] for r in quality.score(table, quality.train(table, labels)).collect()] == [1.0] * 3


def test_archive_audit_finds_each_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "x" * (i % 50)) for i in range(300)] + [(None, None, None)],
                                  "page_id bigint, url string, html string")
    records = archive_audit.warc_records(pages)
    replica = records.where("record_id != 7").selectExpr(
        "archive", "start", "record_id", "if(record_id = 9, 'changed', content) AS content")
    got = {(r["record_id"], r["damage"]) for r in archive_audit.compare_replicas(records, replica).collect()}
    assert got == {(7, "missing"), (9, "altered")}
    assert archive_audit.compare_replicas(records, records).count() == 0
    moved = archive_audit.laid_out(replica)
    got = sorted((r["record_id"], r["damage"]) for r in archive_audit.compare_replicas(records, moved).collect())
    assert got == [(7, "missing"), (9, "altered")]


def test_only_leaking_rows_go_when_ids_are_null_or_repeated(spark):
    item = prose(50, 30)
    texts = [(None, f"{prose(51, 40)} {item}"), (None, prose(52, 40)), (1, item), (1, prose(53, 40)), (2, None)]
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    left = decontamination.without_leaks(docs(spark, texts), items).collect()
    assert {(r["doc_id"], r["text"]) for r in left} == {texts[1], texts[3], texts[4]}
