"""License scans count base phrases exactly and fuzzy-match edited notices."""

import random

import pytest

from sessionflow.llm import queries
from sessionflow.llm.license_templates import TEMPLATES, Template
from sessionflow.llm.licenses import LicenseScanner
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

NOTICES = {
    template.label: template.text
    for template in TEMPLATES
    if len(template.text.split()) > 20
}


def assert_base_matches_sql(report_df, docs) -> None:
    expected_df = run_reference_sql(queries.BASE_PHRASE_PLACES_SQL, documents=docs)
    assert_same_rows(
        report_df.select(expected_df.schema.names), collect_rows(expected_df)
    )


def test_base_phrases_match_sql_on_edge_cases(spark):
    phrases = [
        "cc by",
        "CC-BY cc cc by by; ALL_RIGHTS\nRESERVED",
        "all rights reservedé, écc by, cc by, general public",
        "GENERAL PUBLİC LICENSE but General Public License",
        "all rights reserved " * 3_000,
    ]
    rows = make_edge_case_rows() + [
        (doc_id, text) for doc_id in (1, 1, None) for text in phrases
    ]
    docs = documents(spark, rows)
    assert_base_matches_sql(LicenseScanner().report(with_clashing_columns(docs)), docs)


def test_distinguishes_similar_notices(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(0, 9)}")
        for n, text in enumerate(NOTICES.values())
    ]
    matches_df = (
        LicenseScanner().find(documents(spark, rows)).filter("end - start > 20")
    )
    expected = [(n, label, 30, 1.0) for n, label in enumerate(NOTICES)]
    assert_same_rows(
        matches_df.select("doc_id", "label", "start", "similarity"), expected
    )


def test_diagonals_merge_across_edits_and_spans_are_verified(spark):
    words = [f"w{n}" for n in range(40)]
    edited = (
        words[:10]
        + ["one", "two"]
        + words[10:20]
        + ["other"]
        + words[21:30]
        + words[31:]
    )
    reordered = [
        word
        for n in range(0, 40, 8)
        for word in words[n + 4 : n + 8] + words[n : n + 4]
    ]
    texts = [
        edited,
        words[:20],
        reordered,
        random.Random(1).sample(words, 40),
        words + words,
    ]
    scanner = LicenseScanner([Template("own", " ".join(words))])
    matches_df = scanner.find(documents(spark, enumerate(map(" ".join, texts))))
    expected = [(0, "own", 0, 41, 0.9), (4, "own", 0, 40, 1.0), (4, "own", 40, 80, 1.0)]
    assert_same_rows(matches_df, expected)


def test_report_merges_template_labels_with_base_labels(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. Released under the MIT License."),
        (2, generate_text(1, 50)),
    ]
    report_df = LicenseScanner().report(documents(spark, rows))
    expected = [("cc-by", "cc-by,cc-by-nc,mit", 1.0), ("", "", 0.0)]
    assert_same_rows(report_df.select("base_labels", "labels", "score"), expected)


def test_empty_table(spark):
    assert collect_records(LicenseScanner().report(documents(spark, []))) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="need words"):
        LicenseScanner([Template("none", "?!")]).find(documents(spark, []))


def test_license_report_query_matches_sql_with_native_plan(spark, data):
    report_df = queries.license_report(spark, data["medium"])
    assert_base_matches_sql(
        report_df, queries.read_table(spark, data["medium"], "documents")
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "NestedLoop")
    )
