"""Tests for the secret scanner on unseen findings. All credentials here are fake test values."""

import re

import pytest
from pyspark.sql.functions import expr

from shoplake.llm.secret_examples import generate_synthetic_findings
from shoplake.llm.secret_features import build_feature_expressions, get_frequent_words
from shoplake.llm.secret_scan import REDACTED, train_secret_scanner
from shoplake.operators.frames import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

DICTIONARY = (
    "inter national standard office summer winter build factory abstract session manager table "
    "user data base connection river stone green house light paper water over time work"
).split()
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

# Each case is (text template, candidate value, path, is_secret).
CASES = [
    ("née 🙂 {} was left here", "AKIA" + "Q7ZP2MXW5RLK3TVB", "notes", True),
    ("use password={} to log in", "9f2c4e7ab1d3058c6e", None, True),
    ('token = "{}"', "c0ffee51a7d94b3e8f26a1b7c3d9e0f4a5b6c7d8", "src/app.py", True),
    ("mysql://root:{}@db.test/", "Winter2031!", ".env", True),
    ("mysql://root:{}@db.test/", "Winter2031!", "tests/test_db.py", False),
    (
        "fixed in commit {} today",
        "c0ffee51a7d94b3e8f26a1b7c3d9e0f4a5b6c7d8",
        "src/app.py",
        False,
    ),
    ("api_key: {}", "your_key_here", "config.yaml", False),
    ("password = {}", "${DB_PASSWORD}", "config.yaml", False),
    ("the {} said", "INTERNATIONALSTANDARDOFFICE", "news", False),
    ("class {}:", "AbstractSessionManagerFactory", "src/app.py", False),
    ("card {} was used", "4000123412341234", "news", False),
]


@pytest.fixture(scope="module")
def scanner(spark):
    return train_secret_scanner(
        generate_synthetic_findings(spark, DICTIONARY), DICTIONARY
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, template.replace("{}", value), path)
        for n, (template, value, path, _) in enumerate(CASES)
    ]
    edge_case_rows = [(*row, None) for row in make_edge_case_rows()]
    docs_df = create_literal_df(
        spark, rows + edge_case_rows, "doc_id long, text string, source string"
    )
    return add_conflicting_columns(docs_df)


def test_scanner_distinguishes_secrets_from_false_positives(scanner, docs):
    findings = scanner.scan(docs, path_column="source")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(findings))
    assert [
        (row.doc_id, row.start, row.length, row.is_secret) for row in findings.collect()
    ] == [
        (n, template.index("{}"), len(value), is_secret)
        for n, (template, value, _, is_secret) in enumerate(CASES)
    ]


def test_redacts_only_secrets(scanner, docs):
    redacted_df = scanner.redact(docs, path_column="source")
    expected = [
        template.replace("{}", REDACTED if is_secret else value)
        for template, value, _, is_secret in CASES
    ]
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == expected + [
        text for _, text in make_edge_case_rows()
    ]


def test_scans_long_duplicate_documents_without_truncation(spark, scanner):
    text = "".join(
        f"{'é ' * (n % 7)}password={n * 7919**4:018x}\n" for n in range(1, 700)
    )
    expected_starts = [match.end() for match in re.finditer("password=", text)]
    findings = scanner.scan(create_documents_df(spark, [(1, text)] * 2))
    assert [row.start for row in findings.collect()] == expected_starts * 2
    assert scanner.scan(create_documents_df(spark, [])).isEmpty()


def test_scanner_learns_from_custom_labels(spark):
    paths = ("vault/.env", "tests/a")
    rows = [
        (f"{n * 7919**4:020x}", "key=", None, paths[n % 2], n % 2 == 0)
        for n in range(200)
    ]
    custom_scanner = train_secret_scanner(
        create_literal_df(spark, [*rows, (None,) * 5], FINDING_SCHEMA), [], trees=5
    )
    docs_df = create_documents_df(
        spark, [(0, "key=00c0ffee51a7d94b3e8f"), (1, "key=00c0ffee51a7d94b3e8f")]
    )
    docs_df = docs_df.withColumn("path", expr("if(doc_id = 0, 'app/.env', 'tests/b')"))
    assert [
        row.is_secret
        for row in custom_scanner.scan(docs_df, path_column="path").collect()
    ] == [True, False]


def test_untrained_scanner_flags_every_candidate(spark, docs):
    untrained_scanner = train_secret_scanner(
        create_literal_df(spark, [], FINDING_SCHEMA), []
    )
    assert untrained_scanner.scan(docs).where("is_secret").count() == len(CASES)


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    values_df = create_literal_df(
        spark, [("xOverTime42",), ("winternational",), ("",)], "value string"
    )
    coverage_expr = build_feature_expressions(DICTIONARY)["dictionary_coverage"]
    coverage_rows = (
        values_df.selectExpr("struct(value) AS c").selectExpr(coverage_expr).collect()
    )
    assert [coverage for (coverage,) in coverage_rows] == [8 / 11, 1, 0]


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    docs = create_documents_df(
        spark, [(1, "rare often, often. tied x9often an an an"), (2, None)]
    )
    assert get_frequent_words(docs, 2) == ["often", "rare"]
