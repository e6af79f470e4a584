"""Tests for secret scanning. All credentials are fake, either hard-coded or from a seeded random generator."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from alongside.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from tests.llm.support import assert_no_python_udfs, documents, generate_text
from tests.support import collect_sorted_tuples


def make_labelled_files(spark, seed):
    """Generate files with one candidate each. Odd IDs contain secrets; each feature group is needed to classify some case."""
    rng = random.Random(seed)

    def generate_token(alphabet="0123456789abcdef", length=32):
        return "".join(rng.choices(alphabet, k=length))

    case_factories = [
        lambda: (f"commit = {generate_token()}", "src/app.py"),
        lambda: (f"token = {generate_token()}", "src/app.py"),
        lambda: (f"token = {generate_token()}", "tests/fixture.py"),
        lambda: (f"use AKIA{generate_token(string.ascii_uppercase, 16)} now", "notes"),
        lambda: (
            f"password: {''.join(rng.sample(['default', 'user', 'value', 'server', 'name'], 3))}",
            None,
        ),
        lambda: (f"password: {generate_token(string.ascii_lowercase, 15)}", None),
    ]
    return documents(
        spark,
        [(i, *case_factories[i % len(case_factories)]()) for i in range(600)],
        "file string",
    )


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidates(make_labelled_files(spark, 0), "file")
    return train_secret_filter(
        candidates_df.withColumn(
            "is_secret", F.expr("if(doc_id > 5, doc_id % 2 = 1, NULL)")
        )
    )


def test_finds_candidates_and_offsets_in_edge_case_rows(spark):
    private_key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    values = ["s3cr3t!x", "hunter22", "a1" * 10, private_key, "Zz9" * 100_000]
    text = "😀 pass = '{}' db://me:{}@host.invalid {}. key: {} {} {}".format(
        *values[:4], generate_text(1, 50_000), values[4]
    )
    clean_text = "a = b, see https://a.io or Donaudampfschifffahrtsgesellschaft."
    rows = [(None, text), (None, text), (1, None), (2, ""), (3, clean_text)]
    actual = collect_sorted_tuples(
        find_candidates(documents(spark, rows)), "doc_id", "start", "value"
    )
    assert actual == [(None, text.index(value), value) for value in values]


def test_extracts_full_values_from_quoted_and_encrypted_keys_and_aligned_assignments(
    spark,
):
    def make_key_block(key_type, headers=""):
        return f"-----BEGIN {key_type}-----\n{headers}bWFkZSB1cA\nbWFkZSB1cA==\n-----END {key_type}-----"

    cases = [
        ('{"private_key": "%s"}', make_key_block("PRIVATE KEY").replace("\n", "\\n")),
        (
            "%s",
            make_key_block(
                "RSA PRIVATE KEY",
                "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n",
            ),
        ),
        ("%s and more", make_key_block("PGP PRIVATE KEY BLOCK", "Version: 1.0\n\n")),
        ("'password' => '%s',", "s3cr3t!x"),
        ("password  =\t  %s", "s3cr3t!x"),
    ]
    docs_df = documents(spark, enumerate(template % value for template, value in cases))
    actual = collect_sorted_tuples(find_candidates(docs_df), "doc_id", "start", "value")
    assert actual == [
        (doc_id, template.index("%s"), value)
        for doc_id, (template, value) in enumerate(cases)
    ]


def test_random_forest_filters_false_positives_in_unseen_files(spark, model):
    findings_df = scan_secrets(make_labelled_files(spark, 1), model, "file")
    findings = collect_sorted_tuples(findings_df, "doc_id", "kind", "hint")
    assert len({doc_id for doc_id, _, _ in findings} ^ set(range(1, 600, 2))) <= 6
    assert {(kind, hint) for doc_id, kind, hint in findings if doc_id % 6 == 3} == {
        ("aws_access_key", "AK")
    }
    assert_no_python_udfs(findings_df)


def test_untrained_filter_keeps_all_candidates(spark):
    empty_df = documents(spark, [])
    untrained_model = train_secret_filter(
        find_candidates(empty_df).withColumn("is_secret", F.lit(True))
    )
    assert scan_secrets(empty_df, untrained_model).isEmpty()
    assert scan_secrets(make_labelled_files(spark, 2), untrained_model).count() == 600
