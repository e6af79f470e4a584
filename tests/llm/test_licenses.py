from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from alongside.llm import queries
from alongside.llm.license_texts import (
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
    MIT,
    ALL_RIGHTS_RESERVED,
    built_in_texts,
)
from alongside.llm.licenses import canonical_lines, read_catalogue, scan_licenses
from tests.llm.support import documents, generate_text
from tests.support import make_df, collect_dicts, collect_sorted_tuples

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def canonicalize(text):
    return b"".join(canonical_lines(text.encode()))


def test_canonicalization_ignores_only_cosmetic_differences():
    assert canonicalize(
        "© 2021 A. Nobody\n * 1. The “Licence” & its\r\n * COPYRIGHT-HOLDER"
    ) == canonicalize(
        "Copyright (c) 1999 Someone Else\nthe license and its copyright owner."
    )
    assert canonicalize("the above\ncopyright notice") == canonicalize(
        "the above copyright notice"
    )
    assert canonicalize("may be sold") != canonicalize("may not be sold")


def test_built_in_licenses_have_distinct_canonical_texts():
    license_id_by_text = {}
    assert all(
        license_id_by_text.setdefault(canonicalize(text), license_id) == license_id
        for license_id, text in built_in_texts()
    )


def test_matches_text_paragraph_and_line_scopes_with_edge_cases(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.upper().replace("SUBLICENSE", "sub-licence"), 50), "// "
    )
    bsd = f"Copyright 2001 Made Up Ltd.\nAll rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause'][1].replace('1. ', '* ')}"
    notices = f"{generate_text(1, 100_000)}\n\n# Licensed under\n# CC BY-NC 4.0.\n\ntext\nall rights reserved"
    rows = [
        (1, f"// MIT Licence\n// Copyright (c) 2020 Nobody\n{commented_mit}"),
        (2, bsd),
        (3, notices),
        (3, notices),
    ]
    rows += [
        (4, MIT.replace("free of charge", "for a fee")),
        (5, "Not released under the MIT License."),
        (6, None),
    ]
    rows += [(7, ""), (None, "SPDX-License-Identifier: GPL-2.0-or-later")]
    actual = collect_dicts(scan_licenses(documents(spark, rows)))
    assert len(actual) == 8
    assert {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in actual
        if row["licenses"]
    } == {
        1: [(1, commented_mit.count("\n") + 3, "text", "MIT")],
        2: [(1, bsd.count("\n") + 1, "text", "BSD-3-Clause")],
        3: [(3, 4, "paragraph", "CC-BY-NC-4.0"), (7, 7, "line", ALL_RIGHTS_RESERVED)],
        None: [(1, 1, "text", "GPL-2.0-or-later")],
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the system has no copies of the long licences",
)
def test_long_licenses_match_with_or_without_appendix_unless_altered(spark):
    texts = {path.name: path.read_text() for path in SYSTEM_LICENSES_DIR.iterdir()}
    results = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts.values()))).selectExpr(
            "inline(matches)"
        )
    )
    assert {license_id for *_, scope, license_id in results if scope == "text"} >= set(
        LONG_TEXT_DIGESTS
    )

    apache = texts["Apache-2.0"]
    filled_template = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 Made Up Ltd."
    ).replace("http:", "https:")
    without_appendix = apache.partition("APPENDIX")[0].upper()
    results = scan_licenses(
        documents(
            spark,
            enumerate(
                [
                    filled_template,
                    without_appendix,
                    apache.replace("irrevocable", "revocable"),
                ]
            ),
        )
    )
    full_text_matches_df = results.filter("array_contains(matches.scope, 'text')")
    assert collect_sorted_tuples(full_text_matches_df, "doc_id", "licenses") == [
        (0, ["Apache-2.0"]),
        (1, ["Apache-2.0"]),
    ]


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text("Do as\nyou please.")
    (tmp_path / "Blank.txt").write_text("...")
    result_df = scan_licenses(
        documents(spark, [(1, "do as you please"), (2, "")]),
        read_catalogue(spark, str(tmp_path)),
    )
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == [
        (1, ["Made-Up-1.0"]),
        (2, []),
    ]


def test_handles_empty_tables(spark):
    empty_catalogue_df = make_df(spark, [], "license_id string, text string")
    assert scan_licenses(documents(spark, []), empty_catalogue_df).isEmpty()
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, MIT)]), empty_catalogue_df), "licenses"
    ) == [([],)]


def test_query_finds_documents_with_license_or_rights_notices(spark, data_dir):
    expected_df = queries.table(spark, data_dir, "documents").filter(
        "text RLIKE 'License|rights reserved'"
    )
    actual_df = queries.license_scan(spark, data_dir).filter("size(licenses) > 0")
    assert collect_sorted_tuples(actual_df, "doc_id") == collect_sorted_tuples(
        expected_df, "doc_id"
    )
