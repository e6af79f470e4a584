from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from alongside.llm.fingerprints import (
    IMatch,
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import assert_no_python_udfs, documents, generate_text
from tests.support import make_df, collect_sorted_tuples


def test_fingerprints_match_iff_terms_in_idf_range_match(spark):
    texts = [f"common {generate_text(i, 1 + i % 3, 12)} rare{i}" for i in range(100)]
    imatch = IMatch(min_idf=math.log(100 / 17), max_idf=math.log(100 / 12))
    doc_frequencies = Counter(term for text in texts for term in set(text.split()))
    expected_terms = {
        term for term, count in doc_frequencies.items() if 12 <= count <= 17
    }
    docs_df = documents(spark, enumerate(texts))
    lexicon_df = build_lexicon(docs_df, imatch)
    assert collect_sorted_tuples(lexicon_df, "term", "documents") == sorted(
        (term, doc_frequencies[term]) for term in expected_terms
    )

    fingerprints_df = fingerprint(docs_df, lexicon_df, imatch)
    fingerprints = dict(collect_sorted_tuples(fingerprints_df, "doc_id", "fingerprint"))
    match_keys = [expected_terms & set(text.split()) or text for text in texts]
    assert all(
        (fingerprints[i] == fingerprints[j]) == (match_keys[i] == match_keys[j])
        for i, j in itertools.combinations(range(100), 2)
    )
    assert_no_python_udfs(fingerprints_df)


def test_similarity_decreases_with_edit_size(spark):
    lexicon_df = build_lexicon(
        documents(spark, [(i, generate_text(i, 200)) for i in range(300)])
    )
    words = generate_text(0, 200).split()
    replacements = generate_text(1, 200).split()
    edited_df = documents(
        spark,
        [
            (count, " ".join(words[count:] + replacements[:count]))
            for count in (0, 1, 20, 100, 200)
        ],
    )
    fingerprints = [
        value
        for _, value in collect_sorted_tuples(
            fingerprint(edited_df, lexicon_df), "doc_id", "fingerprint"
        )
    ]
    fingerprints_df = make_df(
        spark, enumerate(fingerprints), "edit int, fingerprint string"
    )
    unchanged, one_word_changed, tenth_changed, half_changed, all_changed = (
        value
        for _, value in collect_sorted_tuples(
            fingerprints_df.select(
                "edit",
                fingerprint_similarity(
                    F.lit(fingerprints[0]), fingerprints_df.fingerprint
                ),
            )
        )
    )
    assert (
        1
        == unchanged
        > one_word_changed
        > 0.85
        > tenth_changed
        > half_changed
        > all_changed
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "Ökeba, KE!"),
        (4, "Ökeba, KE!"),
        (None, "ke ke ökeba"),
        (4, "ke"),
    ]
    lexicon_df = make_df(spark, [("ökeba",), ("ke",), ("end",)], "term string")
    docs_df = documents(spark, [*rows, (5, long_text), (6, f"{long_text} end")])
    actual = collect_sorted_tuples(
        fingerprint(docs_df, lexicon_df), "fingerprint", "doc_id"
    )
    groups = {
        frozenset(doc_id for _, doc_id in group)
        for _, group in itertools.groupby(actual, lambda row: row[0])
    }
    assert len(actual) == 8
    assert groups == set(map(frozenset, [{1, 2}, {3}, {4, None}, {4, 5}, {6}]))


def test_handles_empty_table(spark):
    docs_df = documents(spark, [])
    assert fingerprint(docs_df, build_lexicon(docs_df)).isEmpty()
