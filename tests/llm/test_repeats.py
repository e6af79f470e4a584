from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alongside.llm import queries
from alongside.llm.repeats import remove_repeats
from alongside.llm.suffix_array import build_suffix_arrays
from tests.llm.support import documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples

SHORT_BYTES_STRATEGY = st.lists(st.sampled_from(b"\0ab\xff"), max_size=50).map(bytes)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        SHORT_BYTES_STRATEGY
        | SHORT_BYTES_STRATEGY.map(lambda period: period[:5] * 9)
        | st.binary(),
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(strings):
    expected = []
    for string in strings:
        expected += [
            len(expected) + start
            for start in sorted(range(len(string)), key=lambda start: string[start:])
        ]
    assert build_suffix_arrays(strings).tolist() == expected


def brute_force_remove_repeats(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), (b"\0" + removal_mask).count(
            b"\0\1"
        ), retained_bytes


def assert_matches_brute_force(spark, docs, window, **options):
    rows = collect_dicts(remove_repeats(documents(spark, docs), window, **options))
    actual = Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            row["kept"],
        )
        for row in rows
    )
    assert actual == Counter(brute_force_remove_repeats(docs, window))


def test_handles_window_boundaries_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 300).replace("ö", "o")
    docs = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, passage[500:899]),
    ]
    docs += [
        (5, "a" * 401),
        (6, "b" * 400),
        (7, "xyz" * 3000),
        (8, None),
        (9, ""),
        (None, generate_text(2, 90)),
    ]
    docs += [
        (10, generate_text(2, 90)),
        (11, generate_text(3, 90)),
        (11, generate_text(3, 90)),
        (11, generate_text(4, 90) + "é"),
    ]
    docs += [
        (12, generate_text(4, 90) + "è"),
        (13, generate_text(5, 100) + generate_text(6, 40_000) + generate_text(5, 100)),
    ]
    docs += [
        (14, passage[1000:1200]),
        (15, passage[1200:1400]),
        (16, passage[1000:1400]),
        (17, generate_text(3, 80) + "!"),
    ]
    assert_matches_brute_force(spark, docs, 400)


@pytest.mark.parametrize("window", [1, 7, 13])
def test_handles_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    docs = [
        (i, "".join(rng.choices("ab", k=rng.randrange(12 * window))))
        for i in range(3 * window)
    ]
    assert_matches_brute_force(spark, docs, window)


def test_removes_passage_shared_by_all_documents_with_small_buckets(spark):
    passage = generate_text(0, 30)
    docs = [
        (
            i,
            f"{generate_text(i, 9, 3)} {passage[i % 7 :]} {generate_text(-i - 500, 9, 3)}",
        )
        for i in range(1, 200)
    ]
    assert_matches_brute_force(spark, docs, 64, max_bucket_bytes=300)


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)


def test_query_matches_brute_force(spark, data_root):
    dataset_dir = f"{data_root}/sf0.001"
    docs = collect_sorted_tuples(
        queries.table(spark, dataset_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in brute_force_remove_repeats(docs, 400)
    ]
    assert (
        collect_sorted_tuples(queries.suffix_array_dedup(spark, dataset_dir))
        == expected
    )
