from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from alongside.llm import exact_links, queries
from alongside.llm.chosen_path import Similarity
from alongside.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_tuples


def brute_force_jaccard_join(docs, threshold=0.8):
    """Compare all document pairs and return a Counter of (doc_id, class_id, n_links) rows."""
    shingle_sets = []
    for _, text in docs:
        words = re.findall(r"\w+", (text or "").lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(1, len(words) - 4) if words else 0)
            }
        )
    link_counts = Counter()
    components = [{i} for i in range(len(docs))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if min(len(left), len(right)) >= 0.5 * max(len(left), len(right), 1):
            intersection_size = len(left & right)
            if (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= threshold
            ):
                link_counts.update([i, j])
                for member in (
                    (merged := components[i] | components[j])
                    if j not in components[i]
                    else ()
                ):
                    components[member] = merged
    component_doc_ids = [
        [docs[member][0] for member in members] for members in components
    ]
    return Counter(
        (docs[i][0], None if None in doc_ids else min(doc_ids), link_counts[i])
        for i, doc_ids in enumerate(component_doc_ids)
    )


def assert_matches_brute_force(spark, docs, similarity=Similarity()):
    actual = collect_sorted_tuples(
        jaccard_join(documents(spark, docs), similarity),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert Counter(actual) == brute_force_jaccard_join(docs, similarity.threshold)


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_handles_threshold_boundary_transitive_links_and_edge_cases(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 120_000)
    # Sharing 80 of 100 shingles meets the threshold exactly; 79 falls below it.
    docs = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
    ]
    docs += [
        (10 + step, " ".join(generate_text(3, 200).split()[10 * step :][:104]))
        for step in range(6)
    ]
    docs += [
        (20, None),
        (21, None),
        (22, ""),
        (23, "?!"),
        (24, "Été, two"),
        (25, "éTÉ — TWO!"),
        (26, "two été"),
    ]
    docs += [
        (30, generate_text(4, 30)),
        (30, generate_text(4, 30)),
        (30, generate_text(5, 30)),
        (None, generate_text(5, 31)),
    ]
    assert_matches_brute_force(
        spark, [*docs, (40, long_text), (41, apply_random_edits(long_text, 0, 500))]
    )


def test_tiled_comparison_gives_exact_counts_for_large_group(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "BLOCK_SETS", 40)
    docs = [
        (i, apply_random_edits(generate_text(1, 150), i % 280, i % 7))
        for i in range(330)
    ]
    assert_matches_brute_force(
        spark,
        docs + [(1000 + i, generate_text(2, 40)) for i in range(100)],
        Similarity(small_bucket=16),
    )


def test_links_near_identical_documents_without_pairwise_comparison(spark, monkeypatch):
    original_compare = exact_links._compare
    tile_counts = []
    monkeypatch.setattr(
        exact_links,
        "_compare",
        lambda tiles_df, threshold: tile_counts.append(tiles_df.count())
        or original_compare(tiles_df, threshold),
    )
    result_df = jaccard_join(
        documents(
            spark,
            [(i, apply_random_edits(generate_text(1, 150), i, 1)) for i in range(3000)],
        )
    )
    assert collect_sorted_tuples(
        result_df.select("class_id", "n_links").distinct()
    ) == [(0, 2999)]
    assert tile_counts == [0]


@pytest.mark.parametrize("own_words", [25, 40])
def test_finds_pairs_among_documents_with_shared_boilerplate(spark, own_words):
    docs = [
        (i, f"{generate_text(0, 40)} {generate_text(i // 2 + 1, own_words + i % 2)}")
        for i in range(300)
    ]
    assert_matches_brute_force(spark, docs, Similarity(small_bucket=16))


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_meets_configured_recall_for_pairs_at_threshold(spark, recall):
    docs_df = documents(
        spark, [(i, generate_text(i // 2, 84 + 20 * (i % 2))) for i in range(3000)]
    )
    n_linked = (
        jaccard_join(docs_df, Similarity(recall=recall)).filter("n_links = 1").count()
    )
    assert n_linked >= recall * 3000


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, stored_plans):
    assert_matches_brute_force(
        spark,
        [(i, apply_random_edits(generate_text(i // 2, 150), i, 1)) for i in range(40)],
    )
    assert stored_plans and not [
        plan
        for plan in stored_plans
        if re.search(r"BroadcastHashJoin \[(?!group)", plan)
    ]


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, generate_text(1, 99)),
        (3, generate_text(1, 100)),
        (3, generate_text(1, 100)),
        (7, generate_text(2, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "key") == [
        (3, "extra"),
        (7, "extra"),
        (8, "extra"),
        (9, "extra"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_jaccard_join(
        collect_sorted_tuples(
            queries.table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert (
        Counter(
            collect_sorted_tuples(
                queries.ngram_jaccard_join(spark, data_dir),
                "doc_id",
                "class_id",
                "n_links",
            )
        )
        == expected
    )
