from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from alongside.llm import decontamination, queries
from alongside.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, generate_text, tokenize
from tests.support import make_df, collect_dicts, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items, window=10):
    """Yield each document's ID, word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), frozenset(hit_positions), tuple(
            sorted(matched_ids - {None})
        )


def assert_matches_brute_force(spark, docs, items, window=10, ngram_size=5):
    rows = collect_dicts(
        find_contamination(
            documents(spark, docs),
            make_df(spark, items, ITEMS_SCHEMA),
            window,
            ngram_size,
        )
    )
    for row in rows:
        row["hit"] = frozenset(
            i for span in row["spans"] for i in range(span["start"], span["end"])
        )
        assert (row["n_hit"], row["contaminated"]) == (
            len(row["hit"]),
            bool(row["hit"]),
        )
        assert len(row["spans"]) == sum(i - 1 not in row["hit"] for i in row["hit"])
    actual = Counter(
        (row["doc_id"], row["n_words"], row["hit"], tuple(row["item_ids"]))
        for row in rows
    )
    assert actual == Counter(brute_force_contamination(docs, items, window))


def test_handles_edge_case_documents_and_items(spark):
    item_words = generate_text(1, 30).split()
    long_word = "x" * 5000
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:18])),
        (2, "Rare, WORDS é"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (None, generate_text(2, 12)),
        (5, generate_text(3, 7)),
        (6, long_word),
    ]
    docs = [
        (1, " ".join(item_words[:9])),
        (2, ";\n".join(item_words[3:13])),
        (2, ";\n".join(item_words[3:13])),
        (2, "other text"),
    ]
    docs += [
        (3, None),
        (4, ""),
        (None, generate_text(3, 7)),
        (5, "rare words É"),
        (6, "RARE_words é"),
        (7, generate_text(2, 12)),
    ]
    docs += [
        (8, f"{generate_text(4, 150_000)} {' '.join(item_words[20:])}"),
        (9, long_word + "y"),
        (10, long_word),
    ]
    docs += [(11, " ".join(item_words[:5])), (12, " ".join(item_words[5:10]))]
    assert_matches_brute_force(spark, docs, items)


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 1), (6, 6)])
def test_handles_hash_ties_from_small_vocabulary(spark, window, gram):
    docs = [(i, generate_text(i, i % 60, vocabulary=2)) for i in range(150)]
    items = [(i, generate_text(1000 + i, 6 + i, vocabulary=2)) for i in range(9)]
    assert_matches_brute_force(spark, docs, items, window, gram)


def test_saturated_bitset_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    assert_matches_brute_force(
        spark,
        [(i, generate_text(i, 80)) for i in range(40)],
        [(i, generate_text(i, 50)) for i in range(30, 60)],
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b c")])
    assert_matches_brute_force(spark, [(1, "a b c"), (2, None)], [])


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 40)),
            (1, "clean"),
            (None, generate_text(1, 11)),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text", "key") == [
        (1, "clean", "extra"),
        (2, None, "extra"),
        (2, None, "extra"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    docs = collect_sorted_tuples(
        queries.table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = []
    for doc_id, n_words, hit_positions, item_ids in brute_force_contamination(
        docs, collect_sorted_tuples(queries.table(spark, data_dir, "benchmark"))
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_tuples(queries.benchmark_decontamination(spark, data_dir))
        == expected
    )
