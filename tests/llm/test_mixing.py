from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from alongside.llm import queries
from alongside.llm.mixing import (
    MixingConfig,
    cyclic_weights,
    mix_sources,
    build_mixed_corpus,
)
from alongside.llm.ordering import with_prefix_sum
from alongside.session import setting
from tests.llm.support import documents, generate_text
from tests.support import make_df, collect_dicts, collect_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, lengths_by_source):
    rows = [
        (source, n_words)
        for source, lengths in lengths_by_source.items()
        for n_words in lengths
    ]
    return documents(
        spark,
        [
            (i, generate_text(i, n_words), source)
            for i, (source, n_words) in enumerate(rows)
        ],
        "source string",
    )


def get_totals_by_source(mixed_df):
    totals_df = mixed_df.groupBy("source", "target").agg(F.sum("taken"))
    return {
        source: (target, n_sampled)
        for source, target, n_sampled in collect_sorted_tuples(totals_df)
    }


def test_prefix_sum_accumulates_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        prefix_sums_df = with_prefix_sum(
            spark.range(500).repartition(5), ["id"], F.col("id"), "before"
        )
    assert collect_sorted_tuples(prefix_sums_df) == [
        (i, i * (i - 1) // 2) for i in range(500)
    ]


def test_shards_have_sainte_lague_quotas_and_full_blocks(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    docs_df = make_corpus(spark, {"a": [70, 3, 57], "b": [60, 1, 9], "c": [80]})
    config = MixingConfig(block_words=10, min_blocks=1, shard_blocks=7)
    mix = mix_sources(docs_df, make_df(spark, weights.items(), WEIGHTS_SCHEMA), config)
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(28):
        selected_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    assert [expected[0, source] for source in "abc"] == [3, 2, 2]
    assert collect_sorted_tuples(mix.quotas) == sorted(
        (*quota_key, n_blocks) for quota_key, n_blocks in expected.items()
    )
    pieces = collect_dicts(mix.pieces)
    filled_positions = [
        (row["shard"], row["slot"], row["position"] + i)
        for row in pieces
        for i in range(row["n_words"])
    ]
    assert sorted(filled_positions) == [
        (shard, slot, i) for shard in range(4) for slot in range(7) for i in range(10)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus(
        spark, {"a": [10], "b": [40, 60], "c": [400, 90], None: [400]}
    )
    weights_df = make_df(
        spark, [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    totals = get_totals_by_source(mix_sources(docs_df, weights_df).documents)
    assert totals == {"a": (30, 30), "b": (300, 300), "c": (335, 335), None: (335, 335)}


def test_small_sources_meet_targets_with_full_size_blocks(spark):
    # Synthetic corpus: one source of 21 million words, plus 200 sources of 1 to 200 words with twice its weight per word.
    sizes_df = spark.range(2300).selectExpr(
        "id AS doc_id", "least(id, 200) AS source", "if(id < 200, id + 1, 1e4) AS n"
    )
    docs_df = sizes_df.selectExpr("doc_id", "repeat('w ', int(n)) AS text", "source")
    mix = mix_sources(
        docs_df,
        sizes_df.groupBy("source").agg(
            F.expr("sum(if(source < 200, 2 * n, n)) AS weight")
        ),
    )
    totals = get_totals_by_source(mix.documents)
    large_source_target, large_source_words = totals.pop(200)
    assert len(totals) == 200 and all(
        n_sampled == round(target) > 0 for target, n_sampled in totals.values()
    )
    assert abs(large_source_words - large_source_target) < 1024

    offset = 0
    for shard, slot, position, n_words in collect_sorted_tuples(
        mix.pieces, "shard", "slot", "position", "n_words"
    ):
        assert (
            shard * 4096 + slot
        ) * 1024 + position == offset and position + n_words <= 1024
        offset += n_words
    assert offset == large_source_words + sum(
        n_sampled for _, n_sampled in totals.values()
    )


def test_breaks_ties_by_source_order(spark):
    docs_df = make_corpus(spark, {None: [15], "b": [15]})
    mix = mix_sources(
        docs_df,
        cyclic_weights(docs_df, [1]),
        MixingConfig(block_words=10, min_blocks=1),
    )
    assert get_totals_by_source(mix.documents) == {"b": (15, 20), None: (15, 10)}


def test_mixed_corpus_repeats_drops_and_truncates_documents(spark):
    rows = [(None, " a\tb\n c ", None)] * 2 + [
        (2, "d e f g h", "unwanted"),
        (3, None, None),
    ]
    docs_df = documents(spark, rows, "source string")
    mixed_df = build_mixed_corpus(
        docs_df, mix_sources(docs_df, make_df(spark, [(None, 1.0)], WEIGHTS_SCHEMA))
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch", "n_words"]
    assert collect_sorted_tuples(mixed_df, "epoch", "n_words", "text") == [
        *((epoch, 3, " a\tb\n c ") for epoch in range(3)),
        (3, 2, " a\tb"),
    ]


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x\ty\nz", "a"),
        (3, "x\ty\nz", "a"),
        (None, generate_text(1, 90_000), "a"),
    ]
    docs_df = documents(
        spark, [*rows, (4, "no weight here", "b"), (5, "null", "c")], "source string"
    )
    weights_df = make_df(
        spark,
        [("a", 1.0), ("a", 2.0), ("empty", 9.0), ("c", None), ("absent", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, weights_df, MixingConfig(min_blocks=100_000)
    ).documents
    assert mixed_df.count() == 7
    assert get_totals_by_source(mixed_df) == {
        "a": (90_010, 90_010),
        "b": (0, 0),
        "c": (0, 0),
        "empty": (0, 0),
    }


def test_handles_empty_table(spark):
    docs_df = make_corpus(spark, {})
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).documents.isEmpty()


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = make_corpus(spark, {None: [1], "é": [1], "b": [1], "Z": [1], "": [1]})
    assert dict(collect_sorted_tuples(cyclic_weights(docs_df, [5, 2, 1]))) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir):
    mixed_df = queries.source_mixing(spark, data_dir)
    assert all(
        n_sampled == pytest.approx(target, rel=0.005)
        for target, n_sampled in get_totals_by_source(mixed_df).values()
    )
    assert mixed_df.filter("taken > 3 * size").isEmpty()
    docs_df = queries.table(spark, data_dir, "documents").repartition(7)
    repartitioned_mix_df = mix_sources(
        docs_df, cyclic_weights(docs_df, queries.WEIGHT_CYCLE)
    ).documents
    assert collect_sorted_tuples(
        repartitioned_mix_df, "doc_id", "taken"
    ) == collect_sorted_tuples(mixed_df, "doc_id", "taken")
