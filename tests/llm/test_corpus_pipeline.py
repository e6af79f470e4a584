from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from alongside.sources.scratch import materialize
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.llm.test_toxicity import LABELS_SCHEMA, text_of
from tests.support import make_df, collect_dicts, collect_sorted_tuples

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


def write_tables(spark, output_dir, docs, labels, items):
    tables = {
        "documents": documents(spark, docs, EXTRA_COLUMNS_SCHEMA),
        "labels": make_df(spark, labels, LABELS_SCHEMA),
        "benchmark": make_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    texts = [(i, text_of(i, i % 5 == 0)) for i in range(1, 400)]
    texts += [
        (500, text_of(1, False)),
        (501, f"{text_of(2, False)} more"),
        (3, text_of(3, False)),
    ]
    texts += [
        (502, f"{text_of(502, False)} {generate_text(7, 12)}"),
        (503, f"{text_of(503, False)} made.up@example.org"),
    ]
    texts += [
        (504, None),
        (505, ""),
        (None, text_of(506, False)),
        (507, generate_text(507, 50_000, 300)),
    ]
    rows = [
        (doc_id, text, "en", [None, "b", "a"][i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        rows,
        [(i, int(i % 5 == 0)) for i in range(350)],
        [(1, generate_text(7, 30))],
    )

    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                docs_df.exceptAll(output_df), "doc_id"
            )
        ]
        docs_df = output_df
    assert affected_ids == {
        "toxicity": list(range(5, 400, 5)),
        "near_duplicates": [3, 500, 501],
        "decontamination": [502],
        "personal_data": [503],
    }
    mixed_df = corpus_pipeline.mixing(spark, docs_df, str(tmp_path))
    word_counts = Counter(
        row["source"] for row in collect_dicts(mixed_df) for _ in row["text"].split()
    )
    words_per_weight = (
        sum(len((row["text"] or "").split()) for row in collect_dicts(docs_df)) / 8
    )
    assert word_counts == pytest.approx(
        {"a": 5 * words_per_weight, "b": 2 * words_per_weight, None: words_per_weight},
        rel=1e-3,
    )
    assert mixed_df.filter("n_chars != length(text)").isEmpty()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.near_duplicates, corpus_pipeline.mixing]
)
def test_stage_does_not_broadcast_per_document_tables(
    spark, tmp_path, stored_plans, stage
):
    docs_df = materialize(
        documents(
            spark,
            [(i, generate_text(i // 2, 99 + i % 2), "en", "web", 0) for i in range(40)],
            EXTRA_COLUMNS_SCHEMA,
        )
    )
    plans = get_physical_plan(stage(spark, docs_df, str(tmp_path))) + "".join(
        stored_plans
    )
    assert not re.search(
        r"BroadcastHashJoin \[[^\]]*\b(key|node|path|digest|row|block)#", plans
    )
