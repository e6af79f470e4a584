"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.llm import queries
from alongside.llm.decontamination import drop_contaminated
from alongside.llm.jaccard_join import drop_near_duplicates
from alongside.llm.mixing import cyclic_weights, mix_sources, build_mixed_corpus
from alongside.llm.personal_data import replace_personal_data
from alongside.llm.toxicity import drop_toxic, train_toxicity
from alongside.sources.scratch import IterationState, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold. Null text is scored as empty text."""
    return drop_toxic(
        docs, train_toxicity(docs, queries.training_labels(spark, sf_dir))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster and one copy of each duplicate row.

    Documents with no words are all retained.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Documents with null text are retained.
    """
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with surrogates and update `n_chars` for non-null text. No rows are dropped."""
    return _refresh_n_chars(replace_personal_data(docs, queries.surrogate_key(spark)))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix the same size as the input, with one row each time a document is sampled.

    Documents with no words are excluded.
    """
    return _refresh_n_chars(
        build_mixed_corpus(
            docs, mix_sources(docs, cyclic_weights(docs, queries.WEIGHT_CYCLE))
        )
    )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, after text has been rewritten or truncated."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = queries.table(spark, sf_dir, "documents")
    stage_results = IterationState(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_results.store(stage(spark, docs, sf_dir))
    return docs
