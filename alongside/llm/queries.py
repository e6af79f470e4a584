"""Predefined queries that run the text operators on a directory of Parquet tables. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.llm.decontamination import find_contamination
from alongside.llm.jaccard_join import jaccard_join
from alongside.llm.licenses import scan_licenses
from alongside.llm.mixing import cyclic_weights, mix_sources
from alongside.llm.personal_data import replace_personal_data
from alongside.llm.repeats import remove_repeats
from alongside.llm.toxicity import score_toxicity, train_toxicity

WEIGHT_CYCLE = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.alongside.surrogates.secret"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set used to evaluate the toxicity model: a deterministic third of all IDs."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())


def surrogate_key(spark: SparkSession) -> str:
    """Read the pseudonymisation key from the session config. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public trial key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and licence notices in each document, with their positions."""
    return scan_licenses(table(spark, data_dir, "documents")).drop("text_hash")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "representative"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the list of replacements."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(
        docs, surrogate_key(spark), report="replacements"
    )
    return pseudonymized.withColumn("n_replaced", F.size("replacements").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at the default and per-language thresholds."""
    docs = table(spark, data_dir, "documents")
    model = train_toxicity(docs, training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= model.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item IDs."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    docs = table(spark, data_dir, "documents")
    plan = mix_sources(docs, cyclic_weights(docs, WEIGHT_CYCLE))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes; return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
