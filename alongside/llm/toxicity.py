"""Score documents for toxicity with a convolutional network, and filter them with per-language thresholds.

The network is trained on a bounded sample of the labelled texts, with text as its only input. Scoring or filtering is
one pass over the corpus without a shuffle; the architecture bounds the broadcast network's size (38 MB by default).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from alongside.llm.arrays import iter_text_chunks
from alongside.llm.convnet import Architecture, ConvNet, Schedule
from alongside.llm.documents import to_keyed_rows, text_or_empty
from alongside.llm.ordering import with_prefix_sum
from alongside.operators.skew import broadcast_if_small
from alongside.sources.scratch import keeps_only_result, materialize, scratch_scope

SCORE_CHUNK_BYTES = 1 << 16
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    #: Maximum number of training texts. Each class is capped at half of this.
    max_rows: int = 8000
    #: Maximum size of the training sample in bytes. Whole texts are dropped to fit; none is truncated.
    max_bytes: int = 32_000_000
    #: One in this many texts is used for threshold calibration, scored by a network not trained on it.
    calibration_folds: int = 5
    #: Fallback threshold for languages with fewer than `min_calibration_rows` calibration rows in either class.
    default_threshold: float = 0.7
    min_calibration_rows: int = 10
    architecture: Architecture = Architecture()
    schedule: Schedule = Schedule()


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvNet
    #: Columns: lang, threshold
    thresholds: DataFrame
    default_threshold: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on `docs`, which must include `lang`, and the (doc_id, toxic) rows of `labels`.

    Null labels and labels without a matching document are ignored. Training texts are deduplicated and treated as
    toxic if any of their labels is toxic. With no labels, every score is 0.5.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = _collect_training_sample(docs, labels, training)
    calibration_net = _fit([row for row in sample if not row["calibrates"]], training)
    scored = _score_documents(
        docs.filter(_is_calibration_row(training)), calibration_net
    ).select("row.doc_id", "row.lang", "score")
    thresholds = calibrate(scored.join(labels, "doc_id"), training)
    return ToxicityModel(_fit(sample, training), thresholds, training.default_threshold)


@keeps_only_result
def calibrate(
    scored: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return (lang, threshold) maximizing F1 on all (lang, score, toxic) rows. Ties go to the closest to the default."""
    step = F.col("step")
    counts = scored.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("reached")
    ).agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    candidates = (
        counts.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (step / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.expr("sum(if(reached >= step, toxic, 0)) AS caught"),
            F.expr("sum(if(reached >= step, toxic + clean, 0)) AS rejected"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        .filter(F.least("toxic", "clean") >= max(1, training.min_calibration_rows))
    )
    f1 = F.expr("2 * caught / (rejected + toxic)")
    window = Window.partitionBy("lang").orderBy(
        -f1, F.abs(F.col("threshold") - training.default_threshold), "threshold"
    )
    return (
        candidates.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .select("lang", "threshold")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, text_hash, score (0 to 1), threshold and rejected (score >= threshold) for each row of `docs`.

    The score depends only on the full text; null text is scored as an empty string. The language only selects the
    threshold, and a null language is treated as a language of its own.
    """
    return _classify_documents(docs, model).select(
        "key.*", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of `docs` that `score_toxicity` does not reject, unchanged and including duplicates."""
    return _classify_documents(docs, model).filter("NOT rejected").select("row.*")


def _classify_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    thresholds = broadcast_if_small(model.thresholds)
    return (
        _score_documents(docs, model.network)
        .join(thresholds, F.col("row.lang").eqNullSafe(F.col("lang")), "left")
        .fillna({"threshold": model.default_threshold})
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _is_calibration_row(training: TrainingConfig) -> Column:
    """Select the calibration fold by text hash, so duplicates of a training text cannot leak into it."""
    return (
        F.xxhash64(text_or_empty(), F.lit(training.schedule.seed))
        % training.calibration_folds
        == 0
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> list[Row]:
    """Collect (data, calibrates, toxic) for a seeded sample of labelled texts within the row and byte limits."""
    seed = F.lit(training.schedule.seed)
    toxic, clean = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id", seed))
        .limit(training.max_rows // 2)
        for label in (True, False)
    )
    texts = docs.select(
        "doc_id",
        text_or_empty().cast("binary").alias("data"),
        _is_calibration_row(training).alias("calibrates"),
    )
    with scratch_scope(docs.sparkSession):
        candidates = materialize(
            texts.join(F.broadcast(toxic.union(clean)), "doc_id")
            .filter(F.length("data") <= training.max_bytes)
            .groupBy("data", "calibrates")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("draw", F.xxhash64(seed, "data"))
        )
        with_offsets = with_prefix_sum(candidates, ["draw"], F.length("data"), "before")
        sample = with_offsets.filter(
            F.col("before") + F.length("data") <= training.max_bytes
        ).collect()
    return sorted(sample, key=lambda row: row["draw"])


def _fit(sample: list[Row], training: TrainingConfig) -> ConvNet:
    network = ConvNet(training.architecture, training.schedule.seed)
    labels = np.array([row["toxic"] for row in sample], bool)
    return network.fit(
        [bytes(row["data"]) for row in sample], labels, training.schedule
    )


def _score_documents(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Return (key, row, score). Only the text is sent to Python workers. Spark broadcasts the network with the UDF."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"data": texts})], SCORE_CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [[], *(network.scores(chunk["data"].to_pylist()) for chunk in chunks)]
            )
        )

    # Keep the score non-nullable. Otherwise a filter on it adds a null check and Spark evaluates the UDF twice.
    return to_keyed_rows(docs).withColumn(
        "score", F.coalesce(score(text_or_empty("row.text").cast("binary")), F.lit(0.5))
    )
