"""Train a noise classifier on the list of rejected segments, to screen new segments before merging."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km
from alongside.functions.times import seconds_between
from alongside.models import write_report
from alongside.models.forest import (
    apply_forest,
    prepare_features,
    holdout_split,
    train_forest,
)
from alongside.operators.boxes import AXES, vector_length
from alongside.operators.positions import known_speed
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize


def build_segment_features(reports: DataFrame) -> DataFrame:
    """Build one feature row per segment: its size, motion, and relation to its transmitter's largest segment."""
    coordinates = cartesian_km()
    segments = materialize(
        reports.groupBy("seg_id").agg(
            F.min("ssvid").alias("ssvid"),
            F.count("*").alias("reports"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *[F.avg(value).alias(axis) for axis, value in zip(AXES, coordinates)],
            F.sqrt(sum(F.var_pop(value) for value in coordinates)).alias("spread_km"),
            F.avg(known_speed()).alias("mean_speed"),
            F.stddev_pop(known_speed()).alias("speed_spread"),
            F.avg(
                (known_speed().isNull() | F.col("course").isNull()).cast("int")
            ).alias("incomplete_share"),
        )
    )
    transmitters = segments.groupBy("ssvid").agg(
        F.count("*").alias("siblings"),
        F.sum("reports").alias("all_reports"),
        F.max(F.struct("reports", "first_ts", "last_ts", *AXES)).alias("main"),
    )
    duration_seconds = seconds_between("first_ts", "last_ts")
    passthrough_cols = (
        "reports",
        "spread_km",
        "mean_speed",
        "speed_spread",
        "incomplete_share",
        "siblings",
    )
    features = {
        **{name: F.col(name) for name in passthrough_cols},
        "seconds": duration_seconds,
        "mean_interval": F.try_divide(duration_seconds, F.col("reports") - 1),
        "report_share": F.col("reports") / F.col("all_reports"),
        "km_from_main": vector_length(
            [F.col(axis) - F.col(f"main.{axis}") for axis in AXES]
        ),
        "seconds_inside_main": F.least(
            seconds_between("main.first_ts", "first_ts"),
            seconds_between("last_ts", "main.last_ts"),
        ),
    }
    return segments.join(allow_skew_split(transmitters), "ssvid", "left").select(
        "seg_id", *prepare_features(features)
    )


def score_segments(
    reports: DataFrame, bad_segments: DataFrame, folder: str
) -> DataFrame:
    """Train on 75% of the segments and give every segment a `score`, its probability of being bad.

    Scoring uses the model reloaded from `folder`. The report contains the area under the ROC curve on the
    held-out 25%.
    """
    features = build_segment_features(reports)
    positives = bad_segments.select("seg_id", F.lit(True).alias("listed")).distinct()
    labelled = features.join(positives, "seg_id", "left").fillna(False)
    segments = materialize(labelled.withColumn("data_split", holdout_split("seg_id")))

    model_path = f"{folder}/model"
    label = F.when(F.col("listed"), "bad").otherwise("good")
    train_df = segments.filter("data_split = 'train'").withColumn("verdict", label)
    is_trained = train_forest(
        train_df, "seg_id", features.columns[1:], "verdict", model_path
    )
    score = F.coalesce(F.try_element_at("chances", F.lit("bad")), F.lit(0.0)).alias(
        "score"
    )
    predictions = apply_forest(segments, model_path if is_trained else None)
    scores = materialize(predictions.select("seg_id", "data_split", "listed", score))

    write_report(
        reports.sparkSession,
        folder,
        _evaluate_model(scores.filter("data_split = 'test'")),
    )
    return scores


def _evaluate_model(test_df: DataFrame) -> dict:
    num_positive, num_negative = test_df.agg(
        F.count_if("listed"), F.count_if(~F.col("listed"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    labelled = test_df.withColumn("label", F.col("listed").cast("double"))
    roc_auc = evaluator.evaluate(labelled) if num_positive and num_negative else None
    return {
        "test_listed": num_positive,
        "test_unlisted": num_negative,
        "roc_area": roc_auc,
    }
