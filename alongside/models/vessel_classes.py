"""Classify vessels from their movement, so that encounters of unregistered vessels can be interpreted."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km, knots
from alongside.models import write_report
from alongside.models.forest import (
    apply_forest,
    prepare_features,
    holdout_split,
    train_forest,
)
from alongside.operators.positions import MAX_PLAUSIBLE_KNOTS, known_speed
from alongside.operators.voyages import with_steps
from alongside.sources.scratch import materialize

# Bin edges, in knots, of a vessel's normalized speed histogram.
SPEED_BANDS = (0, 0.5, 2, 3.5, 5, 7, 9, 11, 13, 15, 18, 22, math.inf)


def extract_movement_features(tracks: DataFrame) -> DataFrame:
    """Return one feature row per vessel: speed distribution and variability, spatial range and reporting intervals."""
    speed = F.col("speed")
    seconds = F.col("step_seconds")
    is_plausible = F.col("plausible")
    steps = with_steps(tracks).withColumns(
        {
            "speed": known_speed(),
            "plausible": knots("step_km", seconds) <= MAX_PLAUSIBLE_KNOTS,
        }
    )
    under_way_speed = F.when(speed >= 2, speed)
    cruising_speed = F.when(speed >= 6, speed)
    sailed_km = F.sum(F.when(is_plausible, F.col("step_km")))
    spread_km = F.sqrt(
        sum(F.var_pop(F.when(is_plausible, axis)) for axis in cartesian_km())
    )
    band_fractions = {
        f"speed_band_{index}": F.try_divide(
            F.count_if((speed >= low) & (speed < high)), F.count(speed)
        )
        for index, (low, high) in enumerate(itertools.pairwise(SPEED_BANDS))
    }
    features = {
        **band_fractions,
        "mean_speed": F.avg(speed),
        "top_speed": F.max(speed),
        "mean_under_way": F.avg(under_way_speed),
        "spread_under_way": F.stddev_pop(under_way_speed),
        "mean_cruising": F.avg(cruising_speed),
        "spread_cruising": F.stddev_pop(cruising_speed),
        "made_good_knots": knots(sailed_km, F.sum(F.when(is_plausible, seconds))),
        "spread_km": spread_km,
        "straightness": F.try_divide(spread_km, sailed_km),
        "log_interval": F.avg(F.log(seconds)),
        "silent_share": F.sum(F.when(seconds >= 3600, seconds).otherwise(0))
        / F.sum(seconds),
    }
    return steps.groupBy("vessel_id").agg(*prepare_features(features))


def classify_vessels(
    tracks: DataFrame, registry: DataFrame, output_dir: str
) -> DataFrame:
    """Train on 75% of the vessels with a registered class, then predict the class of every vessel.

    Predictions use the model as saved in `output_dir`. The report records the accuracy on the 25% holdout set.
    """
    features = extract_movement_features(tracks)
    latest_class = F.max(F.struct("valid_from", "record_id", "vessel_class"))[
        "vessel_class"
    ]
    labels = registry.groupBy("vessel_id").agg(latest_class.alias("known_class"))
    split = F.when(F.col("known_class").isNull(), "unlabelled").otherwise(
        holdout_split("vessel_id")
    )
    vessels = materialize(
        features.join(labels, "vessel_id", "left").withColumn("data_split", split)
    )

    model_path = f"{output_dir}/model"
    train_set = vessels.filter("data_split = 'train'")
    trained = train_forest(
        train_set, "vessel_id", features.columns[1:], "known_class", model_path
    )
    confidence = F.array_max(F.map_values("chances"))
    predicted_class = F.map_keys(
        F.map_filter("chances", lambda _, probability: probability == confidence)
    )[0]
    predictions = materialize(
        apply_forest(vessels, model_path if trained else None).select(
            "vessel_id",
            "data_split",
            "known_class",
            predicted_class.alias("predicted_class"),
            confidence.alias("confidence"),
        )
    )

    is_correct = (F.col("predicted_class") == F.col("known_class")).cast("int")
    test_count, accuracy = (
        predictions.filter("data_split = 'test'")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    write_report(
        tracks.sparkSession,
        output_dir,
        {"test_vessels": test_count, "accuracy": accuracy},
    )
    return predictions
