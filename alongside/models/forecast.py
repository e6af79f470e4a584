"""Forecast vessel positions up to an hour ahead, as an alternative to dead reckoning.

The model is a linear combination of two displacement estimates: one from the reported speed and course, and one
from the velocity of the previous leg. The weights are fitted separately for each *situation*, defined by the
vessel's speed, the forecast horizon, and whether the two estimates agree.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import (
    FARTHEST_KM,
    KNOTS_PER_METRE_PER_SECOND,
    clamp,
    haversine_km,
    unwrap_longitude,
    wrap_longitude,
)
from alongside.functions.times import seconds_between
from alongside.models import write_report
from alongside.operators.ordered import with_adjacent_rows
from alongside.operators.positions import MAX_PLAUSIBLE_KNOTS, known_speed
from alongside.sources.scratch import materialize

# The forecast horizon ranges from ten minutes to one hour.
MIN_SECONDS, MAX_SECONDS = 600, 3600
# Larger errors come from outlier positions. They are capped at this value in evaluation and excluded from fitting.
ERROR_CAP_KM = 10.0
# Iteratively reweighted least squares: weighting each sample by the inverse of its last error minimizes distance.
FIT_ITERATIONS = 3

KM_PER_DEGREE = FARTHEST_KM / 180
KM_PER_SECOND_PER_KNOT = 1 / (1000 * KNOTS_PER_METRE_PER_SECOND)


def build_forecast_samples(fixes: DataFrame) -> DataFrame:
    """Return fixes whose next fix is in the horizon range, with `reported`, `recent` and `actual` displacement in km.

    Everything except `actual` and the coordinates in `next` is known at the time of the fix.
    """
    horizon = seconds_between("ts", "next.ts")
    dist_km = F.coalesce(known_speed(), F.lit(0.0)) * KM_PER_SECOND_PER_KNOT * horizon
    last_leg = _scale_vector(
        _offset_to("previous"), -horizon / seconds_between("previous.ts", "ts")
    )
    samples = (
        with_adjacent_rows(fixes, "seg_id", ["lat", "lon"])
        .filter(horizon.between(MIN_SECONDS, MAX_SECONDS))
        .withColumns(
            {
                "reported": _make_vector(
                    dist_km * F.sin("course_rad"), dist_km * F.cos("course_rad")
                ),
                "recent": last_leg,
            }
        )
    )
    reported = F.col("reported")
    recent = F.col("recent")
    is_plausible = (
        _vector_norm(recent) <= MAX_PLAUSIBLE_KNOTS * KM_PER_SECOND_PER_KNOT * horizon
    )
    estimates_agree = _vector_norm(
        _add_vectors(recent, _scale_vector(reported, -1))
    ) <= 0.5 * _vector_norm(reported)
    situation = F.concat_ws(
        ", ",
        F.when(known_speed() < 1, "still")
        .when(known_speed() < 6, "slow")
        .when(known_speed() >= 6, "fast"),
        F.when(horizon < 1500, "soon").otherwise("later"),
        F.when(is_plausible & estimates_agree, "steady").when(is_plausible, "changing"),
    )
    return samples.select(
        "seg_id",
        "ts",
        "lat",
        "lon",
        "next",
        situation.alias("situation"),
        reported,
        F.when(is_plausible, recent)
        .otherwise(_make_vector(F.lit(0.0), F.lit(0.0)))
        .alias("recent"),
        _offset_to("next").alias("actual"),
    )


def fit_forecast(samples: DataFrame) -> DataFrame:
    """Fit (situation, reported_weight, recent_weight) to minimize the mean distance to the actual position."""
    reported = F.col("reported")
    recent = F.col("recent")
    actual = F.col("actual")
    error_km = _vector_norm(_add_vectors(F.col("predicted"), _scale_vector(actual, -1)))
    sample_weight = F.when(
        error_km < ERROR_CAP_KM, 1 / F.greatest(error_km, F.lit(0.05))
    ).otherwise(0)

    def weighted_dot(left: Column, right: Column, prior: float = 0.0) -> Column:
        return (
            F.sum(
                F.col("trust")
                * (left["east"] * right["east"] + left["north"] * right["north"])
            )
            + prior
        )

    # The priors regularize rare situations towards dead reckoning and keep the normal equations non-singular.
    a = weighted_dot(reported, reported, 1.0)
    b = weighted_dot(reported, recent)
    d = weighted_dot(recent, recent, 1.0)
    p = weighted_dot(reported, actual, 1.0)
    q = weighted_dot(recent, actual)
    coefficients = [
        ((p * d - q * b) / (a * d - b * b)).alias("reported_weight"),
        ((q * a - p * b) / (a * d - b * b)).alias("recent_weight"),
    ]

    predictions = samples.withColumn("predicted", reported)
    for _ in range(FIT_ITERATIONS):
        model = materialize(
            predictions.withColumn("trust", sample_weight)
            .groupBy("situation")
            .agg(*coefficients)
        )
        predictions = _with_prediction(samples, model)
    return model


def apply_forecast(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each sample's predicted position, its error, and the error of a stationary-vessel baseline."""
    lat = clamp(F.col("lat") + F.col("predicted.north") / KM_PER_DEGREE, -90.0, 90.0)
    lon = wrap_longitude(F.col("lon") + F.col("predicted.east") / _km_per_degree_east())
    return (
        _with_prediction(samples, model)
        .withColumns({"predicted_lat": lat, "predicted_lon": lon})
        .select(
            "seg_id",
            "ts",
            F.col("next.ts").alias("target_ts"),
            "predicted_lat",
            "predicted_lon",
            haversine_km(
                "predicted_lat", "predicted_lon", "next.lat", "next.lon"
            ).alias("error_km"),
            haversine_km("lat", "lon", "next.lat", "next.lon").alias("stay_error_km"),
        )
    )


def backtest_forecast(fixes: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on the samples that end before `cutoff`, and forecast those that start at or after it.

    Forecasts use the model reloaded from `folder`. The report has the mean capped error of the model and baseline.
    """
    spark = fixes.sparkSession
    samples = materialize(build_forecast_samples(fixes))
    model = fit_forecast(samples.filter(F.col("next.ts") < cutoff))
    model.write.parquet(f"{folder}/model")
    saved_model = spark.read.schema(model.schema).parquet(f"{folder}/model")
    forecasts = apply_forecast(samples.filter(F.col("ts") >= cutoff), saved_model)
    metrics = [
        F.avg(F.least(name, F.lit(ERROR_CAP_KM))).alias(f"mean_{name}")
        for name in ("error_km", "stay_error_km")
    ]
    write_report(
        spark,
        folder,
        forecasts.agg(F.count("*").alias("cases"), *metrics).first().asDict(),
    )
    return forecasts


def _with_prediction(samples: DataFrame, model: DataFrame) -> DataFrame:
    dead_reckoning = {"reported_weight": 1.0, "recent_weight": 0.0}
    # Safe to broadcast: the model has one row for each of at most 4 * 2 * 3 situations.
    with_weights = samples.join(F.broadcast(model), "situation", "left").fillna(
        dead_reckoning
    )
    terms = [
        _scale_vector(F.col(estimate), F.col(f"{estimate}_weight"))
        for estimate in ("reported", "recent")
    ]
    return with_weights.withColumn("predicted", _add_vectors(*terms))


def _offset_to(fix_col: str) -> Column:
    east = (
        unwrap_longitude(f"{fix_col}.lon", "lon") - F.col("lon")
    ) * _km_per_degree_east()
    return _make_vector(east, (F.col(f"{fix_col}.lat") - F.col("lat")) * KM_PER_DEGREE)


def _km_per_degree_east() -> Column:
    return KM_PER_DEGREE * F.greatest(F.cos(F.radians("lat")), F.lit(1e-3))


def _make_vector(east: Column, north: Column) -> Column:
    return F.struct(east.alias("east"), north.alias("north"))


def _scale_vector(vector: Column, factor: Column | float) -> Column:
    return _make_vector(vector["east"] * factor, vector["north"] * factor)


def _add_vectors(left: Column, right: Column) -> Column:
    return _make_vector(left["east"] + right["east"], left["north"] + right["north"])


def _vector_norm(vector: Column) -> Column:
    return F.hypot(vector["east"], vector["north"])
