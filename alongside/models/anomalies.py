"""Score how anomalous each encounter is for its vessels, location and season.

Each *aspect* measures the conditional frequency of a value given a context, such as a duration given the two vessel
classes. The surprisal is the negative logarithm of that frequency, estimated from all other encounters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.times import utc_day, whole_minutes
from alongside.operators.skew import allow_skew_split
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize

# Pseudo-count that smooths sparse contexts towards the fleet-wide distribution.
SMOOTHING = 4


def score_anomalies(events: DataFrame) -> DataFrame:
    """Return one row of anomaly scores per encounter, computed from its two rows in `events`.

    The `*_surprise` columns hold the surprisal in bits above the aspect's mean, averaged over both vessels.
    `anomaly_score` is the sum of the positive values, and `main_reason` is the aspect with the largest.
    """
    aspects = _aspects()
    observations = materialize(
        events.select(
            F.least("vessel_id", "other_vessel_id").alias("vessel_1_id"),
            F.greatest("vessel_id", "other_vessel_id").alias("vessel_2_id"),
            "start_time",
            "encounter_id",
            F.inline(
                F.array(
                    *[
                        _observation(name, *definition)
                        for name, definition in aspects.items()
                    ]
                )
            ),
        )
    )
    aspect_aggs = [
        F.avg(F.when(F.col("aspect") == name, F.col("surprise"))).alias(
            f"{name}_surprise"
        )
        for name in aspects
    ]
    scored = (
        observations.join(
            _compute_surprisal(observations), ["aspect", "context", "value"]
        )
        .groupBy(*ENCOUNTER_KEY, "encounter_id")
        .agg(*aspect_aggs)
    )

    surprisals = {name: F.col(f"{name}_surprise") for name in aspects}
    largest = F.greatest(
        *[
            F.struct(col.alias("bits"), F.lit(name).alias("aspect"))
            for name, col in surprisals.items()
        ]
    )
    total = sum(F.greatest(col, F.lit(0.0)) for col in surprisals.values())
    return scored.select(
        *ENCOUNTER_KEY,
        "encounter_id",
        total.alias("anomaly_score"),
        largest["aspect"].alias("main_reason"),
        *surprisals.values(),
    )


def _aspects() -> dict[str, tuple[list[Column], list[Column]]]:
    """Return the context columns and value columns of each aspect."""
    vessel_class, other_class = (
        F.coalesce(name, F.lit("")) for name in ("vessel_class", "other_class")
    )
    coarse_cell = [F.floor("mean_latitude"), F.floor("mean_longitude")]
    fine_cell = [
        F.floor(F.col("mean_latitude") * 10),
        F.floor(F.col("mean_longitude") * 10),
    ]
    return {
        "partner": (
            [vessel_class],
            [other_class, F.col("flag").eqNullSafe(F.col("other_flag"))],
        ),
        "range": ([F.col("vessel_id")], coarse_cell),
        "place": (coarse_cell, fine_cell),
        "season": (coarse_cell, [F.month(utc_day("start_time"))]),
        "duration": (
            [vessel_class, other_class],
            [F.floor(F.log2(whole_minutes() + 1))],
        ),
        "speed": ([vessel_class, other_class], [F.floor("median_speed_knots")]),
    }


def _observation(aspect: str, context: list[Column], value: list[Column]) -> Column:
    return F.struct(
        F.lit(aspect).alias("aspect"),
        F.xxhash64(*context).alias("context"),
        F.xxhash64(*value).alias("value"),
    )


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute `surprise`, the mean-centred leave-one-out surprisal of each observed (aspect, context, value)."""
    counts = materialize(observations.groupBy("aspect", "context", "value").count())

    def count_others(name: str, *keys: str) -> DataFrame:
        return allow_skew_split(
            counts.groupBy("aspect", *keys).agg((F.sum("count") - 1).alias(name))
        )

    prior = (F.col("with_value") + 0.5) / (F.col("in_aspect") + 1)
    frequency = (F.col("count") - 1 + SMOOTHING * prior) / (
        F.col("in_context") + SMOOTHING
    )
    surprisals = materialize(
        counts.join(count_others("in_context", "context"), ["aspect", "context"])
        .join(count_others("with_value", "value"), ["aspect", "value"])
        .join(count_others("in_aspect"), "aspect")
        .select(*counts.columns, (-F.log2(frequency)).alias("bits"))
    )
    averages = surprisals.groupBy("aspect").agg(
        (F.sum(F.col("bits") * F.col("count")) / F.sum("count")).alias("average")
    )
    with_averages = surprisals.join(allow_skew_split(averages), "aspect")
    return with_averages.selectExpr(
        "aspect", "context", "value", "bits - average AS surprise"
    )
