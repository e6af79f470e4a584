"""Predict which vessels each vessel will meet for the first time.

Candidates come from shared *groups* (the `circle` column): vessels with a common partner, vessels with encounters
in the same area, and the whole fleet as a fallback. A candidate's score is the maximum, over the shared groups, of
the vessel's affinity to the group (`attachment`) times the candidate's share of its activity (`prominence`),
weighted by group type. The weights are tuned on a chronological train/validation split of the history.

With this scoring function the best candidates rank near the top of each group, so the exact top k can be found
without a self-join of the group's members, however large it is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.times import DAY, period_index
from alongside.models import write_report
from alongside.operators.merging import drop_self_encounters, explode_sides
from alongside.operators.ranking import with_rank
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize

# Search grid of [common partner, area, fleet] weights. Ties go to the first entry.
WEIGHT_GRID = [
    [1.0, area, fleet]
    for area in (0.1, 0.01, 1.0, 10.0)
    for fleet in (0.001, 0.1, 10.0)
]
# The fleet group is ranked by partner count, so using it alone gives a popularity baseline.
BASELINE_WEIGHTS = [0.0, 0.0, 1.0]
# Fraction of historical encounters held out to compare weight sets.
VALIDATION_FRACTION = 0.3
AREA_CELLS_PER_DEGREE = 4
# Scores whose relative difference exceeds this remain distinct after weighting.
ROUNDING_TOLERANCE = 1e-12

_PAIR_KEYS = ["vessel_id", "partner_id"]
_FLEET_GROUP = "fleet"


def backtest_partners(
    encounters: DataFrame, cutoff: datetime, output_dir: str, top_k: int = 5
) -> DataFrame:
    """Recommend new partners for each vessel from the encounters before `cutoff`, flagging hits in `met_later`.

    Writes a report to `output_dir` with the fitted weights and the hit counts of the model and of a baseline
    that always recommends the vessels with the most partners.
    """
    meetings = materialize(
        explode_sides(drop_self_encounters(encounters)).select(
            "vessel_id",
            F.col("other_vessel_id").alias("partner_id"),
            "start_time",
            "mean_latitude",
            "mean_longitude",
        )
    )
    weights = _fit_weights(meetings.filter(F.col("start_time") < cutoff), top_k)
    predictions = materialize(
        _recommend_partners(
            meetings, F.col("start_time") < cutoff, [weights, BASELINE_WEIGHTS], top_k
        )
    )
    model_hits, baseline_hits = _count_hits(predictions, 2)
    report = {
        "weights": weights,
        "model_hits": model_hits,
        "baseline_hits": baseline_hits,
    }
    write_report(encounters.sparkSession, output_dir, report)
    return predictions.filter("method = 0").select(
        "vessel_id", "pick_rank", "partner_id", "score", "met_later"
    )


def _fit_weights(history: DataFrame, top_k: int) -> list[float]:
    day = period_index("start_time", DAY)
    split_day = history.agg(F.percentile(day, 1 - VALIDATION_FRACTION)).first()[0] or 0
    hits = _count_hits(
        _recommend_partners(history, day < split_day, WEIGHT_GRID, top_k),
        len(WEIGHT_GRID),
    )
    return WEIGHT_GRID[hits.index(max(hits))]


def _recommend_partners(
    meetings: DataFrame, is_history: Column, weight_sets: list[list[float]], top_k: int
) -> DataFrame:
    """Return each vessel's `top_k` new partners per weight set. `method` is the index of the weight set."""
    history = meetings.filter(is_history)
    future_pairs = (
        meetings.filter(~is_history)
        .select(*_PAIR_KEYS, F.lit(True).alias("met_later"))
        .distinct()
    )
    shortlists = (
        _prune_candidates(
            _generate_candidates(_build_group_memberships(history), top_k).join(
                history, _PAIR_KEYS, "left_anti"
            ),
            top_k,
        )
        .join(future_pairs, _PAIR_KEYS, "left")
        .fillna(False)
        .groupBy("vessel_id")
        .agg(
            F.collect_list(F.struct("partner_id", "kind", "score", "met_later")).alias(
                "finalists"
            )
        )
    )

    def to_sort_key(candidate: Column) -> Column:
        negated_score = -F.col("weights")[candidate["kind"]] * candidate["score"]
        return F.struct(
            negated_score.alias("negated"),
            *[candidate[name].alias(name) for name in ("partner_id", "met_later")],
        )

    # Rank within each vessel's small candidate array, so memory use does not grow with the number of weight sets.
    eligible = F.filter("finalists", lambda x: F.col("weights")[x["kind"]] > 0)
    deduplicated = F.filter(
        "ranked",
        lambda x, i: F.array_position(F.col("ranked.partner_id"), x["partner_id"]) > i,
    )
    return (
        shortlists.select(
            "*", F.posexplode(F.lit(weight_sets)).alias("method", "weights")
        )
        .withColumn("ranked", F.sort_array(F.transform(eligible, to_sort_key)))
        .select(
            "method",
            "vessel_id",
            F.posexplode(F.slice(deduplicated, 1, top_k)).alias("place", "pick"),
        )
        .selectExpr(
            "method",
            "vessel_id",
            "place + 1 AS pick_rank",
            "-pick.negated AS score",
            "pick.*",
        )
        .drop("negated")
    )


def _prune_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep the `top_k` candidates per vessel and group type, which include the overall top k for any weights.

    Also keeps scores so close to the k-th that rounding could produce a tie after weighting.
    """
    score = F.col("score")
    score_window = Window.partitionBy("vessel_id", "kind").orderBy(
        F.desc("score"), "partner_id"
    )
    below_threshold = score < F.nth_value(score, top_k).over(score_window) * (
        1 - ROUNDING_TOLERANCE
    )
    loses_tie = score == F.lag(score, top_k).over(score_window)
    return (
        candidates.groupBy(*_PAIR_KEYS, "kind")
        .agg(F.max(score).alias("score"))
        .withColumn("beaten", below_threshold | loses_tie)
        .filter("beaten IS NOT TRUE")
        .drop("beaten")
    )


def _count_hits(predictions: DataFrame, num_methods: int) -> list[int]:
    counts = dict(predictions.filter("met_later").groupBy("method").count().collect())
    return [counts.get(method, 0) for method in range(num_methods)]


def _build_group_memberships(history: DataFrame) -> DataFrame:
    """Return one row per group and vessel with its `attachment`, `prominence`, prominence rank and partner count."""
    area_cell = [
        F.floor(F.col(axis) * AREA_CELLS_PER_DEGREE)
        for axis in ("mean_latitude", "mean_longitude")
    ]
    group_keys = F.array(
        F.concat(F.lit("partners of "), "partner_id"),
        F.concat_ws(" ", F.lit("ground"), *area_cell),
        F.lit(_FLEET_GROUP),
    )
    affinity = F.when(F.col("circle") == _FLEET_GROUP, 1).otherwise(F.col("count"))
    partner_counts = history.groupBy("vessel_id").agg(
        F.count_distinct("partner_id").alias("partners")
    )
    members = materialize(
        history.select("vessel_id", F.posexplode(group_keys).alias("kind", "circle"))
        .groupBy("vessel_id", "circle", "kind")
        .count()
        .join(allow_skew_split(partner_counts), "vessel_id")
        .select(
            "circle",
            "vessel_id",
            "partners",
            "kind",
            affinity.alias("attachment"),
            (affinity * F.col("partners")).alias("activity"),
        )
    )
    totals = members.groupBy("circle").agg(
        F.sum("activity").alias("total"), F.count("*").alias("members")
    )
    ranked = with_rank(members, "circle", [F.desc("activity"), "vessel_id"]).join(
        allow_skew_split(totals), "circle"
    )
    return materialize(
        ranked.withColumn("prominence", F.col("activity") / F.col("total"))
    )


def _generate_candidates(memberships: DataFrame, top_k: int) -> DataFrame:
    """Pair each vessel with enough top group members to leave `top_k` after excluding itself and known partners."""
    max_rank = F.least("members", F.col("partners") + 1 + top_k)
    rank_lookups = memberships.select(
        "vessel_id",
        "circle",
        "kind",
        "attachment",
        F.explode(F.sequence(F.lit(1), max_rank)).alias("rank"),
    )
    ranked_members = memberships.select(
        "circle", "rank", F.col("vessel_id").alias("partner_id"), "prominence"
    )
    return (
        rank_lookups.join(ranked_members.hint("merge"), ["circle", "rank"])
        .filter(F.col("vessel_id") != F.col("partner_id"))
        .select(
            *_PAIR_KEYS,
            "kind",
            (F.col("attachment") * F.col("prominence")).alias("score"),
        )
    )
