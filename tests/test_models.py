"""Evaluate the models on held-out data, which requires the larger dataset."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from alongside import schemas
from alongside.analysis.events import to_events
from alongside.models import encounter_types, read_report
from alongside.models.anomalies import score_anomalies
from alongside.models.bad_segments import score_segments
from alongside.models.encounter_types import FEATURES, cluster_encounters
from alongside.models.forecast import backtest_forecast
from alongside.models.partners import WEIGHT_GRID, backtest_partners
from alongside.models.stitching import (
    candidate_links,
    link_segments,
    get_segment_endpoints,
    stitch_segments,
)
from alongside.models.vessel_classes import classify_vessels
from alongside.operators.merging import merge_encounters
from alongside.operators.positions import filter_usable_reports
from alongside.plans import inputs
from alongside.sources.readers import segment_map
from alongside.sources.scratch import materialize
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    make_timestamp,
    make_df,
    make_merged_encounter,
    make_stationary_reports,
    collect_dicts,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def encounters(spark, large):
    return materialize(inputs.load_encounters(spark, large))


def is_held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "0123"


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, large, tmp_path
):
    tracks = materialize(inputs.load_tracks(spark, large))
    registry = inputs.load(spark, large, "vessel_registry")
    predictions = classify_vessels(tracks, registry, f"{tmp_path}/first")
    test_rows = [
        row
        for row in collect_dicts(predictions)
        if row["known_class"] and is_held_out(row["vessel_id"])
    ]
    accuracy = np.mean(
        [row["predicted_class"] == row["known_class"] for row in test_rows]
    )
    assert (
        accuracy
        > max(Counter(row["known_class"] for row in test_rows).values())
        / len(test_rows)
        + 0.2
    )
    assert read_report(spark, f"{tmp_path}/first") == {
        "test_vessels": len(test_rows),
        "accuracy": pytest.approx(accuracy),
    }

    is_test_vessel = F.col("vessel_id").isin([row["vessel_id"] for row in test_rows])
    relabelled_registry = registry.withColumn(
        "vessel_class", F.when(is_test_vessel, "raft").otherwise(F.col("vessel_class"))
    )
    rerun_predictions = classify_vessels(
        tracks.repartition(5), relabelled_registry, f"{tmp_path}/second"
    )
    assert_same_rows(
        rerun_predictions.drop("known_class"), predictions.drop("known_class")
    )


def test_classifier_predicts_null_without_labels(spark, tmp_path):
    tracks = make_reports_df(
        spark, make_stationary_reports("a", make_timestamp(), 0)
    ).withColumn("vessel_id", F.lit("A"))
    predictions = classify_vessels(
        tracks, make_df(spark, [], schemas.VESSEL_REGISTRY), str(tmp_path)
    )
    assert collect_sorted_tuples(predictions) == [("A", "unlabelled", None, None, None)]


def test_bad_segments_score_higher_than_good_segments(spark, large, tmp_path):
    scores = collect_dicts(
        score_segments(
            inputs.load_reports(spark, large),
            inputs.load(spark, large, "bad_segments"),
            str(tmp_path),
        )
    )
    assert all(
        0 <= row["score"] <= 1
        and (row["data_split"] == "test") == is_held_out(row["seg_id"])
        for row in scores
    )
    bad_scores, good_scores = (
        [
            row["score"]
            for row in scores
            if is_held_out(row["seg_id"]) and row["listed"] == is_listed
        ]
        for is_listed in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(bad_scores, good_scores)).mean() + 1) / 2
    assert roc_auc > 0.75
    assert read_report(spark, str(tmp_path))["roc_area"] == pytest.approx(roc_auc)


def test_scores_are_zero_without_bad_segments(spark, tmp_path):
    reports = make_reports_df(
        spark,
        [
            row
            for seg_id in "abcd"
            for row in make_stationary_reports(
                seg_id, make_timestamp(), 0, ssvid=None, speed=None
            )
        ],
    )
    scores = score_segments(
        reports, make_df(spark, [], schemas.BAD_SEGMENTS), str(tmp_path)
    )
    assert collect_sorted_tuples(scores, "score") == [(0.0,)] * 4


def test_forecast_halves_persistence_baseline_error(spark, large, tmp_path):
    cutoff = datetime(2024, 3, 2, tzinfo=UTC)
    forecasts = collect_dicts(
        backtest_forecast(inputs.load_fixes(spark, large), cutoff, str(tmp_path))
    )
    assert all(
        row["ts"] >= cutoff
        and abs(row["predicted_lat"]) <= 90
        and abs(row["predicted_lon"]) <= 180
        for row in forecasts
    )
    model_error, baseline_error = (
        np.mean([min(row[name], 10) for row in forecasts])
        for name in ("error_km", "stay_error_km")
    )
    assert model_error < baseline_error / 2
    assert list(read_report(spark, str(tmp_path)).values()) == pytest.approx(
        [len(forecasts), model_error, baseline_error]
    )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    tracks = [
        (seg_id, make_timestamp(minute), lat, 179.99, 6.0, 1.0)
        for seg_id, target_lat in (("a", 0.1), ("b", 40.0))
        for minute, lat in ((0, 0.0), (5, 0.01), (65, target_lat))
    ]
    fixes = make_df(
        spark,
        tracks,
        "seg_id string, ts timestamp, lat double, lon double, speed double, course_rad double",
    )
    first, second = collect_sorted_tuples(
        backtest_forecast(fixes, make_timestamp(), str(tmp_path)),
        "ts",
        "predicted_lat",
        "predicted_lon",
    )
    assert (
        first
        == second
        == (
            make_timestamp(5),
            pytest.approx(0.064, abs=1e-3),
            pytest.approx(-179.926, abs=1e-3),
        )
    )


def test_recommendations_exclude_past_partners_and_beat_popularity_baseline(
    spark, encounters, tmp_path
):
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    past_partners = defaultdict(set)
    future_partners = defaultdict(set)
    recommendations = defaultdict(list)
    for a, b, start in collect_sorted_tuples(
        encounters.filter("vessel_1_id <> vessel_2_id"), *schemas.ENCOUNTER_KEY
    ):
        for vessel_id, partner_id in ((a, b), (b, a)):
            (past_partners if start < cutoff else future_partners)[vessel_id].add(
                partner_id
            )
    for vessel, *recommendation in collect_sorted_tuples(
        backtest_partners(encounters, cutoff, str(tmp_path))
    ):
        recommendations[vessel].append(recommendation)

    assert recommendations.keys() == past_partners.keys()
    by_popularity = sorted(
        past_partners, key=lambda vessel: (-len(past_partners[vessel]), vessel)
    )
    hits = Counter()
    for vessel, rows in recommendations.items():
        ranks, partners, scores, hit_flags = zip(*rows)
        candidates = [
            other
            for other in by_popularity
            if other != vessel and other not in past_partners[vessel]
        ]
        assert ranks == (1, 2, 3, 4, 5) and len(set(partners) & set(candidates)) == 5
        assert list(scores) == sorted(scores, reverse=True) and list(hit_flags) == [
            other in future_partners[vessel] for other in partners
        ]
        hits.update(
            model_hits=sum(hit_flags),
            baseline_hits=len(future_partners[vessel] & set(candidates[:5])),
        )
    report = read_report(spark, str(tmp_path))
    assert report.pop("weights") in WEIGHT_GRID and report == hits
    assert hits["model_hits"] >= 2 * hits["baseline_hits"]


def test_clustering_inertia_matches_best_of_ten_kmeans_runs(encounters, tmp_path):
    table = np.array(
        collect_sorted_tuples(
            cluster_encounters(encounters, str(tmp_path)), *FEATURES, "cluster_id"
        )
    )
    points = table[:, :3]
    labels = table[:, 3].astype(int)
    assert (*points.mean(axis=0), *points.std(axis=0)) == pytest.approx(
        (0, 0, 0, 1, 1, 1), abs=1e-9
    )

    def compute_centroids(labels):
        return np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )

    def assign_clusters(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    def run_reference_kmeans(seed):
        current_labels = assign_clusters(
            np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        while not np.array_equal(
            current_labels,
            next_labels := assign_clusters(compute_centroids(current_labels)),
        ):
            current_labels = next_labels
        return compute_inertia(current_labels)

    assert np.mean(assign_clusters(compute_centroids(labels)) == labels) >= 0.98
    assert compute_inertia(labels) <= 1.01 * min(map(run_reference_kmeans, range(10)))
    assert (np.diff(compute_centroids(labels)[:, 2]) > 0).all()


@pytest.mark.parametrize(
    "speeds, clusters",
    [([], []), ([0.1] * 3, [0] * 3), ([1, 1, 1.001, 1.002, 900], [0, 0, 1, 2, 3])],
)
def test_cluster_count_is_limited_by_distinct_points(spark, tmp_path, speeds, clusters):
    rows = [
        make_merged_encounter(
            "a", "b", make_timestamp(days=day), 120, median_speed_knots=speed
        )
        for day, speed in enumerate(speeds)
    ]
    actual = collect_sorted_tuples(
        cluster_encounters(make_df(spark, rows, schemas.ENCOUNTERS), str(tmp_path)),
        "start_time",
        "z_duration",
        "cluster_id",
    )
    assert [row[1:] for row in actual] == [(0.0, cluster) for cluster in clusters]


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(16)
    normal_rows = [
        make_merged_encounter(
            f"a{rng.randrange(5)}",
            f"b{rng.randrange(5)}",
            make_timestamp(days=day / 5),
            rng.choice([130, 200]),
        )
        for day in range(10, 300)
    ]
    anomalies = {
        "duration": make_merged_encounter("a1", "b1", make_timestamp(10, days=5), 9000),
        "range": make_merged_encounter(
            "a2", "b2", make_timestamp(10, days=5), 130, mean_latitude=60.0
        ),
        "season": make_merged_encounter("a3", "b3", make_timestamp(days=200), 130),
        "speed": make_merged_encounter(
            "a4", "b4", make_timestamp(10, days=5), 130, median_speed_knots=12.0
        ),
    }
    df = make_df(
        spark,
        normal_rows
        + [{**row, "encounter_id": name} for name, row in anomalies.items()],
        schemas.ENCOUNTERS,
    )
    scores = score_anomalies(to_events(df, make_df(spark, [], schemas.VESSEL_REGISTRY)))
    ranked = collect_sorted_tuples(
        scores, "anomaly_score", "encounter_id", "main_reason"
    )
    assert len(ranked) == len(normal_rows) + len(anomalies)
    assert sorted(row[1:] for row in ranked[-4:]) == [
        (name, name) for name in anomalies
    ]


def test_vessels_sharing_an_ssvid_get_separate_chains(spark):
    segment_starts = {
        "north 1": (0, 50.0),
        "south 1": (0, -50.0),
        "north 2": (3, 50.1),
        "south 2": (2, -50.1),
        "north 3": (6, 50.2),
        "stray": (1.5, 50.0),
    }
    rows = [
        row
        for seg_id, (hour, lat) in segment_starts.items()
        for row in make_stationary_reports(
            seg_id, make_timestamp(hours=hour), 60, lat, ssvid="0"
        )
    ]
    vessels = make_df(spark, [("north 3", "N")], schemas.SEGMENT_MAP)
    bad_segments = make_df(spark, [("stray",)], schemas.BAD_SEGMENTS)
    chains = stitch_segments(make_reports_df(spark, rows), vessels, bad_segments)
    assert collect_sorted_tuples(
        chains, "seg_id", "previous_seg_id", "chain_id", "inferred_vessel_id"
    ) == [
        ("north 1", None, "north 1", "N"),
        ("north 2", "north 1", "north 1", "N"),
        ("north 3", "north 2", "north 1", "N"),
        ("south 1", None, "south 1", None),
        ("south 2", "south 1", "south 1", None),
    ]


def test_stitching_recovers_held_out_assignments(spark, large):
    vessels = segment_map(inputs.load(spark, large, "segment_info")).filter(
        "vessel_id IS NOT NULL"
    )
    ground_truth = {
        pair for pair in collect_sorted_tuples(vessels) if is_held_out(pair[0])
    }
    chains = stitch_segments(
        inputs.load_reports(spark, large),
        vessels.filter(F.md5("seg_id") >= "4"),
        inputs.load(spark, large, "bad_segments"),
    )
    held_out_ids = dict(ground_truth).keys()
    predictions = [
        pair
        for pair in collect_sorted_tuples(chains, "seg_id", "inferred_vessel_id")
        if pair[0] in held_out_ids
    ]
    non_null_predictions = [pair for pair in predictions if pair[1] is not None]
    assert len(non_null_predictions) > 0.6 * len(predictions)
    assert len(ground_truth.intersection(non_null_predictions)) > 0.95 * len(
        non_null_predictions
    )


def test_segments_link_by_speed_within_ssvid_and_by_trajectory_across_ssvids(spark):
    def make_segment_pair(name, lon, hours, km, ssvids, speed=0.0):
        return [
            make_report(
                f"{name} 1", make_timestamp(), 0.0, lon, ssvid=ssvids[0], speed=speed
            ),
            make_report(
                f"{name} 2",
                make_timestamp(hours=hours),
                km / KM_PER_DEGREE,
                lon,
                ssvid=ssvids[1],
                speed=speed,
            ),
        ]

    rows = (
        make_segment_pair("berthed", 0, 61, 0, "aa")
        + make_segment_pair("laid up", 20, 9000, 0, "bb")
        + make_segment_pair("sailing", 40, 12, 267, "cc")
    )
    rows += make_segment_pair("ocean", 60, 400, 9000, "dd") + make_segment_pair(
        "too fast", 80, 1, 60, "ee"
    )
    rows += make_segment_pair("renamed", 100, 1 / 6, 0, "fg")
    rows += make_segment_pair("on course", 120, 2, 44.4, ["h", None], speed=12.0)
    rows += make_segment_pair("off course", 140, 2, -44.4, "ij", speed=12.0)
    rows += make_segment_pair("twin a", 160, 1, 0, "kl") + make_segment_pair(
        "twin b", 160.001, 1, 0, "mn"
    )
    expected_linked = ["berthed", "laid up", "ocean", "on course", "renamed", "sailing"]
    links = link_segments(
        materialize(get_segment_endpoints(make_reports_df(spark, rows)))
    )
    assert collect_sorted_tuples(links, "previous_seg_id", "seg_id") == [
        (f"{name} 1", f"{name} 2") for name in expected_linked
    ]


def test_linking_avoids_all_pairs_comparison_for_nearby_vessels_sharing_an_ssvid(spark):
    rows = [
        make_report(
            f"{berth} {visit}",
            make_timestamp(hours=hour),
            berth // 25 / 1000,
            berth % 25 / 1000,
            ssvid="0",
        )
        for berth in range(625)
        for visit, hour in (("a", 0), ("a", 1), ("b", 4), ("b", 5))
    ]
    endpoints = materialize(get_segment_endpoints(make_reports_df(spark, rows)))
    assert candidate_links(endpoints, ["ssvid"]).count() < 0.03 * 625**2
    assert set(
        collect_sorted_tuples(link_segments(endpoints), "previous_seg_id", "seg_id")
    ) == {(f"{n} a", f"{n} b") for n in range(625)}


def test_stitching_tracks_vessels_across_ssvid_changes(spark, large):
    reports = spark.read.parquet(
        *(
            inputs.get_table_path(large, name)
            for name in ("ais_positions", "switch_positions")
        )
    )
    assignments = spark.read.parquet(
        *(
            inputs.get_table_path(large, name)
            for name in ("segment_info", "switch_segment_info")
        )
    )
    endpoints = materialize(get_segment_endpoints(filter_usable_reports(reports)))
    vessel_by_segment = dict(collect_sorted_tuples(segment_map(assignments).dropna()))
    ssvid_by_segment = dict(collect_sorted_tuples(endpoints, "seg_id", "ssvid"))
    links = link_segments(
        endpoints.join(inputs.load(spark, large, "bad_segments"), "seg_id", "left_anti")
    )
    switches = [
        (a, b)
        for a, b in collect_sorted_tuples(links, "previous_seg_id", "seg_id")
        if ssvid_by_segment[a] != ssvid_by_segment[b]
    ]
    is_correct = [
        vessel_by_segment[a] == vessel_by_segment[b]
        for a, b in switches
        if a in vessel_by_segment and b in vessel_by_segment
    ]
    assert sum(is_correct) > 350 and np.mean(is_correct) > 0.95


def test_clustering_raises_when_not_converged(encounters, tmp_path, monkeypatch):
    monkeypatch.setattr(encounter_types, "MAX_PASSES", 1)
    monkeypatch.setattr(encounter_types, "SETTLED", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_encounters(encounters, str(tmp_path))


def test_anomaly_scores_rank_analyst_flagged_encounters_higher(spark, large):
    raw = spark.read.parquet(
        *(
            inputs.get_table_path(large, name)
            for name in ("raw_encounters", "backlog_encounters")
        )
    )
    merged = materialize(
        merge_encounters(
            inputs.load_eligible_encounters(spark, large, raw),
            inputs.PUBLISHED_MERGE_CONFIG,
        )
    )
    scores = score_anomalies(
        to_events(merged, inputs.load(spark, large, "vessel_registry"))
    )
    join_key_exprs = (
        "least(vessel_id, other_vessel_id) AS vessel_1_id",
        "greatest(vessel_id, other_vessel_id) AS vessel_2_id",
    )
    reviews = (
        spark.read.parquet(inputs.get_table_path(large, "encounter_reviews"))
        .dropna()
        .selectExpr("*", *join_key_exprs)
    )
    reviewed = merged.join(reviews, ["vessel_1_id", "vessel_2_id"]).filter(
        "seen_at BETWEEN start_time AND end_time"
    )
    unusual, score = np.array(
        collect_sorted_tuples(
            reviewed.join(scores, list(schemas.ENCOUNTER_KEY)),
            "unusual",
            "anomaly_score",
        )
    ).T
    assert np.mean(score[unusual == 1, None] > score[unusual == 0]) > 0.7
