from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from alongside import schemas
from alongside.operators.merging import (
    MergeConfig,
    filter_eligible_encounters,
    merge_encounters,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    make_raw_encounter,
    collect_dicts,
    collect_sorted_tuples,
)


def run_merge(spark, rows, config=MergeConfig()):
    """Merge raw encounters, using the first letter of each segment id as its vessel id."""
    vessel_id_columns = {
        f"vessel_{side}_id": F.substring(f"vessel_{side}_seg_id", 1, 1)
        for side in (1, 2)
    }
    return merge_encounters(
        make_df(spark, rows, schemas.RAW_ENCOUNTERS).withColumns(vessel_id_columns),
        config,
    )


def test_gap_equal_to_threshold_splits_sessions_and_min_duration_is_inclusive(spark):
    rows = [
        make_raw_encounter("a1", "b1", make_timestamp(start), 60)
        for start in (0, 290, 590, 650, 2000)
    ]
    assert collect_sorted_tuples(
        run_merge(spark, rows, MergeConfig(min_minutes=120)), "start_time", "end_time"
    ) == [
        (make_timestamp(), make_timestamp(350)),
        (make_timestamp(590), make_timestamp(710)),
    ]


def test_gap_is_measured_from_running_max_end_time(spark):
    rows = [
        make_raw_encounter("a1", "b1", make_timestamp(), 1200),
        make_raw_encounter("a1", "b1", make_timestamp(10), 10),
        make_raw_encounter("b1", "a1", make_timestamp(1430), 10),
    ]
    assert collect_sorted_tuples(run_merge(spark, rows), "start_time", "end_time") == [
        (make_timestamp(), make_timestamp(1440))
    ]


def test_zero_gap_merges_only_overlapping_rows(spark):
    rows = [
        make_raw_encounter("a1", "b1", make_timestamp(start), 60)
        for start in (0, 0, 50, 110)
    ]
    assert collect_sorted_tuples(
        run_merge(spark, rows, MergeConfig(gap_hours=0)), "start_time", "end_time"
    ) == [
        (make_timestamp(), make_timestamp(110)),
        (make_timestamp(110), make_timestamp(170)),
    ]


def test_reversed_rows_swap_segments_and_counts_but_not_coordinates(spark):
    rows = [
        make_raw_encounter(
            "b2",
            "a1",
            make_timestamp(),
            60,
            vessel_1_point_count=7,
            start_lat=5.0,
            mean_latitude=10.0,
            median_speed_knots=4.0,
        ),
        make_raw_encounter(
            "a2",
            "b1",
            make_timestamp(),
            180,
            vessel_1_point_count=20,
            end_lat=6.0,
            mean_latitude=2.0,
        ),
    ]
    [row] = collect_dicts(run_merge(spark, rows))
    assert (
        row["vessel_1_id"],
        row["vessel_1_seg_ids"],
        row["vessel_1_point_count"],
    ) == ("a", ["a1", "a2"], 21)
    assert (
        row["vessel_2_id"],
        row["vessel_2_seg_ids"],
        row["vessel_2_point_count"],
    ) == ("b", ["b1", "b2"], 8)
    assert (
        row["start_lat"],
        row["end_lat"],
        row["mean_latitude"],
        row["median_speed_knots"],
    ) == (5.0, 6.0, 4.0, 2.5)


def test_self_encounter_is_kept_with_sides_swapped(spark):
    merged = run_merge(spark, [make_raw_encounter("a1", "a2", make_timestamp(), 60)])
    assert collect_sorted_tuples(merged, "vessel_1_seg_ids", "vessel_2_seg_ids") == [
        (["a2"], ["a1"])
    ]


def test_medians_are_unchanged_when_session_exceeds_max_rows(spark, monkeypatch):
    rng = random.Random(18)
    oversized_session = [
        make_raw_encounter(
            "a1",
            "b1",
            make_timestamp(hours=hour),
            50,
            median_speed_knots=rng.random(),
            median_distance_km=hour % 3,
        )
        for hour in range(200)
    ]
    rows = [
        *oversized_session,
        make_raw_encounter("a1", "b1", make_timestamp(days=30), 60),
        make_raw_encounter("a1", "c1", make_timestamp(), 60),
    ]
    expected = run_merge(spark, rows)
    monkeypatch.setattr("alongside.operators.merging.MAX_SESSION_ROWS", 10)
    assert_same_rows(run_merge(spark, rows), expected, tolerance=1e-12)


def test_unskewed_pairs_are_merged_with_one_shuffle_and_only_an_anti_join(
    spark, capsys
):
    run_merge(
        spark,
        [
            make_raw_encounter("a1", "b1", make_timestamp(start), 60)
            for start in (0, 90, 900)
        ],
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    # The only join is the anti-join that filters out skewed pairs; it adds no columns.
    assert plan.count("Join ") == plan.count("LeftAnti") == 1


@pytest.mark.parametrize("gap_hours", [0, 1])
def test_skew_handling_does_not_change_sessions(spark, monkeypatch, gap_hours):
    rng = random.Random(gap_hours)
    rows = [
        make_raw_encounter(
            "a1",
            "b1",
            make_timestamp(10 * rng.randrange(900)),
            rng.choice([0, 0, 30, 200]),
        )
        for _ in range(100)
    ] * 2
    expected = run_merge(spark, rows, MergeConfig(gap_hours))
    monkeypatch.setattr("alongside.operators.merging.MAX_SESSION_ROWS", 50)
    assert_same_rows(
        run_merge(spark, rows, MergeConfig(gap_hours)), expected, tolerance=1e-12
    )


def test_segment_map_duplicates_are_counted_without_join_fanout(spark):
    raw = [
        make_raw_encounter("a1", "b1", make_timestamp(), 60, median_speed_knots=3.0),
        make_raw_encounter("a2", "b1", make_timestamp(), 60),
    ]
    segment_map = make_df(
        spark, [("a1", "a"), ("b1", "b")] * 50_000 + [("a2", "a")], schemas.SEGMENT_MAP
    )
    measures = make_df(
        spark, [("lon:+001.00_lat:+001.00", 5e4, 5e4)], schemas.SPATIAL_MEASURES
    )
    merged = merge_encounters(
        filter_eligible_encounters(
            make_df(spark, raw, schemas.RAW_ENCOUNTERS), segment_map, measures
        )
    )
    assert collect_sorted_tuples(
        merged, "vessel_1_point_count", "median_speed_knots"
    ) == [(50_001 * 50_000, 3.0)]


@pytest.fixture(scope="module")
def eligible_ids(spark):
    cells = {
        "at sea": (500.0, 10_000.0),
        "near port": (500.0, 9_999.0),
        "on land": (0.0, 50_000.0),
        "no shore": (None, 50_000.0),
    }
    measures = [
        (f"lon:+001.00_lat:+00{lat}.00", *distances)
        for lat, distances in enumerate(cells.values())
    ]
    raw = [
        make_raw_encounter(
            "a", "b", make_timestamp(), 60, encounter_id=name, mean_latitude=float(lat)
        )
        for lat, name in enumerate([*cells, "no cell"])
    ]
    raw += [
        make_raw_encounter(
            "a", seg_id, make_timestamp(), 60, encounter_id=seg_id, mean_latitude=0.0
        )
        for seg_id in ("bad", "twice", "withdrawn", "unknown")
    ]
    raw += [
        make_raw_encounter(
            "a",
            "b",
            make_timestamp(),
            60,
            encounter_id="just south",
            mean_latitude=-0.001,
        )
    ]
    segment_map = [
        ("a", "A"),
        ("b", "B"),
        ("bad", "C"),
        ("twice", "D"),
        ("twice", "E"),
        ("withdrawn", None),
    ]
    tables = (
        make_df(spark, raw, schemas.RAW_ENCOUNTERS),
        make_df(spark, segment_map, schemas.SEGMENT_MAP),
        make_df(spark, measures, schemas.SPATIAL_MEASURES),
    )

    def get_eligible_ids(bad_segments, **options):
        bad_segments_df = (
            None
            if bad_segments is None
            else make_df(spark, zip(bad_segments), schemas.BAD_SEGMENTS)
        )
        return sorted(
            row["encounter_id"]
            for row in collect_dicts(
                filter_eligible_encounters(
                    *tables, bad_segments_df, MergeConfig(**options)
                )
            )
        )

    return get_eligible_ids


def test_eligibility_requires_mapped_vessels_at_sea_and_away_from_port(eligible_ids):
    assert eligible_ids(["bad", "bad"]) == ["at sea", "twice", "twice"]
    assert eligible_ids(None, min_port_distance_km=5) == [
        "at sea",
        "bad",
        "near port",
        "twice",
        "twice",
    ]


def test_normalized_gridcodes_match_rows_just_south_of_equator(eligible_ids):
    assert "just south" in eligible_ids([], normalize_gridcodes=True)


def test_null_bad_segment_rejects_all_rows_only_when_configured(eligible_ids):
    assert eligible_ids(["bad", None]) == ["at sea", "twice", "twice"]
    assert eligible_ids(["bad", None], null_rejects_all=True) == []
