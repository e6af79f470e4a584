from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from alongside.operators.detection import DetectionConfig, detect_encounters
from alongside.operators.merging import MergeConfig, merge_encounters
from alongside.operators.resample import Grid
from tests.support import (
    make_timestamp,
    make_stationary_reports,
    collect_dicts,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)

HALF_HOUR_DETECTION = DetectionConfig(
    min_minutes=30, grid=Grid(max_gap_seconds=4200, extrapolate=False)
)
SPAN_COLUMNS = ("vessel_1_seg_id", "vessel_2_seg_id", "start_time", "end_time")
COUNT_COLUMNS = ("vessel_1_point_count", "vessel_2_point_count")
METRIC_COLUMNS = (
    "mean_latitude",
    "mean_longitude",
    "median_distance_km",
    "median_speed_knots",
)
ENDPOINT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")

# Sample tracks for an encounter with known results: segment, time, latitude, longitude.
ENCOUNTER_POSITIONS = [
    ("1", "16:00", -1.4752579, 55.2292189),
    ("1", "16:10", -1.4719963, 55.2251069),
    ("1", "16:20", -1.471653, 55.2224633),
    ("1", "16:30", -1.4718246, 55.2199175),
    ("1", "16:40", -1.472168, 55.2185466),
    ("1", "16:50", -1.4718246, 55.2167839),
    ("1", "17:00", -1.4725113, 55.2156088),
    ("1", "17:10", -1.4730263, 55.2139439),
    ("1", "17:20", -1.4859009, 55.2089489),
    ("2", "16:00", -1.469593, 55.2287294),
    ("2", "16:10", -1.471138, 55.2267713),
    ("2", "16:30", -1.4704514, 55.2206029),
    ("2", "16:40", -1.4704514, 55.218057),
    ("2", "16:50", -1.4704514, 55.215217),
    ("2", "17:00", -1.4728546, 55.2116913),
    ("2", "17:10", -1.4718246, 55.2088509),
    ("2", "17:20", -1.4474487, 55.2057165),
]

# Sample tracks for an encounter with one vessel on each side of the antimeridian.
DATELINE_ENCOUNTER_POSITIONS = [
    ("1", "16:00", -1.4752579, 179.999),
    ("1", "16:10", -1.4719963, 179.999),
    ("1", "16:20", -1.471653, 179.999),
    ("1", "16:30", -1.4718246, 179.999),
    ("1", "16:40", -1.472168, 179.999),
    ("1", "16:50", -1.4718246, 179.999),
    ("1", "17:00", -1.4725113, 179.999),
    ("1", "17:10", -1.4730263, 179.999),
    ("1", "17:20", -1.4859009, 179.999),
    ("2", "16:00", -1.469593, -179.9994),
    ("2", "16:10", -1.471138, -179.9993),
    ("2", "16:30", -1.4704514, -179.9999),
    ("2", "16:40", -1.4704514, -179.999),
    ("2", "16:50", -1.4704514, -179.999),
    ("2", "17:00", -1.4728546, -179.9993),
    ("2", "17:10", -1.4718246, -179.999),
    ("2", "17:20", -1.4474487, -179.995),
]


def parse_clock_time(text):
    return make_timestamp(int(text[3:]), hours=int(text[:2]))


def close_to(*values):
    return pytest.approx(values, abs=1e-8)


def run_detection(spark, rows, config=HALF_HOUR_DETECTION):
    return spark.createDataFrame(
        detect_encounters(make_reports_df(spark, rows), config).toArrow()
    )


def test_encounter_produces_one_row_per_vessel(spark):
    raw = run_detection(
        spark,
        [
            make_report(seg_id, parse_clock_time(time), lat, lon)
            for seg_id, time, lat, lon in ENCOUNTER_POSITIONS
        ],
    )
    start = parse_clock_time("16:10")
    end = parse_clock_time("17:00")
    assert collect_sorted_tuples(
        raw, *SPAN_COLUMNS, *COUNT_COLUMNS, *ENDPOINT_COLUMNS
    ) == [
        ("1", "2", start, end, 6, 5, -1.4719963, 55.2251069, -1.4725113, 55.2156088),
        ("2", "1", start, end, 5, 6, -1.471138, 55.2267713, -1.4728546, 55.2116913),
    ]
    assert collect_sorted_tuples(raw, *METRIC_COLUMNS) == [
        close_to(
            -1.4719963, 55.21973783333268, 0.20333088100150815, 0.6467305031568592
        ),
        close_to(
            -1.4710235833333334,
            55.219337766666875,
            0.20333088100150815,
            1.1175558891689739,
        ),
    ]


def test_encounter_across_antimeridian_is_detected_and_merged(spark):
    raw = run_detection(
        spark,
        [
            make_report(seg_id, parse_clock_time(time), lat, lon)
            for seg_id, time, lat, lon in DATELINE_ENCOUNTER_POSITIONS
        ],
    )
    assert collect_sorted_tuples(raw, *METRIC_COLUMNS, *COUNT_COLUMNS) == [
        close_to(
            -1.472143442857143, 179.999, 0.21170220169329662, 0.12370707201347748, 7, 6
        ),
        close_to(
            -1.4711380142857142,
            -179.9993,
            0.21170220169329662,
            0.24416289971953248,
            6,
            7,
        ),
    ]
    with_vessel_ids = raw.withColumns(
        {f"vessel_{side}_id": F.col(f"vessel_{side}_seg_id") for side in (1, 2)}
    )
    [merged] = collect_dicts(
        merge_encounters(with_vessel_ids, MergeConfig(gap_hours=24))
    )
    assert (merged["start_time"], merged["end_time"]) == (
        parse_clock_time("16:10"),
        parse_clock_time("17:10"),
    )
    assert [merged[name] for name in (*COUNT_COLUMNS, *ENDPOINT_COLUMNS)] == [
        14,
        12,
        -1.4719963,
        179.999,
        -1.4730263,
        179.999,
    ]
    assert [merged[name] for name in METRIC_COLUMNS] == close_to(
        -1.4716407285714286, 179.99985, 0.21170220169329662, 0.18393498586650497
    )


def test_max_neighbors_limits_encounters_among_three_vessels(spark):
    rows = make_stationary_reports("1", parse_clock_time("15:40"), 120)
    for seg_id, first_lon, second_lon in (("2", 0.0, 0.001), ("3", 0.001, 0.0)):
        track = make_stationary_reports(
            seg_id, parse_clock_time("15:20"), 80, lon=first_lon
        ) + make_stationary_reports(
            seg_id, parse_clock_time("16:50"), 60, lon=second_lon
        )
        rows += [row for row in track if row["ts"] != parse_clock_time("16:20")]
    short_span = (parse_clock_time("15:40"), parse_clock_time("17:40"))
    long_span = (parse_clock_time("15:20"), parse_clock_time("17:50"))

    assert collect_sorted_tuples(
        run_detection(spark, rows), *SPAN_COLUMNS, *COUNT_COLUMNS
    ) == [
        ("1", "2", *short_span, 13, 12),
        ("1", "3", *short_span, 13, 12),
        ("2", "1", *short_span, 12, 13),
        ("2", "3", *long_span, 15, 15),
        ("3", "1", *short_span, 12, 13),
        ("3", "2", *long_span, 15, 15),
    ]
    assert collect_sorted_tuples(
        run_detection(spark, rows, replace(HALF_HOUR_DETECTION, max_neighbors=1)),
        *SPAN_COLUMNS,
        *COUNT_COLUMNS,
    ) == [
        ("1", "2", parse_clock_time("15:40"), parse_clock_time("16:40"), 7, 6),
        ("1", "3", parse_clock_time("16:50"), parse_clock_time("17:40"), 6, 6),
        ("2", "1", *short_span, 12, 13),
        ("3", "1", *short_span, 12, 13),
    ]


def test_intermittent_proximity_produces_no_encounters(spark):
    oscillating_track = [
        make_report("b", make_timestamp(10 * step), lon=10.0 * (step % 2))
        for step in range(13)
    ]
    assert run_detection(
        spark,
        make_stationary_reports("a", make_timestamp(), 120) + oscillating_track,
        replace(HALF_HOUR_DETECTION, min_minutes=0),
    ).isEmpty()


def test_track_gap_splits_encounter_only_for_other_vessel(spark):
    rows = (
        make_stationary_reports("steady", make_timestamp(), 300)
        + make_stationary_reports("patchy", make_timestamp(), 60)
        + make_stationary_reports("patchy", make_timestamp(230), 70)
    )
    assert collect_sorted_tuples(run_detection(spark, rows), *SPAN_COLUMNS) == [
        ("patchy", "steady", make_timestamp(), make_timestamp(300)),
        ("steady", "patchy", make_timestamp(), make_timestamp(60)),
        ("steady", "patchy", make_timestamp(240), make_timestamp(300)),
    ]


def test_encounters_split_at_midnight_and_min_duration_is_inclusive(spark):
    rows = make_stationary_reports(
        "a", make_timestamp(-40), 60
    ) + make_stationary_reports("b", make_timestamp(-40), 60)
    assert collect_sorted_tuples(run_detection(spark, rows), *SPAN_COLUMNS) == [
        ("a", "b", make_timestamp(-40), make_timestamp(-10)),
        ("b", "a", make_timestamp(-40), make_timestamp(-10)),
    ]


def test_detects_encounter_from_extrapolated_positions_alone(spark):
    rows = [
        make_report("a", make_timestamp(125)),
        make_report("b", make_timestamp(125), lat=0.004),
        make_report("too far", make_timestamp(125), lat=-0.005),
    ]
    assert collect_sorted_tuples(
        run_detection(spark, rows, DetectionConfig()), *SPAN_COLUMNS
    ) == [
        ("a", "b", make_timestamp(70), make_timestamp(180)),
        ("b", "a", make_timestamp(70), make_timestamp(180)),
    ]


def test_returns_no_encounters_without_usable_reports(spark):
    assert run_detection(spark, [make_report(None, None)], DetectionConfig()).isEmpty()
