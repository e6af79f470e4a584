from __future__ import annotations

import math
import random
import statistics

import pytest

from alongside.jobs.positions import quarantine_invalid_reports
from alongside.operators.positions import to_fixes, filter_usable_reports
from alongside.operators.resample import CORRECTED_GRID, Grid, resample
from alongside.sources.readers import read_location
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    collect_dicts,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)

FIXES_SCHEMA = "seg_id string, ts timestamp, lat double, lon double, speed double, course_rad double"


def resample_to_grid_points(spark, fixes, grid=Grid()):
    """Resample one segment's (minute, lat, lon, speed) fixes on a 45-degree course into points keyed by minute."""
    rows = [
        ("a", make_timestamp(minute), lat, lon, speed, math.radians(45))
        for minute, lat, lon, speed in fixes
    ]
    points = collect_dicts(resample(make_df(spark, rows, FIXES_SCHEMA), grid))
    by_minute = {
        (p["ts"] - make_timestamp()).total_seconds()
        / 60: (p["lat"], p["lon"], p["speed"], p["point_density"])
        for p in points
    }
    assert len(by_minute) == len(points)
    return by_minute


def test_reports_are_split_into_valid_and_quarantined(spark, tmp_path):
    rows = [
        make_report(
            "", make_timestamp(), 90.0, -180.0, speed=math.nan, course=-math.inf
        ),
        make_report("codes", make_timestamp(), speed=102.3, course=360.0),
        make_report(None, make_timestamp()),
        make_report("a", None),
        make_report("b", make_timestamp(), lon=None),
        make_report("c", make_timestamp(), lat=91.0),
        make_report("d", make_timestamp(), lon=math.nan),
    ]
    valid_reports = quarantine_invalid_reports(
        make_reports_df(spark, rows), str(tmp_path)
    )
    assert collect_sorted_tuples(valid_reports, "seg_id", "speed", "course") == [
        ("", None, None),
        ("codes", 102.3, 360.0),
    ]
    assert collect_sorted_tuples(
        read_location(spark, str(tmp_path)), "seg_id", "reason"
    ) == [
        (None, "no_segment"),
        ("a", "no_time"),
        ("b", "no_position"),
        ("c", "position_out_of_range"),
        ("d", "position_out_of_range"),
    ]


def test_simultaneous_reports_are_aggregated_to_one_fix_by_median(spark):
    half_ms_in_minutes = 0.0005 / 60
    rows = [
        make_report("even", make_timestamp(), 1.0, 5.0, speed=2.0, course=350.0),
        make_report(
            "even",
            make_timestamp(half_ms_in_minutes),
            2.0,
            6.0,
            speed=None,
            course=10.0,
        ),
        *[
            make_report("repeats", make_timestamp(), lat, course=90.0)
            for lat in (1.0, 1.0, 1.0, 7.0, 9.0)
        ],
        make_report("no speed", make_timestamp(), speed=None),
        make_report("no course, still", make_timestamp(), speed=0.35, course=None),
        make_report("no course, moving", make_timestamp(), speed=0.36, course=None),
    ]
    fixes = collect_sorted_tuples(
        to_fixes(filter_usable_reports(make_reports_df(spark, rows))),
        "seg_id",
        "lat",
        "lon",
        "speed",
        "course_rad",
    )
    assert fixes == [
        ("even", 1.5, 5.5, 2.0, pytest.approx(0)),
        ("no course, still", 0.0, 0.0, 0.35, 0.0),
        ("repeats", 1.0, 0.0, 0.0, pytest.approx(math.pi / 2)),
    ]


def test_skew_and_default_plans_agree_on_duplicate_timestamps(spark):
    rng = random.Random(1)
    same_timestamp_rows = [
        make_report(
            "stuck",
            make_timestamp(),
            rng.gauss(0, 1),
            rng.uniform(50, 50.01),
            speed=rng.choice([None, 1.0, 2.0]),
            course=rng.uniform(0, 360),
        )
        for _ in range(400)
    ]
    duplicate_rows = [make_report("looping", make_timestamp(), 3.0, course=None)] * 100
    normal_rows = [
        make_report(seg_id, make_timestamp(rng.randrange(1, 90)), rng.random())
        for seg_id in ("stuck", "calm") * 30
    ]
    reports = make_reports_df(spark, same_timestamp_rows + duplicate_rows + normal_rows)

    skew_plan_fixes = to_fixes(reports, flood=20)
    assert_same_rows(skew_plan_fixes, to_fixes(reports), tolerance=0)
    assert (
        "stuck",
        make_timestamp(),
        statistics.median(row["lat"] for row in same_timestamp_rows),
    ) in collect_sorted_tuples(skew_plan_fixes, "seg_id", "ts", "lat")


def test_interpolation_gaps_and_dead_reckoning(spark):
    fixes = [
        (0, 10.3, 10.0, 0.0),
        *[(minute, 10.0, 10.0, 0.0) for minute in (2, 4, 6, 8, 12, 18)],
        (26, 10.0, 11.0, 0.0),
        (98, 10.0, 11.0, 0.0),
        (102, 11.0, 11.0, 0.0),
        (142, 11.0, 11.0, 10.0),
    ]
    # Known results for this track: latitude, longitude, speed and density by minute.
    expected = {
        0: (10.3, 10.0, 0, 1),
        10: (10.0, 10.0, 0, 1),
        20: (10.0, 10.25, 0, 1),
        100: (10.5, 11.0, 0, 1),
        110: (11.0, 11.0, 2.0, 0.25),
        120: (11.0, 11.0, 4.5, 0.25),
        130: (11.0, 11.0, 7.0, 0.25),
        140: (11.0, 11.0, 9.5, 0.25),
        150: (11.015713484026367, 11.01600758851356, 10, 1),
        160: (11.035355339059327, 11.036017074155552, 10, 0.56),
        170: (11.054997194092287, 11.056026559797516, 10, 0.36),
        180: (11.074639049125247, 11.07603604543948, 10, 0.26),
        190: (11.094280904158206, 11.096045531081444, 10, 0.21),
        200: (11.113922759191166, 11.116055016723408, 10, 0.17),
    }
    actual = resample_to_grid_points(spark, fixes, Grid(true_headings=True))
    assert actual == {
        minute: pytest.approx(values, abs=1e-12) for minute, values in expected.items()
    }


def test_grid_aligned_fix_requires_recent_previous_fix(spark):
    fixes = [(minute, 0.0, 0.0, 0.0) for minute in (100, 116, 180, 195, 255, 260)]
    densities = {
        minute: point[3]
        for minute, point in resample_to_grid_points(
            spark, fixes, Grid(extrapolate=False)
        ).items()
    }
    assert densities == {100: 0.62, 110: 0.62, 190: 0.67, 260: 1.0}


def test_single_fix_is_extrapolated_in_both_directions_within_its_day(spark):
    points = resample_to_grid_points(spark, [(-25, 0.0, 0.0, 6.0), (20, 0.0, 0.0, 6.0)])
    assert sorted(points) == [*range(-80, 20, 10), *range(30, 81, 10)]
    assert (points[-80][3], points[80][3]) == (1.0, 0.17)
    heading = math.degrees(math.atan2(points[80][1], points[80][0]))
    assert heading == pytest.approx(math.radians(45))


def test_only_corrected_grid_wraps_at_antimeridian(spark):
    fixes = [(605, 0.0, 179.99, 0.0), (615, 0.0, -179.97, 0.0)]
    assert resample_to_grid_points(spark, fixes)[610][1] == pytest.approx(0.01)
    assert resample_to_grid_points(spark, fixes, CORRECTED_GRID)[610][
        1
    ] == pytest.approx(-179.99)


@pytest.mark.parametrize(
    "step_seconds, max_gap_seconds", [(600, 30), (420, 3600), (7200, 100)]
)
def test_high_frequency_track_is_interpolated_between_nearest_fixes(
    spark, step_seconds, max_gap_seconds
):
    seconds = [0, *sorted(random.Random(2).sample(range(1, 30_000), 2500))]
    fixes = [(second / 60, math.sin(second), 0.0, 0.0) for second in seconds]
    expected = {
        t
        / 60: pytest.approx(
            math.sin(t0) + (math.sin(t1) - math.sin(t0)) * (t - t0) / (t1 - t0)
        )
        for t0, t1 in zip(seconds, seconds[1:])
        for t in range(t0 + (t0 > 0), t1 + 1)
        if (make_timestamp().timestamp() + t) % step_seconds == 0
        and t1 - t0 < max_gap_seconds
    }
    points = resample_to_grid_points(
        spark, fixes, Grid(step_seconds, max_gap_seconds, extrapolate=False)
    )
    assert {minute: point[0] for minute, point in points.items()} == expected
