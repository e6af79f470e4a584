from __future__ import annotations

import hashlib
import itertools
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from alongside.days import DateRange
from alongside.functions import geo, times
from alongside.functions.blocks import blocks_containing, blocks_covering
from alongside.functions.ids import encounter_id
from tests.definitions import distance_km
from tests.support import make_timestamp, make_df, collect_dicts


def evaluate(spark, expression, schema, rows):
    return [
        row["value"]
        for row in collect_dicts(
            make_df(spark, rows, schema).select(expression.alias("value"))
        )
    ]


def test_haversine_matches_chord_based_reference(spark):
    pairs = [
        (0, 0, 0, 0),
        (0, 179.999, 0, -179.999),
        (89.999, 0, 89.999, 180),
        (90.01, 10, 89.99, -170),
        (-33, 18, 51, -1),
    ]
    actual = evaluate(
        spark,
        geo.haversine_km(*"abcd"),
        "a double, b double, c double, d double",
        [*pairs, (0, None, 0, 0)],
    )
    assert actual[:-1] == pytest.approx(
        [distance_km(*pair) for pair in pairs], abs=1e-5
    )
    assert actual[-1] is None


def test_wrap_longitude_changes_only_out_of_range_values(spark):
    longitudes = [
        (0.1,),
        (-180.0,),
        (180.0,),
        (181.5,),
        (-540.25,),
        (179.99999999999997,),
    ]
    actual = evaluate(spark, geo.wrap_longitude(F.col("lon")), "lon double", longitudes)
    assert actual == [0.1, -180.0, -180.0, -178.5, 179.75, 179.99999999999997]


def test_gridcodes_round_half_away_from_zero_and_can_be_normalized(spark):
    coordinates = [(41.3, -7.25), (0.125, -1.005), (-0.001, 179.999), (91.0, -0.004)]
    gridcodes = F.array(
        geo.gridcode("lat", "lon"), geo.normalized_gridcode("lat", "lon")
    )
    assert evaluate(spark, gridcodes, "lat double, lon double", coordinates) == [
        ["lon:-007.25_lat:+041.30", "lon:-007.25_lat:+041.30"],
        ["lon:-001.01_lat:+000.13", "lon:-001.01_lat:+000.13"],
        ["lon:+180.00_lat:-000.00", "lon:-180.00_lat:+000.00"],
        ["lon:-000.00_lat:+091.00", "lon:+000.00_lat:+089.99"],
    ]


def test_encounter_ids_hash_latin_1_text(spark):
    start = datetime(2020, 3, 24, 5, tzinfo=UTC)
    rows = [("a", "d", start), ("Ñ", "船🚢", start)]
    schema = "one string, two string, start timestamp"
    assert evaluate(spark, encounter_id("one", "two", "start"), schema, rows) == [
        "93b461788df324d3d63f81a2baeb15a8",
        hashlib.md5(b"encounter|\xd1|??|2020-03-24 05:00:00").hexdigest(),
    ]
    prefixed = evaluate(
        spark, encounter_id("one", "two", "start", "v2"), schema, rows[:1]
    )
    assert prefixed == [hashlib.md5(b"v2encounter|a|d|2020-03-24 05:00:00").hexdigest()]


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 1, 2, 3, 4567, UTC),
    ]
    time_fields = F.struct(
        times.utc_day("ts"),
        times.utc_month("ts"),
        times.format_utc("ts"),
        times.truncate_to_millisecond("ts"),
    )
    for ts, actual in zip(
        timestamps, evaluate(spark, time_fields, "ts timestamp", zip(timestamps))
    ):
        truncated = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        assert list(actual.values()) == [
            ts.date(),
            f"{ts:%Y-%m}",
            f"{ts:%Y-%m-%d %H:%M:%S}",
            truncated,
        ]


def test_epoch_seconds_round_trip_preserves_microseconds(spark):
    timestamps = [
        datetime(year, 5, 5, 5, 5, 5, micros, UTC)
        for year in (1960, 2024, 2099)
        for micros in range(1, 10**6, 9973)
    ]
    round_trip = times.from_epoch_seconds(times.to_epoch_seconds("ts"))
    assert evaluate(spark, round_trip, "ts timestamp", zip(timestamps)) == timestamps


def test_point_shares_one_block_with_range_if_inside_and_none_otherwise(spark):
    cases = [
        (low, high, point)
        for low, high, point in itertools.product(range(-7, 8), repeat=3)
        if low <= high
    ]
    shared_blocks = F.array_intersect(
        blocks_covering(F.col("low"), F.col("high"), 4),
        blocks_containing(F.col("point"), 4),
    )
    actual = evaluate(
        spark, F.size(shared_blocks), "low long, high long, point long", cases
    )
    assert actual == [int(low <= point <= high) for low, high, point in cases]


def test_date_range_is_inclusive_and_allows_gaps(spark):
    days = DateRange.of([date(2024, 2, 28), date(2024, 3, 1)])
    timestamps = [
        make_timestamp(-1e-7),
        make_timestamp(),
        make_timestamp(days=1),
        make_timestamp(-1e-7, days=3),
        make_timestamp(days=3),
        None,
    ]
    assert evaluate(spark, days.hold("ts"), "ts timestamp", zip(timestamps)) == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    assert list(days) == [date(2024, 2, 28), date(2024, 3, 1)]
    assert [days.touch(month) for month in ("2024-01", "2024-02", "2024-03")] == [
        False,
        True,
        True,
    ]
    with pytest.raises(ValueError, match="after the last"):
        DateRange(date(2024, 3, 1), date(2024, 2, 1))
