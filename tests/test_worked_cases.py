"""Test query thresholds and tie-breaking on small synthetic datasets with hand-computed results."""

from __future__ import annotations

import hashlib
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from alongside import schemas
from alongside.analysis import activity, audits, events
from alongside.operators import voyages
from alongside.plans import inputs
from alongside.plans.catalog import QUERIES
from tests.support import (
    KM_PER_DEGREE,
    make_timestamp,
    make_df,
    make_merged_encounter,
    make_stationary_reports,
    make_raw_encounter,
    make_report,
    collect_sorted_tuples,
)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a catalog query on the given rows, leaving all other input tables empty."""

    def run_query(query_name, **tables):
        for table_name, schema in inputs.TABLES.items():
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(table_name, [])
            ]
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(schema.toNullable())
            )
            pq.write_table(
                arrow_table, inputs.get_table_path(str(tmp_path), table_name)
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def km_to_lat_degrees(km):
    return km / KM_PER_DEGREE


def make_identity_vessel_mapping(seg_ids):
    return [
        {"seg_id": seg_id, "feed": "ais", "vessel_id": seg_id} for seg_id in seg_ids
    ]


def make_encounters_df(spark, rows):
    return make_df(spark, rows, schemas.ENCOUNTERS)


def test_dropped_rows_get_first_matching_reason(query):
    distances_by_lat = {
        1: (250.0, 10_000.0),
        2: (None, 9750.0),
        3: (None, 10_000.0),
        4: (0.0, 10_000.0),
    }
    raw_rows = [
        make_raw_encounter(
            "a", "b", make_timestamp(), 10 * lat, mean_latitude=float(lat)
        )
        for lat in (1, 1, 2, 3, 4, 5)
    ]
    raw_rows += [
        make_raw_encounter("unknown", "bad", make_timestamp(), 60),
        make_raw_encounter("a", "unknown", make_timestamp(), 70, mean_latitude=5.0),
    ]
    result_df = query(
        "merge_drop_reasons",
        raw_encounters=raw_rows,
        segment_info=make_identity_vessel_mapping("aab"),
        bad_segments=[("bad",), ("bad",)],
        spatial_measures=[
            (f"lon:+001.00_lat:+00{lat}.00", *distances)
            for lat, distances in distances_by_lat.items()
        ],
    )
    assert collect_sorted_tuples(result_df, "total_minutes", "raw_rows", "outcome") == [
        (20, 1, "near_port"),
        (20, 2, "kept"),
        (30, 1, "no_shore"),
        (40, 1, "on_land"),
        (50, 1, "no_cell"),
        (60, 1, "bad_segment"),
        (70, 1, "no_vessel"),
    ]


def test_audit_distinguishes_duplicates_from_conflicts(query):
    valid_id = hashlib.md5(b"encounter|\xd1|?|2024-02-28 00:00:00").hexdigest()
    valid_row = make_raw_encounter(
        "Ñ",
        "🚢",
        make_timestamp(),
        60,
        encounter_id=valid_id,
        end_lat=90.0,
        end_lon=-180.0,
    )
    invalid_row = make_raw_encounter("a", "b", make_timestamp(), 60, start_lon=180.001)
    result_df = query(
        "raw_table_audit",
        raw_encounters=[
            valid_row,
            valid_row,
            valid_row,
            {**valid_row, "end_lat": 0.0},
            invalid_row,
            invalid_row,
        ],
    )
    assert collect_sorted_tuples(result_df) == [(date(2024, 2, 28), 6, 3, 1, 2, 2)]


def test_release_diff_detects_time_and_vessel_changes_but_ignores_means(spark):
    unchanged, extended, reassigned = (
        make_merged_encounter("a", partner_id, make_timestamp(), 120)
        for partner_id in "bcd"
    )
    new_rows = [
        {**unchanged, "mean_latitude": 2.0},
        {**extended, "end_time": make_timestamp(130)},
        {**reassigned, "vessel_2_id": "e"},
    ]
    new_rows.append(make_merged_encounter("a", "f", make_timestamp(), 120))
    result_df = audits.compare_releases(
        make_encounters_df(spark, [unchanged, extended, reassigned]),
        make_encounters_df(spark, new_rows),
    )
    assert collect_sorted_tuples(
        result_df, "vessel_2_id", "change_kind", "id_in_both"
    ) == [
        ("c", "changed", True),
        ("d", "removed", True),
        ("e", "added", True),
        ("f", "added", False),
    ]


def test_position_jump_must_exceed_distance_and_speed_thresholds(query):
    # At 50 knots, a vessel covers 15.43 km in ten minutes.
    km_by_minute = {0: 0, 0.1: 0.99, 10.1: 16.39, 20.1: 31.89, 20.2: 30.88}
    result_df = query(
        "position_jumps",
        ais_positions=[
            make_report("a", make_timestamp(minute), km_to_lat_degrees(km))
            for minute, km in km_by_minute.items()
        ],
    )
    assert collect_sorted_tuples(result_df, "ts", "distance_km", "is_spike") == [
        (make_timestamp(20.1), pytest.approx(15.5), True),
        (make_timestamp(20.2), pytest.approx(1.01), False),
    ]


def test_transmitter_conflict_is_measured_from_dominant_segment(query):
    def make_reports_at_hour(hour, positions):
        return [
            make_report(
                seg_id, make_timestamp(hours=hour), km_to_lat_degrees(km), ssvid="0"
            )
            for seg_id, km in positions
        ]

    # On a tie, 'a' is dominant and both other segments are within 100 km of it. A duplicate report makes 'c' dominant.
    segment_positions = [("a", 0), ("b", -99), ("c", 99)]
    result_df = query(
        "shared_transmitters",
        ais_positions=make_reports_at_hour(0, segment_positions)
        + make_reports_at_hour(1, [*segment_positions, ("c", 99)]),
    )
    assert collect_sorted_tuples(result_df) == [("0", 2, 1, 3, pytest.approx(198))]


def test_reception_coverage_includes_negative_delays_and_ignores_null_delays(query):
    received_times = [
        make_timestamp(-1),
        make_timestamp(2),
        make_timestamp(hours=6),
        make_timestamp(1, hours=6),
        None,
    ]
    result_df = query(
        "reception_coverage",
        ais_positions=[
            make_report("a", make_timestamp(), -0.5, received_at=received_at)
            for received_at in received_times
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        (-1, 0, name, 5, 1, (120 + 21_600) / 2, 1) for name in ("(all)", "(unknown)")
    ]


def test_sweep_distance_and_duration_thresholds_are_inclusive(query):
    # Extrapolation adds an hour after the last report, and nothing before midnight.
    reports = make_stationary_reports(
        "a", make_timestamp(), 60
    ) + make_stationary_reports("b", make_timestamp(), 60, km_to_lat_degrees(0.499))
    reports += make_stationary_reports(
        "c", make_timestamp(), 50, lon=9.0
    ) + make_stationary_reports(
        "d", make_timestamp(), 50, km_to_lat_degrees(0.501), 9.0
    )
    actual = collect_sorted_tuples(
        query("detection_threshold_sweep", ais_positions=reports)
    )
    assert [row[2:] for row in actual] == [(0, 0, 0)] * 3 + [(2, 1, 240)] * 3 + [
        (4, 2, 460)
    ] * 2 + [(2, 1, 240)]


@pytest.fixture(scope="module")
def fleet_events(spark):
    fleet = {
        "c1": ("carrier", " xa"),
        "c2": ("carrier", None),
        "c3": ("carrier", "XA"),
        "f": ("fishing", "XB"),
    }
    registry = [
        {
            "record_id": record_id,
            "vessel_id": vessel_id,
            "valid_from": make_timestamp(),
            "vessel_class": vessel_class,
            "flag": flag,
        }
        for record_id, (vessel_id, (vessel_class, flag)) in enumerate(fleet.items())
    ]
    rows = [
        make_merged_encounter("c1", "f", make_timestamp(hours=hour), 120)
        for hour in (0, 9)
    ] + [make_merged_encounter("c2", "f", make_timestamp(), 240)]
    rows += [
        make_merged_encounter("c3", "f", make_timestamp(), 900, median_speed_knots=2.0),
        make_merged_encounter("f", "f", make_timestamp(), 120),
    ]
    return events.to_events(
        make_encounters_df(spark, rows),
        make_df(spark, registry, schemas.VESSEL_REGISTRY),
    )


def test_carrier_ranking_breaks_ties_by_id_and_excludes_events_at_two_knots(
    fleet_events,
):
    assert collect_sorted_tuples(events.rank_carriers(fleet_events)) == [
        ("2024-02", 1, "c1", 2, 1, 240, 2),
        ("2024-02", 2, "c2", 1, 1, 240, 0),
    ]


def test_crosstab_normalizes_flags_and_excludes_self_encounters(fleet_events):
    crosstab_df = events.cross_tabulate(fleet_events).where(
        "dimension = 'flag' AND other_value = 'XB'"
    )
    assert collect_sorted_tuples(
        crosstab_df, "own_value", "event_count", "vessels", "total_minutes"
    ) == [("(all)", 4, 3, 1380), ("(unknown)", 1, 1, 240), ("XA", 3, 2, 1140)]


def test_median_gap_averages_two_middle_values(spark):
    rows = [
        make_merged_encounter("a", "b", make_timestamp(hours=hour), 120)
        for hour in (0, 6, 48)
    ]
    rows += [
        make_merged_encounter("a", "c", make_timestamp(), 120),
        make_merged_encounter("a", "a", make_timestamp(), 120),
    ]
    assert collect_sorted_tuples(
        activity.summarize_pairs(make_encounters_df(spark, rows))
    ) == [
        ("a", "b", 3, 360, make_timestamp(), make_timestamp(hours=50), 2, 22.0),
        ("a", "c", 1, 120, make_timestamp(), make_timestamp(120), 1, None),
    ]


def test_density_tiles_floor_coordinates_and_count_distinct_vessels(spark):
    rows = [
        make_merged_encounter("a", "a", make_timestamp(), 120, mean_latitude=-0.001),
        make_merged_encounter(
            "a", "b", make_timestamp(days=2), 130, mean_latitude=-0.1
        ),
    ]
    assert collect_sorted_tuples(
        activity.build_density_tiles(make_encounters_df(spark, rows), [10])
    ) == [
        (10, "2024-02", -1, 10, 1, 1, 120),
        (10, "2024-03", -1, 10, 1, 2, 130),
        (10, "all", -1, 10, 2, 2, 250),
    ]


def test_duration_strata_start_at_6_and_24_hours(spark):
    rows = [
        make_merged_encounter("a", partner_id, make_timestamp(), minutes)
        for partner_id, minutes in zip("bcdef", (350, 1430, 360, 360, 1440))
    ]
    sample_df = activity.stratified_sample(
        make_encounters_df(spark, rows), per_stratum=2
    )
    assert collect_sorted_tuples(
        sample_df, "vessel_2_id", "duration_band", "weight"
    ) == [
        ("b", "short", 1.0),
        ("c", "medium", 1.5),
        ("d", "medium", 1.5),
        ("f", "long", 1.0),
    ]


def test_track_match_breaks_ties_by_lowest_id_not_distance(query):
    ais_reports = make_stationary_reports(
        "far", make_timestamp(), 20, km_to_lat_degrees(0.4)
    ) + make_stationary_reports("near", make_timestamp(), 20, km_to_lat_degrees(0.1))
    vms_reports = make_stationary_reports(
        "v", make_timestamp(), 30
    ) + make_stationary_reports("far", make_timestamp(), 10, 9.0)
    assert collect_sorted_tuples(
        query(
            "cross_feed_track_match",
            ais_positions=ais_reports,
            vms_positions=vms_reports,
        )
    ) == [("far", 8, None, 0, None, 0), ("v", 10, "far", 9, pytest.approx(0.4), 9)]


def test_port_visit_spans_reporting_gaps_but_ends_on_position_outside_port(query):
    km_by_minute = {0: 0, 60: 0, 61: 5.1, 62: 4.9, 121: 4.9, 122: 0, 3000: -4.9}
    result_df = query(
        "port_visits",
        ais_positions=[
            make_report("a", make_timestamp(minute), km_to_lat_degrees(km))
            for minute, km in km_by_minute.items()
        ],
        segment_info=make_identity_vessel_mapping("a"),
        ports=[
            {"port_id": 2, "lat": km_to_lat_degrees(2), "lon": 0.0},
            {"port_id": 1, "lat": km_to_lat_degrees(-2), "lon": 0.0},
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", make_timestamp(), make_timestamp(60), 1, 2),
        ("a", make_timestamp(122), make_timestamp(3000), 1, 2),
    ]


def test_loitering_requires_two_hours_below_two_knots_with_gaps_under_one_hour(query):
    minutes_by_segment = {
        "idle": (0, 59, 118, 120),
        "brief": (0, 59, 118, 119),
        "paused": (0, 60, 118, 120),
    }
    reports = [
        make_report(seg_id, make_timestamp(minute), speed=1.9)
        for seg_id in minutes_by_segment
        for minute in minutes_by_segment[seg_id]
    ]
    reports += make_stationary_reports(
        "moving", make_timestamp(), 120, speed=2.0
    ) + make_stationary_reports(
        "in port", make_timestamp(), 120, km_to_lat_degrees(0.2)
    )
    result_df = query(
        "loitering_events",
        ais_positions=reports,
        segment_info=make_identity_vessel_mapping(
            [*minutes_by_segment, "moving", "in port"]
        ),
        ports=[{"port_id": 1, "lat": km_to_lat_degrees(10.1), "lon": 0.0}],
    )
    assert collect_sorted_tuples(
        result_df, "vessel_id", "start_time", "end_time", "fixes"
    ) == [("idle", make_timestamp(), make_timestamp(120), 4)]


def test_voyage_ports_include_adjacent_visits_and_exclude_overlapping_visits(spark):
    visits = [
        ("a", -300, -200, 1),
        ("a", -60, 0, 2),
        ("a", 120, 180, 3),
        ("a", 300, 400, 4),
        ("b", -60, 1, 5),
    ]
    rows = [
        (vessel_id, make_timestamp(entry_minute), make_timestamp(exit_minute), port_id)
        for vessel_id, entry_minute, exit_minute, port_id in [
            *visits,
            ("b", 119, 200, 6),
        ]
    ]
    visits_df = make_df(
        spark,
        rows,
        "vessel_id string, entry_time timestamp, exit_time timestamp, port_id long",
    )
    result_df = voyages.with_voyage_ports(
        make_encounters_df(
            spark, [make_merged_encounter("a", "b", make_timestamp(), 120)]
        ),
        visits_df,
    )
    assert collect_sorted_tuples(result_df, "side", "from_port_id", "to_port_id") == [
        (1, 2, 3),
        (2, None, None),
    ]


def test_two_irregular_tracks_produce_one_encounter_end_to_end(query):
    # The tracks are 0.3 km apart, but 'b' has a reporting gap from 01:07 to 03:56, so it has no points from 01:10 to 03:50.
    # Its raw encounter spans the gap, while the one for 'a' is split. Both tracks are extrapolated to cover 00:00 to 06:00.
    minutes_by_segment = {
        "a": (3, 41, 77, 130, 171, 222, 260, 304),
        "b": (8, 31, 67, 236, 279, 301),
    }
    lat_by_segment = {"a": 1.0, "b": 1 + km_to_lat_degrees(0.3)}
    reports = [
        make_report(seg_id, make_timestamp(minute), lat_by_segment[seg_id], 1.0)
        for seg_id in "ab"
        for minute in minutes_by_segment[seg_id]
    ]
    tables = {
        "ais_positions": reports,
        "segment_info": make_identity_vessel_mapping("ab"),
        "spatial_measures": [("lon:+001.00_lat:+001.00", 5e4, 5e4)],
    }
    assert collect_sorted_tuples(
        query("create_raw_encounters", **tables),
        "vessel_1_seg_id",
        "start_time",
        "end_time",
    ) == [
        ("a", make_timestamp(), make_timestamp(60)),
        ("a", make_timestamp(240), make_timestamp(360)),
        ("b", make_timestamp(), make_timestamp(360)),
    ]
    merged_df = query("encounters_end_to_end", **tables)
    assert collect_sorted_tuples(
        merged_df, "start_time", "end_time", "mean_latitude", "median_distance_km"
    ) == [
        (
            make_timestamp(),
            make_timestamp(360),
            pytest.approx(1 + km_to_lat_degrees(0.2)),
            pytest.approx(0.3),
        )
    ]
