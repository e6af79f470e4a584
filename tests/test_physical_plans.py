"""Check physical plans for regressions that query results alone would not reveal."""

from __future__ import annotations

import itertools
import re
from contextlib import ExitStack
from datetime import date

import pytest

from alongside.days import DateRange
from alongside.operators import neighbors, positions, spatial
from alongside.operators.merging import filter_eligible_encounters
from alongside.operators.resample import resample
from alongside.operators.voyages import build_vessel_tracks
from alongside.plans import inputs
from alongside.plans.catalog import QUERIES
from alongside.schemas import SPATIAL_MEASURES
from alongside.session import setting
from alongside.sources.readers import read_positions
from alongside.streaming.encounters import StreamingDetection, StreamingMerge
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    make_stationary_reports,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_date_and_ssvid_filters_are_pushed_down(spark, data_dir, plan_of):
    sources = [inputs.get_table_path(data_dir, "ais_positions")]
    plan = plan_of(
        read_positions(spark, sources, DateRange.single(date(2024, 2, 29)), "1, 2")
    )
    [pushed_filters], [read_schema] = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert all(
        condition in pushed_filters
        for condition in ("GreaterThanOrEqual(ts", "LessThan(ts", "In(ssvid")
    )
    assert "received_at" not in read_schema


def test_gridcode_filter_is_pushed_down_for_small_batches(
    spark, data_dir, tmp_path, plan_of
):
    segments, measures = (
        inputs.load(spark, data_dir, name)
        for name in ("segment_info", "spatial_measures")
    )
    job = StreamingMerge(spark, str(tmp_path), segments, measures)
    small_batch, large_batch = (
        spark.range(cell_count).selectExpr(
            "id / 100 AS mean_latitude", "0d AS mean_longitude"
        )
        for cell_count in (job.max_named_cells, job.max_named_cells + 1)
    )
    assert re.search(
        r"PushedFilters: .*In\(gridcode", plan_of(job.measures_for(small_batch))
    )
    gridcodes = small_batch.select(job.merging.gridcode().alias("gridcode"))
    assert (
        job.measures_for(small_batch).count()
        == measures.join(gridcodes, "gridcode").count()
    )
    assert job.measures_for(large_batch) is measures


def test_resampling_reports_uses_one_shuffle(spark, data_dir, plan_of):
    assert (
        operators(plan_of(inputs.load_grid_points(spark, data_dir))).count("Exchange")
        == 1
    )


def make_skewed_feed(spark):
    """Build reports in which segment 'loud' is a hot key on its first day only."""
    hot_rows = [
        make_report("loud", make_timestamp(second / 60), second / 1e5)
        for second in range(0, 7200, 10)
    ]
    normal_rows = [
        make_report(seg_id, make_timestamp(minute, days=1), minute / 1e3)
        for seg_id in ("loud", "calm")
        for minute in (1, 25, 50)
    ]
    return make_reports_df(spark, hot_rows + normal_rows)


def test_hot_key_adds_no_shuffle_for_other_segment_days(spark, plan_of):
    reports, branches = make_skewed_feed(spark), []
    points = positions.map_fixes(
        reports,
        lambda fixes: branches.append(resample(fixes)) or branches[-1],
        flood=20,
    )
    normal_points, hot_points = branches
    assert operators(plan_of(normal_points)).count("Exchange") == 1
    assert collect_sorted_tuples(
        hot_points.select("seg_id", "day").distinct(), "seg_id"
    ) == [("loud",)]
    assert_same_rows(points, resample(positions.to_fixes(reports)), tolerance=0)


def test_hot_keys_above_broadcast_limit_use_shuffle_join(spark, plan_of, monkeypatch):
    monkeypatch.setattr(positions, "MAX_BROADCAST_FLOODS", 0)
    reports = make_skewed_feed(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fixes = positions.to_fixes(reports, flood=20)
        assert "Broadcast" not in plan_of(fixes)
    assert_same_rows(fixes, positions.to_fixes(reports), tolerance=0)


def test_run_detection_uses_one_shuffle_after_distance_join(spark, data_dir, plan_of):
    plan_operators = operators(
        plan_of(QUERIES["closest_partner_encounters"](spark, data_dir))
    )
    assert (
        plan_operators[plan_operators.index("SortMergeJoin") :].count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name", ["encounter_review_sample", "top_transshipment_carriers"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", ["pair_history", "port_visits"])
def test_lookups_too_large_to_broadcast_become_equi_joins(
    spark, data_dir, plan_of, name
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan_operators = operators(plan_of(QUERIES[name](spark, data_dir)))
    assert "SortMergeJoin" in plan_operators
    assert not [
        operator
        for operator in plan_operators
        if re.search("Broadcast|Cartesian|Python", operator)
    ]


def test_aqe_skew_join_splits_hot_segment_in_vessel_lookup(spark, plan_of):
    skewed_key_expr = "if(id % 3 = 0, '0', string(id % 1000))"
    numeric_exprs = [
        f"double(sign(id)) AS {name}"
        for name in ("lat", "lon", "speed", "mean_latitude", "mean_longitude")
    ]
    segment_exprs = [
        f"{skewed_key_expr} AS {name}"
        for name in ("seg_id", "vessel_1_seg_id", "vessel_2_seg_id")
    ]
    df = spark.range(30_000).selectExpr(
        "timestamp_seconds(hash(id)) AS ts", *segment_exprs, *numeric_exprs
    )
    vessels = spark.range(1000).selectExpr(
        "string(id) AS seg_id", "string(id) AS vessel_id"
    )
    bad_segments = vessels.filter("seg_id = '7'").select("seg_id")
    measures = make_df(spark, [("lon:+001.00_lat:+001.00", 5e4, 5e4)], SPATIAL_MEASURES)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(setting(spark, key, value))
        tracks = build_vessel_tracks(df, vessels, bad_segments)
        eligible = filter_eligible_encounters(df, vessels, measures, bad_segments)
        for joined, expected_skew_joins in ((tracks, 1), (eligible, 3)):
            joined.toArrow()
            assert (
                len(
                    re.findall(
                        r"^\(\d+\) SortMergeJoin\(skew=true\)",
                        plan_of(joined),
                        re.MULTILINE,
                    )
                )
                == expected_skew_joins
            )


def make_two_stationary_tracks(spark):
    return resample(
        positions.to_fixes(
            make_reports_df(
                spark,
                make_stationary_reports("a", make_timestamp(), 60)
                + make_stationary_reports("b", make_timestamp(), 60),
            )
        )
    )


def test_points_are_replicated_to_cells_after_shuffle(spark, stored_plans):
    cells = spatial.build_pair_index(make_two_stationary_tracks(spark), 0.5, ["ts"])
    assert (
        "hashpartitioning(region" in stored_plans[-1]
        and "hashpartitioning(cell" not in stored_plans[-1]
    )
    assert collect_sorted_tuples(
        cells.selectExpr("occupancy", "size(copies)").distinct()
    ) == [(2, 2)]


def test_pair_sharing_four_cells_is_indexed_once(spark):
    boundary_reports = make_reports_df(
        spark,
        [
            make_report("a", make_timestamp(), -1e-4, 1e-4),
            make_report("b", make_timestamp(), 1e-4, -1e-4),
        ],
    )
    cells = spatial.build_pair_index(boundary_reports, 0.5, ["ts"])
    assert collect_sorted_tuples(cells, "occupancy") == [(2,)]
    assert collect_sorted_tuples(
        spatial.find_close_pairs(cells, 0.5, "seg_id", ["ts"]), "seg_id", "near_seg_id"
    ) == [("a", "b")]


def test_pairs_are_found_once_across_region_boundaries(spark, monkeypatch):
    monkeypatch.setattr(spatial, "REGION_CELLS", 2)
    points = spark.range(500).selectExpr(
        "id", "40 + id / 400d AS lat", "100 + id / 400d AS lon"
    )
    assert collect_sorted_tuples(
        spatial.self_join_within(points, 0.5, "id"), "id", "near_id"
    ) == [(n, n + 1) for n in range(499)]


def test_nest_neighbors_avoids_shuffle_by_timestamp(spark, plan_of):
    points = make_two_stationary_tracks(spark)
    nested = neighbors.nest_neighbors(
        points, neighbors.nearest_neighbors(points, 0.5, 3)
    )
    assert not re.search(r"hashpartitioning\(seg_id#\d+, ts", plan_of(nested))
    assert (
        collect_sorted_tuples(nested.selectExpr("size(neighbors)"))
        == [(1,)] * points.count()
    )


def test_pending_reports_are_written_without_shuffle(spark, tmp_path):
    job = StreamingDetection(spark, str(tmp_path))
    reports = (
        make_reports_df(spark, make_stationary_reports("a", make_timestamp(), 600))
        .select(job.waiting.schema.names)
        .repartition(3)
    )
    job.waiting.append(reports.localCheckpoint())
    assert len(job.waiting.read().inputFiles()) == 3
    assert_same_rows(job.waiting.read(), reports)


def test_materialized_fixes_are_clustered_by_segment(spark, tmp_path):
    rows = [
        row
        for vessel in range(30)
        for row in make_stationary_reports(str(vessel), make_timestamp(), 60)
    ]
    make_reports_df(spark, rows).write.parquet(
        inputs.get_table_path(str(tmp_path), "ais_positions")
    )
    materialized = inputs.materialize_fixes(spark, str(tmp_path))
    assert_same_rows(materialized, inputs.load_fixes(spark, str(tmp_path)))
    assert (
        len(list(itertools.groupby(row.seg_id for row in materialized.collect()))) == 30
    )


def test_count_neighbors_partitions_by_segment_day_and_keeps_isolated_points(
    spark, plan_of
):
    points = make_two_stationary_tracks(spark).filter("seg_id = 'a'")
    counts = neighbors.count_neighbors(points, 0.5)
    assert re.search(r"hashpartitioning\(seg_id#\d+, day", plan_of(counts))
    assert collect_sorted_tuples(counts, "neighbor_count") == [(0,)] * points.count()
