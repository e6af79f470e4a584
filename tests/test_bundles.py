"""Tests that tracks are shuffled in bundles and that bundling preserves the data."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from alongside.operators import spatial
from alongside.operators.bundles import repartition_in_batches
from alongside.operators.positions import to_fixes, filter_usable_reports
from alongside.plans.catalog import QUERIES
from alongside.session import setting
from tests.support import (
    assert_same_rows,
    assert_shuffles_bundled_tracks,
    make_timestamp,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
    write_daily_encounters,
)


def test_repartition_in_batches_preserves_nulls_and_duplicates_and_colocates_keys(
    spark,
):
    columns = [
        "string(nullif(id % 5, 0)) AS key",
        "nullif(id % 2, 0) AS kind",
        "nullif(id % 3, 0) / 7 AS value",
    ]
    df = spark.range(200, numPartitions=3).selectExpr(
        "timestamp_micros(-id % 4) AS ts", *columns
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "23"):
        repartitioned = repartition_in_batches(df, ["key"], ["kind"])
        assert_same_rows(repartitioned, df, tolerance=0)
        assert (
            repartitioned.select("key", F.spark_partition_id()).distinct().count() == 5
        )
    assert repartition_in_batches(df.filter("value < 0"), ["key"]).isEmpty()


def test_reports_are_aggregated_before_shuffle_and_preserve_missing_values(spark):
    velocities = [(None, 90.0), (0.1, None), (5.0, None), (math.nan, 90.0), (7.0, 90.0)]
    rows = [
        make_report("a", make_timestamp(n), float(n), speed=speed, course=course)
        for n, (speed, course) in enumerate(velocities)
    ]
    fixes = to_fixes(filter_usable_reports(make_reports_df(spark, rows)))
    plan = fixes._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(seg_id.*\n.*partial_collect_list", plan
    )
    assert collect_sorted_tuples(fixes, "ts", "lat", "speed", "course_rad") == [
        (make_timestamp(1), 1.0, 0.1, 0.0),
        (make_timestamp(4), 4.0, 7.0, math.pi / 2),
    ]


def test_sparse_feed_uses_one_collect_list_per_track(spark):
    rows = [
        make_report(str(n), make_timestamp(n), float(n), course=None) for n in range(3)
    ]
    fixes = to_fixes(filter_usable_reports(make_reports_df(spark, rows)))
    assert (
        fixes._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("partial_collect_list")
        == 1
    )
    assert collect_sorted_tuples(fixes, "seg_id", "ts", "lat", "course_rad") == [
        (str(n), make_timestamp(n), float(n), 0.0) for n in range(3)
    ]


def test_region_shuffle_preserves_timestamps_before_and_after_epoch(spark):
    timestamps = [
        make_timestamp(1 / 60e6, days=-30_000),
        make_timestamp(-1 / 60e6),
        make_timestamp(),
    ]
    points = make_reports_df(
        spark, [make_report(seg_id, ts) for ts in timestamps for seg_id in "ab"]
    )
    pairs = spatial.self_join_within(points, 0.5, "seg_id", ["ts"])
    assert collect_sorted_tuples(pairs, "ts", "seg_id", "near_seg_id") == [
        (ts, "a", "b") for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("proximity_pairs", 75),
        ("create_raw_multi_source", 36),
        ("detection_threshold_sweep", 9),
        ("encounters_end_to_end", 3),
        ("create_raw_encounters", 6),
        ("nearest_neighbors", 150),
    ],
)
def test_queries_shuffle_tracks_in_bundles(spark, tmp_path, stored_plans, name, rows):
    assert QUERIES[name](spark, write_daily_encounters(tmp_path)).count() == rows
    assert_shuffles_bundled_tracks(stored_plans)
