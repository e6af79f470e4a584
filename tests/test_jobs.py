"""Tests for the batch jobs and their CLI, using a synthetic two-vessel encounter that spans three calendar days."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import alongside
from alongside import schemas
from alongside.analysis.audits import compare_raw_tables, summarize_days
from alongside.cli import main
from alongside.days import DateRange
from alongside.jobs import detect
from alongside.jobs.detect import DetectJob
from alongside.jobs.reassign import update_segment_map
from alongside.sources.readers import read_location
from alongside.sources.scratch import materialize
from alongside.sources.shards import write_day_shards
from alongside.sources.table import MonthlyTable
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    make_stationary_reports,
    make_raw_encounter,
    make_reports_df,
    collect_sorted_tuples,
)

DAY_0 = date(2024, 2, 28)
DAY_1 = date(2024, 2, 29)
DAY_2 = date(2024, 3, 1)
DAY_3 = date(2024, 3, 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    reports = [
        row
        for seg_id in "ab"
        for row in make_stationary_reports(
            seg_id, make_timestamp(hours=22), 28 * 60, lat=1.0, lon=1.0
        )
    ]
    tables = {
        "positions": make_reports_df(spark, reports),
        "vessels": make_df(
            spark, [("a", "A"), ("b", "B"), ("old", "A")], schemas.SEGMENT_MAP
        ),
        "measures": make_df(
            spark, [("lon:+001.00_lat:+001.00", 5e4, 5e4)], schemas.SPATIAL_MEASURES
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / name))
    return folder


@pytest.fixture
def job(spark, folder, tmp_path):
    """Return a detection job whose target table has one stale row per day before, during and after the reports."""
    job = DetectJob([str(folder / "positions")], str(tmp_path / "raw"))
    job.table(spark).overwrite(
        make_df(
            spark,
            [
                make_raw_encounter("old", "b", make_timestamp(days=day), 60)
                for day in range(-1, 5)
            ],
            schemas.RAW_ENCOUNTERS,
        )
    )
    return job


def read_segments_by_day(table):
    return [
        ((start - make_timestamp()).days, seg_id)
        for start, seg_id in collect_sorted_tuples(
            table.read(), "start_time", "vessel_1_seg_id"
        )
    ]


def run_cli(spark, command):
    return main(command.split(), spark)


def test_run_overwrites_only_requested_days_and_is_idempotent(spark, job):
    days = DateRange.of([DAY_1, DAY_3])
    table = job.run(spark, days)
    assert read_segments_by_day(table) == [
        (-1, "old"),
        (0, "old"),
        (1, "a"),
        (1, "b"),
        (2, "old"),
        (4, "old"),
    ]
    assert table.properties["last_processed"] == days.describe()
    first_run_rows = table.read().toArrow()
    assert_same_rows(job.run(spark, days).read(), first_run_rows)


def test_merge_requires_both_dates_and_scans_each_input_once(
    spark, folder, job, tmp_path, monkeypatch
):
    command = (
        f"merge --start-date 2012-01-01 --raw-table {job.target} --merged-table {tmp_path}/merged "
        f"--segment-map {folder}/vessels --spatial-measures {folder}/measures"
    )
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer, path, **options):
        scanned_files.extend(writer._df.inputFiles())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    assert run_cli(spark, f"{command} --end-date 2024-12-31") == 0
    assert {
        scanned_files.count(file)
        for file in scanned_files
        if "/measures/" in file or job.target in file
    } == {1}
    with pytest.raises(SystemExit, match="2"):
        run_cli(spark, command)
    assert spark.read.parquet(f"{tmp_path}/merged").count() == 6


def test_backfill_resumes_after_failure_and_skips_completed_days(
    spark, job, tmp_path, monkeypatch
):
    days = DateRange(DAY_0, DAY_3)
    attempts = []
    original_read = detect.read_positions

    def fail_on_second_read(spark, sources, batch_days, transmitters):
        attempts.append(list(batch_days))
        if len(attempts) == 2:
            raise ConnectionError
        return original_read(spark, sources, batch_days, transmitters)

    monkeypatch.setattr(detect, "read_positions", fail_on_second_read)
    with pytest.raises(ConnectionError):
        job.backfill(spark, days, days_per_step=2)
    assert read_segments_by_day(job.table(spark))[-4:] == [
        (1, "b"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
    ]

    assert job.backfill(spark, days, max_steps=0) == [DAY_2, DAY_3]
    assert job.backfill(spark, days, days_per_step=2) == job.backfill(spark, days) == []
    assert attempts == [[DAY_0, DAY_1], [DAY_2, DAY_3], [DAY_2, DAY_3]]
    assert replace(job, transmitters=["a"]).backfill(spark, days, max_steps=0) == list(
        days
    )

    backfilled = job.table(spark).read_days(days)
    assert_same_rows(
        backfilled, replace(job, target=str(tmp_path / "at once")).run(spark).read()
    )
    assert collect_sorted_tuples(
        summarize_days(backfilled, days), "day", "raw_rows"
    ) == [(DAY_0, 2), (DAY_1, 2), (DAY_2, 2), (DAY_3, 0)]


def test_only_days_with_late_reports_are_recomputed(spark, job, tmp_path):
    on_time_reports = make_stationary_reports(
        "c",
        make_timestamp(hours=22),
        60,
        lat=1.0,
        lon=1.0,
        received_at=make_timestamp(-1, hours=26),
    )
    late_reports = make_stationary_reports(
        "c",
        make_timestamp(days=1, hours=5),
        60,
        lat=1.0,
        lon=1.0,
        received_at=make_timestamp(days=1, hours=26),
    )
    make_reports_df(spark, on_time_reports + late_reports).write.parquet(
        str(tmp_path / "more")
    )
    job, before = replace(
        job, sources=[*job.sources, str(tmp_path / "more")]
    ), materialize(job.table(spark).read())

    assert job.reprocess_late(spark, received_since=make_timestamp(days=3)) == []
    assert job.reprocess_late(spark) == [DAY_1]
    changes = collect_sorted_tuples(
        compare_raw_tables(before, job.table(spark).read()), "change_kind", "start_time"
    )
    assert [(kind, start.date()) for kind, start in changes] == [
        ("added", DAY_1)
    ] * 6 + [("removed", DAY_1)]


def test_daily_runs_extend_encounter_and_ignore_later_days(
    spark, folder, job, tmp_path
):
    command = (
        f"daily --source {folder}/positions --raw-table {job.target} --merged-table {tmp_path}/merged"
        f" --segment-map {folder}/vessels --spatial-measures {folder}/measures --label team=ocean --day "
    )
    for day, end in (
        (DAY_0, make_timestamp(-10, days=1)),
        (DAY_1, make_timestamp(-10, days=2)),
    ):
        assert run_cli(spark, command + day.isoformat()) == 0
        merged = MonthlyTable(spark, f"{tmp_path}/merged", schemas.ENCOUNTERS)
        assert collect_sorted_tuples(merged.read(), "start_time", "end_time") == [
            (make_timestamp(days=-1), make_timestamp(60, days=-1)),
            (make_timestamp(hours=21), end),
        ]
    for table in (merged, job.table(spark)):
        assert table.properties["labels"] == {"team": "ocean"}
        assert table.properties["last_processed"]["last"] == "2024-02-29"
    assert merged.properties["sources"]["segment_maps"] == [f"{folder}/vessels"]


def test_nothing_is_merged_or_recorded_when_detection_fails(
    spark, folder, job, tmp_path
):
    table_args = f"--raw-table {job.target} --merged-table {tmp_path}/merged --start-date 2024-02-28 --end-date 2024-02-29"
    lookup_args = f"--segment-map {folder}/vessels --spatial-measures {folder}/measures"
    assert (
        run_cli(spark, f"run --source {folder}/vessels {table_args} {lookup_args}") == 1
    )
    assert job.table(spark).properties == {}
    assert not (tmp_path / "merged").exists()

    assert run_cli(spark, f"merge {table_args} {lookup_args} --gap-hours 24") == 0
    assert collect_sorted_tuples(
        read_location(spark, f"{tmp_path}/merged"), "start_time", "end_time"
    ) == [(make_timestamp(), make_timestamp(60, days=1))]


def test_auxiliary_jobs_run_from_cli(spark, folder, job, data_dir, tmp_path):
    write_day_shards(job.table(spark).read(), f"{tmp_path}/shards", "raw_")
    commands = [
        f"count-neighbors --source {folder}/positions --start-date 2024-02-29 --target",
        f"consolidate --shards {tmp_path}/shards --start-date 2024-02-29 --target",
        f"import-raw --source {data_dir}/raw_encounters.parquet --target",
        f"sparsify --strips {data_dir}/raster_strips.parquet --layer port_km --threshold 10 --invert --target",
        f"reassign --changes {data_dir}/segment_changes.parquet --initial {data_dir}/segment_info.parquet --target",
        f"query raw_table_audit --data-dir {data_dir} --output",
    ]
    for index, command in enumerate(commands):
        assert run_cli(spark, f"{command} {tmp_path}/{index}") == 0
        assert not read_location(spark, f"{tmp_path}/{index}").isEmpty()


def test_module_entry_point_reports_version_and_usage_errors():
    def run_module(*args):
        root = Path(alongside.__file__).parents[1]
        return subprocess.run(
            [sys.executable, "-m", "alongside", *args],
            capture_output=True,
            text=True,
            cwd=root,
        )

    assert run_module("--version").stdout.strip() == alongside.__version__
    assert run_module("detect").returncode == 2


def test_update_segment_map_applies_latest_change_and_is_idempotent(spark, tmp_path):
    initial = [
        ("a", "ais", "1", "A"),
        ("a", "ais", "1", "B"),
        ("a", "vms", "1", "V"),
        ("b", "ais", "2", "B"),
        *[("c", "ais", None, None)] * 2,
    ]
    change_log = [
        (2, "a", "tie", make_timestamp(5)),
        (3, "a", "X", make_timestamp(5)),
        (4, "a", "earlier", make_timestamp()),
        (5, "b", None, make_timestamp()),
        *[(6, "new", "N", make_timestamp())] * 2,
    ]
    changes = make_df(spark, change_log, schemas.SEGMENT_CHANGES)
    expected = [
        ("a", "ais", "1", "X"),
        ("a", "vms", "1", "V"),
        *[("c", "ais", None, None)] * 2,
        ("new", "ais", None, "N"),
    ]
    table = update_segment_map(
        spark, str(tmp_path), changes, make_df(spark, initial, schemas.SEGMENT_INFO)
    )
    assert collect_sorted_tuples(table.read()) == expected
    assert (
        collect_sorted_tuples(update_segment_map(spark, str(tmp_path), changes).read())
        == expected
    )
