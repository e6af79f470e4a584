from __future__ import annotations

import math
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from alongside import schemas
from alongside.days import DateRange
from alongside.operators.lines import decode_positions
from alongside.schemas import RAW_ENCOUNTERS, SchemaError
from alongside.sources import files, readers
from alongside.sources.catalog import open_target
from alongside.sources.json_lines import LINE_FORMATS, read_json_lines, write_json_lines
from alongside.sources.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from alongside.sources.shards import (
    consolidate_day_shards,
    read_day_shards,
    write_day_shards,
)
from alongside.sources.table import MonthlyTable, purge_table
from tests.support import (
    make_timestamp,
    make_df,
    make_raw_encounter,
    collect_dicts,
    make_report,
    make_reports_df,
    count_parquet_rows,
    collect_sorted_tuples,
)

LEAP_DAY = date(2024, 2, 29)


def make_raw_encounters_df(spark, *day_offsets):
    return make_df(
        spark,
        [
            make_raw_encounter("a", "b", make_timestamp(days=offset), 60)
            for offset in day_offsets
        ],
        RAW_ENCOUNTERS,
    )


def read_stored_days(spark, path):
    return [
        (start - make_timestamp()).days
        for (start,) in collect_sorted_tuples(
            readers.read_location(spark, str(path)), "start_time"
        )
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), RAW_ENCOUNTERS)
    table.overwrite(make_raw_encounters_df(spark, 2, 1, 0, 0, -40), {"run": "first"})
    return table


def test_table_is_partitioned_by_month_sorted_and_has_column_metadata(
    spark, table, tmp_path
):
    assert table.partitions == ["2024-01", "2024-02", "2024-03"]
    [february_file] = tmp_path.glob("start_month=2024-02/*.parquet")
    assert pq.ParquetFile(february_file).read()["start_time"].to_pylist() == [
        make_timestamp(),
        make_timestamp(),
        make_timestamp(days=1),
    ]
    assert pq.read_metadata(february_file).row_group(0).column(1).statistics.has_min_max
    assert [
        field.metadata for field in spark.read.parquet(str(february_file)).schema
    ] == [field.metadata for field in RAW_ENCOUNTERS]


def test_replace_days_clears_empty_days_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    january_files = table.read(["2024-01"]).inputFiles()
    table.replace_days(
        DateRange(LEAP_DAY, date(2024, 3, 1)), make_raw_encounters_df(spark, 1, 1, 1, 5)
    )
    assert read_stored_days(spark, tmp_path) == [-40, 0, 0, 1, 1, 1]
    assert table.read(["2024-01"]).inputFiles() == january_files
    assert (
        spark.read.parquet(str(tmp_path)).count() == count_parquet_rows(tmp_path) == 6
    )
    assert table.superseded() == []


def test_run_deletes_only_its_own_files(spark, table, tmp_path, monkeypatch):
    table.stage(make_raw_encounters_df(spark, 3))
    monkeypatch.setattr(files, "_own_names", set())
    table.append(make_raw_encounters_df(spark, 1, 1))
    table.stage(make_raw_encounters_df(spark, 3, 3))
    table.overwrite(make_raw_encounters_df(spark, 1))
    remaining_paths = purge_table(spark, table.path)
    assert sorted(
        (Path(path).parent.name, count_parquet_rows(path)) for path in remaining_paths
    ) == [("_replaced", 5), ("_staged", 1)]
    assert purge_table(spark, table.path) == remaining_paths
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.mark.parametrize("moves_made", [0, 2, 4])
def test_interrupted_commit_is_completed_on_open(spark, table, tmp_path, moves_made):
    allowed_moves = iter([files.move_once] * moves_made)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move_once", lambda *args: next(allowed_moves)(*args))
        table.overwrite(make_raw_encounters_df(spark, 1, 7))
    assert read_stored_days(spark, tmp_path) == [1, 7]


def test_catalog_table_publishes_rows_and_metadata_only_on_success(spark, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}'")
    properties = {"description": "It's ${env:HOME} \\", "labels": {"release": "2"}}
    open_target(spark, "published.raw", RAW_ENCOUNTERS).overwrite(
        make_raw_encounters_df(spark, -40, 0), {"labels": {"old": "1"}}
    )
    table = open_target(spark, "published.raw", RAW_ENCOUNTERS)
    table.overwrite(make_raw_encounters_df(spark, 1, 2), properties)
    with pytest.raises(PySparkException):
        table.overwrite(
            make_raw_encounters_df(spark, 9).withColumn(
                "end_lat", F.lit(None).cast("double")
            ),
            {"labels": {"new": "3"}},
        )

    assert collect_sorted_tuples(
        spark.sql("SELECT start_month, start_time FROM published.raw")
    ) == [("2024-02", make_timestamp(days=1)), ("2024-03", make_timestamp(days=2))]
    assert collect_sorted_tuples(
        spark.sql("SHOW TBLPROPERTIES published.raw").filter("key LIKE 'label.%'")
    ) == [("label.release", "2")]
    assert (
        spark.catalog.getTable("published.raw").description == properties["description"]
    )
    assert (
        spark.catalog.listColumns("published.raw")[0].description
        == RAW_ENCOUNTERS[0].metadata["comment"]
    )


def test_failed_write_preserves_rows_and_properties(spark, table, tmp_path):
    with pytest.raises(PySparkException, match="required column end_lat is null"):
        table.overwrite(
            make_raw_encounters_df(spark, 9).withColumn(
                "end_lat", F.lit(None).cast("double")
            ),
            {"run": "second"},
        )
    with pytest.raises(
        SchemaError, match="end_lat is string, expected double; extra is not declared"
    ):
        table.overwrite(
            make_raw_encounters_df(spark, 9).withColumns(
                {"end_lat": F.lit("north"), "extra": F.lit(1)}
            )
        )
    assert read_stored_days(spark, tmp_path) == [-40, 0, 0, 1, 2]
    assert MonthlyTable(spark, str(tmp_path), RAW_ENCOUNTERS).properties == {
        "run": "first"
    }


def test_table_creation_fails_over_existing_plain_parquet(spark, tmp_path):
    make_raw_encounters_df(spark, 0).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="holds other files"):
        MonthlyTable(spark, f"{tmp_path}/plain", RAW_ENCOUNTERS).append(
            make_raw_encounters_df(spark, 1)
        )
    assert read_stored_days(spark, f"{tmp_path}/plain") == [0]


def test_stale_writer_fails_on_commit_conflict(spark, table, tmp_path):
    MonthlyTable(spark, str(tmp_path), RAW_ENCOUNTERS).overwrite(
        make_raw_encounters_df(spark, 7)
    )
    with pytest.raises(FileExistsError):
        table.append(make_raw_encounters_df(spark, 8))
    assert read_stored_days(spark, tmp_path) == [7]


def test_compaction_merges_partition_files_and_preserves_rows(spark, table, tmp_path):
    for _ in range(2):
        table.append(make_raw_encounters_df(spark, 2))
    table.compact(max_writes=2)
    assert len(table.read(["2024-03"]).inputFiles()) == 1
    assert read_stored_days(spark, tmp_path) == [-40, 0, 0, 1, 2, 2, 2]


def test_date_range_read_prunes_partitions(spark, table):
    encounters_df = readers.read_raw_encounters(
        spark, table.path, DateRange.single(LEAP_DAY)
    )
    assert collect_sorted_tuples(encounters_df, "start_time") == [
        (make_timestamp(days=1),)
    ]
    assert all("start_month=2024-02" in file for file in encounters_df.inputFiles())


def test_day_shards_outside_the_range_are_not_read(spark, tmp_path):
    shards_dir = str(tmp_path / "shards")
    date_range = DateRange(date(2024, 2, 20), LEAP_DAY)
    write_day_shards(make_raw_encounters_df(spark, 0, 0, 1, 2), shards_dir, "raw_")
    # Add a deliberately corrupt file to a shard outside the date range.
    (tmp_path / "shards" / "raw_20240301" / "broken.parquet").write_text("not Parquet")
    table = consolidate_day_shards(
        spark, shards_dir, "raw_", RAW_ENCOUNTERS, date_range, str(tmp_path / "table")
    )
    assert collect_sorted_tuples(table.read(), "shard", "start_time") == [
        ("raw_20240228", make_timestamp()),
        ("raw_20240228", make_timestamp()),
        ("raw_20240229", make_timestamp(days=1)),
    ]
    assert read_day_shards(
        spark, shards_dir, "other_", RAW_ENCOUNTERS, date_range
    ).isEmpty()


@pytest.fixture(scope="module")
def positions_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "positions")
    rows = [
        make_report("a", make_timestamp(), ssvid="1"),
        make_report("b", make_timestamp(days=1), ssvid="2 b"),
        make_report("c", make_timestamp(), ssvid="01"),
        make_report(None, make_timestamp()),
    ]
    make_reports_df(spark, rows).write.parquet(path)
    return path


def test_read_positions_supports_prefixes_and_views_with_timestamp_column(
    spark, positions_path
):
    spark.read.parquet(positions_path).withColumnRenamed(
        "ts", "timestamp"
    ).createOrReplaceTempView("second_feed")
    reports_df = readers.read_positions(
        spark, [positions_path, "vms::second_feed"], DateRange.single(date(2024, 2, 28))
    )
    assert collect_sorted_tuples(reports_df, "seg_id") == [
        (None,),
        (None,),
        ("a",),
        ("c",),
        ("vms:a",),
        ("vms:c",),
    ]


def test_read_positions_casts_numeric_types_and_requires_ssvid_only_for_filtering(
    spark,
):
    schema = "course tinyint, speed bigint, lon float, lat float, ts timestamp, seg_id string"
    make_df(
        spark, [(4, 3, 2.5, 1.5, make_timestamp(), "a")], schema
    ).createOrReplaceTempView("narrow_feed")
    assert collect_sorted_tuples(readers.read_positions(spark, ["narrow_feed"])) == [
        ("a", make_timestamp(), 1.5, 2.5, 3.0, 4.0)
    ]
    with pytest.raises(SchemaError, match="ssvid is missing"):
        readers.read_positions(spark, ["narrow_feed"], transmitters=["1"])


@pytest.mark.parametrize(
    "source, seg_ids",
    [
        ("both", ["a"]),
        ("VMS::both", ["VMS:v"]),
        ("x::both#vms", ["x:v"]),
        ("x::both", ["x:a", "x:v"]),
    ],
)
def test_segment_map_accepts_any_prefix(spark, source, seg_ids):
    rows = [{"seg_id": feed[0], "feed": feed} for feed in ("ais", "vms")]
    make_df(spark, rows, schemas.SEGMENT_INFO).createOrReplaceTempView("both")
    assert collect_sorted_tuples(
        readers.read_segment_maps(spark, [source]), "seg_id"
    ) == list(zip(seg_ids))


def test_source_with_missing_column_fails_schema_validation(spark, positions_path):
    with pytest.raises(SchemaError, match="vessel_id is missing"):
        readers.read_segment_maps(spark, [positions_path])


@pytest.mark.parametrize(
    "text",
    [
        "1, '2 b', 1",
        '"1"\n"2 b"',
        "-- chosen\nselect explode(array('1', '2 b', '1', null))",
    ],
)
@pytest.mark.parametrize("in_file", [False, True])
def test_transmitter_filter_accepts_list_query_or_file(
    spark, positions_path, tmp_path, text, in_file
):
    (tmp_path / "filter.txt").write_text(text)
    transmitter_filter = f"@{tmp_path}/filter.txt" if in_file else text
    assert collect_sorted_tuples(
        readers.read_positions(
            spark, [positions_path], transmitters=transmitter_filter
        ),
        "seg_id",
    ) == [("a",), ("b",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert outer_df.count() == 3


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState(spark)
    first_df = state.store(spark.range(3))
    assert state.store(first_df.union(first_df)).count() == 6
    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())


@pytest.mark.parametrize("form", LINE_FORMATS)
def test_json_lines_round_trip_is_lossless(spark, tmp_path, form):
    float_edge_cases = {
        "start_lat": -0.0,
        "start_lon": 5e-324,
        "end_lat": 0.1 + 0.2,
        "end_lon": -1.7976931348623157e308,
    }
    rows = [
        make_raw_encounter(
            'say "Ñ"\r\n\\\t\x00 🚢',
            "",
            make_timestamp(1 / 60e6),
            10,
            vessel_1_point_count=2**63 - 1,
            **float_edge_cases,
        )
    ] * 2
    write_json_lines(make_df(spark, rows, RAW_ENCOUNTERS), str(tmp_path / form), form)
    restored = collect_dicts(
        read_json_lines(spark, str(tmp_path / form), RAW_ENCOUNTERS)
    )
    assert restored == rows
    assert math.copysign(1, restored[0]["start_lat"]) == -1


def test_read_json_lines_fails_on_schema_violation(spark, tmp_path):
    (tmp_path / "lines.txt").write_text('["a", "b"]\n["a", 1]\n')
    with pytest.raises(PySparkException, match="bad_type line"):
        read_json_lines(spark, str(tmp_path), schemas.SEGMENT_MAP).collect()


def test_decode_positions_assigns_first_matching_status(spark):
    fields = '"timestamp": 1.5, "lat": 1, "lon": 2, "speed": null, "course": 3'
    # Synthetic lines, most of them deliberately invalid.
    lines_by_status = {
        "ok": [
            f'{{"id": "a", {fields}}}',
            f' {{{fields},\n"\\u0069d":""}} \t',
            '["a", 0, -90, 1.8e2, 1, null]',
            f'["{"x" * 90_000}",1,2,3,4,5]',
        ],
        "malformed": [
            *[
                None,
                "",
                " ",
                '["a", 1, 2, 3',
                '["a", 1, 2, 3, 4, 5] 6',
                '["a", 1, 2, 3, 4, 5]]',
                '["a", 1, 2, 3, 4, 5,]',
                "1}",
                "1, 2",
            ],
            *[
                '["a", 1, NaN, 3, 4, 5]',
                "['a', 1, 2, 3, 4, 5]",
                '["a", 01, 2, 3, 4, 5]',
                '["a\tb", 1, 2, 3, 4, 5]',
                "{} {}",
                "truefalse",
            ],
        ],
        "bad_shape": [
            *[
                "null",
                "7",
                '"text"',
                "{}",
                "[]",
                '["a", 1, 2, 3, 4]',
                f'{{"ID": "a", {fields}}}',
            ],
            *[
                f'{{"id": "a", "id": "a", {fields}}}',
                f'{{"id": "a", "extra": 1, {fields}}}',
            ],
        ],
        "bad_type": [
            *[
                f'{{"id": 7, {fields}}}',
                "[null, 1, 2, 3, 4, 5]",
                '["a", "1", 200, 3, 4, 5]',
                '["a", 1, null, 3, 4, 5]',
            ],
            *[
                '["a", 1, 2, 3, true, 5]',
                '["a", 1, 2, 3, 4, [5]]',
                '["a", 1, 2, 3, 4, {"k": 1, "k": 2}]',
            ],
        ],
        "out_of_range": [
            '["a", 1, 91, 3, 4, 5]',
            '["a", -0.1, 2, 3, 4, 5]',
            '["a", 4102444800, 2, 3, 4, 5]',
            '["a", 1e999, 2, 3, 4, 5]',
        ],
    }
    expected = {
        line: status for status, lines in lines_by_status.items() for line in lines
    }
    decoded = collect_dicts(
        decode_positions(make_df(spark, zip(expected), "payload string"))
    )
    assert {row["payload"]: row["status"] for row in decoded} == expected
    assert list(decoded[0].values())[2:] == [
        "a",
        datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC),
        1.0,
        2.0,
        None,
        3.0,
    ]
    assert all(
        set(list(row.values())[2:]) == {None}
        for row in decoded
        if row["status"] != "ok"
    )
