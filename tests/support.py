"""Test data builders and order-independent row assertions. All ids and positions in the tests are synthetic."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alongside import schemas
from alongside.plans import inputs

BASE_TIME = datetime(2024, 2, 28, tzinfo=UTC)
KM_PER_DEGREE = 6371 * math.pi / 180


def make_timestamp(
    minutes: float = 0, *, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from 2024-02-28 00:00 UTC."""
    return BASE_TIME + timedelta(days=days, hours=hours, minutes=minutes)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def make_report(
    seg_id: str | None,
    ts: datetime | None,
    lat: float | None = 0.0,
    lon: float | None = 0.0,
    **overrides,
) -> dict:
    defaults = {"ssvid": seg_id, "speed": 0.0, "course": 0.0, "received_at": ts}
    return {"seg_id": seg_id, "ts": ts, "lat": lat, "lon": lon, **defaults, **overrides}


def make_stationary_reports(
    seg_id: str,
    start: datetime,
    minutes: int,
    lat: float = 0.0,
    lon: float = 0.0,
    **overrides,
) -> list[dict]:
    """Build reports at a fixed position every ten minutes, start and end inclusive."""
    return [
        make_report(seg_id, start + timedelta(minutes=offset), lat, lon, **overrides)
        for offset in range(0, minutes + 1, 10)
    ]


def make_reports_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.BROADCAST_POSITIONS)


def make_raw_encounter(
    seg_id_1: str, seg_id_2: str, start: datetime, minutes: int, **overrides
) -> dict:
    numeric_defaults = {
        field.name: 1.0
        for field in schemas.RAW_ENCOUNTERS
        if field.dataType == schemas.REAL
    }
    return {
        **numeric_defaults,
        "encounter_id": f"{seg_id_1}-{seg_id_2}-{start:%m%d%H%M}",
        "start_time": start,
        "end_time": start + timedelta(minutes=minutes),
        "vessel_1_seg_id": seg_id_1,
        "vessel_2_seg_id": seg_id_2,
        "vessel_1_point_count": 1,
        "vessel_2_point_count": 1,
        **overrides,
    }


def make_merged_encounter(
    vessel_1: str, vessel_2: str, start: datetime, minutes: int, **overrides
) -> dict:
    """Build a merged encounter row in which each vessel has one segment, with the same id as the vessel."""
    vessel_fields = {
        "vessel_1_id": vessel_1,
        "vessel_2_id": vessel_2,
        "vessel_1_seg_ids": [vessel_1],
        "vessel_2_seg_ids": [vessel_2],
    }
    return make_raw_encounter(
        vessel_1, vessel_2, start, minutes, **{**vessel_fields, **overrides}
    )


def write_daily_encounters(data_dir: Path) -> str:
    """Write a dataset in which 'a' and 'b' have an at-sea encounter on three days. The last day's reports arrive late."""
    reports = [
        row
        for seg_id in "ab"
        for day, received_day in ((0, 1), (1, 2), (2, 9))
        for row in make_stationary_reports(
            seg_id,
            make_timestamp(hours=6, days=day),
            120,
            1.0,
            1.0,
            received_at=make_timestamp(days=received_day),
        )
    ]
    rows_by_table = {
        "ais_positions": reports,
        "vms_positions": reports,
        "segment_info": [
            {"feed": "ais", "seg_id": seg_id, "vessel_id": seg_id} for seg_id in "ab"
        ],
        "spatial_measures": [
            dict(
                zip(
                    schemas.SPATIAL_MEASURES.names,
                    ("lon:+001.00_lat:+001.00", 5e4, 5e4),
                )
            )
        ],
    }
    for name, schema in inputs.TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema.toNullable())
        )
        pq.write_table(table, inputs.get_table_path(str(data_dir), name))
    return str(data_dir)


def assert_shuffles_bundled_tracks(plans: Iterable[str]) -> None:
    """Assert that some physical plans contain a proximity join, and that those plans shuffle only bundled rows."""
    proximity_plans = [plan for plan in plans if "hashpartitioning(region" in plan]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(?:.*- Filter .*\n)?(.*)",
        "\n".join(proximity_plans),
    )
    assert shuffle_inputs
    assert all(
        re.search("MapInArrow bundle|partial_collect_list", node)
        for node in shuffle_inputs
    )


def count_parquet_rows(directory: Path | str) -> int:
    """Count the rows in all Parquet files under a directory, including files that readers skip."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in inputs.TABLES:
        connection.read_parquet(inputs.get_table_path(data_dir, table)).create_view(
            table
        )
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal columns, types and rows (in any order, including duplicates). Doubles may differ by the tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        name for name, dtype in _get_column_types(actual) if dtype.endswith("double")
    ]
    columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual_rows, expected_rows = (
        sorted(zip(*table.select(columns).to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _floats_close(
            actual_row, expected_row, tolerance
        ), f"{dict(zip(columns, actual_row))} is not {dict(zip(columns, expected_row))}"


def _floats_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _floats_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return (
        isinstance(actual, float)
        and isinstance(expected, float)
        and abs(actual - expected) <= tolerance
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in row)
