"""Test the Parquet encoding of output tables."""

from __future__ import annotations

import pyarrow.parquet as pq

from alongside.schemas import RAW_ENCOUNTERS
from alongside.sources.table import MonthlyTable
from tests.support import assert_same_rows, make_timestamp, make_df, make_raw_encounter


def test_tables_use_zstd_compression(spark, tmp_path):
    encounters_df = make_df(
        spark,
        [make_raw_encounter("a", "b", make_timestamp(days=day), 60) for day in (0, 5)],
        RAW_ENCOUNTERS,
    )
    table = MonthlyTable(spark, str(tmp_path / "raw"), RAW_ENCOUNTERS)
    table.overwrite(encounters_df)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}
    assert_same_rows(table.read(), encounters_df, tolerance=0)
