"""Queries that import and export records as JSON Lines."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.operators.lines import (
    DECODED_POSITIONS,
    QUARANTINED_LINES,
    decode_positions,
    split_decoded,
)
from alongside.plans import inputs
from alongside.schemas import RAW_ENCOUNTERS
from alongside.sources.json_lines import LINE_FORMATS, read_json_lines, write_json_lines
from alongside.sources.scratch import materialize, new_output_path
from alongside.sources.table import Table, daily_layout


def decode_position_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parse status and typed values, writing valid records and invalid lines to separate tables."""
    decoded = materialize(
        decode_positions(inputs.load(spark, data_dir, "position_lines"))
    )
    valid_records, invalid_lines = split_decoded(decoded)
    Table(
        spark,
        new_output_path(spark, "decoded_positions"),
        DECODED_POSITIONS,
        daily_layout("ts"),
    ).overwrite(valid_records)
    Table(
        spark, new_output_path(spark, "quarantined_lines"), QUARANTINED_LINES
    ).overwrite(invalid_lines)
    return decoded.select("line_id", "status", *DECODED_POSITIONS.names)


def export_encounter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw encounters in both JSON Lines formats and read them back, tagged with `line_form`."""
    raw_encounters = inputs.load(spark, data_dir, "raw_encounters")
    output_dir = new_output_path(spark, "encounter_lines")
    round_trip_dfs = []
    for line_format in LINE_FORMATS:
        write_json_lines(raw_encounters, f"{output_dir}/{line_format}", line_format)
        df = read_json_lines(spark, f"{output_dir}/{line_format}", RAW_ENCOUNTERS)
        round_trip_dfs.append(df.select(F.lit(line_format).alias("line_form"), "*"))
    return functools.reduce(DataFrame.unionByName, round_trip_dfs)
