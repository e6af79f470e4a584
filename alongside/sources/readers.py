"""Read job inputs and validate them against their declared schemas.

A *location* is a path to Parquet data, a path to a table written by this library, or the name of a table or
view in the Spark catalog. A *source* is a location, optionally written as 'ID::location'; its segment ids are
then prefixed with 'ID:' to avoid collisions between feeds. A segment map with a `feed` column covers multiple
feeds, and 'location#FEED' selects one of them.
"""

from __future__ import annotations

import functools
import re
import shlex
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from alongside import schemas
from alongside.days import ALL_TIME, DateRange
from alongside.sources import files
from alongside.sources.catalog import open_target
from alongside.sources.scratch import materialize
from alongside.sources.table import Table

# The default feed, whose segment ids have no prefix.
MAIN_FEED = "ais"

TransmitterFilter = str | Sequence[str] | DataFrame


def read(
    spark: SparkSession,
    location: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of `schema` from a location. `aliases` maps alternative column names to declared ones.

    The stored schema is validated first. Otherwise Spark would read a missing column as nulls, and a job would
    overwrite valid results with empty output. Any numeric type is accepted for double columns.
    """
    source_df = read_location(spark, location)
    renames = {
        alias: name
        for alias, name in (aliases or {}).items()
        if name not in source_df.columns
    }
    return _select_schema_columns(source_df.withColumnsRenamed(renames), schema)


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns of a location using its stored schema."""
    if not _is_path(spark, location):
        return spark.table(location)
    table = Table(spark, location, StructType())
    if table.exists:
        return Table(spark, location, table.stored_schema).read()
    return spark.read.parquet(location)


def read_positions(
    spark: SparkSession,
    sources: Sequence[str],
    days: DateRange = ALL_TIME,
    transmitters: TransmitterFilter | None = None,
    schema: StructType = schemas.POSITIONS,
) -> DataFrame:
    """Read position reports for `days` from all sources. The timestamp column may be named `ts` or `timestamp`.

    The `ssvid` column is required and returned only when filtering by `transmitters`.
    """
    schema = StructType(
        [field for field in schema if field.name != "ssvid" or transmitters is not None]
    )
    feed_dfs = [
        _with_feed_prefix(read(spark, location, schema, {"timestamp": "ts"}), feed)
        for feed, location in map(split_source, sources)
    ]
    positions_df = _union(feed_dfs).filter(days.hold("ts"))
    return (
        positions_df
        if transmitters is None
        else filter_transmitters(positions_df, transmitters)
    )


def filter_transmitters(
    positions_df: DataFrame, transmitters: TransmitterFilter
) -> DataFrame:
    """Filter position reports to the given transmitters.

    `transmitters` is a sequence of ids, a DataFrame with ids in its first column, or a string: comma-separated
    ids, a SQL query, or '@path' to a file containing either.
    """
    if isinstance(transmitters, str):
        spark = positions_df.sparkSession
        text = (
            files.read_text(spark, transmitters[1:])
            if transmitters.startswith("@")
            else transmitters
        )
        is_query = re.match(r"(\s|\(|--.*)*+(select|with)\s", text, re.IGNORECASE)
        transmitters = spark.sql(text) if is_query else _split_ids(text)
    if isinstance(transmitters, DataFrame):
        # Materialize for accurate size statistics, so that a short id list is broadcast rather than shuffled
        # even if it comes from a large table.
        ids_df = materialize(
            transmitters.select(
                transmitters[0].cast("string").alias("ssvid")
            ).distinct()
        )
        return positions_df.join(ids_df, "ssvid", "left_semi")
    return positions_df.filter(F.col("ssvid").isin(list(transmitters)))


def read_raw_encounters(
    spark: SparkSession, location: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Read the raw encounters that start within `days`, with partition pruning for monthly tables."""
    if (
        _is_path(spark, location)
        or spark.catalog.getTable(location).tableType == "EXTERNAL"
    ):
        table = open_target(spark, location, schemas.RAW_ENCOUNTERS)
        if table.exists:
            schemas.check_columns(table.stored_schema, table.schema, allow_extra=True)
            return table.read_days(days)
    return read(spark, location, schemas.RAW_ENCOUNTERS).filter(days.hold("start_time"))


def read_segment_maps(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Read the (seg_id, vessel_id) rows from all sources without deduplicating.

    A source without '#FEED' defaults to the feed matching its prefix (case-insensitively), or to the main feed if
    it has no prefix. If the map has no such feed, all of its rows are used, so a prefix never empties it.
    """
    mapping_dfs = []
    for prefix, location_spec in map(split_source, sources):
        location, _, feed = location_spec.partition("#")
        assignments_df = read_location(spark, location)
        if feed:
            assignments_df = assignments_df.filter(F.col("feed") == feed)
        elif "feed" in assignments_df.columns:
            matching_feed_df = assignments_df.filter(
                F.lower("feed") == (prefix or MAIN_FEED).lower()
            )
            assignments_df = (
                assignments_df if matching_feed_df.isEmpty() else matching_feed_df
            )
        mapping_dfs.append(
            _with_feed_prefix(
                _select_schema_columns(assignments_df, schemas.SEGMENT_MAP), prefix
            )
        )
    return _union(mapping_dfs)


def segment_map(assignments_df: DataFrame) -> DataFrame:
    """Return the main feed's (seg_id, vessel_id) rows from a segment map with a `feed` column."""
    return _select_schema_columns(
        assignments_df.filter(F.col("feed") == MAIN_FEED), schemas.SEGMENT_MAP
    )


def split_source(source: str) -> tuple[str | None, str]:
    """Split a source into its feed id (None if absent) and location."""
    feed, separator, location = source.partition("::")
    return (feed, location) if separator else (None, source)


def _is_path(spark: SparkSession, location: str) -> bool:
    return not (
        re.fullmatch(r"[A-Za-z_]\w*(\.\w+){0,2}", location)
        and spark.catalog.tableExists(location)
    )


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    cols_to_cast = [
        field.name
        for field in schema
        if field.dataType == schemas.REAL and field.name in numeric_cols
    ]
    df = df.withColumns({name: F.col(name).cast(schemas.REAL) for name in cols_to_cast})
    schemas.check_columns(df.schema, schema, allow_extra=True)
    return df.select(schema.names)


def _with_feed_prefix(df: DataFrame, feed: str | None) -> DataFrame:
    return (
        df
        if feed is None
        else df.withColumn("seg_id", F.concat(F.lit(f"{feed}:"), "seg_id"))
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    if not dfs:
        raise ValueError("at least one source is needed")
    return functools.reduce(DataFrame.unionByName, dfs)


def _split_ids(text: str) -> list[str]:
    lexer = shlex.shlex(text, posix=True)
    lexer.whitespace, lexer.whitespace_split, lexer.commenters = ", \t\r\n", True, ""
    return list(lexer)
