"""Date-sharded tables: one folder per UTC day, named with a prefix followed by 'yyyyMMdd'."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alongside import schemas
from alongside.days import DateRange
from alongside.functions.times import to_epoch_seconds, utc_day, utc_month
from alongside.sources import files
from alongside.sources.table import MonthlyTable, read_parquet

SHARD_FIELD = schemas.required(
    "shard", schemas.TEXT, "Name of the day shard that the row came from."
)


def write_day_shards(
    df: DataFrame, folder: str, prefix: str, time_col: str = "start_time"
) -> None:
    """Write `df` to a new folder as daily shards, in a single pass over the data."""
    spark = df.sparkSession
    shard_name = F.concat(
        F.lit(prefix), F.replace(utc_day(time_col).cast("string"), F.lit("-"))
    )
    df.withColumn("shard", shard_name).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(folder)
    for entry in files.list_folder(spark, folder):
        if entry.startswith("shard="):
            files.rename(
                spark, f"{folder}/{entry}", f"{folder}/{entry.removeprefix('shard=')}"
            )


def read_day_shards(
    spark: SparkSession, folder: str, prefix: str, schema: StructType, days: DateRange
) -> DataFrame:
    """Read only the shards within `days`, adding a `shard` column. Days without a shard are skipped."""
    matches = [
        re.fullmatch(rf"{re.escape(prefix)}(\d{{8}})", name)
        for name in files.list_folder(spark, folder)
    ]
    paths = [
        f"{folder}/{match[0]}"
        for match in matches
        if match and date.fromisoformat(match[1]) in days
    ]
    if not paths:
        return read_parquet(spark, [], schemas.schema_of(SHARD_FIELD, *schema))
    shard_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return read_parquet(spark, paths, schema).select(
        shard_name.alias("shard"), *schema.names
    )


def consolidate_day_shards(
    spark: SparkSession,
    folder: str,
    prefix: str,
    schema: StructType,
    days: DateRange,
    target: str,
) -> MonthlyTable:
    """Overwrite `days` in a monthly table with the rows from the corresponding daily shards."""
    table = MonthlyTable(spark, target, schemas.schema_of(SHARD_FIELD, *schema))
    run_metadata = {
        "sources": {"shards": f"{folder}/{prefix}*"},
        "last_processed": days.describe(),
    }
    table.replace_days(
        days, read_day_shards(spark, folder, prefix, schema, days), run_metadata
    )
    return table


def with_epoch_times(df: DataFrame) -> DataFrame:
    """Add the start month, and the start and end times in epoch seconds, to consolidated encounters."""
    return df.select(
        "shard",
        utc_month("start_time").alias("start_month"),
        *[
            to_epoch_seconds(f"{bound}_time").alias(f"{bound}_seconds")
            for bound in ("start", "end")
        ],
        *[name for name in df.columns if name != "shard"],
    )
