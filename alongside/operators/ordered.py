"""Skew-resistant operators for time-ordered data.

A window partitioned only by key sends all of a key's rows to one task, and a single high-frequency transmitter
can dominate a feed. These operators sort rows within each key and clock hour, then link the hours using at most
two boundary rows from each. Task size is bounded by the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from alongside.functions.times import DAY, HOUR, floor_div, micros_between, period_index

# The hour determines the day, but including both lets Spark reuse an existing partitioning by day.
HOUR_KEYS = ("day", "hour")


def with_hour(df: DataFrame) -> DataFrame:
    """Add the epoch `day` and `hour` of `ts`, unless both columns already exist."""
    if set(HOUR_KEYS) <= set(df.columns):
        return df
    return df.withColumns(
        {"day": period_index("ts", DAY), "hour": period_index("ts", HOUR)}
    )


def with_adjacent_rows(
    df: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add `previous` and `next` structs holding `ts` and `columns` from the key's adjacent rows.

    They are null for the key's first and last row, respectively. `ts` must be unique within a key.
    """
    row_struct = F.struct("ts", *columns)
    hour_window = Window.partitionBy(key, *HOUR_KEYS).orderBy("ts")
    # Each hour's first and last rows share the null `lane` partition. Interior rows already have both neighbours.
    boundary_window = Window.partitionBy(key, "lane").orderBy("ts")
    subpartition = F.when(~_is_window_boundary(hour_window), F.col("hour"))
    adjacent_exprs = {"previous": F.lag(row_struct), "next": F.lead(row_struct)}
    return (
        with_hour(df)
        .withColumns(
            {
                "lane": subpartition,
                **{
                    name: expr.over(hour_window)
                    for name, expr in adjacent_exprs.items()
                },
            }
        )
        .withColumns(
            {
                name: F.coalesce(name, expr.over(boundary_window))
                for name, expr in adjacent_exprs.items()
            }
        )
        .drop("lane")
    )


def aggregate_label_runs(
    df: DataFrame,
    key: str,
    label: str,
    sums: Mapping[str, Column] | None = None,
    break_after: int | None = None,
) -> DataFrame:
    """Aggregate each maximal run of a key's consecutive rows with the same non-null label into one row.

    A gap of at least `break_after` microseconds also ends a run. Returns the key, the label,
    start_time, end_time, the row count (`rows`), and the total of each expression in `sums`.
    """
    sums = {"rows": F.lit(1), **(sums or {})}

    def starts_new_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        continues_run = F.col(label).eqNullSafe(F.lag(label).over(window))
        if break_after is not None:
            continues_run &= (
                micros_between(F.lag(end_col).over(window), start_col) < break_after
            )
        return F.lag(end_col).over(window).isNotNull() & ~continues_run

    hour_window = Window.partitionBy(key, *HOUR_KEYS).orderBy("ts")
    hourly_runs = (
        with_hour(df)
        .withColumns(
            {
                "breaks": starts_new_run(hour_window, "ts", "ts"),
                "at_edge": _is_window_boundary(hour_window),
            }
        )
        .withColumn("piece", F.count_if("breaks").over(hour_window))
        .groupBy(key, *HOUR_KEYS, "piece", label)
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            F.bool_or("at_edge").alias("at_edge"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
        .filter(F.col("at_edge") | F.col(label).isNotNull())
    )
    # Runs in the interior of an hour are already complete, so each gets its own `lane` partition.
    boundary_window = Window.partitionBy(key, "lane").orderBy("start_time")
    return (
        hourly_runs.withColumn("lane", F.when(~F.col("at_edge"), F.col("start_time")))
        .withColumn(
            "breaks",
            (F.col("piece") > 0)
            | starts_new_run(boundary_window, "start_time", "end_time"),
        )
        .withColumn("stretch", F.count_if("breaks").over(boundary_window))
        .filter(F.col(label).isNotNull())
        .groupBy(key, "lane", "stretch", label)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("lane", "stretch")
    )


def as_of_join(
    lookup_times: DataFrame, records: DataFrame, key: str, *, forward: bool = False
) -> DataFrame:
    """For each distinct (key, ts) in `lookup_times`, return the key's latest `record` at or before that time.

    `records` has the columns key, ts and record; ties resolve to the greatest record. With `forward`, returns
    the earliest record at or after that time instead. Unmatched rows get a null record.
    """
    sort_key = -F.unix_micros("ts") if forward else F.unix_micros("ts")
    timeline_columns = [
        key,
        floor_div(sort_key, DAY).alias("day"),
        sort_key.alias("position"),
    ]
    lookup_rows = (
        lookup_times.select(key, "ts").distinct().select(*timeline_columns, "ts")
    )
    deduplicated = records.groupBy(key, "ts").agg(F.max("record").alias("record"))
    record_rows = deduplicated.select(
        *timeline_columns, F.struct(sort_key.alias("position"), "record").alias("found")
    )
    timeline = lookup_rows.unionByName(record_rows, allowMissingColumns=True)

    preceding_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_carryover = (
        timeline.groupBy(key, "day")
        .agg(F.max("found").alias("found"))
        .withColumn("found", F.max("found").over(preceding_days_window))
    )
    day_window = Window.partitionBy(key, "day").orderBy(F.asc_nulls_first("position"))
    return (
        timeline.unionByName(daily_carryover, allowMissingColumns=True)
        .withColumn("found", F.max("found").over(day_window))
        .filter(F.col("ts").isNotNull())
        .select(key, "ts", "found.record")
    )


def _is_window_boundary(window: WindowSpec) -> Column:
    return F.lag("ts").over(window).isNull() | F.lead("ts").over(window).isNull()
