"""Approximate position feed statistics computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, ShortType, StructField

from alongside.functions.times import floor_div, seconds_between, utc_day
from alongside.operators.ordered import with_adjacent_rows
from alongside.operators.resample import Grid
from alongside.schemas import DATE, INT, LONG, required, schema_of

# A HyperLogLog sketch with this many registers has a standard error of 0.8%.
REGISTERS = 2**14
MAX_RANK = 48
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_REGISTER_SCHEMA = schema_of(
    StructField("register", ShortType()), StructField("rank", ByteType())
)
CELL_SKETCHES_SCHEMA = schema_of(
    required("day", DATE, "UTC day."),
    required("lat_cell", INT, "Southern edge of the 1-degree cell."),
    required("lon_cell", INT, "Western edge of the 1-degree cell."),
    required("reports", LONG, "Reports with a transmitter id."),
    required(
        "sketch",
        ArrayType(_REGISTER_SCHEMA),
        "The filled registers of a HyperLogLog sketch of those ids.",
    ),
)


def sketch_cells(reports: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of transmitter ids per 1-degree cell and day.

    Each register stores the maximum rank of its ids, so a sketch depends only on the set of ids. In contrast,
    estimates from Spark's built-in sketches also depend on insertion and merge order.
    """
    cell_cols = [
        F.floor(axis).cast("int").alias(f"{axis}_cell") for axis in ("lat", "lon")
    ]
    ssvid_hash = F.xxhash64("ssvid")
    register = F.pmod(ssvid_hash, F.lit(REGISTERS)).cast("short").alias("register")
    rank = (
        MAX_RANK + 1 - F.length(F.bin(F.shiftrightunsigned(ssvid_hash, 64 - MAX_RANK)))
    ).cast("byte")
    return (
        reports.filter(F.col("ssvid").isNotNull())
        .groupBy(utc_day("ts").alias("day"), *cell_cols, register)
        .agg(F.count("*").alias("reports"), F.max(rank).alias("rank"))
        .groupBy("day", "lat_cell", "lon_cell")
        .agg(
            F.sum("reports"), F.sort_array(F.collect_list(F.struct("register", "rank")))
        )
        .toDF(*CELL_SKETCHES_SCHEMA.names)
    )


def roll_up_cells(
    sketches: DataFrame, cell_degrees: Sequence[int] = (1, 30)
) -> DataFrame:
    """Merge sketches to estimate distinct transmitters per cell at each cell size, by day and for 'all' days."""
    cell_size = F.col("cell_degrees")
    cell_cols = [
        floor_div(F.col(name), cell_size).cast("int").alias(name)
        for name in ("lat_cell", "lon_cell")
    ]
    return (
        sketches.withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .select(
            cell_size,
            "period",
            *cell_cols,
            "reports",
            F.posexplode("sketch").alias("place", "entry"),
        )
        .groupBy(cell_size, "period", "lat_cell", "lon_cell", "entry.register")
        .agg(
            F.expr("sum(reports) FILTER (WHERE place = 0) AS reports"),
            F.max("entry.rank").alias("rank"),
        )
        .groupBy(cell_size, "period", "lat_cell", "lon_cell")
        .agg(
            F.sum("reports").alias("reports"),
            _estimate_distinct_count().alias("transmitters"),
        )
    )


def _estimate_distinct_count() -> Column:
    """Estimate cardinality from non-empty registers (Flajolet et al., 2007). Integer sums make it order-independent."""
    num_empty = REGISTERS - F.count("*")
    harmonic_sum = (
        num_empty + F.expr(f"sum(shiftleft(1L, {MAX_RANK} - rank))") / 2**MAX_RANK
    )
    raw_estimate = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / harmonic_sum
    linear_counting = F.when(
        (raw_estimate <= 2.5 * REGISTERS) & (num_empty > 0),
        REGISTERS * F.log(REGISTERS / num_empty),
    )
    return F.round(linear_counting.otherwise(raw_estimate)).cast("long")


def interval_percentiles(
    reports: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    grid: Grid = Grid(),
) -> DataFrame:
    """Estimate daily percentiles of segment reporting intervals and count those of at least `grid.max_gap_seconds`."""
    interval_seconds = seconds_between("previous.ts", "ts")
    estimates = F.percentile_approx(
        interval_seconds, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_adjacent_rows(reports.select("seg_id", "ts").distinct(), "seg_id")
        .filter(utc_day("previous.ts") == utc_day("ts"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("intervals"),
            F.count_if(interval_seconds >= grid.max_gap_seconds).alias("too_long"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "interval_seconds"))
        .select("day", "pct", "intervals", "too_long", "interval_seconds")
    )


def find_frequent_transmitters(
    positions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find transmitters with at least `min_share` of all reports, using a single frequent-items sketch.

    The count error is at most `tolerance / 2` times the total, so there are no false negatives, and no
    transmitter more than `tolerance` below `min_share` is returned.
    """
    cutoff = min_share - tolerance / 2
    # The sketch's error is less than 3.5 * total / number of tracked items.
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("ssvid"),
        F.lit(top_k),
        F.lit(max(max_items_tracked, top_k)),
    )
    return (
        positions.filter(F.col("ssvid").isNotNull())
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_reports"))
        .select(F.inline("frequent").alias("ssvid", "reports"), "total_reports")
        .filter(F.col("reports") >= cutoff * F.col("total_reports"))
    )
