"""Build and aggregate *events*: one row per encounter and vessel, with both vessels' point-in-time registry data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.times import utc_month, whole_minutes
from alongside.operators.merging import explode_sides
from alongside.operators.ordered import as_of_join
from alongside.schemas import (
    ENCOUNTERS,
    INT,
    TEXT,
    VESSEL_REGISTRY,
    optional,
    required,
    schema_of,
)
from alongside.sources.scratch import materialize

_PASSTHROUGH_COLUMNS = (
    "encounter_id",
    "end_time",
    "mean_latitude",
    "mean_longitude",
    "median_speed_knots",
)

EVENTS_SCHEMA = schema_of(
    required("vessel_id", TEXT, "The vessel that the event concerns."),
    required("other_vessel_id", TEXT, "The vessel that it met."),
    ENCOUNTERS["start_time"],
    required("side", INT, "1 or 2: which vessel of the encounter this is."),
    *[ENCOUNTERS[name] for name in _PASSTHROUGH_COLUMNS],
    *[VESSEL_REGISTRY[name] for name in ("shipname", "flag", "vessel_class")],
    optional("other_shipname", TEXT, "Name of the other vessel."),
    optional("other_flag", TEXT, "Country code of the other vessel."),
    optional("other_class", TEXT, "Kind of the other vessel."),
)


def to_events(encounters: DataFrame, registry: DataFrame) -> DataFrame:
    """Return two events per encounter, enriched with the registry records as of its start time.

    Ties on `valid_from` are broken by the highest `record_id`. Flags are trimmed and upper-cased.
    """
    sides = materialize(
        explode_sides(encounters).select(
            "vessel_id", "other_vessel_id", "start_time", "side", *_PASSTHROUGH_COLUMNS
        )
    )
    normalized_flag = F.nullif(F.upper(F.trim("flag")), F.lit(""))
    records = registry.select(
        "vessel_id",
        F.col("valid_from").alias("ts"),
        F.struct(
            "record_id", "shipname", normalized_flag.alias("flag"), "vessel_class"
        ).alias("record"),
    )
    identities = as_of_join(
        sides.withColumnRenamed("start_time", "ts"), records, "vessel_id"
    ).select(
        "vessel_id",
        F.col("ts").alias("start_time"),
        "record.shipname",
        "record.flag",
        "record.vessel_class",
    )
    other_identities = identities.toDF(
        "other_vessel_id", "start_time", "other_shipname", "other_flag", "other_class"
    )
    return (
        sides.join(identities, ["vessel_id", "start_time"], "left")
        .join(other_identities, ["other_vessel_id", "start_time"], "left")
        .select(EVENTS_SCHEMA.names)
    )


def rank_carriers(
    events: DataFrame, top_n: int = 10, max_knots: float = 2
) -> DataFrame:
    """Return each month's top carriers by time in low-speed encounters with fishing vessels (likely transshipment)."""
    rank_window = Window.partitionBy("start_month").orderBy(
        F.desc("total_minutes"), "vessel_id"
    )
    totals = (
        events.filter(
            (F.col("vessel_class") == "carrier") & (F.col("other_class") == "fishing")
        )
        .filter(F.col("median_speed_knots") < max_knots)
        .groupBy(utc_month("start_time").alias("start_month"), "vessel_id")
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct("other_vessel_id").alias("fishing_vessels"),
            F.sum(whole_minutes()).alias("total_minutes"),
            F.count_if(F.col("flag") != F.col("other_flag")).alias(
                "foreign_encounters"
            ),
        )
    )
    rank = F.row_number().over(rank_window).alias("carrier_rank")
    return totals.select("start_month", rank, *totals.columns[1:]).filter(
        F.col("carrier_rank") <= top_n
    )


def cross_tabulate(events: DataFrame) -> DataFrame:
    """Cross-tabulate events by flag and by class, with '(all)' subtotals. Each encounter counts once per side."""

    def build_dimension(name: str, own_col: str, other_col: str) -> Column:
        values = [
            F.coalesce(column, F.lit("(unknown)")) for column in (own_col, other_col)
        ]
        return F.struct(
            F.lit(name).alias("dimension"),
            values[0].alias("own_value"),
            values[1].alias("other_value"),
        )

    dimensions = F.array(
        build_dimension("flag", "flag", "other_flag"),
        build_dimension("class", "vessel_class", "other_class"),
    )
    keys = ["dimension", "own_value", "other_value"]
    grouping_sets = [
        keys,
        ["dimension", "own_value"],
        ["dimension", "other_value"],
        ["dimension"],
    ]
    return (
        events.filter(F.col("vessel_id") != F.col("other_vessel_id"))
        .select("vessel_id", whole_minutes().alias("minutes"), F.inline(dimensions))
        .groupingSets(grouping_sets, *keys)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("vessel_id").alias("vessels"),
            F.sum("minutes").alias("total_minutes"),
        )
        .fillna("(all)")
    )
