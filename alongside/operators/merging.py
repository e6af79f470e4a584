"""Merge raw segment-level encounters into one row per encounter between two vessels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import circular_mean, gridcode, normalized_gridcode
from alongside.functions.ids import encounter_id
from alongside.functions.times import HOUR, MINUTE, micros_between, seconds_between
from alongside.operators.intervals import with_sessions, with_sessions_single_shuffle
from alongside.operators.medians import medians_by
from alongside.operators.skew import find_hot_keys, allow_skew_split
from alongside.schemas import ENCOUNTERS
from alongside.sources.scratch import materialize

# Key columns for an unordered vessel pair, smaller id first.
PAIR_KEYS = ("low_id", "high_id")
# Many ships sharing a vessel id can create an unbounded session. Above this row count, medians are computed across tasks.
MAX_SESSION_ROWS = 200_000

_SESSION_KEYS = [*PAIR_KEYS, "session"]
_MEDIAN_COLUMNS = ["median_distance_km", "median_speed_knots"]


@dataclass(frozen=True)
class MergeConfig:
    """Settings for filtering and merging raw encounters."""

    #: A gap of at least this length separates two encounters.
    gap_hours: float = 4
    #: Minimum encounter duration. None disables the filter.
    min_minutes: float | None = None
    min_port_distance_km: float = 10
    #: Look up cells by `normalized_gridcode`, which keeps encounters on the equator and at longitudes 0 and 180.
    normalize_gridcodes: bool = False
    #: Apply SQL NOT IN semantics to the bad-segment list: a null in the list rejects every segment.
    null_rejects_all: bool = False
    #: Prefix for the id's hash input, to avoid id collisions between products.
    id_prefix: str = ""

    def __post_init__(self) -> None:
        if self.gap_hours < 0:
            raise ValueError("the gap must not be negative")

    @property
    def gap(self) -> int:
        """The gap in microseconds."""
        return math.ceil(self.gap_hours * HOUR)

    def gridcode(self) -> Column:
        """Return the join key for a raw encounter's grid cell."""
        gridcode_fn = normalized_gridcode if self.normalize_gridcodes else gridcode
        return gridcode_fn("mean_latitude", "mean_longitude")


def filter_eligible_encounters(
    raw_encounters: DataFrame,
    segment_map: DataFrame,
    measures: DataFrame,
    bad_segments: DataFrame | None = None,
    config: MergeConfig = MergeConfig(),
) -> DataFrame:
    """Keep raw encounters at sea and away from port, adding `vessel_1_id`, `vessel_2_id`, `gridcode` and `copies`.

    Drops rows with a bad or unmapped segment, or in a cell without measures. A row counts once per combination
    of its two segments' map entries. Distinct vessels produce separate rows, while duplicate entries only
    increase `copies`, so duplicates in the map cannot cause join fan-out.
    """
    mapped_segments = segment_map.filter(F.col("vessel_id").isNotNull())
    if bad_segments is not None:
        # Filter bad segments out of the map to avoid two joins on the much larger raw table.
        mapped_segments = mapped_segments.join(bad_segments, "seg_id", "left_anti")
        if (
            config.null_rejects_all
            and not bad_segments.filter(F.col("seg_id").isNull()).isEmpty()
        ):
            mapped_segments = mapped_segments.limit(0)
    vessel_lookup = allow_skew_split(
        mapped_segments.groupBy("seg_id", "vessel_id").count()
    )
    is_away_from_port = (
        F.col("distance_from_port_m") >= config.min_port_distance_km * 1000
    )
    offshore_cells = measures.filter(
        is_away_from_port & (F.col("distance_from_shore_m") > 0)
    ).select("gridcode")
    return (
        raw_encounters.withColumn("gridcode", config.gridcode())
        .join(offshore_cells, "gridcode")
        .join(
            vessel_lookup.toDF("vessel_1_seg_id", "vessel_1_id", "entries_1"),
            "vessel_1_seg_id",
        )
        .join(
            vessel_lookup.toDF("vessel_2_seg_id", "vessel_2_id", "entries_2"),
            "vessel_2_seg_id",
        )
        .withColumn("copies", F.col("entries_1") * F.col("entries_2"))
        .select(
            *raw_encounters.columns, "vessel_1_id", "vessel_2_id", "gridcode", "copies"
        )
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return df.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def with_pair_keys(df: DataFrame) -> DataFrame:
    """Add the `PAIR_KEYS` columns."""
    id_columns = ("vessel_1_id", "vessel_2_id")
    return df.withColumns(
        {"low_id": F.least(*id_columns), "high_id": F.greatest(*id_columns)}
    )


def merge_encounters(
    eligible: DataFrame, config: MergeConfig = MergeConfig()
) -> DataFrame:
    """Merge each vessel pair's eligible raw encounters across days, segments and both directions.

    Means are weighted by duration, and medians are medians of the per-row medians. An encounter is usually
    recorded from both sides, so the summed point counts are about twice those of one side.

    Each pair's rows are shuffled once and merged in one task, unless a small sample identifies the pair as a hot
    key. Sampling only affects the execution strategy. `eligible` is materialized to avoid recomputation.
    """
    weighted = (
        eligible
        if "copies" in eligible.columns
        else eligible.withColumn("copies", F.lit(1))
    )
    keyed = with_pair_keys(
        materialize(weighted.drop("encounter_id", "gridcode"), codec="zstd")
    )
    hot_keys = materialize(find_hot_keys(keyed, PAIR_KEYS, MAX_SESSION_ROWS))
    encounters = _merge_unskewed_pairs(
        keyed.join(hot_keys, list(PAIR_KEYS), "left_anti"), config.gap
    )
    if not hot_keys.isEmpty():
        encounters = encounters.unionByName(
            _merge_skewed_pairs(
                keyed.join(hot_keys, list(PAIR_KEYS), "left_semi"), config.gap
            )
        )

    first_seg_ids = F.col("vessel_1_seg_ids")[0], F.col("vessel_2_seg_ids")[0]
    return (
        filter_by_min_duration(encounters, config)
        .withColumn(
            "encounter_id", encounter_id(*first_seg_ids, "start_time", config.id_prefix)
        )
        .withColumnsRenamed({"low_id": "vessel_1_id", "high_id": "vessel_2_id"})
        .select(ENCOUNTERS.names)
    )


def filter_by_min_duration(encounters: DataFrame, config: MergeConfig) -> DataFrame:
    """Drop encounters shorter than the minimum duration, if one is configured."""
    if config.min_minutes is None:
        return encounters
    return encounters.filter(
        micros_between("start_time", "end_time") >= config.min_minutes * MINUTE
    )


def explode_sides(encounters: DataFrame) -> DataFrame:
    """Explode each encounter into two rows, with `side` and its `vessel_id`, `seg_ids` and `other_vessel_id`."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"vessel_{side}_id").alias("vessel_id"),
            F.col(f"vessel_{other_side}_id").alias("other_vessel_id"),
        )
        for side, other_side in ((1, 2), (2, 1))
    ]
    seg_ids = F.when(F.col("side") == 1, F.col("vessel_1_seg_ids")).otherwise(
        F.col("vessel_2_seg_ids")
    )
    return encounters.select("*", F.inline(F.array(*side_structs))).withColumn(
        "seg_ids", seg_ids
    )


def drop_self_encounters(encounters: DataFrame) -> DataFrame:
    """Drop encounters between two segments of the same vessel."""
    return encounters.filter(F.col("vessel_1_id") != F.col("vessel_2_id"))


def _merge_unskewed_pairs(df: DataFrame, gap: int) -> DataFrame:
    medians = [
        F.percentile(name, 0.5, F.col("copies")).alias(name) for name in _MEDIAN_COLUMNS
    ]
    return (
        with_sessions_single_shuffle(df, PAIR_KEYS, gap)
        .groupBy(_SESSION_KEYS)
        .agg(*_encounter_aggregates(), *medians)
    )


def _merge_skewed_pairs(df: DataFrame, gap: int) -> DataFrame:
    """Merge hot pairs by computing sessions and joining them back, so no task collects a whole pair or session."""
    df, largest_session_rows = with_sessions(df, PAIR_KEYS, gap)
    within_limit = F.col("session_rows") <= MAX_SESSION_ROWS
    medians = [
        F.percentile(F.when(within_limit, F.col(name)), 0.5, F.col("copies")).alias(
            name
        )
        for name in _MEDIAN_COLUMNS
    ]
    encounters = df.groupBy(_SESSION_KEYS).agg(*_encounter_aggregates(), *medians)
    if largest_session_rows <= MAX_SESSION_ROWS:
        return encounters
    large_session_medians = medians_by(
        df.filter(~within_limit), _SESSION_KEYS, _MEDIAN_COLUMNS, F.col("copies")
    )
    encounters = encounters.join(
        large_session_medians.select(
            *_SESSION_KEYS, F.struct(_MEDIAN_COLUMNS).alias("huge")
        ),
        _SESSION_KEYS,
        "left",
    )
    return encounters.withColumns(
        {name: F.coalesce(name, f"huge.{name}") for name in _MEDIAN_COLUMNS}
    ).drop("huge")


def _encounter_aggregates() -> list[Column]:
    """Build all encounter aggregates except medians. Ties for the start and end rows are broken deterministically."""
    copies = F.col("copies")
    weight = seconds_between("start_time", "end_time") * copies
    id_columns = ("vessel_1_id", "vessel_1_seg_id", "vessel_2_id", "vessel_2_seg_id")
    sort_columns = (
        "start_time",
        "end_time",
        *id_columns,
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
    )
    start_row = F.min(F.struct(*sort_columns))
    end_row = F.min(
        F.struct((-F.unix_micros("end_time")).alias("latest_first"), *sort_columns)
    )
    return [
        *[
            start_row[name].alias(name)
            for name in ("start_time", "start_lat", "start_lon")
        ],
        *[end_row[name].alias(name) for name in ("end_time", "end_lat", "end_lon")],
        (
            F.sum(weight * F.col("mean_latitude"))
            / F.greatest(F.sum(weight), F.lit(1.0))
        ).alias("mean_latitude"),
        circular_mean("mean_longitude", weight).alias("mean_longitude"),
        *[
            F.sort_array(F.collect_set(_value_for_vessel(n, "seg_id"))).alias(
                f"vessel_{n}_seg_ids"
            )
            for n in (1, 2)
        ],
        *[
            F.sum(_value_for_vessel(n, "point_count") * copies).alias(
                f"vessel_{n}_point_count"
            )
            for n in (1, 2)
        ],
    ]


def _value_for_vessel(side: int, field: str) -> Column:
    """Return `field` for the merged encounter's vessel 1 or 2, regardless of the vessel order in the raw row."""
    is_swapped = F.col("vessel_1_id") == F.col("high_id")
    value = F.col(f"vessel_{side}_{field}")
    swapped_value = F.col(f"vessel_{3 - side}_{field}")
    return F.when(is_swapped, swapped_value).otherwise(value)
