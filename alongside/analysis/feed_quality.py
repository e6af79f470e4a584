"""Data quality checks for position feed errors that disrupt real encounters or create false ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.blocks import blocks_containing, blocks_covering
from alongside.functions.geo import haversine_km, knots
from alongside.functions.times import seconds_between
from alongside.operators.medians import median_by
from alongside.operators.ordered import with_adjacent_rows, with_hour
from alongside.operators.positions import MAX_PLAUSIBLE_KNOTS
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize


def summarize_segments(reports: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Return one summary row per segment, flagging candidates for the bad-segment list.

    `is_short`: the segment has fewer than `min_timestamps` distinct timestamps. `is_overlapping`: its time range
    overlaps a segment from the same transmitter that has more distinct timestamps.
    """
    segments = materialize(
        reports.groupBy("seg_id").agg(
            F.min("ssvid").alias("ssvid"),
            F.count("*").alias("reports"),
            F.count_distinct("ts").alias("instants"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return segments.join(_max_overlapping_instants(segments), "seg_id", "left").select(
        *segments.columns,
        (F.col("instants") < min_timestamps).alias("is_short"),
        (F.col("largest") > F.col("instants")).eqNullSafe(True).alias("is_overlapping"),
    )


def _max_overlapping_instants(segments: DataFrame) -> DataFrame:
    """For each segment, return the maximum `instants` among overlapping segments from the same transmitter.

    Factory-default transmitter ids have too many segments for a pairwise self-join. Two time ranges overlap
    when one contains the other's start, i.e. when one of the blocks covering it contains that start. It is
    therefore enough to compute the maximum per block and role (covering a range or containing a start).
    """
    start_ms = F.unix_millis("first_ts")
    end_ms = F.unix_millis("last_ts")
    num_levels = (
        (segments.agg(F.max(end_ms - start_ms)).first()[0] or 0) + 1
    ).bit_length()
    blocks_by_role = F.array(
        blocks_covering(start_ms, end_ms, num_levels),
        blocks_containing(start_ms, num_levels),
    )
    blocks = (
        segments.filter(F.col("ssvid").isNotNull())
        .select(
            "seg_id",
            "ssvid",
            "instants",
            F.posexplode(blocks_by_role).alias("role", "blocks"),
        )
        .select("seg_id", "ssvid", "instants", "role", F.inline("blocks"))
    )
    block_keys = ["ssvid", "level", "index"]
    opposite_role_max = blocks.groupBy(
        *block_keys, (1 - F.col("role")).alias("role")
    ).agg(F.max("instants").alias("largest"))
    overlaps = blocks.join(
        allow_skew_split(opposite_role_max).hint("merge"), [*block_keys, "role"]
    )
    return overlaps.groupBy("seg_id").agg(F.max("largest").alias("largest"))


def find_jumps(
    fixes: DataFrame, min_km: float = 1, max_knots: float = MAX_PLAUSIBLE_KNOTS
) -> DataFrame:
    """Find legs between consecutive fixes of a segment that exceed both `min_km` and `max_knots`.

    `is_spike` is true if the next leg is also a jump, which suggests a single outlier rather than a relocation.
    """

    def measure_leg(start_prefix: str, end_prefix: str) -> tuple[Column, Column]:
        distance_km = haversine_km(
            f"{start_prefix}lat",
            f"{start_prefix}lon",
            f"{end_prefix}lat",
            f"{end_prefix}lon",
        )
        return distance_km, knots(
            distance_km, seconds_between(f"{start_prefix}ts", f"{end_prefix}ts")
        )

    def is_jump(distance_km: Column, implied_knots: Column) -> Column:
        return ((distance_km > min_km) & (implied_knots > max_knots)).eqNullSafe(True)

    distance_km, implied_knots = measure_leg("previous.", "")
    return (
        with_adjacent_rows(fixes, "seg_id", ["lat", "lon"])
        .filter(is_jump(distance_km, implied_knots))
        .select(
            "seg_id",
            "ts",
            F.col("previous.ts").alias("previous_ts"),
            distance_km.alias("distance_km"),
            implied_knots.alias("implied_knots"),
            is_jump(*measure_leg("", "next.")).alias("is_spike"),
        )
    )


def find_shared_transmitters(reports: DataFrame, min_km: float = 100) -> DataFrame:
    """Find transmitter ids that report distant positions within one clock hour, indicating use by multiple vessels.

    Each segment's first position in the hour is compared with that of the segment with the most reports that hour.
    """
    transmitter_hour_keys = ["ssvid", "hour"]
    first_positions = materialize(
        with_hour(reports.filter(F.col("ssvid").isNotNull()))
        .groupBy(*transmitter_hour_keys, "seg_id")
        .agg(
            (-F.count("*")).alias("busiest_first"),
            F.min(F.struct("ts", "lat", "lon")).alias("place"),
        )
    )
    reference_positions = first_positions.groupBy(*transmitter_hour_keys).agg(
        F.min(F.struct("busiest_first", "seg_id", "place"))["place"].alias("leader")
    )
    distance_km = haversine_km("leader.lat", "leader.lon", "place.lat", "place.lon")
    return (
        first_positions.join(
            allow_skew_split(reference_positions), transmitter_hour_keys
        )
        .groupBy(*transmitter_hour_keys)
        .agg(F.count("*").alias("segments"), F.max(distance_km).alias("distance_km"))
        .groupBy("ssvid")
        .agg(
            F.count("*").alias("active_hours"),
            F.count_if(F.col("distance_km") > min_km).alias("conflict_hours"),
            F.max("segments").alias("peak_segments"),
            F.max("distance_km").alias("max_distance_km"),
        )
        .filter(F.col("conflict_hours") > 0)
    )


def summarize_reception(
    reports: DataFrame, late_threshold_hours: float = 6
) -> DataFrame:
    """Summarise report volume and latency per 1-degree cell and receiver type, with an '(all)' subtotal per cell."""
    keys = ["lat_cell", "lon_cell", "receiver"]
    report_delays = reports.select(
        F.floor("lat").cast("int").alias("lat_cell"),
        F.floor("lon").cast("int").alias("lon_cell"),
        F.explode(
            F.array(F.coalesce("receiver_type", F.lit("(unknown)")), F.lit("(all)"))
        ).alias("receiver"),
        "seg_id",
        seconds_between("ts", "received_at").alias("delay"),
    )
    totals = report_delays.groupBy(*keys).agg(
        F.count("*").alias("reports"),
        F.count_distinct("seg_id").alias("segments"),
        F.count_if(F.col("delay") > late_threshold_hours * 3600).alias("late_reports"),
    )
    medians = median_by(report_delays.withColumn("count", F.lit(1)), keys, "delay")
    return totals.join(medians, keys, "left").select(
        *keys,
        "reports",
        "segments",
        F.col("median").alias("median_delay_seconds"),
        "late_reports",
    )
