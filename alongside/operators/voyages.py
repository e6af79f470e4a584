"""Build vessel tracks and detect port visits, loitering events and transmission gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.blocks import blocks_containing, blocks_covering
from alongside.functions.geo import cartesian_km, haversine_km
from alongside.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    period_index,
    seconds_between,
)
from alongside.operators.merging import explode_sides
from alongside.operators.ordered import (
    HOUR_KEYS,
    as_of_join,
    aggregate_label_runs,
    with_adjacent_rows,
    with_hour,
)
from alongside.operators.skew import allow_skew_split
from alongside.operators.spatial import (
    as_near,
    cell_key_of,
    cell_size_km,
    join_within,
    explode_to_nearby_cells,
)
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize

# 2 ** 22 days cover every year that a timestamp literal can express.
DAY_LEVELS = 22


def deduplicate_segment_map(segment_map: DataFrame) -> DataFrame:
    """Return one vessel per assigned segment, keeping the lowest vessel id if there are several."""
    assigned = segment_map.filter(F.col("vessel_id").isNotNull())
    return assigned.groupBy("seg_id").agg(F.min("vessel_id").alias("vessel_id"))


def build_vessel_tracks(
    fixes: DataFrame, segment_map: DataFrame, bad_segments: DataFrame
) -> DataFrame:
    """Build tracks with one fix per vessel and timestamp, excluding bad segments. Ties go to the lowest segment id.

    Returns vessel_id, day, hour, ts, seg_id, lat, lon and speed, partitioned by vessel and hour.
    """
    valid_segments = allow_skew_split(
        deduplicate_segment_map(segment_map).join(bad_segments, "seg_id", "left_anti")
    )
    dedup_window = Window.partitionBy("vessel_id", *HOUR_KEYS).orderBy("ts", "seg_id")
    return (
        with_hour(fixes)
        .join(valid_segments, "seg_id")
        .withColumn("repeated", F.lag("ts").over(dedup_window).eqNullSafe(F.col("ts")))
        .filter(~F.col("repeated"))
        .select("vessel_id", *HOUR_KEYS, "ts", "seg_id", "lat", "lon", "speed")
    )


def with_steps(tracks: DataFrame) -> DataFrame:
    """Add the vessel's `previous` row, and the distance (`step_km`) and elapsed time (`step_seconds`) from it."""
    return with_adjacent_rows(
        tracks, "vessel_id", ["seg_id", "lat", "lon"]
    ).withColumns(
        {
            "step_km": haversine_km("previous.lat", "previous.lon", "lat", "lon"),
            "step_seconds": seconds_between("previous.ts", "ts"),
        }
    )


def port_visits(
    tracks: DataFrame, ports: DataFrame, radius_km: float = 3, min_minutes: float = 60
) -> DataFrame:
    """Detect port visits: runs of a vessel's consecutive fixes with the same nearest port within `radius_km`.

    A transmission gap does not end a visit, since transmitters are often switched off in port.
    A single fix elsewhere does.
    """
    nearest_port_id = F.min(F.struct("distance_km", "near_port_id"))["near_port_id"]
    labeled_fixes = (
        _join_ports(tracks, ports, radius_km)
        .groupBy("vessel_id", *HOUR_KEYS, "ts")
        .agg(nearest_port_id.alias("port_id"))
    )
    return (
        aggregate_label_runs(labeled_fixes, "vessel_id", "port_id")
        .filter(micros_between("start_time", "end_time") >= min_minutes * MINUTE)
        .select(
            "vessel_id",
            F.col("start_time").alias("entry_time"),
            F.col("end_time").alias("exit_time"),
            "port_id",
            F.col("rows").alias("fixes"),
        )
    )


def detect_loitering(
    tracks: DataFrame,
    ports: DataFrame,
    max_knots: float = 2,
    min_port_km: float = 10,
    min_minutes: float = 120,
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Detect intervals in which a vessel moves slowly, far from any port, with no long transmission gap."""
    is_far_from_ports = F.bool_and(
        F.col("distance_km").isNull() | (F.col("distance_km") >= min_port_km)
    )
    labeled_fixes = (
        _join_ports(tracks, ports, min_port_km)
        .groupBy("vessel_id", *HOUR_KEYS, "ts", "lat", "lon", "speed")
        .agg(
            F.when((F.col("speed") < max_knots) & is_far_from_ports, True).alias("idle")
        )
    )
    lon_radians = F.radians("lon")
    sum_cols = {
        "lat": F.col("lat"),
        "sin": F.sin(lon_radians),
        "cos": F.cos(lon_radians),
        "speed": F.col("speed"),
    }
    return (
        aggregate_label_runs(
            labeled_fixes,
            "vessel_id",
            "idle",
            sum_cols,
            break_after=max_gap_minutes * MINUTE,
        )
        .filter(micros_between("start_time", "end_time") >= min_minutes * MINUTE)
        .select(
            "vessel_id",
            "start_time",
            "end_time",
            F.col("rows").alias("fixes"),
            (F.col("lat") / F.col("rows")).alias("mean_latitude"),
            F.degrees(F.atan2("sin", "cos")).alias("mean_longitude"),
            (F.col("speed") / F.col("rows")).alias("mean_speed"),
        )
    )


def detect_transmission_gaps(tracks: DataFrame, min_hours: float = 4) -> DataFrame:
    """Return each vessel's transmission gaps of at least `min_hours`, with start and end times and positions."""
    return (
        with_steps(tracks)
        .filter(micros_between("previous.ts", "ts") >= min_hours * HOUR)
        .select(
            "vessel_id",
            F.col("previous.ts").alias("off_time"),
            F.col("ts").alias("on_time"),
            F.col("previous.lat").alias("off_lat"),
            F.col("previous.lon").alias("off_lon"),
            F.col("lat").alias("on_lat"),
            F.col("lon").alias("on_lon"),
            (F.col("step_seconds") / 3600).alias("gap_hours"),
            F.col("step_km").alias("distance_km"),
            (F.col("seg_id") != F.col("previous.seg_id")).alias("new_segment"),
        )
    )


def find_overlapping_gaps(
    gaps: DataFrame, radius_km: float = 10, min_minutes: float = 120
) -> DataFrame:
    """Find pairs of different vessels' transmission gaps that overlap in time and both start and end close together.

    Two gaps overlap when the later one starts during the earlier one. This range join uses day blocks and the
    cells of both endpoints as join keys, so gaps at one busy location on different days are never compared.
    """
    gaps = materialize(
        gaps.select(
            "vessel_id", "off_time", "on_time", "off_lat", "off_lon", "on_lat", "on_lon"
        )
    )
    size_km = cell_size_km(radius_km, cell_radii=3)
    endpoints = {
        f"{prefix}_cell": cartesian_km(f"{prefix}_lat", f"{prefix}_lon")
        for prefix in ("off", "on")
    }
    off_day = period_index("off_time", DAY)
    on_day = period_index("on_time", DAY)

    earlier = gaps.withColumn(
        "block", F.explode(blocks_covering(off_day, on_day, DAY_LEVELS))
    )
    for name, point in endpoints.items():
        earlier = (
            explode_to_nearby_cells(earlier, point, radius_km, size_km)
            .drop("overhang")
            .withColumnRenamed("cell", name)
        )
    later = gaps.withColumns(
        {name: cell_key_of(point, size_km) for name, point in endpoints.items()}
    )
    later = later.withColumn("block", F.explode(blocks_containing(off_day, DAY_LEVELS)))

    join_keys = [*endpoints, "block"]
    gap_keys = [
        F.struct(
            [F.col(prefix + name).alias(name) for name in ("vessel_id", "off_time")]
        )
        for prefix in ("", "near_")
    ]
    first = F.least(*gap_keys)
    second = F.greatest(*gap_keys)
    starts_first = (F.col("off_time") < F.col("near_off_time")) | (
        (F.col("off_time") == F.col("near_off_time"))
        & (F.col("vessel_id") < F.col("near_vessel_id"))
    )
    return (
        earlier.join(as_near(later, join_keys).hint("merge"), join_keys)
        .filter(starts_first & (F.col("vessel_id") != F.col("near_vessel_id")))
        .select(
            first["vessel_id"].alias("vessel_1_id"),
            second["vessel_id"].alias("vessel_2_id"),
            first["off_time"].alias("off_time_1"),
            second["off_time"].alias("off_time_2"),
            (
                micros_between("near_off_time", F.least("on_time", "near_on_time"))
                / MINUTE
            ).alias("overlap_minutes"),
            haversine_km("off_lat", "off_lon", "near_off_lat", "near_off_lon").alias(
                "off_distance_km"
            ),
            haversine_km("on_lat", "on_lon", "near_on_lat", "near_on_lon").alias(
                "on_distance_km"
            ),
        )
        .filter(F.col("overlap_minutes") >= min_minutes)
        .filter(F.greatest("off_distance_km", "on_distance_km") <= radius_km)
    )


def with_voyage_ports(encounters: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the previous port departure and next port arrival for each vessel in an encounter."""
    sides = materialize(
        explode_sides(encounters).select(
            *ENCOUNTER_KEY, "side", "encounter_id", "vessel_id", "end_time"
        )
    )
    visits = materialize(visits)

    def lookup_visit(
        as_of_col: str,
        visit_time_col: str,
        port_alias: str,
        time_alias: str,
        forward: bool,
    ) -> DataFrame:
        record = F.struct(
            F.col("port_id").alias(port_alias), F.col(visit_time_col).alias(time_alias)
        )
        records = visits.select(
            "vessel_id", F.col(visit_time_col).alias("ts"), record.alias("record")
        )
        joined = as_of_join(
            sides.withColumn("ts", F.col(as_of_col)),
            records,
            "vessel_id",
            forward=forward,
        )
        return joined.select("vessel_id", F.col("ts").alias(as_of_col), "record.*")

    departures = lookup_visit(
        "start_time", "exit_time", "from_port_id", "departed_at", forward=False
    )
    arrivals = lookup_visit(
        "end_time", "entry_time", "to_port_id", "arrived_at", forward=True
    )
    return (
        sides.join(departures, ["vessel_id", "start_time"], "left")
        .join(arrivals, ["vessel_id", "end_time"], "left")
        .select(
            *ENCOUNTER_KEY,
            "side",
            "encounter_id",
            "from_port_id",
            "departed_at",
            "to_port_id",
            "arrived_at",
        )
    )


def _join_ports(tracks: DataFrame, ports: DataFrame, radius_km: float) -> DataFrame:
    """Left join each fix to all ports within the radius. Co-located ports are deduplicated to the lowest id."""
    unique_ports = ports.groupBy("lat", "lon").agg(F.min("port_id").alias("port_id"))
    return join_within(tracks, unique_ports, radius_km, how="left")
