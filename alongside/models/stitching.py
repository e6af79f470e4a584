"""Infer from movement which segments belong to the same vessel.

A transmitter id is not enough, as many vessels share factory defaults and some change ids. Each segment is first
linked to the segment of the same transmitter that follows it most closely in time and space, across a gap of any
duration and any feasible distance. The remaining endpoints are then matched regardless of transmitter, where dead
reckoning connects them and no competing link has a similar cost.

The result is identical to scoring every pair. An initial scan of each endpoint's neighbours in time only gives an
upper bound on the cost of relevant links, and all pairs within that bound are then searched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import (
    EARTH_RADIUS_KM,
    MIN_PARALLEL_SCALE,
    SECONDS_PER_DEGREE_AT_ONE_KNOT,
    cartesian_km,
    dead_reckon,
    haversine_km,
    knots,
)
from alongside.functions.times import HOUR, micros_between
from alongside.graph.components import connected_components
from alongside.operators.boxes import AXES, vector_length
from alongside.operators.ranking import with_rank
from alongside.operators.skew import allow_skew_split
from alongside.operators.spatial import as_near, explode_to_nearby_cells
from alongside.operators.voyages import deduplicate_segment_map
from alongside.sources.scratch import IterationState, keeps_only_result, materialize

# Endpoints are sorted by time within grid cells of each of these sizes, from a berth to larger than the globe.
SEARCH_RADII_KM = tuple(0.004 * 4**step for step in range(13))
# The next six constants only tune how work is split between search stages. They do not affect the result.
# Transmitters with up to this many endpoints have fewer pairs than index entries, so they are self-joined directly.
MAX_PAIRWISE_ENDPOINTS = 128
# Range join bucket size: a scan cursor is replicated once per bucket of index positions, not once per position.
INITIAL_SCAN_SIZE = 16
# The number of index rows read by the first scan, and the factor by which each later scan grows.
FOLLOWERS = 6
SCAN_GROWTH_FACTOR = 8
# Cell sizes used in dense areas to find the competing links that rule out a transmitter switch.
DENSE_SEARCH_RADII_KM = SEARCH_RADII_KM[3:8]
# The longest dead-reckoned track is split into this many time slots.
TRACK_SLOTS = 32

# Cost bounds are widened by this much so that floating-point error cannot drop a link.
COST_TOLERANCE = 1e-6
KM_PER_KNOT_HOUR = EARTH_RADIUS_KM * math.radians(3600 / SECONDS_PER_DEGREE_AT_ONE_KNOT)
END = ["seg_id", "looks"]
PAIR = ["seg_id", "near_seg_id"]


@dataclass(frozen=True)
class StitchingConfig:
    #: Maximum implied speed of a link, after allowing for a position error of `position_noise_km`.
    max_knots: float = 30
    position_noise_km: float = 1.0
    #: A same-transmitter link costs its distance plus this penalty per hour of gap.
    km_per_silent_hour: float = 5
    #: A transmitter switch costs the dead-reckoning error in kilometres, plus these penalties per hour of gap
    #: and per knot of velocity change.
    km_per_switch_hour: float = 0.25
    km_per_knot: float = 0.5
    #: Movement is the only evidence for a switch, so its cost is capped. Every other link of its two endpoints,
    #: even to an already linked segment, must cost more than twice as much plus the margin.
    max_switch_cost: float = 20
    rival_margin: float = 4


def get_segment_endpoints(reports: DataFrame) -> DataFrame:
    """Return each segment's last report (`looks` = 1, links forward in time) and first report (-1, backward)."""
    state = F.struct("ts", "lat", "lon", "speed", "course")
    endpoints_by_direction = F.create_map(
        F.lit(1), F.max(state), F.lit(-1), F.min(state)
    )
    return (
        reports.groupBy("seg_id")
        .agg(F.min("ssvid").alias("ssvid"), endpoints_by_direction.alias("ends"))
        .select("seg_id", "ssvid", F.explode("ends").alias("looks", "state"))
        .select("seg_id", "ssvid", "looks", "state.*")
    )


def link_segments(
    ends: DataFrame, stitching: StitchingConfig = StitchingConfig()
) -> DataFrame:
    """Return (previous_seg_id, seg_id, gap_hours, gap_km) for segments that are each other's lowest-cost match."""
    # The search replicates each endpoint many times. Use compact surrogate keys, in id order to preserve tie-breaking.
    sorted_ids = ends.select(F.col("seg_id").alias("name")).distinct().orderBy("name")
    id_map = materialize(
        sorted_ids.withColumn("seg_id", F.monotonically_increasing_id())
    )
    ends = materialize(
        ends.withColumnRenamed("seg_id", "name").join(id_map, "name").drop("name")
    )

    ssvid_links = _select_mutual_best_links(
        candidate_links(ends.filter(F.col("ssvid").isNotNull()), ["ssvid"], stitching),
        F.lit(True),
    )
    links = (
        ssvid_links.unionByName(_find_switch_links(ends, ssvid_links, stitching))
        .join(id_map, "seg_id")
        .join(as_near(id_map), "near_seg_id")
    )
    return links.selectExpr(
        "name AS previous_seg_id", "near_name AS seg_id", "gap_hours", "gap_km"
    )


@keeps_only_result
def candidate_links(
    ends: DataFrame, by: Sequence[str], stitching: StitchingConfig = StitchingConfig()
) -> DataFrame:
    """Return candidate links within each `by` group, including every endpoint's cheapest by distance and time gap."""
    cost = F.col("gap_km") + F.col("gap_hours") * stitching.km_per_silent_hour
    grouped = ends.withColumn("group", F.xxhash64(F.lit(0), *by))
    size_flags = grouped.groupBy("group").agg(
        (F.count("*") <= MAX_PAIRWISE_ENDPOINTS).alias("few")
    )
    grouped = materialize(grouped.join(allow_skew_split(size_flags), "group"))
    pairs = grouped.filter("few AND looks = 1").join(
        as_near(grouped.filter("few AND looks = -1"), ["group"]), "group"
    )
    links = _score_feasible_links(pairs, cost, stitching)
    large_groups = grouped.filter("NOT few").select(ends.columns)
    return (
        links
        if large_groups.isEmpty()
        else links.unionByName(_scan_candidate_links(large_groups, by, cost, stitching))
    )


def _scan_candidate_links(
    ends: DataFrame, by: Sequence[str], cost: Column, stitching: StitchingConfig
) -> DataFrame:
    """Compute `candidate_links` for groups of any size using an index scan.

    Each endpoint scans its cells in growing batches, until the cell is exhausted or the remaining rows must cost
    more than the endpoint's best link. Work in a busy harbour therefore scales with the number of vessels.
    """
    index = _lines(ends, by, SEARCH_RADII_KM)
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + FOLLOWERS))
    initial_pairs = index.filter("looks = 1").select(
        *END, "cell", next_ranks.alias("rank")
    )
    initial_pairs = initial_pairs.join(
        as_near(index.filter("looks = -1"), ["cell", "rank"]), ["cell", "rank"]
    )

    # Each scale only has to cover pairs that share no smaller cell, which are over half the next smaller size apart.
    min_distance_km = F.lit([0.0, *(size / 2 for size in SEARCH_RADII_KM)])[
        F.col("scale")
    ]
    min_cost = (
        min_distance_km
        + F.abs(micros_between("ts", "near_ts")) / HOUR * stitching.km_per_silent_hour
    )
    within_bound = F.col("best").isNull() | (min_cost <= F.col("best") + COST_TOLERANCE)

    link_state = IterationState(ends.sparkSession)
    scan_state = IterationState(ends.sparkSession)
    links = link_state.store(
        _score_endpoint_pairs(initial_pairs, ends, cost, stitching)
    )
    cursors = index
    scan_size = FOLLOWERS
    while not cursors.isEmpty():
        pairs = _scan_next_endpoints(cursors, index, scan_size).join(
            _min_cost_per_endpoint(links), END, "left"
        )
        pairs = scan_state.store(pairs.filter(within_bound).drop("best"))
        links = link_state.store(
            _union_distinct_links(
                links, _score_endpoint_pairs(pairs, ends, cost, stitching)
            )
        )
        cursors = pairs.filter(F.col("step") == scan_size - 1).withColumn(
            "next", F.col("next") + F.col("looks") * scan_size
        )
        scan_size *= SCAN_GROWTH_FACTOR
    return links


@keeps_only_result
def _find_switch_links(
    ends: DataFrame, kept: DataFrame, stitching: StitchingConfig
) -> DataFrame:
    """Find low-cost, unambiguous links between endpoints not yet linked in `kept`, regardless of transmitter.

    An undiscovered link is only accepted if it clearly beats the best known one, which is impossible in a dense
    group of similar vessels. The search first finds all links that could, then all competitors of the best links.
    """
    cost = F.col("cost")
    max_cost = stitching.max_switch_cost
    margin = stitching.rival_margin
    is_accepted = F.coalesce(F.col("rival") > 2 * cost + margin, F.lit(True)) & (
        cost <= max_cost
    )
    # Links above this cost can neither be accepted nor make another link ambiguous.
    max_competing_cost = max(max_cost, 2 * max_cost + margin)

    def select_best_links(links: DataFrame) -> DataFrame:
        return (
            _select_mutual_best_links(links, is_accepted)
            .join(kept, "seg_id", "left_anti")
            .join(kept, "near_seg_id", "left_anti")
        )

    index = _lines(ends, [], DENSE_SEARCH_RADII_KM)
    initial_links = _score_endpoint_pairs(
        _scan_next_endpoints(index, index, FOLLOWERS),
        ends,
        _switch_cost(stitching),
        stitching,
    )
    links = materialize(initial_links.filter(cost <= max_competing_cost))

    unmatched = ends.join(_min_cost_per_endpoint(kept), END, "left_anti").join(
        _min_cost_per_endpoint(links), END, "left"
    )
    unmatched = materialize(
        unmatched.withColumn(
            "ceiling", F.least(F.lit(max_cost), (F.col("best") - margin) / 2)
        )
    )
    candidates = _find_links_within_cost_bounds(
        unmatched.filter("looks = 1"),
        unmatched.filter("looks = -1"),
        ends,
        max_cost,
        stitching,
    )
    links = materialize(
        _union_distinct_links(links, candidates.filter(cost <= max_competing_cost))
    )

    best_endpoints = ends.join(_min_cost_per_endpoint(select_best_links(links)), END)
    best_endpoints = best_endpoints.withColumn(
        "ceiling", F.greatest("best", 2 * F.col("best") + margin)
    )
    all_endpoints = ends.withColumn("ceiling", F.lit(max_competing_cost))
    competing_links = _find_links_within_cost_bounds(
        best_endpoints, all_endpoints, ends, max_competing_cost, stitching
    )
    return select_best_links(
        _union_distinct_links(links, competing_links.filter(cost <= max_competing_cost))
    )


@keeps_only_result
def _lines(ends: DataFrame, by: Sequence[str], scales_km: Sequence[float]) -> DataFrame:
    """Index endpoints by grid cell and time. Two endpoints within half a cell size share a cell at that `scale`.

    `rank` is the position among all endpoints in the cell, and `place` among those with the same direction.
    `next` is the `place` of the first opposite endpoint in the endpoint's search direction (`looks`).
    """
    cell_size = F.col("size_km")
    sort_cols = ["ts", "looks", "seg_id"]
    scaled = ends.select(
        "*", F.posexplode(F.lit(list(scales_km))).alias("scale", "size_km")
    )
    exploded = explode_to_nearby_cells(
        scaled, cartesian_km(), cell_size / 4, cell_size, [*by, "size_km"]
    )
    ranked = with_rank(
        exploded.select("cell", "scale", *sort_cols), "cell", sort_cols
    ).withColumnRenamed("rank", "among_all")
    ranked_by_direction = with_rank(
        materialize(ranked).withColumn("side", F.struct("cell", "looks")),
        "side",
        sort_cols,
    )
    next_expr = "among_all - rank + if(looks = 1, 1, 0) AS next"
    return ranked_by_direction.selectExpr(
        "cell", "scale", *sort_cols, "rank AS place", next_expr, "among_all AS rank"
    )


def _scan_next_endpoints(
    cursors: DataFrame, index: DataFrame, scan_size: int
) -> DataFrame:
    """Join each cursor to up to `scan_size` opposite endpoints in its cell, starting at `next`, numbered by `step`."""
    opposite = index.selectExpr(
        "cell", "-looks AS looks", "place", "seg_id AS near_seg_id", "ts AS near_ts"
    )
    opposite = opposite.withColumn(
        "stretch", F.floor(F.col("place") / INITIAL_SCAN_SIZE)
    )
    last_position = F.greatest(
        F.col("next") + F.col("looks") * (scan_size - 1), F.lit(1)
    )
    buckets = F.explode(
        F.sequence(
            F.floor(F.col("next") / INITIAL_SCAN_SIZE),
            F.floor(last_position / INITIAL_SCAN_SIZE),
        )
    )
    return (
        cursors.filter("next > 0")
        .select(*END, "ts", "cell", "scale", "next", buckets.alias("stretch"))
        .join(opposite.hint("merge"), ["cell", "looks", "stretch"])
        .withColumn("step", (F.col("place") - F.col("next")) * F.col("looks"))
        .filter(F.col("step").between(0, scan_size - 1))
    )


def _find_links_within_cost_bounds(
    sources: DataFrame,
    targets: DataFrame,
    ends: DataFrame,
    max_cost: float,
    stitching: StitchingConfig,
) -> DataFrame:
    """Return a superset of the source-target links whose switch cost is within the `ceiling` of both endpoints.

    The dead-reckoned tracks of such endpoints are close at the midpoint of the gap, so only tracks that share a
    cell in that time slot are compared. `ceiling` must not exceed `max_cost`.
    """
    hour = F.unix_micros("ts") / HOUR
    hour_range = [bound or 0.0 for bound in ends.agg(F.min(hour), F.max(hour)).first()]
    span_hours = hour_range[1] - hour_range[0]
    max_gap_hours = (
        min(span_hours, max_cost / stitching.km_per_switch_hour)
        if stitching.km_per_switch_hour
        else span_hours
    )
    slot_hours = max(max_gap_hours, 1.0) / 2 / TRACK_SLOTS
    size_km = max(max_cost, 1.0) + slot_hours * stitching.max_knots * KM_PER_KNOT_HOUR
    source_index, target_index = (
        _build_track_index(side, hour_range, slot_hours, size_km, stitching)
        for side in (sources, targets)
    )
    target_index = as_near(
        target_index.withColumn("looks", -F.col("looks")), ["cell", "slot", "looks"]
    )
    distance_km = vector_length([F.col(axis) - F.col(f"near_{axis}") for axis in AXES])
    pairs = (
        source_index.join(target_index.hint("merge"), ["cell", "slot", "looks"])
        .filter(
            F.floor((F.col("hour") + F.col("near_hour")) / 2 / slot_hours)
            == F.col("slot")
        )
        .filter(distance_km <= F.col("reach_km") + F.col("near_reach_km"))
    )
    return _score_endpoint_pairs(pairs, ends, _switch_cost(stitching), stitching)


def _build_track_index(
    ends: DataFrame,
    hour_range: list[float],
    slot_hours: float,
    size_km: float,
    stitching: StitchingConfig,
) -> DataFrame:
    """Build a bounding sphere per `slot` that may hold an endpoint's gap midpoint, with a row per overlapping `cell`.

    The sphere encloses the slot's dead-reckoned track, padded by half the error the endpoint's `ceiling` still allows.
    All endpoints fall within `hour_range`, so a gap midpoint is at most halfway to either bound.
    """
    hour, direction, slot, (speed, heading) = (
        F.col("hour"),
        F.col("looks"),
        F.col("slot"),
        _speed_and_heading("", stitching),
    )
    max_cost = F.col("ceiling") + COST_TOLERANCE
    start_offset = F.col("since")
    end_offset = F.col("until")
    half_remaining_hours = (
        F.when(direction == 1, hour_range[1] - hour).otherwise(hour - hour_range[0]) / 2
        + COST_TOLERANCE
    )
    horizon_hours = F.least(
        half_remaining_hours,
        F.try_divide(max_cost, F.lit(2.0 * stitching.km_per_switch_hour)),
    )
    slots = F.sequence(
        F.floor(hour / slot_hours),
        F.floor((hour + direction * horizon_hours) / slot_hours),
        direction.cast("long"),
    )
    slot_bounds = [direction * ((slot + edge) * slot_hours - hour) for edge in (0, 1)]
    lat, lon = dead_reckon(
        "lat",
        "lon",
        "speed",
        "heading",
        direction * (start_offset + end_offset) / 2 * 3600,
    )

    # Dead reckoning holds the initial longitude rate constant, so it covers more distance closer to the equator.
    half_track_km = F.col("speed") * KM_PER_KNOT_HOUR * (end_offset - start_offset) / 2
    parallel_scale = (
        F.abs(F.cos(F.radians("track_lat"))) + half_track_km / EARTH_RADIUS_KM
    )
    distortion = F.greatest(
        F.lit(1.0),
        parallel_scale / F.greatest(F.cos(F.radians("lat")), F.lit(MIN_PARALLEL_SCALE)),
    )
    radius_km = (
        half_track_km * distortion
        + max_cost / 2
        - start_offset * stitching.km_per_switch_hour
        + COST_TOLERANCE
    )
    centre = [
        value.alias(axis)
        for axis, value in zip(AXES, cartesian_km("track_lat", "track_lon"))
    ]
    spheres = (
        ends.filter(max_cost >= 0)
        .withColumns(
            {"hour": F.unix_micros("ts") / HOUR, "speed": speed, "heading": heading}
        )
        .withColumn("slot", F.explode(slots))
        .withColumns(
            {
                "since": F.greatest(F.least(*slot_bounds), F.lit(0)),
                "until": F.least(F.greatest(*slot_bounds), horizon_hours),
            }
        )
        .withColumns({"track_lat": lat, "track_lon": lon})
        .select(*END, "hour", "slot", *centre, radius_km.alias("reach_km"))
    )
    return explode_to_nearby_cells(
        spheres, [F.col(axis) for axis in AXES], F.col("reach_km"), size_km, ["slot"]
    )


def _score_endpoint_pairs(
    candidates: DataFrame, ends: DataFrame, cost: Column, stitching: StitchingConfig
) -> DataFrame:
    """Orient candidate pairs from `seg_id` to the later `near_seg_id`, deduplicate, and score the feasible ones."""
    ordered_ids = (
        F.when(F.col("looks") == 1, F.col(key)).otherwise(F.col(other_key))
        for key, other_key in (PAIR, PAIR[::-1])
    )
    pairs = (
        candidates.select(*ordered_ids)
        .toDF(*PAIR)
        .distinct()
        .join(ends.filter("looks = 1"), "seg_id")
    )
    return _score_feasible_links(
        pairs.join(as_near(ends.filter("looks = -1")), "near_seg_id"), cost, stitching
    )


def _score_feasible_links(
    pairs: DataFrame, cost: Column, stitching: StitchingConfig
) -> DataFrame:
    """Score the feasible `pairs` of one segment's last report and another's first (columns prefixed 'near_')."""
    hours = F.col("gap_hours")
    sailed_km = F.col("gap_km") - stitching.position_noise_km
    return (
        pairs.withColumn("gap_hours", micros_between("ts", "near_ts") / HOUR)
        .withColumn("gap_km", haversine_km("lat", "lon", "near_lat", "near_lon"))
        .filter(
            F.when(hours > 0, knots(sailed_km, hours * 3600) <= stitching.max_knots)
        )
        .select(*PAIR, "gap_hours", "gap_km", cost.alias("cost"))
    )


def _union_distinct_links(links: DataFrame, new_links: DataFrame) -> DataFrame:
    return links.unionByName(new_links).dropDuplicates(PAIR)


def _min_cost_per_endpoint(links: DataFrame) -> DataFrame:
    """Return (seg_id, looks, best), where `best` is the minimum link cost of each endpoint in `links`."""
    endpoints = F.explode(
        F.create_map(F.lit(1), "seg_id", F.lit(-1), "near_seg_id")
    ).alias("looks", "seg_id")
    return links.select(endpoints, "cost").groupBy(END).agg(F.min("cost").alias("best"))


def _speed_and_heading(side: str, stitching: StitchingConfig) -> list[Column]:
    """Return an endpoint's speed and heading, treating it as stationary if its speed or course is invalid."""
    speed = F.col(f"{side}speed")
    course = F.col(f"{side}course")
    is_valid = speed.between(0, stitching.max_knots) & (course >= 0) & (course < 360)
    return [
        F.when(is_valid, value).otherwise(0.0) for value in (speed, F.radians(course))
    ]


def _switch_cost(stitching: StitchingConfig) -> Column:
    """Return the distance between both dead-reckoned positions at the gap midpoint, plus time and velocity penalties."""
    (speed, heading), (next_speed, next_heading) = _speed_and_heading(
        "", stitching
    ), _speed_and_heading("near_", stitching)
    hours = F.col("gap_hours")
    error_km = haversine_km(
        *dead_reckon("lat", "lon", speed, heading, hours * 3600 / 2),
        *dead_reckon(
            "near_lat", "near_lon", next_speed, next_heading, -hours * 3600 / 2
        ),
    )
    velocity_change = F.hypot(
        *(
            next_speed * trig_fn(next_heading) - speed * trig_fn(heading)
            for trig_fn in (F.sin, F.cos)
        )
    )
    return (
        error_km
        + hours * stitching.km_per_switch_hour
        + velocity_change * stitching.km_per_knot
    )


def _select_mutual_best_links(links: DataFrame, condition: Column) -> DataFrame:
    """Keep links that are cheapest for both endpoints and meet `condition`, which may use the next-best cost `rival`."""
    windows = [Window.partitionBy(key).orderBy("cost", *PAIR) for key in PAIR]
    ranked = links.withColumns(
        {
            "rank": F.greatest(*(F.row_number().over(window) for window in windows)),
            "rival": F.least(*(F.lead("cost").over(window) for window in windows)),
        }
    )
    return materialize(
        ranked.filter((F.col("rank") == 1) & condition).select(links.columns)
    )


def stitch_segments(
    reports: DataFrame,
    segment_map: DataFrame,
    bad_segments: DataFrame,
    stitching: StitchingConfig = StitchingConfig(),
) -> DataFrame:
    """Return one row per segment not in `bad_segments`, with the chain of linked segments it belongs to.

    `chain_id` is the chain's minimum segment id. `known_vessel_id` comes from `segment_map`, which is not used for
    linking. `inferred_vessel_id` is the most frequent known vessel in the chain: it fills in unmapped segments,
    and a mismatch with `known_vessel_id` suggests a wrong mapping.
    """
    ends = materialize(
        get_segment_endpoints(reports).join(bad_segments, "seg_id", "left_anti")
    )
    links = materialize(link_segments(ends, stitching))
    chains = connected_components(
        links.select("previous_seg_id", "seg_id").toDF("source", "target")
    )
    segments = materialize(
        ends.filter("looks = 1")
        .select("seg_id")
        .join(chains.toDF("seg_id", "chain_id"), "seg_id", "left")
        .withColumn("chain_id", F.coalesce("chain_id", "seg_id"))
        .join(links, "seg_id", "left")
        .join(
            deduplicate_segment_map(segment_map).toDF("seg_id", "known_vessel_id"),
            "seg_id",
            "left",
        )
    )
    most_frequent_vessel = F.min(
        F.struct((-F.col("count")).alias("most_first"), "known_vessel_id")
    )["known_vessel_id"]
    segment_counts = (
        segments.filter(F.col("known_vessel_id").isNotNull())
        .groupBy("chain_id", "known_vessel_id")
        .count()
    )
    chain_vessels = segment_counts.groupBy("chain_id").agg(
        most_frequent_vessel.alias("inferred_vessel_id")
    )
    return segments.join(allow_skew_split(chain_vessels), "chain_id", "left").select(
        *segments.columns, "inferred_vessel_id"
    )
