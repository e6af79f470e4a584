"""Test grid-based spatial searches against brute-force pairwise comparisons."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from alongside import schemas
from alongside.analysis.proximity import find_hotspots, find_rafts
from alongside.functions.geo import FARTHEST_KM
from alongside.operators import density, spatial
from alongside.operators.density import density_clusters
from alongside.operators.nearest import find_nearest_targets, find_knn_candidates
from alongside.operators.neighbors import (
    count_neighbors,
    nearest_neighbors,
    nest_neighbors,
    geometric_radii,
    expanding_radius_search,
)
from alongside.operators.passes import find_candidate_step_pairs, find_close_passes
from alongside.operators.spatial import join_within, self_join_within
from alongside.operators.zones import join_zones, build_zone_index
from tests.definitions import reference_dbscan, distance_km, reference_rafts
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    make_timestamp,
    make_df,
    make_merged_encounter,
    collect_dicts,
    collect_sorted_tuples,
)

POINTS_SCHEMA = "seg_id string, day long, ts timestamp, lat double, lon double"


def generate_points_around(rng, count, lat, lon, km):
    """Generate random points around a center. Near the pole, they span all longitudes and latitude may exceed 90."""
    lon_spread = min(180, km / KM_PER_DEGREE / math.cos(math.radians(lat)))
    return [
        (
            lat + rng.uniform(-km, km) / KM_PER_DEGREE,
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def assign_segment_ids(points):
    return {f"s{index:04d}": point for index, point in enumerate(points)}


def make_points_df(spark, points, minute=0):
    return make_df(
        spark,
        [
            (seg_id, 0, make_timestamp(minute), *point)
            for seg_id, point in points.items()
        ],
        POINTS_SCHEMA,
    )


def brute_force_neighbors(points, radius_km):
    """Map each segment ID to the (distance, ID) pairs of its neighbors within the radius, nearest first."""
    distances = {
        a: [(distance_km(*points[a], *points[b]), b) for b in points if b != a]
        for a in points
    }
    return {
        seg_id: sorted(pair for pair in pairs if pair[0] <= radius_km)
        for seg_id, pairs in distances.items()
    }


@pytest.fixture(scope="module")
def awkward_places():
    rng = random.Random(3)
    centers = [(0, 0), (55, 180), (89.999, 0), (-85, -179.99), (35.26, 45)]
    points = [
        point
        for center in centers
        for point in generate_points_around(rng, 50, *center, km=2)
    ]
    return assign_segment_ids(
        [
            *points,
            *generate_points_around(rng, 40, 55, 180, km=0.05),
            *points[:5],
            (10.0, 10.0),
        ]
    )


@pytest.mark.parametrize("radius_km", [0.05, 1.0, 9000.0])
def test_self_join_returns_unique_pairs_with_matching_timestamps(
    spark, awkward_places, radius_km
):
    later_df = make_points_df(spark, {"later": awkward_places["s0000"]}, minute=10)
    pairs_df = self_join_within(
        make_points_df(spark, awkward_places).union(later_df),
        radius_km,
        "seg_id",
        ["ts"],
    )
    expected = [
        (a, b)
        for a, neighbors in brute_force_neighbors(awkward_places, radius_km).items()
        for _, b in neighbors
        if a < b
    ]
    assert collect_sorted_tuples(pairs_df, "seg_id", "near_seg_id") == sorted(expected)


def test_salting_skewed_cells_preserves_join_results(
    spark, awkward_places, monkeypatch
):
    points_df = make_points_df(spark, awkward_places)
    unsalted_df = self_join_within(points_df, 1.0, "seg_id", ["ts"])
    monkeypatch.setattr(spatial, "ROWS_PER_LANE", 7)
    assert_same_rows(self_join_within(points_df, 1.0, "seg_id", ["ts"]), unsalted_df)


def test_left_distance_join_keeps_unmatched_points(spark, awkward_places):
    targets = dict(itertools.islice(awkward_places.items(), 0, None, 9))
    joined_df = join_within(
        make_points_df(spark, awkward_places),
        make_points_df(spark, targets),
        0.7,
        how="left",
    )
    expected = [
        (seg_id, target_id)
        for seg_id, point in awkward_places.items()
        for target_id in [
            candidate_id
            for candidate_id in targets
            if distance_km(*point, *targets[candidate_id]) <= 0.7
        ]
        or [None]
    ]
    assert collect_sorted_tuples(joined_df, "seg_id", "near_seg_id") == expected


@pytest.fixture(params=[4, 30, 1000])
def any_crowd_size(request, monkeypatch):
    """Vary the density threshold so that most, a few or none of the grid cells count as dense."""
    monkeypatch.setattr("alongside.operators.neighbors.MIN_CROWD", request.param)


def test_neighbor_counts_are_uncapped_and_include_zeros(
    spark, awkward_places, any_crowd_size
):
    counts_df = count_neighbors(make_points_df(spark, awkward_places), 0.5)
    assert collect_sorted_tuples(counts_df, "seg_id", "neighbor_count") == [
        (seg_id, len(neighbors))
        for seg_id, neighbors in brute_force_neighbors(awkward_places, 0.5).items()
    ]


def test_nested_neighbors_are_sorted_by_distance(spark, awkward_places, any_crowd_size):
    points_df = make_points_df(spark, awkward_places)
    nested_df = nest_neighbors(points_df, nearest_neighbors(points_df, 0.5, 3))
    actual = collect_sorted_tuples(
        nested_df.select("seg_id", F.col("neighbors.seg_id").alias("nearest"))
    )
    assert actual == [
        (seg_id, [neighbor_id for _, neighbor_id in neighbors[:3]])
        for seg_id, neighbors in brute_force_neighbors(awkward_places, 0.5).items()
    ]


def test_nearest_neighbors_are_exact_in_and_around_dense_cells(spark):
    rng = random.Random(4)
    sparse_points = generate_points_around(rng, 150, 60, 180, km=4)
    dense_points = generate_points_around(rng, 500, 60, 180, km=0.2)
    duplicate_points = [(60.001, 179.999)] * 300
    points = assign_segment_ids(
        rng.sample(sparse_points + dense_points + duplicate_points, 950)
    )
    neighbors_df = nearest_neighbors(make_points_df(spark, points), 0.5, 5)
    expected = [
        (a, rank, b)
        for a, neighbors in brute_force_neighbors(points, 0.5).items()
        for rank, (_, b) in enumerate(neighbors[:5], 1)
    ]
    assert (
        collect_sorted_tuples(neighbors_df, "seg_id", "rank", "near_seg_id") == expected
    )


@pytest.mark.parametrize("target_count", [2, 25])
def test_expanding_radius_search_finds_antipodal_targets(
    spark, awkward_places, target_count
):
    targets = assign_segment_ids(
        generate_points_around(random.Random(5), target_count, 0, 180, km=900)
    )
    radii_km = geometric_radii(500, FARTHEST_KM + 1, factor=8)
    result_df = expanding_radius_search(
        make_points_df(spark, awkward_places),
        make_points_df(spark, targets),
        radii_km,
        3,
        ["seg_id"],
        "seg_id",
    )
    expected = [
        (seg_id, rank, target_id)
        for seg_id, point in awkward_places.items()
        for rank, (_, target_id) in enumerate(
            sorted((distance_km(*point, *targets[t]), t) for t in targets)[:3], 1
        )
    ]
    assert collect_sorted_tuples(result_df, "seg_id", "rank", "near_seg_id") == expected
    result_df = find_nearest_targets(
        make_points_df(spark, awkward_places),
        make_points_df(spark, targets),
        3,
        ["seg_id"],
        "seg_id",
    )
    assert collect_sorted_tuples(result_df, "seg_id", "rank", "near_seg_id") == expected


def test_knn_candidates_are_pruned_for_distant_points(spark):
    rng = random.Random(5)
    points = assign_segment_ids(generate_points_around(rng, 100, -40, -120, km=1500))
    targets = assign_segment_ids(generate_points_around(rng, 3000, 30, 20, km=2000))
    candidates_df = find_knn_candidates(
        make_points_df(spark, points), make_points_df(spark, targets), 3
    )
    candidate_pairs = collect_sorted_tuples(candidates_df, "seg_id", "near_seg_id")
    nearest_pairs = {
        (p, t)
        for p in points
        for t in sorted(targets, key=lambda t: distance_km(*points[p], *targets[t]))[:3]
    }
    assert nearest_pairs <= set(candidate_pairs) and len(candidate_pairs) < 2 * len(
        nearest_pairs
    )


def test_rafts_are_connected_components_of_nearby_segments(
    spark, awkward_places, any_crowd_size
):
    edges = [
        (a, b)
        for a, neighbors in brute_force_neighbors(awkward_places, 0.5).items()
        for _, b in neighbors
        if a < b
    ]
    expected = reference_rafts(
        [(make_timestamp(minute), *edge) for minute in (0, 10) for edge in edges]
    )
    points_df = make_points_df(spark, awkward_places).union(
        make_points_df(spark, awkward_places, 10)
    )
    assert collect_sorted_tuples(find_rafts(points_df)) == expected


def test_hotspots_match_reference_dbscan(spark, awkward_places):
    expected = [
        (point_id, *assignment)
        for point_id, assignment in reference_dbscan(awkward_places, 0.6).items()
    ]
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}

    rows = [
        make_merged_encounter(
            point_id,
            "z",
            make_timestamp(),
            120,
            encounter_id=point_id,
            mean_latitude=lat,
            mean_longitude=lon,
        )
        for point_id, (lat, lon) in awkward_places.items()
    ]
    hotspots_df = find_hotspots(make_df(spark, rows, schemas.ENCOUNTERS), radius_km=0.6)
    assert (
        collect_sorted_tuples(hotspots_df, "vessel_1_id", "point_kind", "hotspot_id")
        == expected
    )


def test_clusters_merge_iff_closest_points_are_within_radius(spark):
    rows = []
    for case_index, gap_km in enumerate([0.999, 1.001] * 4):
        for step in range(5):
            offset_km = 0.002 * (4 - step)
            rows += [
                (f"{case_index}a{step}", case_index - offset_km / KM_PER_DEGREE, 7.0)
            ]
            rows += [
                (
                    f"{case_index}b{step}",
                    case_index + (gap_km + offset_km) / KM_PER_DEGREE,
                    7.0,
                )
            ]
    clusters_df = density_clusters(
        make_df(spark, rows, "node string, lat double, lon double"), 1.0, 5
    )
    expected = [
        (node, True, f"{node[:2]}0" if int(node[0]) % 2 else f"{node[0]}a0")
        for node, *_ in sorted(rows)
    ]
    assert collect_sorted_tuples(clusters_df) == expected


def test_dense_clusters_are_separated_without_pairwise_point_comparisons(
    spark, monkeypatch
):
    rng = random.Random(7)
    box_counts = []
    original_as_near = density.as_near
    points = assign_segment_ids(
        generate_points_around(rng, 2000, 0, 7, km=0.2)
        + generate_points_around(rng, 2000, 2.42 / KM_PER_DEGREE, 7, km=0.2)
    )
    monkeypatch.setattr(
        density,
        "as_near",
        lambda df: box_counts.append(df.count()) or original_as_near(df),
    )
    clusters_df = density_clusters(
        make_points_df(spark, points).withColumnRenamed("seg_id", "node"), 2.0, 5
    )
    assert collect_sorted_tuples(clusters_df.groupBy("cluster").count()) == [
        ("s0000", 2000),
        ("s2000", 2000),
    ]
    assert 0 < sum(box_counts) < 100


@pytest.mark.parametrize("harbour_km", [0.15, 2.0])
def test_candidate_pruning_preserves_close_passes_in_dense_areas(spark, harbour_km):
    rng = random.Random(8)
    start_points = assign_segment_ids(
        generate_points_around(rng, 1000, 10, 180, km=harbour_km)
    )
    end_points = {
        seg_id: generate_points_around(
            rng, 1, *point, km=3 if seg_id < "s0005" else 0.005
        )[0]
        for seg_id, point in start_points.items()
    }
    start_points["through"], end_points["through"] = (9.98, 180.0), (10.02, 180.0)
    points_df = make_points_df(spark, start_points).union(
        make_points_df(spark, end_points, minute=10)
    )
    assert find_candidate_step_pairs(points_df).count() < 0.02 * math.comb(1000, 2)
    passes = collect_sorted_tuples(find_close_passes(points_df))
    assert len(passes) > 100 and passes == collect_sorted_tuples(
        find_close_passes(points_df, crowd=10_000)
    )


def test_crossing_between_timestamps_is_detected_as_close_pass(spark):
    start_points = {
        "east": (0.0, 179.99),
        "west": (0.001, -179.97),
        "escort": (0.02, 179.99),
        "jump": (0.0, 179.5),
    }
    end_points = {
        "east": (0.0, -179.97),
        "west": (0.001, 179.99),
        "escort": (0.02, -179.97),
        "jump": (0.0, -179.48),
    }
    passes = collect_dicts(
        find_close_passes(
            make_points_df(spark, start_points).union(
                make_points_df(spark, end_points, minute=10)
            )
        )
    )
    assert [tuple(row.values()) for row in passes] == [
        (
            make_timestamp(),
            "east",
            "west",
            pytest.approx(0.001 * KM_PER_DEGREE),
            pytest.approx(300),
        )
    ]


def test_zone_membership_follows_the_even_odd_rule(spark):
    rng = random.Random(6)
    star_polygon = [
        (
            (1 + 4 * rng.random()) * math.cos(step / 32),
            (1 + 4 * rng.random()) * math.sin(step / 32),
        )
        for step in range(201)
    ]
    polygons = {
        1: star_polygon,
        2: star_polygon[::-1],
        3: [(-2, -2), (2, -2), (2, 2), (-2, 2)],
        4: [(-4, -4), (4, 4), (4, -4), (-4, 4)],
        5: [(-5, 0.1), (5, 0.1), (5, 3), (3, 3), (3, 0.2), (-3, 0.2), (-3, 3), (-5, 3)],
        6: [(178, -1), (180, -1), (180, 1)],
    }
    points = [(rng.uniform(-6, 6), rng.uniform(-6, 6)) for _ in range(1500)]
    points += [
        *itertools.product(range(-5, 6), repeat=2),
        (0, 0.05),
        (0, 0.15),
        (0, 0.22),
        (179.9, 0),
        (180, 0),
    ]

    def contains_point(polygon, x, y):
        edges = zip(polygon, [*polygon[1:], polygon[0]])
        return (
            sum(
                (ay > y) != (by > y) and ax + (y - ay) * (bx - ax) / (by - ay) > x
                for (ax, ay), (bx, by) in edges
            )
            % 2
        )

    zones_df = make_df(
        spark,
        [
            {"zone_id": zone_id, "ring": [*ring, ring[0]]}
            for zone_id, ring in polygons.items()
        ],
        schemas.SEA_ZONES,
    )
    joined_df = join_zones(
        make_df(spark, points, "lon double, lat double"), build_zone_index(zones_df)
    )
    expected = [
        (*point, zone_id)
        for point in points
        for zone_id, polygon in polygons.items()
        if contains_point(polygon, *point)
    ]
    assert collect_sorted_tuples(joined_df, "lon", "lat", "zone_id") == sorted(expected)
