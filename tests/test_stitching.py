"""Test segment linking in dense traffic against a brute-force reference. All vessel data is synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest

from alongside.models import stitching
from alongside.models.stitching import (
    StitchingConfig,
    link_segments,
    get_segment_endpoints,
)
from alongside.sources.scratch import materialize
from tests.support import (
    KM_PER_DEGREE,
    make_timestamp,
    collect_dicts,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)


def distance_km(point_1, point_2):
    lat_1, lon_1, lat_2, lon_2 = map(math.radians, (*point_1, *point_2))
    haversine = (
        math.sin((lat_2 - lat_1) / 2) ** 2
        + math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_2 - lon_1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(max(haversine, 0), 1)))


def compute_velocity(endpoint):
    return [
        endpoint["speed"] * trig_fn(math.radians(endpoint["course"]))
        for trig_fn in (math.cos, math.sin)
    ]


def extrapolate_position(endpoint, hours):
    north, east = (knots * hours / 60 for knots in compute_velocity(endpoint))
    return endpoint["lat"] + north, endpoint["lon"] + east / max(
        math.cos(math.radians(endpoint["lat"])), 0.1
    )


def find_mutual_best_links(links):
    """Yield (cost, second-best cost, pair) for each link that has the lowest cost at both of its endpoints."""
    links_by_endpoint = defaultdict(list)
    for link in sorted(links):
        for endpoint in enumerate(link[1]):
            links_by_endpoint[endpoint].append(link)
    for cost, pair in links:
        rankings = [links_by_endpoint[endpoint] for endpoint in enumerate(pair)]
        if all(ranking[0][1] == pair for ranking in rankings):
            yield cost, min(
                ranking[1][0] if ranking[1:] else math.inf for ranking in rankings
            ), pair


def brute_force_links(endpoints, config):
    same_ssvid_candidates, all_candidates = [], []
    for prev_end, next_start in itertools.product(
        *(
            [endpoint for endpoint in endpoints if endpoint["looks"] == direction]
            for direction in (1, -1)
        )
    ):
        gap_hours = (next_start["ts"] - prev_end["ts"]).total_seconds() / 3600
        gap_km = distance_km(
            (prev_end["lat"], prev_end["lon"]), (next_start["lat"], next_start["lon"])
        )
        if (
            gap_hours > 0
            and (gap_km - config.position_noise_km) / gap_hours / 3.6 * 1.94384
            <= config.max_knots
        ):
            pair, velocity_change = (
                prev_end["seg_id"],
                next_start["seg_id"],
            ), math.dist(compute_velocity(prev_end), compute_velocity(next_start))
            extrapolation_error_km = distance_km(
                extrapolate_position(prev_end, gap_hours / 2),
                extrapolate_position(next_start, -gap_hours / 2),
            )
            all_candidates.append(
                (
                    extrapolation_error_km
                    + gap_hours * config.km_per_switch_hour
                    + velocity_change * config.km_per_knot,
                    pair,
                )
            )
            if (
                prev_end["ssvid"] is not None
                and prev_end["ssvid"] == next_start["ssvid"]
            ):
                same_ssvid_candidates.append(
                    (gap_km + gap_hours * config.km_per_silent_hour, pair)
                )
    same_ssvid_links = [
        pair for _, _, pair in find_mutual_best_links(same_ssvid_candidates)
    ]
    linked_endpoints = {
        endpoint for pair in same_ssvid_links for endpoint in enumerate(pair)
    }
    return same_ssvid_links, [
        pair
        for cost, second_best_cost, pair in find_mutual_best_links(all_candidates)
        if cost <= config.max_switch_cost
        and second_best_cost > 2 * cost + config.rival_margin
        and linked_endpoints.isdisjoint(enumerate(pair))
    ]


def make_tracks_with_gaps():
    """Generate tracks that resume on course after a reporting gap, including at the antimeridian and near a pole."""
    rng, rows = random.Random(0), []
    for (lat, lon, spread), vessel_index in itertools.product(
        [(0, 0, 0.3), (40, 180, 3), (84, 50, 2)], range(130)
    ):
        ssvids = rng.choice(
            [
                ("0", "0"),
                (f"{lat} {vessel_index}", None),
                (None, f"{lat} {vessel_index}"),
            ]
        )
        motion = {
            "speed": rng.choice([0.0, rng.uniform(0, 25)]),
            "course": rng.uniform(0, 360),
        }
        hour, gap_hours = (
            rng.uniform(0, 12),
            rng.choice([0.3, 2, 10, 60]) * rng.random(),
        )
        position = [center + rng.uniform(-spread, spread) for center in (lat, lon)]
        last_report = make_report(
            f"{lat} {vessel_index} a",
            make_timestamp(hours=hour),
            *position,
            ssvid=ssvids[0],
            **motion,
        )
        position = [
            coordinate + rng.gauss(0, 0.01)
            for coordinate in extrapolate_position(last_report, gap_hours)
        ]
        rows += [
            last_report,
            make_report(
                f"{lat} {vessel_index} b",
                make_timestamp(hours=hour + gap_hours),
                *position,
                ssvid=ssvids[1],
                **motion,
            ),
        ]
    return [
        {**row, "lat": min(row["lat"], 90.0), "lon": (row["lon"] + 180) % 360 - 180}
        for row in rows
    ]


def test_short_segments_in_gap_do_not_mask_continuation_or_competing_candidate(spark):
    rows = []
    for scenario, lon in (("alone", 120.0), ("rivalled", 20.0)):
        rows += [make_report(f"{scenario} 1", make_timestamp(), 0.0, lon, speed=12.0)]
        rows += [
            make_report(
                f"{scenario} 2",
                make_timestamp(hours=2),
                44.4 / KM_PER_DEGREE,
                lon,
                speed=12.0,
            )
        ]
        rows += [
            make_report(
                f"{scenario} stray {n}", make_timestamp(60), -0.05, lon + n / 1000
            )
            for n in range(8)
        ]
    rows += [
        make_report(
            "rivalled early", make_timestamp(10), 3.7 / KM_PER_DEGREE, 20.0, speed=12.0
        )
    ]
    rows += [make_report("rivalled early", make_timestamp(hours=5), 0.0, 21.0)]
    links_df = link_segments(
        materialize(get_segment_endpoints(make_reports_df(spark, rows)))
    )
    assert collect_sorted_tuples(links_df, "previous_seg_id", "seg_id") == [
        ("alone 1", "alone 2")
    ]


def test_endpoints_are_sequenced_only_for_transmitters_with_many_segments(
    spark, monkeypatch
):
    original_lines = stitching._lines
    endpoint_counts = []
    monkeypatch.setattr(
        stitching,
        "_lines",
        lambda endpoints_df, *args: endpoint_counts.append(endpoints_df.count())
        or original_lines(endpoints_df, *args),
    )
    rows = [
        make_report(
            f"own {n}", make_timestamp(hours=n % 2), lon=n // 2, ssvid=str(n // 2)
        )
        for n in range(200)
    ]
    rows += [
        make_report(
            f"shared {n}", make_timestamp(hours=n % 2), 9.0, n // 2, ssvid="shared"
        )
        for n in range(100)
    ]
    links_df = stitching.candidate_links(
        materialize(get_segment_endpoints(make_reports_df(spark, rows))), ["ssvid"]
    )
    expected = [
        (first["seg_id"], second["seg_id"])
        for first, second in itertools.batched(rows, 2)
    ]
    assert collect_sorted_tuples(links_df, "seg_id", "near_seg_id") == sorted(expected)
    assert endpoint_counts == [200]


@pytest.mark.parametrize(
    ("followers", "rules"),
    [
        (stitching.FOLLOWERS, StitchingConfig()),
        (
            1,
            StitchingConfig(km_per_silent_hour=0, km_per_switch_hour=0, rival_margin=1),
        ),
    ],
)
def test_links_in_dense_traffic_match_brute_force(spark, monkeypatch, followers, rules):
    monkeypatch.setattr(stitching, "FOLLOWERS", followers)
    endpoints_df = materialize(
        get_segment_endpoints(make_reports_df(spark, make_tracks_with_gaps()))
    )
    same_ssvid_links, ssvid_switch_links = brute_force_links(
        collect_dicts(endpoints_df), rules
    )
    assert len(same_ssvid_links) > 30 and len(ssvid_switch_links) > 30
    assert collect_sorted_tuples(
        link_segments(endpoints_df, rules), "previous_seg_id", "seg_id"
    ) == sorted(same_ssvid_links + ssvid_switch_links)
