"""Naive reference implementations of algorithms that SQL cannot express, used to validate the Spark jobs."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

import numpy as np


def distance_km(lat_1: float, lon_1: float, lat_2: float, lon_2: float) -> float:
    """Compute great-circle distance from the chord length, independently of the library's formula."""
    unit_vectors = [
        (math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi))
        for phi, lam in (
            (math.radians(lat_1), math.radians(lon_1)),
            (math.radians(lat_2), math.radians(lon_2)),
        )
    ]
    return 2 * 6371 * math.asin(min(1.0, math.dist(*unit_vectors) / 2))


def build_adjacency(edges: Iterable[Sequence]) -> dict:
    """Map each node to its set of neighbors, sorted by node."""
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(sorted(adjacency.items()))


def reference_connected_components(edges: Iterable[Sequence]) -> dict:
    """Label each node with the smallest node in its connected component, using depth-first search."""
    neighbors, labels = build_adjacency(edges), {}
    for root in neighbors:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbors[node]
    return labels


def group_by_label(labels: Mapping) -> list[list]:
    """Return a sorted list of nodes for each label."""
    groups = defaultdict(list)
    for node in sorted(labels):
        groups[labels[node]].append(node)
    return list(groups.values())


def reference_pagerank(edges: Sequence[tuple]) -> dict:
    """Compute weighted PageRank by solving the linear system directly."""
    node_index = {node: i for i, node in enumerate(build_adjacency(edges))}
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def reference_core_numbers(edges: Sequence[tuple]) -> dict:
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    neighbors = build_adjacency(edges)
    core_numbers = {}
    k = 0
    remaining = set(neighbors)
    while remaining:
        degree, node = min(
            (len(neighbors[node] & remaining), node) for node in remaining
        )
        core_numbers[node] = k = max(k, degree)
        remaining.remove(node)
    return core_numbers


def reference_triangle_counts(edges: Sequence[tuple]) -> dict:
    neighbors = build_adjacency(edges)
    return {
        node: sum(
            b in neighbors[a] for a, b in itertools.combinations(neighbors[node], 2)
        )
        for node in neighbors
    }


def reference_modularity(edges: Sequence[tuple], community: Mapping) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def reference_louvain(edges: Sequence[tuple]) -> dict:
    """Assign each node to a community using the sequential Louvain method."""
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    community = {node: node for node in adjacency}
    volumes = Counter({node: adjacency[node].total() for node in adjacency})
    total_volume, previous = volumes.total(), None
    while previous != community:
        previous = dict(community)
        for node, edge_weights in adjacency.items():
            volumes[community[node]] -= edge_weights.total()
            community_weights = Counter({community[node]: 0})
            for neighbor in sorted(edge_weights.keys() - {node}):
                community_weights[community[neighbor]] += edge_weights[neighbor]
            community[node] = max(
                community_weights,
                key=lambda c: community_weights[c] * total_volume
                - edge_weights.total() * volumes[c],
            )
            volumes[community[node]] += edge_weights.total()
    if len(set(community.values())) == len(community):
        return community
    parent_community = reference_louvain(
        [(community[a], community[b], weight) for a, b, weight in edges]
    )
    return {node: parent_community[community[node]] for node in community}


def reference_earliest_arrivals(contacts: Sequence[tuple], origins: set) -> dict:
    """Return (earliest arrival, minimum hops) for each reachable node by following all time-respecting paths."""
    directed_edges = [
        (*endpoints, start, end)
        for a, b, start, end in contacts
        for endpoints in ((a, b), (b, a))
    ]
    frontier, arrivals = {
        (origin, datetime.min.replace(tzinfo=UTC)) for origin in origins
    }, defaultdict(list)
    for hops in range(1, len(contacts) + 1):
        frontier = {
            (b, end)
            for node, arrival in frontier
            for a, b, start, end in directed_edges
            if a == node and start >= arrival
        }
        for node, end in frontier:
            arrivals[node].append((end, hops))
    return {
        node: tuple(map(min, zip(*arrivals[node])))
        for node in arrivals.keys() - origins
    }


def reference_dbscan(points: Mapping[Hashable, tuple], radius_km: float) -> dict:
    """Run DBSCAN and return (point type, smallest core point in its cluster) for each point.

    A core point has at least five points, including itself, within `radius_km`.
    """
    neighbors = {
        a: [b for b in points if distance_km(*points[a], *points[b]) <= radius_km]
        for a in points
    }
    cores = {point for point in neighbors if len(neighbors[point]) >= 5}
    labels = reference_connected_components(
        (core, other) for core in cores for other in neighbors[core] if other in cores
    )
    clusters = {
        point: min(
            (labels[other] for other in neighbors[point] if other in cores),
            default=None,
        )
        for point in neighbors
    }
    return {
        point: (
            "core" if point in cores else "border" if clusters[point] else "noise",
            clusters[point],
        )
        for point in neighbors
    }


def reference_rafts(links: Sequence[tuple]) -> list[tuple]:
    """Return (ts, smallest member, members, size, link count) for each raft.

    A raft is a connected component of three or more members formed by the (ts, a, b) links at one timestamp.
    """
    labels = reference_connected_components(((ts, a), (ts, b)) for ts, a, b in links)
    link_counts = Counter(labels[ts, a] for ts, a, _ in links)
    rafts = [group for group in group_by_label(labels) if len(group) >= 3]
    return [
        (*raft[0], [member for _, member in raft], len(raft), link_counts[raft[0]])
        for raft in rafts
    ]


def reference_raster_regions(
    cells: set[tuple[int, int]], num_columns: int
) -> list[tuple]:
    """Return (top row, top column, bottom row, size) for each 4-connected region. Raster columns wrap around."""
    offsets = ((0, 0), (0, 1), (1, 0))
    edges = [
        ((row, col), (row + d_row, (col + d_col) % num_columns))
        for row, col in cells
        for d_row, d_col in offsets
    ]
    regions = group_by_label(
        reference_connected_components(edge for edge in edges if edge[1] in cells)
    )
    return [(*region[0], region[-1][0], len(region)) for region in regions]


def reference_douglas_peucker(fixes: Iterable[tuple]) -> list[tuple]:
    """Simplify (seg_id, ts, lat, lon) fixes per segment and day using the recursive Douglas-Peucker algorithm."""

    def simplify_track(track: list[tuple]) -> set[tuple]:
        (_, t0, lat0, lon0), (_, t1, lat1, lon1) = track[0], track[-1]

        def compute_error_km(fix: tuple) -> float:
            fraction = (fix[1] - t0) / (t1 - t0)
            delta_lon = (lon1 - lon0 + 180) % 360 - 180
            return distance_km(
                *fix[2:], lat0 + fraction * (lat1 - lat0), lon0 + fraction * delta_lon
            )

        farthest = max(track[1:-1], key=compute_error_km, default=None)
        if farthest is None or compute_error_km(farthest) <= 0.1:
            return {track[0], track[-1]}
        return simplify_track(track[: track.index(farthest) + 1]) | simplify_track(
            track[track.index(farthest) :]
        )

    daily_tracks = itertools.groupby(
        sorted(fixes), key=lambda fix: (fix[0], fix[1].date())
    )
    return sorted(
        fix for _, track in daily_tracks for fix in simplify_track(list(track))
    )
