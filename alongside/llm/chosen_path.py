"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold sketch positions on average and, for
each position, partitions its sets by the token at that position. Two sets at the threshold therefore collide in
one child bucket on average, while less similar sets are quickly separated. Small buckets are searched by brute
force, as are dense buckets, whose sets are too similar to separate. The few remaining buckets continue with a
slightly higher branching factor, so that a similar pair keeps a fixed survival probability at any depth. Runs are
repeated until pairs at the threshold reach the target recall. Recall is much higher for more similar pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.graph.components import min_reachable_nodes
from alongside.llm.arrays import map_buckets
from alongside.llm.shingles import SKETCH_TOKENS
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize

# Splitting needs no shuffle but computing bucket sizes does, so sizes are only checked every few levels.
LEVELS_PER_SHUFFLE = 4
# Expected number of child buckets in which a borderline candidate pair collides at deep levels.
DEEP_SURVIVAL = 1.07
# A bucket is dense if its sets collide in at least this many children on average. Other buckets shrink geometrically.
DENSE_SURVIVAL = 0.85
DENSITY_PROBES = 4
SKETCH_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Similarity:
    #: Minimum Jaccard similarity for a pair to match.
    threshold: float = 0.8
    shingle_words: int = 5
    #: Minimum probability of finding a pair whose similarity equals the threshold.
    recall: float = 0.9999
    #: Buckets with at most this many sets are searched by brute force.
    small_bucket: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.small_bucket) > 0
        ):
            raise ValueError(
                "the threshold must be from 0.5 to 1, the recall between 0 and 1, and the sizes positive"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair. Uses a tenth of the false-negative budget."""
        return max(
            1,
            int(
                np.searchsorted(
                    self._agreement_chances().cumsum(), (1 - self.recall) / 10
                )
            ),
        )

    @property
    def deep_branching(self) -> float:
        return DEEP_SURVIVAL * SKETCH_TOKENS / self.least_agreement

    @property
    def runs(self) -> int:
        """Number of runs needed for the target recall, based on the extinction probability of a pair's shared paths."""
        match_rates = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        miss_probs = np.zeros_like(match_rates)
        for branching_factor in [self.deep_branching] * 1000 + [
            1 / self.threshold
        ] * LEVELS_PER_SHUFFLE:
            num_children, extra_child_prob = divmod(branching_factor, 1)
            child_miss_probs = 1 - match_rates * (1 - miss_probs)
            miss_probs = child_miss_probs**num_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        match_pmf = self._agreement_chances()[self.least_agreement :]
        miss_probs = miss_probs[self.least_agreement :]
        num_runs = 1
        while match_pmf @ miss_probs**num_runs > 0.9 * (1 - self.recall):
            num_runs += 1
        return num_runs

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def candidate_edges(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (source, target) edges that connect the candidate pairs in the materialized (node, sketch) `sets`.

    Each bucket emits only a spanning forest of its candidates, so it never produces more edges than it has sets.
    """
    sketches = sets.select("node", "sketch")
    root_paths = F.transform(
        F.sequence(F.lit(1), F.lit(similarity.runs)),
        lambda run: _seeded_hash(run, similarity.seed),
    )
    frontier = _split_buckets(
        sketches.withColumn("path", F.explode(root_paths)), 1 / similarity.threshold
    )
    leaves, frontier = _partition_leaf_buckets(frontier, sketches, similarity)
    while frontier is not None:
        new_leaves, frontier = _partition_leaf_buckets(
            _split_buckets(frontier, similarity.deep_branching), sketches, similarity
        )
        leaves = leaves.unionByName(new_leaves)

    min_matches = similarity.least_agreement
    small_bucket_edges = map_buckets(
        leaves.filter("small")
        .join(sets.hint("merge"), "node")
        .select("path", "node", "sketch"),
        "path",
        lambda buckets: _compare_sketches(buckets, min_matches),
        "source long, target long",
        SKETCH_CHUNK_BYTES,
    )
    return small_bucket_edges.unionByName(
        leaves.filter("NOT small").selectExpr("node AS source", "pivot AS target")
    )


def _partition_leaf_buckets(
    assignments: DataFrame, sketches: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame | None]:
    """Return the (path, node, pivot, small) rows of leaf buckets, and the sets to split further (None if there are none)."""
    buckets = (
        assignments.groupBy("path")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("pivot"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter("size > 1")
        .withColumn("small", F.col("size") <= similarity.small_bucket)
        # Near-duplicates collide on most paths, so deduplicate small buckets that have the same members.
        .groupBy("pivot", "members", "small", F.when(~F.col("small"), F.col("path")))
        .agg(F.min("path").alias("path"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the splitting, so it would broadcast dozens of rows per set.
    members = materialize(
        assignments.join(buckets.hint("merge"), "path").select(
            "path", "node", "pivot", "small"
        )
    )
    large_buckets = members.filter("NOT small")
    if large_buckets.isEmpty():
        return members, None

    large_buckets = materialize(
        large_buckets.join(
            allow_skew_split(
                _flag_dense_buckets(large_buckets, sketches, similarity)
            ).hint("merge"),
            "path",
        )
    )
    leaves = members.filter("small").unionByName(
        large_buckets.filter("dense").drop("dense")
    )
    sparse_buckets = large_buckets.filter("NOT dense").select("path", "node")
    return leaves, (
        None
        if sparse_buckets.isEmpty()
        else sparse_buckets.join(sketches.hint("merge"), "node")
    )


def _split_buckets(frontier: DataFrame, branching_factor: float) -> DataFrame:
    """Split buckets for `LEVELS_PER_SHUFFLE` levels at the given mean branching factor and return (path, node) rows."""
    child_index = F.explode(F.lit(list(range(math.ceil(branching_factor)))))
    num_children = F.floor(
        branching_factor + F.pmod("path", F.lit(1 << 20)) / (1 << 20)
    )
    branch_hash = F.xxhash64("path", "child")
    for _ in range(LEVELS_PER_SHUFFLE):
        frontier = frontier.withColumn("child", child_index).filter(
            F.col("child") < num_children
        )
        frontier = frontier.select(
            "node",
            "sketch",
            F.xxhash64(branch_hash, _sketch_token("sketch", branch_hash)).alias("path"),
        )
    return frontier.select("path", "node")


def _flag_dense_buckets(
    members: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (path, dense), flagging buckets whose sets are on average too similar to the pivot to be separated."""
    probes = [
        _seeded_hash(F.struct("path", "node"), probe) for probe in range(DENSITY_PROBES)
    ]
    match_count = sum(
        (_sketch_token("sketch", probe) == _sketch_token("pivot_sketch", probe)).cast(
            "int"
        )
        for probe in probes
    )
    return (
        members.join(sketches.hint("merge"), "node")
        .join(sketches.toDF("pivot", "pivot_sketch").hint("merge"), "pivot")
        .groupBy("path")
        .agg(
            (
                F.avg(match_count) / DENSITY_PROBES * similarity.deep_branching
                >= DENSE_SURVIVAL
            ).alias("dense")
        )
    )


def _sketch_token(sketch_col: str, position_hash: Column) -> Column:
    return F.substring(
        sketch_col, (2 * F.pmod(position_hash, F.lit(SKETCH_TOKENS)) + 1).cast("int"), 2
    )


def _seeded_hash(value: Column, seed: int) -> Column:
    return F.xxhash64(value, F.lit(seed))


def _compare_sketches(buckets: pa.Table, min_matches: int) -> pa.Table:
    """Compare all sketch pairs within each bucket and return a spanning forest of the matches.

    Vectorized across buckets by comparing each row with the rows at offsets 1, 2, and so on.
    """
    paths = buckets["path"].to_numpy()
    nodes, node_indices = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    sketches = np.frombuffer(
        b"".join(buckets["sketch"].to_pylist()), np.uint16
    ).reshape(-1, SKETCH_TOKENS)
    rows, offset = np.arange(len(paths)), 1
    bucket_ends = np.searchsorted(paths, paths, "right")
    pairs = [np.empty((2, 0), np.int64)]
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matched_rows = rows[
            (sketches[rows] == sketches[rows + offset]).sum(axis=1) >= min_matches
        ]
        pairs.append(node_indices[np.stack([matched_rows, matched_rows + offset])])
        offset += 1
    roots = nodes[min_reachable_nodes(len(nodes), *np.hstack(pairs))]
    return pa.table({"source": nodes[nodes != roots], "target": roots[nodes != roots]})
