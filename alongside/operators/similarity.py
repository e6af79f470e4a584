"""Jaccard similarity join: generate candidates with banded MinHash LSH (Broder, 1997), then verify them exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize

# Band length is chosen so that two sets exactly at the threshold collide in a band with about this probability.
BAND_COLLISION_PROBABILITY = 1 / 32
MAX_BAND_LENGTH = 16


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, recall: float = 0.999
) -> DataFrame:
    """Find pairs of owners whose sets have at least `min_size` items and meet the Jaccard similarity `threshold`.

    `members` has the columns owner and item. Returns owner_1 < owner_2 with exact `shared` and `similarity` values.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    Identical sets are deduplicated before the search, and their owners are always matched.
    """
    owner_sets = materialize(
        members.groupBy("owner")
        .agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
        .filter(F.size("items") >= min_size)
        .withColumn("set_id", F.unhex(F.md5(F.to_json("items"))))
    )
    distinct_sets = materialize(owner_sets.drop("owner").dropDuplicates(["set_id"]))
    verified_pairs = (
        find_lsh_candidates(distinct_sets, threshold, recall)
        .join(distinct_sets, "set_id")
        .join(
            distinct_sets.selectExpr("set_id AS other_set", "items AS other_items"),
            "other_set",
        )
        .withColumn(
            "shared", F.size(F.array_intersect("items", "other_items")).cast("long")
        )
        .withColumn(
            "similarity", F.expr("shared / (size(items) + size(other_items) - shared)")
        )
        .select("set_id", "other_set", "shared", "similarity")
        .filter(F.col("similarity") >= threshold)
    )
    return (
        allow_skew_split(
            verified_pairs.union(
                distinct_sets.selectExpr("set_id", "set_id", "size(items)", "1D")
            )
        )
        .join(owner_sets.select("set_id", "owner"), "set_id")
        .join(
            owner_sets.selectExpr("set_id AS other_set", "owner AS other_owner"),
            "other_set",
        )
        .filter(
            (F.col("set_id") != F.col("other_set"))
            | (F.col("owner") < F.col("other_owner"))
        )
        .select(
            F.least("owner", "other_owner"),
            F.greatest("owner", "other_owner"),
            "shared",
            "similarity",
        )
        .toDF("owner_1", "owner_2", "shared", "similarity")
    )


def find_lsh_candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return distinct pairs (set_id < other_set) of (set_id, items) rows whose MinHash values match in a whole band.

    One common item is rarely enough for a match, so sets from the same high-traffic area are seldom candidates.
    """
    threshold = min(threshold, 0.99)
    band_length = min(
        MAX_BAND_LENGTH, max(1, round(math.log(BAND_COLLISION_PROBABILITY, threshold)))
    )
    num_bands = math.ceil(math.log(1 - recall, 1 - threshold**band_length))

    def compute_minhash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "hashes",
                lambda item_hash: F.xxhash64(
                    item_hash + F.col("band") * band_length + hash_index
                ),
            )
        )

    buckets = materialize(
        sets.select(
            "set_id",
            F.transform("items", lambda item: F.shiftright(F.xxhash64(item), 1)).alias(
                "hashes"
            ),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select(
            "set_id",
            F.xxhash64(*map(compute_minhash, range(band_length))).alias("bucket"),
        )
    )
    pairs = buckets.join(buckets.toDF("other_set", "bucket"), "bucket").filter(
        "set_id < other_set"
    )
    return pairs.select("set_id", "other_set").distinct()
