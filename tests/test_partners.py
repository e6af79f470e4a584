"""Compare partner recommendations with brute-force scoring of all candidates, using synthetic encounters."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from alongside.models import partners
from tests.support import make_df, collect_dicts, collect_sorted_tuples

ENCOUNTERS_SCHEMA = (
    "vessel_id string, partner_id string, mean_latitude double, mean_longitude double"
)


def test_rankings_match_brute_force_without_shuffling_by_method(spark):
    rng = random.Random(0)
    weightings = [*partners.WEIGHT_GRID, partners.BASELINE_WEIGHTS]
    rows = [
        (*map(str, rng.sample(range(40), 2)), float(rng.randrange(9)), 0.0)
        for _ in range(120)
    ]
    rows += [
        (partner_id, vessel_id, *position) for vessel_id, partner_id, *position in rows
    ]
    encounters = make_df(spark, rows, ENCOUNTERS_SCHEMA)
    known_pairs = {row[:2] for row in rows}

    scores = defaultdict(lambda: defaultdict(float))
    for vessel, candidate in itertools.permutations(
        collect_dicts(partners._build_group_memberships(encounters)), 2
    ):
        if (
            vessel["circle"] == candidate["circle"]
            and (vessel["vessel_id"], candidate["vessel_id"]) not in known_pairs
        ):
            for method, weights in enumerate(weightings):
                if score := weights[vessel["kind"]] * (
                    vessel["attachment"] * candidate["prominence"]
                ):
                    best_scores = scores[method, vessel["vessel_id"]]
                    best_scores[candidate["vessel_id"]] = max(
                        best_scores[candidate["vessel_id"]], score
                    )
    expected = [
        (*key, rank, *recommendation)
        for key, best_scores in scores.items()
        for rank, recommendation in enumerate(
            sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))[:5], 1
        )
    ]

    recommendations = partners._recommend_partners(
        encounters, F.lit(True), weightings, 5
    )
    assert collect_sorted_tuples(
        recommendations, "method", "vessel_id", "pick_rank", "partner_id", "score"
    ) == sorted(expected)
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*method",
        recommendations._jdf.queryExecution().toString(),
    )
