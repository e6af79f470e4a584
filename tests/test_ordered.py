"""Compare the skew-tolerant operators with pure Python reference implementations over sorted lists."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from alongside.functions.times import MINUTE
from alongside.operators.intervals import merge_intervals
from alongside.operators.medians import median_by
from alongside.operators.ordered import (
    as_of_join,
    aggregate_label_runs,
    with_adjacent_rows,
)
from alongside.operators.ranking import with_rank
from alongside.operators.similarity import find_lsh_candidates, find_similar_sets
from alongside.operators.simplify import simplify
from alongside.session import setting
from tests.definitions import reference_douglas_peucker
from tests.support import make_timestamp, make_df, collect_sorted_tuples

LABELLED_SCHEMA = "key string, ts timestamp, label int"


@pytest.fixture(scope="module")
def histories():
    """Return time-ordered (key, ts, label) rows for each of a dense, a single-row and a sparse key."""
    rng = random.Random(7)

    def make_history(key, count):
        labels = itertools.chain.from_iterable(
            [rng.choice([None, 1, 2])] * rng.choice([1, 2, 30]) for _ in range(count)
        )
        return [
            (key, make_timestamp(minute), label)
            for minute, label in zip(
                sorted(rng.sample(range(-1500, 1500), count)), labels
            )
        ]

    return [
        make_history("dense", 900),
        make_history("single", 1),
        make_history("sparse", 60),
    ]


def test_adjacent_rows_are_found_across_hours_and_days(spark, histories):
    actual = with_adjacent_rows(
        make_df(spark, itertools.chain(*histories), LABELLED_SCHEMA), "key", ["label"]
    )
    expected = []
    for rows in histories:
        values = [None, *({"ts": ts, "label": label} for _, ts, label in rows), None]
        expected += [
            (key, ts, previous_row, next_row)
            for (key, ts, _), previous_row, next_row in zip(rows, values, values[2:])
        ]
    assert collect_sorted_tuples(actual, "key", "ts", "previous", "next") == expected


@pytest.mark.parametrize("pause_minutes", [None, 7, 90])
def test_label_runs_split_on_label_change_or_time_gap(spark, histories, pause_minutes):
    expected = []
    for key, ts, label in itertools.chain(*histories):
        last_run = expected[-1] if expected else [None] * 5
        if last_run[:2] == [key, label] and (
            pause_minutes is None
            or (ts - last_run[3]).total_seconds() < 60 * pause_minutes
        ):
            last_run[3:] = ts, last_run[4] + 1
        else:
            expected.append([key, label, ts, ts, 1])
    df = make_df(spark, itertools.chain(*histories), LABELLED_SCHEMA)
    actual = aggregate_label_runs(
        df, "key", "label", break_after=pause_minutes and pause_minutes * MINUTE
    )
    assert collect_sorted_tuples(actual) == sorted(
        tuple(run) for run in expected if run[1] is not None
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_record_in_given_direction(spark, forward):
    rng, sign = random.Random(8), -1 if forward else 1
    right_rows = [
        (key, rng.randrange(0, 400, 8), record_id)
        for record_id, key in enumerate("aab" * 12)
    ]
    left_rows = [(key, hour) for key in "abc" for hour in range(-20, 420, 4)]

    def find_nearest_record(key, hour):
        candidates = [
            (sign * h, record_id)
            for k, h, record_id in right_rows
            if k == key and sign * h <= sign * hour
        ]
        return max(candidates)[1] if candidates else None

    left_df = make_df(
        spark,
        [(key, make_timestamp(hours=hour)) for key, hour in left_rows * 2],
        "key string, ts timestamp",
    )
    right_df = make_df(
        spark,
        [(key, make_timestamp(hours=hour), n) for key, hour, n in right_rows],
        "key string, ts timestamp, record int",
    )
    assert collect_sorted_tuples(
        as_of_join(left_df, right_df, "key", forward=forward)
    ) == [
        (key, make_timestamp(hours=hour), find_nearest_record(key, hour))
        for key, hour in left_rows
    ]


def test_merge_intervals_combines_overlapping_and_adjacent_intervals(spark):
    intervals = [
        ("k", make_timestamp(start), make_timestamp(end))
        for start, end in [(0, 50), (10, 20), (50, 60), (61, 70), (61, 65)]
    ]
    merged = merge_intervals(
        make_df(
            spark, intervals, "key string, start_time timestamp, end_time timestamp"
        ),
        ["key"],
    )
    assert collect_sorted_tuples(merged) == [
        ("k", make_timestamp(0), make_timestamp(60)),
        ("k", make_timestamp(61), make_timestamp(70)),
    ]


@pytest.mark.parametrize("max_ranked", [2, 1000])
def test_distributed_median_is_exact(spark, max_ranked):
    rng = random.Random(9)
    groups = {
        "far apart": [(-1e9, 1), (3.0, 1)],
        "one band": [(50 + rng.random() / 1000, rng.randint(1, 3)) for _ in range(200)],
        "signs": [(rng.gauss(0, 100), 1) for _ in range(301)],
        "two bands": [(centre + rng.random() / 1e9, 1) for centre in (1, 2) * 50],
        "uneven": [(7 + 1e-3 * 0.7**power, 1) for power in range(60)],
        "weights": [(0.0, 5), (1.0, 2), (2.0, 3), (None, 40)],
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs] + [
        ("empty", None, 1)
    ]
    expected = [
        (key, statistics.median(v for v, n in pairs for _ in range(n) if v is not None))
        for key, pairs in groups.items()
    ]
    assert (
        collect_sorted_tuples(
            median_by(
                make_df(spark, rows, "key string, value double, count long"),
                ["key"],
                "value",
                max_ranked,
            )
        )
        == expected
    )


def test_ranks_are_consecutive_across_partitions(spark):
    rows = [("big", n) for n in range(500)] + [("small", n) for n in range(3)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked = with_rank(
            make_df(spark, rows, "key string, n int"), "key", [F.desc("n")]
        )
    assert collect_sorted_tuples(ranked) == [
        (key, n, (500 if key == "big" else 3) - n) for key, n in rows
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_all_similar_sets_are_found(spark, threshold):
    rng = random.Random(10)
    sets = {
        f"o{n:03d}": {0, *rng.sample(range(n // 10, n // 10 + 14), rng.randint(1, 12))}
        for n in range(120)
    }
    sets |= {f"twin{n}": sets["o007"] | {1, 2, 3} for n in range(3)}
    members = make_df(
        spark,
        [(owner, item) for owner, items in sets.items() for item in [*items, 0]],
        "owner string, item long",
    )
    pairs = itertools.combinations(
        [owner for owner in sets if len(sets[owner]) >= 3], 2
    )
    scored = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
    ]
    assert collect_sorted_tuples(find_similar_sets(members, threshold, min_size=3)) == [
        row for row in scored if row[3] >= threshold
    ]


def test_lsh_rarely_pairs_dissimilar_sets_sharing_frequent_items(spark):
    rng = random.Random(12)
    sets = make_df(
        spark,
        [(n, rng.sample(range(100), 12)) for n in range(1000)],
        "set_id long, items array<int>",
    )
    assert find_lsh_candidates(sets, 0.5, recall=0.999).count() < 0.01 * 1000 * 999 / 2


@pytest.mark.parametrize("max_span_fixes", [150, 10_000])
def test_simplify_matches_reference_douglas_peucker(spark, max_span_fixes):
    rng = random.Random(11)
    fixes = [
        ("lone", make_timestamp(), 0.0, 0.0),
        *(("still", make_timestamp(minute), 1.0, 1.0) for minute in range(200)),
    ]
    for seg_id, count, lat, lon in (
        ("dateline", 500, 60.0, 179.99),
        ("short", 30, -5.0, 0.0),
    ):
        for minute in sorted(rng.sample(range(2000), count)):
            lat = lat + rng.gauss(0, 0.0005)
            lon = (lon + rng.gauss(0.0002, 0.001) + 180) % 360 - 180
            fixes.append((seg_id, make_timestamp(minute), lat, lon))

    df = make_df(spark, fixes, "seg_id string, ts timestamp, lat double, lon double")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        assert collect_sorted_tuples(
            simplify(df, max_span_fixes=max_span_fixes)
        ) == reference_douglas_peucker(fixes)
