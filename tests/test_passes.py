from __future__ import annotations

import pytest

from alongside.operators.passes import find_close_passes
from tests.support import (
    KM_PER_DEGREE,
    assert_shuffles_bundled_tracks,
    make_timestamp,
    make_report,
    make_reports_df,
    collect_sorted_tuples,
)


def test_track_steps_are_shuffled_in_bundles_as_lat_lon_across_midnight(
    spark, stored_plans
):
    vessels = {"a": (0.0, 1), "b": (0.2 / KM_PER_DEGREE, -1)}
    rows = [
        make_report(seg_id, make_timestamp(minute), lat, direction * lon)
        for seg_id, (lat, direction) in vessels.items()
        for minute, lon in ((-10, -0.01), (0, 0.01))
    ]
    passes = find_close_passes(make_reports_df(spark, rows))
    assert collect_sorted_tuples(passes) == [
        (make_timestamp(-10), "a", "b", pytest.approx(0.2), pytest.approx(300))
    ]
    assert_shuffles_bundled_tracks(stored_plans)
    assert "end_lat" in stored_plans[0] and "end_x" not in stored_plans[0]
