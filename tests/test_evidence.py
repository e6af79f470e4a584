"""Tests for detection and evidence on materialized fixes: no redundant shuffles, and the same rows under segment skew."""

from __future__ import annotations

import functools

from alongside.operators import detection, positions
from alongside.plans.movement import encounter_evidence
from alongside.session import setting
from tests.support import (
    assert_same_rows,
    assert_shuffles_bundled_tracks,
    make_timestamp,
    make_stationary_reports,
    make_reports_df,
    collect_sorted_tuples,
    write_daily_encounters,
)


def test_materialized_fixes_and_summaries_are_not_reshuffled(
    spark, tmp_path, stored_plans, capsys
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        evidence = encounter_evidence(spark, write_daily_encounters(tmp_path))
        evidence.explain()
        assert (
            collect_sorted_tuples(evidence, "fixes", "longest_silence_seconds")
            == [(13, 3600.0)] * 6
        )
    assert "hashpartitioning(slot_track" not in capsys.readouterr().out
    assert_shuffles_bundled_tracks(stored_plans)


def test_skew_handling_does_not_change_encounters(spark, monkeypatch):
    reports = make_reports_df(
        spark,
        make_stationary_reports("loud", make_timestamp(), 600)
        + make_stationary_reports("calm", make_timestamp(100), 90),
    )
    expected = detection.detect_encounters(reports).toArrow()
    monkeypatch.setattr(
        detection,
        "split_off_floods",
        functools.partial(positions.split_off_floods, flood=20),
    )
    assert expected.num_rows == 2
    assert_same_rows(detection.detect_in_fixes(positions.to_fixes(reports)), expected)
