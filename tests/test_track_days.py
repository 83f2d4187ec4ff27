"""Partitioning points by vessel and day gives the same window results with one fewer shuffle."""

from __future__ import annotations

import pytest

from closequarters.operators.points import with_previous
from closequarters.plans import inputs, sql, tracks
from tests.comparison import assert_same_rows, run_sql


def compute_steps(points_df, within_s):
    steps_df = with_previous(points_df, within_s)
    return steps_df.selectExpr(
        "mmsi", "ts", "lat", "cog", "fixes", "prev.ts AS prev_ts"
    )


@pytest.mark.parametrize(
    ("flood_reports", "within_s"), [(10**6, 600), (10**6, 90_000), (40, 3_600)]
)
def test_vessel_day_partitioning_preserves_steps_across_midnight(
    spark, awkward_dir, monkeypatch, flood_reports, within_s
):
    monkeypatch.setattr(inputs, "FLOOD_REPORTS", flood_reports)
    tables = inputs.Inputs(spark, awkward_dir)
    assert_same_rows(
        compute_steps(tables.track_days(), within_s),
        compute_steps(tables.points(), within_s),
    )


def test_skewed_mmsi_is_aggregated_to_points_before_partitioning(
    spark, month_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "FLOOD_REPORTS", 2_000)
    voyages_df = tracks.voyage_segments(spark, month_dir)
    assert "Union" in voyages_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(voyages_df, run_sql(sql.build_query("voyage_segments"), month_dir))


@pytest.mark.parametrize(
    "query",
    [
        tracks.downsampled_tracks,
        tracks.fleet_minute_positions,
        tracks.rapid_deceleration_events,
        tracks.despiked_tracks,
    ],
)
def test_fixes_are_shuffled_and_sorted_once(spark, month_dir, query):
    plan = query(spark, month_dir)._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("- Sort ")) == (1, 1)
