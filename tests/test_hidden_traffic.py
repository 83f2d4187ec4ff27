"""Tests for interpolating passes between reports and separating vessels that share an MMSI."""

from __future__ import annotations

import random

import pytest

from closequarters.operators.between_reports import find_interpolated_passes
from closequarters.operators.cleaning import stage_fixes, get_valid_fixes
from closequarters.operators.points import track_points
from closequarters.operators.proximity import find_near_pairs
from closequarters.operators.untangling import assign_trails, summarise_shared_id_trails
from tests.fleets import (
    CARGO,
    THIRD,
    TUG,
    at,
    crossing,
    make_dataframe,
    report,
    collect_rows,
    make_straight_track,
)

pytestmark = pytest.mark.side_by_side


def test_interpolation_detects_near_collision_without_nearby_fixes(spark):
    position_jump = [report(THIRD, -5, -9_000), report(THIRD, 5, 9_000)]
    reports = crossing(miss_m=51.444, seconds=[-100, 80]) + position_jump
    fixes_df = stage_fixes(get_valid_fixes(make_dataframe(spark, reports)))
    assert find_near_pairs(fixes_df).isEmpty()
    (actual,) = collect_rows(find_interpolated_passes(track_points(fixes_df)))
    assert (actual["mmsi_a"], actual["mmsi_b"], actual["cpa_ts"]) == (CARGO, TUG, at(5))
    assert actual["cpa_sep_m"] == pytest.approx(51.444 / 2**0.5, abs=0.01)
    assert actual["unseen_s"] == pytest.approx(75, abs=0.01)


def test_vessels_sharing_an_mmsi_are_separated_when_tracks_cross(spark):
    seconds = range(-1_800, 1_800, 120)
    routes = {
        "east": (90, (0, 0, 0)),
        "north": (0, (0, 0, 0)),
        None: (200, (0, -40_000, 0)),
        "twin 1": (45, (0, 40_000, 0)),
        "twin 2": (45, (0, 40_000, 100)),
    }
    reports = make_straight_track(TUG, seconds, 90)
    for name, (course, waypoint) in routes.items():
        reports += (
            make_straight_track(CARGO, seconds, course, 20, waypoint, vessel_name=name)
            * 2
        )
    trails = collect_rows(
        summarise_shared_id_trails(
            stage_fixes(get_valid_fixes(make_dataframe(spark, reports)))
        )
    )
    assert {
        (trail["mmsi"], trail["start_ts"], trail["end_ts"]) for trail in trails
    } == {(CARGO, at(seconds[0]), at(seconds[-1]))}
    fix_counts = {trail["name"]: trail["fixes"] for trail in trails}
    assert fix_counts == dict.fromkeys(["EAST", "NORTH", "TWIN 1", "TWIN 2", None], 60)
    assert len(trails) == 5


def track_assignment_accuracy(spark, reports) -> float:
    """Return the fraction of fixes assigned to their vessel's largest trail.

    If several vessels have the same largest trail, only the one with the most fixes in it counts.
    """
    fixes_df = stage_fixes(
        get_valid_fixes(make_dataframe(spark, reports), keep=["destination"])
    )
    counts = assign_trails(fixes_df).groupBy("destination", "trail").count().toPandas()
    largest_trails = counts.sort_values("count", ascending=False).drop_duplicates(
        "destination"
    )
    return (
        largest_trails.drop_duplicates("trail")["count"].sum() / counts["count"].sum()
    )


def test_unnamed_vessels_are_separated_with_crossing_parallel_or_missing_courses(spark):
    routes = [(90, (0, 0, 0)), (45, (0, 0, 0)), (90, (0, 500, 0)), (10, (0, 9_000, 0))]
    reports = [
        row | ({"cog": None} if vessel_id == 3 else {})
        for vessel_id, (course, waypoint) in enumerate(routes)
        for row in make_straight_track(
            CARGO,
            range(vessel_id - 900, 900, 30),
            course,
            12,
            waypoint,
            vessel_name="",
            destination=vessel_id,
        )
    ]
    assert track_assignment_accuracy(spark, reports) == 1


@pytest.mark.parametrize("boats", [15, 150])
def test_assignment_is_accurate_for_many_unnamed_vessels_with_noisy_reports(
    spark, boats
):
    rng, reports = random.Random(0), []
    for vessel_id in range(boats):
        course = rng.uniform(5, 355)
        knots = rng.uniform(4, 20)
        north = rng.uniform(0, 10_000)
        east = rng.uniform(0, 10_000)
        for second in range(rng.randrange(-900, 0), 900, rng.choice([20, 30, 60, 180])):
            waypoint = (0, rng.gauss(north, 8), rng.gauss(east, 8))
            (row,) = make_straight_track(
                CARGO,
                [second],
                course,
                knots,
                waypoint,
                vessel_name="",
                destination=vessel_id,
            )
            reports.append(row | {"cog": f"{rng.gauss(course, 1):.1f}"})
    assert track_assignment_accuracy(spark, reports) >= 0.95
