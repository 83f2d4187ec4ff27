"""Tests for COLREGs steering rule assessment in standard encounter scenarios."""

from __future__ import annotations

import math

import pytest

from closequarters import Settings
from closequarters.operators.search import EncounterSearch
from closequarters.operators.steering import assess_steering
from tests.fleets import CARGO, TUG, make_dataframe, collect_rows, make_straight_track

# The cargo ship (side a) sails east. Each case holds the tug's report fields, any manoeuvres as
# (MMSI, seconds before the encounter, new course or speed), and the expected findings.
ENCOUNTER_CASES = {
    "give-way ship turns early to starboard": (
        {"cog": 0},
        [(CARGO, 240, {"cog": 120})],
        {
            "situation": "crossing",
            "rule": 15,
            "duty_a": "give_way",
            "lead_s_a": 240,
            "rules_followed": True,
        },
    ),
    "tug from the port side does nothing": (
        {"cog": 180},
        [],
        {
            "duty_a": "stand_on",
            "conduct_a": "complied",
            "conduct_b": "no_action",
            "rules_followed": False,
        },
    ),
    "give-way ship turns to port": (
        {"cog": 0},
        [(CARGO, 240, {"cog": 60})],
        {"conduct_a": "turned_to_port"},
    ),
    "give-way ship brakes at the last moment": (
        {"cog": 0},
        [(CARGO, 30, {"sog": 6})],
        {"action_a": "slowed", "conduct_a": "acted_late"},
    ),
    "stand-on tug leaves its course early": (
        {"cog": 0},
        [(TUG, 300, {"cog": 30})],
        {"conduct_b": "did_not_stand_on"},
    ),
    "both turn right when head-on": (
        {"cog": 270},
        [(CARGO, 180, {"cog": 110}), (TUG, 180, {"cog": 290})],
        {
            "situation": "head_on",
            "duty_a": "give_way",
            "duty_b": "give_way",
            "rules_followed": True,
        },
    ),
    "ship comes up astern of a slow tug": (
        {"cog": 130, "sog": 4},
        [],
        {"situation": "overtaking", "rule": 13, "duty_a": "give_way"},
    ),
    "hampered tug on the port side": (
        {"cog": 180, "nav_status": "Restricted maneuverability"},
        [],
        {"situation": "privileged", "rule": 18, "duty_a": "give_way"},
    ),
    "both turn into each other from a clear pass": (
        {"cog": 240},
        [(CARGO, 420, {"cog": 60}), (TUG, 420, {"cog": 150})],
        {
            "situation": "close_quarters",
            "rule": 8,
            "duty_a": "give_way",
            "duty_b": "give_way",
        },
    ),
    "tug is first heard at the meeting": (
        {"cog": 0, "first": 0},
        [],
        {"situation": "unknown", "duty_a": None, "rules_followed": None},
    ),
}


# Synthetic bad values injected into both vessels' reports, and the affected offsets in seconds.
FAULT_CASES = {
    "none": ({}, []),
    "first course": ({"cog": "333"}, [-480]),
    "first speed": ({"sog": "30"}, [-480]),
    "first speed of zero": ({"sog": "0"}, [-480]),
    "one course": ({"cog": "333"}, [-360]),
    "one speed": ({"sog": "0"}, [-360]),
    "a stuck compass and log": ({"cog": "333", "sog": "2"}, [-120, -90]),
}


def make_track(
    mmsi: int,
    encounter_s: int,
    fields: dict,
    lead_s: int = 0,
    overrides: dict | None = None,
) -> dict:
    """Build reports for a track that reaches the origin at ``encounter_s``, keyed by time offset.

    ``overrides`` take effect ``lead_s`` seconds before the encounter.
    """
    before = {"sog": 10, **fields}
    first_offset_s = before.pop("first", -480)
    after = before | (overrides or {})
    displacement_m = -lead_s * after["sog"] * 1852 / 3600
    course_rad = math.radians(after["cog"])
    waypoint = (
        encounter_s - lead_s,
        displacement_m * math.cos(course_rad),
        displacement_m * math.sin(course_rad),
    )
    return {
        offset_s: make_straight_track(
            mmsi,
            [encounter_s + offset_s],
            through=waypoint,
            **(after if offset_s >= -lead_s else before),
        )[0]
        for offset_s in range(first_offset_s, 121, 30)
    }


@pytest.fixture(scope="module")
def findings(spark):
    fleet = []
    cases = [
        (encounter, fault) for encounter in ENCOUNTER_CASES for fault in FAULT_CASES
    ]
    for hour, (encounter, fault) in enumerate(cases):
        (tug_fields, manoeuvres, _), (bad_values, fault_offsets) = (
            ENCOUNTER_CASES[encounter],
            FAULT_CASES[fault],
        )
        for mmsi, fields in (
            (CARGO, {"cog": 90}),
            (TUG, {"ship_type": "Tug", **tug_fields}),
        ):
            manoeuvre_args = next(
                (args for vessel_mmsi, *args in manoeuvres if vessel_mmsi == mmsi), ()
            )
            reports = make_track(mmsi, hour * 3_600, fields, *manoeuvre_args)
            fleet += [
                row | bad_values if offset_s in fault_offsets else row
                for offset_s, row in reports.items()
            ]
    search = EncounterSearch.over_reports(
        make_dataframe(spark, fleet), settings=Settings(hull_margin_m=0)
    )
    assessments = collect_rows(
        assess_steering(search.episode_reconstruction()), "start_ts"
    )
    return dict(zip(cases, assessments, strict=True))


@pytest.mark.parametrize("fault", FAULT_CASES)
@pytest.mark.parametrize("meeting", ENCOUNTER_CASES)
def test_assessment_is_robust_to_isolated_bad_reports(findings, meeting, fault):
    expected = ENCOUNTER_CASES[meeting][2]
    assert {column: findings[meeting, fault][column] for column in expected} == expected
