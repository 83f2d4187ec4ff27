"""Boundary tests for each detection filter applied to a pair of fixes."""

from __future__ import annotations

import pytest

from closequarters import Settings
from closequarters.operators.cleaning import stage_fixes, get_valid_fixes
from closequarters.operators.detection import match_candidates, match_encounters
from closequarters.operators.proximity import find_near_pairs
from closequarters.operators.search import EncounterSearch
from tests.fleets import CARGO, TUG, at, make_dataframe, report, collect_rows

pytestmark = pytest.mark.side_by_side

# Each case: (field overrides for side a, overrides for side b, whether the pair is a candidate).
PAIR_CASES = {
    "whole minute": ({"second": 0}, {"second": 59}, True),
    "across the minute": ({"second": 59}, {"second": 60}, False),
    "a minute apart": ({"second": 0}, {"second": 60}, False),
    "inside the band to the north": ({}, {"north_m": 299.9}, True),
    "outside the band to the north": ({}, {"north_m": 300.1}, False),
    "in a corner of the band": ({}, {"north_m": -299.9, "east_m": -299.9}, True),
    "outside the band to the west": ({}, {"east_m": -300.1}, False),
    "36 degrees": ({"heading": 36}, {}, False),
    "37 degrees": ({"heading": 37}, {}, True),
    "head-on": ({"heading": 180}, {}, True),
    "323 degrees": ({"heading": 323}, {}, True),
    "324 degrees": ({"heading": 324}, {}, False),
    "seven knots each": ({"sog": 7}, {"sog": 7}, True),
    "moored tug": ({"sog": 14}, {"sog": 0}, True),
    "moored cargo": ({"sog": 0}, {"sog": 14}, True),
    "just too slow": ({"sog": 7}, {"sog": 6.9}, False),
    "cargo and other": ({}, {"ship_type": "Other"}, True),
    "other and cargo": ({"ship_type": "Other"}, {"ship_type": "Cargo"}, False),
    "tug and cargo": ({"ship_type": "TUG"}, {"ship_type": "Cargo"}, True),
    "two cargo ships": ({}, {"ship_type": "Cargo"}, False),
    "cargo and undefined": ({}, {"ship_type": "Undefined"}, False),
    "both of both roles": (
        {"ship_type": "Cargo tug"},
        {"ship_type": "Cargo tug"},
        True,
    ),
    "at the hull limit": ({}, {"north_m": 109.9}, True),
    "past the hull limit": ({}, {"north_m": 110}, True),
}
EXPECTED_CANDIDATES = sorted(
    name for name, (_, _, expected) in PAIR_CASES.items() if expected
)


@pytest.fixture(scope="module")
def fixes(spark):
    reports = []
    for hour, (name, (fields_a, fields_b, _)) in enumerate(PAIR_CASES.items()):
        for mmsi, fields in (
            (CARGO, fields_a),
            (TUG, {"ship_type": "Tug", "cog": 0, "vessel_length": 30} | fields_b),
        ):
            second = hour * 3_600 + fields.get("second", 0)
            reports.append(
                report(mmsi, **fields | {"second": second, "vessel_name": name})
            )
    return stage_fixes(get_valid_fixes(make_dataframe(spark, reports)))


def names(pairs_df):
    return sorted(row["name_a"] for row in pairs_df.collect())


def test_match_candidates_returns_expected_pairs(fixes):
    assert names(match_candidates(fixes)) == EXPECTED_CANDIDATES


def test_hull_limit_is_mean_length_plus_margin(fixes):
    too_far = {
        "inside the band to the north",
        "in a corner of the band",
        "past the hull limit",
    }
    assert names(match_encounters(fixes)) == sorted(set(EXPECTED_CANDIDATES) - too_far)


@pytest.mark.parametrize(
    ("option", "gained"),
    [("across_buckets", "across the minute"), ("symmetric_roles", "other and cargo")],
)
def test_each_option_adds_only_the_expected_pair(fixes, option, gained):
    actual = names(match_candidates(fixes, Settings(**{option: True})))
    assert actual == sorted([*EXPECTED_CANDIDATES, gained])


def test_only_first_duplicate_fix_has_a_course_change(spark):
    cargo = [report(CARGO, -7_200, cog=75), *[report(CARGO, 0)] * 3]
    tug = [
        report(TUG, -90, cog=5),
        *[report(TUG, 4, 20, ship_type="Tug", cog=None)] * 2,
    ]
    encounters = collect_rows(
        EncounterSearch.over_reports(make_dataframe(spark, cargo + tug)).listed(),
        "max_observed_cog_delta",
    )
    assert {row["ts_b"] for row in encounters} == {at(4)}
    turns = [
        (row["max_observed_cog_delta"], row["cog_anomaly_detected"])
        for row in encounters
    ]
    assert turns == [(0, False)] * 4 + [(15, True)] * 2


def test_skewed_mmsi_in_one_cell_is_not_compared_with_itself(spark):
    # A naive self-join of these fixes would produce 10^12 pairs.
    skewed_df = spark.range(1_000_000).selectExpr(
        f"{CARGO} + if(id = 0, 1, 0) AS mmsi",
        "timestamp_seconds(0) AS ts",
        "55 + id / 1e9 AS lat",
        "14D AS lon",
    )
    assert find_near_pairs(skewed_df).count() == 999_999
