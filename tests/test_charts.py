"""Tests that case charts are well-formed SVG with correctly positioned elements."""

from __future__ import annotations

from xml.etree import ElementTree

import numpy as np
import pytest

from closequarters.operators.charts import render_case_charts
from closequarters.operators.search import EncounterSearch
from tests.fleets import crossing, make_dataframe, collect_rows


@pytest.fixture(scope="module")
def pictures(spark):
    reports = crossing(seconds=range(-600, 601, 60)) + crossing(7_200, seconds=[0])
    # A made-up vessel name that would break the markup unless sanitised.
    reports_df = make_dataframe(
        spark, [row | {"vessel_name": "<b>A & B\x01 100%s"} for row in reports]
    )
    chart_rows = collect_rows(
        render_case_charts(EncounterSearch.over_reports(reports_df).reconstruction()),
        "ts_a",
    )
    return [ElementTree.fromstring(row["svg"]) for row in chart_rows]


def parse_vertices(svg, element_id: str) -> np.ndarray:
    points = svg.find(f".//*[@id='{element_id}']").get("points")
    return np.array([point.split(",") for point in points.split()], dtype=float)


def test_vessel_names_are_escaped(pictures):
    assert pictures[0].findtext("{*}title").startswith("<b>A & B  100%s vs ")


def test_map_uses_equal_scale_on_both_axes(pictures):
    eastbound_track, northbound_track = (
        parse_vertices(pictures[0], f"track-{side}") for side in "ab"
    )
    length = eastbound_track[-1, 0] - eastbound_track[0, 0]
    assert length > 200
    assert northbound_track[-1] - northbound_track[0] == pytest.approx(
        [0, -length], abs=0.3
    )
    assert np.all((northbound_track > 0) & (northbound_track < [800, 560]))


def test_distance_profile_fills_panel_and_drops_below_limit_at_midpoint(pictures):
    profile = parse_vertices(pictures[0], "profile")
    limit_path = pictures[0].find(".//*[@id='limit']").get("d")
    assert len(profile) == 241
    assert (*profile.min(axis=0), profile[-1, 0]) == (0, 0, 800)
    assert (
        profile[120, 1]
        == profile[:, 1].max()
        > float(limit_path.split(",")[1].split("h")[0])
    )


def test_case_with_one_fix_per_vessel_renders_without_profile(pictures):
    assert (
        len(parse_vertices(pictures[1], "track-a")),
        len(parse_vertices(pictures[1], "profile")),
    ) == (1, 0)
