"""Tests for case reconstruction: interpolation, closest point of approach (CPA) and its fallback."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from closequarters import Region, Settings
from closequarters.operators import approach, reports
from closequarters.operators.areas import get_rejected_areas
from closequarters.operators.cleaning import get_valid_fixes
from closequarters.operators.reconstruction import Reconstruction
from closequarters.operators.search import EncounterSearch
from closequarters.plans import sql
from closequarters.plans.inputs import Inputs
from closequarters.plans.reconstructions import closest_incident_per_area
from tests.brute_force import distance_m
from tests.comparison import run_sql, strip_timezones
from tests.fleets import CARGO, TUG, at, crossing, make_dataframe, report, collect_rows

pytestmark = pytest.mark.side_by_side

CASE = ["mmsi_a", "mmsi_b", "ts_a"]


def test_incident_report_for_known_crossing(spark):
    # The tug slows between its last two reports. Both pass the origin's latitude at midnight.
    fleet = crossing(miss_m=51.44, seconds=range(-302, 300, 30))
    fleet[-1]["sog"] = "2.5"
    search = EncounterSearch.over_reports(make_dataframe(spark, fleet)).closest()
    (incident,) = collect_rows(
        reports.format_incident_report(reports.build_case_reports(search))
    )
    assert (incident["mmsi_a"], incident["mmsi_b"], incident["ts_a"]) == (
        CARGO,
        TUG,
        at(-2),
    )
    assert incident["sep_m"] == 62.6
    # The true CPA is at second 5, but the time grid is anchored at the match and samples 3 and 8.
    assert incident["cpa_ts"] == at(3)
    assert incident["cpa_sep_m"] == pytest.approx(
        np.hypot(51.44 - 3 * 5.144, 3 * 5.144), abs=0.03
    )
    assert (incident["min_sog_delta_a"], incident["min_sog_delta_b"]) == (0, -7.5)


@pytest.mark.parametrize(
    ("copies", "refinable", "cpa_second"), [(1, False, 10), (2, True, 15)]
)
def test_cpa_falls_back_to_raw_match_when_a_vessel_has_one_fix(
    spark, copies, refinable, cpa_second
):
    fleet = [report(CARGO, 10)] * 2 + [
        report(TUG, 14, 20, ship_type="Tug", cog=0)
    ] * copies
    (case,) = collect_rows(
        reports.build_case_reports(
            EncounterSearch.over_reports(make_dataframe(spark, fleet))
        )
    )
    assert (case["refinable"], case["cpa_ts"]) == (refinable, at(cpa_second))
    assert case["cpa_sep_m"] == case["sep_m"]
    assert case["min_sog_delta_b"] == (0 if refinable else None)


def observations(tracks: pd.DataFrame, side: str) -> pd.DataFrame:
    track = tracks[tracks["side"] == side]
    return track.groupby((track["ts"] - track["ts_a"]).dt.total_seconds())[
        ["lat", "lon"]
    ].mean()


def test_resampling_on_custom_time_grid_matches_numpy(spark):
    north_by_second = {-100: 0, -31: 40, -30: 90, 2: -70, 45: 10, 61: 500}
    fleet = [
        report(CARGO, second, north)
        for second, north in (*north_by_second.items(), (2, 30))
    ]
    case_df = make_dataframe(
        spark, [(CARGO, TUG, at(0))], "mmsi_a bigint, mmsi_b bigint, ts_a timestamp"
    )
    settings = Settings(half_window_s=60, step_s=3)
    reconstruction = Reconstruction.from_fleet(
        case_df, get_valid_fixes(make_dataframe(spark, fleet)), settings
    )
    samples = collect_rows(reconstruction.resampled_tracks().where("side = 'a'"), "ts")

    time_grid = np.arange(-60, 61, 3)
    expected = np.interp(time_grid, [-31, -30, 2, 45], [40, 90, -20, 10], left=np.nan)
    north = (
        np.array([sample["lat"] for sample in samples], dtype=float) - 55.225
    ) * 111_132
    np.testing.assert_allclose(north, expected, atol=0.01)
    assert [sample["held"] for sample in samples] == list(time_grid > 45)


def make_fleet_with_position_jumps() -> list[dict]:
    """Build encounters between which both vessels jump across the region, together or apart."""
    fleet = []
    for hour, (cargo_end, tug_end) in enumerate(
        [(80_000, 81_000), (80_000, -80_000), (0, 60_000)]
    ):
        start = hour * 3_600
        fleet += [
            report(CARGO, start, -85_000, -60_000),
            report(CARGO, start + 500, cargo_end, 50_000),
        ]
        for second, north, east in (
            (50, -85_000, -60_000),
            (60, -70_000, -10_000),
            (501, tug_end, 80_000),
        ):
            fleet.append(
                report(TUG, start + second, north, east, ship_type="Tug", cog=0)
            )
    return fleet


@pytest.mark.parametrize("tables", ["month", "awkward", "wild"])
def test_continuous_approach_matches_dense_sampling(spark, folders, tables):
    if tables == "wild":
        search = EncounterSearch.over_reports(
            make_dataframe(spark, make_fleet_with_position_jumps())
        )
    else:
        search = Inputs(spark, folders[tables]).search()
    tracks_by_case = (
        search.track_reconstruction().tracks().toArrow().to_pandas().groupby(CASE)
    )
    approaches = collect_rows(
        approach.compute_continuous_approaches(search.position_reconstruction())
    )
    assert (
        len(approaches)
        == sum(case["side"].value_counts().min() > 1 for _, case in tracks_by_case)
        > 0
    )

    for row in approaches:
        case = tracks_by_case.get_group(tuple(row[name] for name in CASE))
        track_a, track_b = (observations(case, side) for side in "ab")

        def compute_separation(t, tracks=(track_a, track_b)):
            return distance_m(
                *[
                    np.interp(t, track.index, track[axis])
                    for track in tracks
                    for axis in ("lat", "lon")
                ]
            )

        start = max(track_a.index[0], track_b.index[0])
        end = min(track_a.index[-1], track_b.index[-1])
        overlap = [
            (row[name] - row["ts_a"]).total_seconds()
            for name in ("overlap_start", "overlap_end")
        ]
        assert overlap == [start, end]
        if start > end:
            assert row["cpa_ts"] is None and row["cpa_sep_m"] is None
            continue
        cpa_offset_s = (row["cpa_ts"] - row["ts_a"]).total_seconds()
        assert start <= cpa_offset_s <= end
        assert row["cpa_sep_m"] == pytest.approx(
            compute_separation(cpa_offset_s), abs=0.05
        )
        min_sampled_sep_m = compute_separation(np.linspace(start, end, 100_001)).min()
        assert row["cpa_sep_m"] <= min_sampled_sep_m * 1.0005 + 0.01


def test_per_area_results_match_single_area_searches(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    per_area = strip_timezones(closest_incident_per_area(spark, awkward_dir))
    actual = per_area.sort_by("area_id").to_pylist()
    defects = {
        row["area_id"]: row["defect"]
        for row in get_rejected_areas(inputs.areas).collect()
    }
    assert defects == {
        8: "touches a pole",
        9: "touches the antimeridian",
        10: "no centre",
        11: "no positive radius",
        12: "no positive radius",
    }
    valid_areas = [
        area
        for area in collect_rows(inputs.areas, "area_id")
        if area["area_id"] not in defects
    ]

    for row, area in zip(actual, valid_areas, strict=True):

        def run_sql_for_area(name, area=area):
            query = sql.build_query(name)
            for column, default_literal in (
                ("radius_m", "92600"),
                ("center_lat", "55.225"),
                ("center_lon", "14.245"),
            ):
                query = query.replace(default_literal, f"'{area[column]!r}'::DOUBLE")
            return run_sql(query, awkward_dir).to_pylist()

        assert row["fixes"] == len(run_sql_for_area("clean_positions"))
        assert row["encounters"] == len(run_sql_for_area("detect_encounters"))
        (expected,) = run_sql_for_area("closest_incident_report") or [
            dict.fromkeys(row)
        ]
        for name in (*CASE, "cpa_ts", "cog_anomaly_detected"):
            assert row[name] == expected[name]
        assert row["cpa_sep_m"] == pytest.approx(expected["cpa_sep_m"], abs=0.005)


def test_search_supports_region_in_southern_and_western_hemispheres(spark):
    axes = ("latitude", "longitude")
    fleet = [row | {axis: f"-{row[axis]}" for axis in axes} for row in crossing()]
    mirrored_settings = Settings(region=Region(-55.225, -14.245, 5_000))
    search = EncounterSearch.over_reports(
        make_dataframe(spark, fleet + crossing(3_600)), settings=mirrored_settings
    )
    (episode,) = collect_rows(search.episodes)
    assert (episode["closest_ts"], episode["sep_m"]) == (
        at(0),
        pytest.approx(20, abs=0.02),
    )
