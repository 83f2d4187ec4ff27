"""Small scenario tests with hand-calculated expected results. Ten knots is 5.144 m/s."""

from __future__ import annotations

import pytest
from pytest import approx

from closequarters.catalog import get_queries
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    THIRD,
    TUG,
    at,
    crossing,
    report,
    collect_rows,
    make_straight_track,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def run_named_query(
    spark, folder, name: str, fleet, columns: str, **tables
) -> list[tuple]:
    """Run a named query and return the selected columns as tuples, sorted by the first column."""
    data_dir = write_tables(folder, position_reports=fleet, **tables)
    result_df = get_queries()[name](spark, data_dir).select(columns.split())
    return [
        tuple(row.values()) for row in collect_rows(result_df, result_df.columns[0])
    ]


def remap_mmsis(reports, **mmsis: int) -> list[dict]:
    mmsi_map = {str(CARGO): mmsis["cargo"], str(TUG): mmsis["tug"]}
    return [row | {"mmsi": str(mmsi_map[row["mmsi"]])} for row in reports]


def test_report_lists_closest_encounter_first(spark, tmp_path):
    miss_distances = [50, 10, 90, 30, 70, 20]
    fleet = [
        row
        for hour, miss_m in enumerate(miss_distances)
        for row in crossing(3_600 * hour, miss_m, [0])
    ]
    data_dir = write_tables(tmp_path, position_reports=fleet)
    rows = get_queries()["encounter_report"](spark, data_dir).collect()
    assert [row.sep_m for row in rows] == approx(sorted(miss_distances), abs=0.2)


def test_geometry_of_right_angled_crossing(spark, tmp_path):
    """Two minutes out, each vessel is 617 m from the crossing point with the other 45° off its bow."""
    columns = (
        "start_ts situation range_m bearing_from_a bearing_from_b relative_speed_kn"
    )
    fleet = crossing(0, 0) + crossing(SECONDS_PER_DAY, 0, [0])
    with_history, without_history = run_named_query(
        spark, tmp_path, "encounter_geometry", fleet, columns
    )
    assert with_history[:2] == (at(0), "crossing")
    assert with_history[2:] == approx((617.3 * 2**0.5, 45, 315, 10 * 2**0.5), rel=1e-3)
    assert without_history == (at(SECONDS_PER_DAY), "unknown", None, None, None, None)


def test_acted_first_flags_vessel_with_earliest_evasive_action(spark, tmp_path):
    fleet = crossing(seconds=range(-90, 91, 30))
    fleet += make_straight_track(CARGO, [-270, -240], 60) + make_straight_track(
        CARGO, [-210, -150], 90
    )
    fleet += make_straight_track(TUG, [-150, -120], 0, 14, ship_type="Tug")
    columns = "mmsi first_turn_ts first_brake_ts lead_s acted_first"
    assert run_named_query(spark, tmp_path, "evasive_actions", fleet, columns) == [
        (CARGO, at(-240), None, 240, True),
        (TUG, None, at(-90), 90, False),
    ]


def test_aftermath_classifies_stopped_and_silent_vessels(spark, tmp_path):
    fleet = crossing(seconds=[-60, 0, 120]) + [report(TUG, 2 * SECONDS_PER_DAY, 9_000)]
    fleet += [report(CARGO, 121, 0, 620, sog=4), report(CARGO, 600, 0, 900, sog=0.5)]
    columns = "mmsi sog_before sog_after fate next_heard_ts"
    assert run_named_query(spark, tmp_path, "encounter_aftermath", fleet, columns) == [
        (CARGO, 10, 2.25, "stopped", at(121)),
        (TUG, 10, None, "silent", at(2 * SECONDS_PER_DAY)),
    ]


def test_witnesses_only_include_fixes_within_ten_minutes_and_two_nautical_miles(
    spark, tmp_path
):
    witness_fixes = [
        (-600, 3_000),
        (200, 1_000),
        (200, 1_000),
        (300, 1_000),
        (601, 500),
        (0, 3_710),
    ]
    fleet = crossing() + [
        report(THIRD, *fix, ship_type="Pilot") for fix in witness_fixes
    ]
    fleet.append(report(THIRD + 1, 0, 2_700, 2_700))
    columns = "witness_mmsi fixes nearest_m nearest_ts"
    assert run_named_query(spark, tmp_path, "encounter_witnesses", fleet, columns) == [
        (THIRD, 4, approx(1_000, rel=1e-3), at(200))
    ]


def test_groups_episodes_sharing_a_vessel_within_ten_minutes(spark, tmp_path):
    encounters = [(0, 0, 1, 40), (600, 0, 3, 10), (1_200, 2, 3, 30), (1_801, 2, 5, 20)]
    fleet = [
        row
        for encounter_s, cargo_offset, tug_offset, miss_m in encounters
        for row in remap_mmsis(
            crossing(encounter_s, miss_m, [0]),
            cargo=CARGO + cargo_offset,
            tug=CARGO + tug_offset,
        )
    ]
    columns = "start_ts end_ts episodes vessels min_sep_m"
    assert run_named_query(
        spark, tmp_path, "multi_vessel_incidents", fleet, columns
    ) == [
        (at(0), at(1_200), 3, 4, approx(10, abs=0.1)),
        (at(1_801), at(1_801), 1, 2, approx(20, abs=0.1)),
    ]


def test_predicts_close_approach_only_for_converging_pair_within_threshold(
    spark, tmp_path
):
    """The cargo ship reaches the crossing point 10 s after the tug, so they are closest at 5 s."""
    fleet = (
        crossing(0, 51.444, [-120])
        + crossing(3_600, 90, [-120])
        + crossing(7_200, 0, [60])
    )
    columns = "minute_ts seconds_ahead predicted_sep_m"
    assert run_named_query(
        spark, tmp_path, "predicted_close_approaches", fleet, columns
    ) == [(at(-120), approx(125, abs=0.01), approx(51.444 / 2**0.5, abs=0.01))]


def test_overtaking_near_misses_exclude_crossings_and_small_speed_differences(
    spark, tmp_path
):
    fleet = make_straight_track(CARGO, [0, 10, 70], 90, 6) + make_straight_track(
        TUG, [0, 70], 90, 16, through=(0, 40, 0)
    )
    fleet += crossing(3_600) + [
        report(CARGO, 7_200, sog=6),
        report(TUG, 7_200, 40, sog=7.9),
    ]
    columns = "minute_ts fix_pairs sep_m faster_mmsi"
    assert run_named_query(
        spark, tmp_path, "overtaking_near_misses", fleet, columns
    ) == [(at(0), 2, approx(40, abs=0.1), TUG)]


def test_vessels_in_company_includes_tows_but_not_moored_or_brief_neighbours(
    spark, tmp_path
):
    def make_parallel_tracks(seconds, knots, sep_m):
        return make_straight_track(CARGO, seconds, 90, knots) + make_straight_track(
            TUG, seconds, 90, knots, (0, sep_m, 0)
        )

    fleet = make_parallel_tracks([0, 180, 360], 5, 100) + make_parallel_tracks(
        [540, 600], 5, 200
    )
    fleet += make_parallel_tracks(range(840, 1_400, 60), 5, 50) + make_parallel_tracks(
        range(3_600, 4_800, 60), 1, 50
    )
    columns = "start_ts end_ts close_minutes min_sep_m mean_sep_m"
    assert run_named_query(spark, tmp_path, "vessels_in_company", fleet, columns) == [
        (at(0), at(600), 5, approx(100, abs=0.1), approx(140, abs=0.1))
    ]


def test_triage_assigns_expected_verdict_to_each_episode_type(spark, tmp_path):
    tow_seconds = range(4 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY + 900, 60)
    fleet = (
        crossing(0, 20)
        + crossing(SECONDS_PER_DAY, 100)
        + crossing(2 * SECONDS_PER_DAY, 20, [0])
    )
    fleet += crossing(3 * SECONDS_PER_DAY, 20) + [
        report(CARGO, 3 * SECONDS_PER_DAY + 15, 9_000)
    ]
    fleet += make_straight_track(CARGO, tow_seconds, 90, 8, (tow_seconds[0], 0, 0))
    fleet += make_straight_track(
        TUG, tow_seconds, 90, 8, (tow_seconds[0], 50, 0), ship_type="Tug", heading=140
    )
    actual = run_named_query(
        spark, tmp_path, "episode_triage", fleet, "start_ts verdict"
    )
    expected = ["close_call", "passed_clear", "unconfirmed", "bad_data", "in_company"]
    assert [verdict for _, verdict in actual] == expected


def notices(*time_mmsi_pairs) -> list[tuple]:
    return [
        (notice_id, TUG, other_mmsi, at(second), at(SECONDS_PER_DAY), None, None)
        for notice_id, (second, other_mmsi) in enumerate(time_mmsi_pairs)
    ]


def test_notices_are_reconstructed_around_stated_incident_time(spark, tmp_path):
    notice_rows = notices((400, CARGO), (900, CARGO), (0, None), (0, TUG))
    fleet = crossing(0, 51.444)
    columns = "notice_id verdict fixes_a cpa_ts cpa_sep_m"
    actual = run_named_query(
        spark,
        tmp_path,
        "notice_reconstruction",
        fleet,
        columns,
        incident_notices=notice_rows,
    )
    assert actual == [
        (0, "reconstructed", 17, at(5), approx(51.444 / 2**0.5, abs=0.05)),
        (1, "too_few_fixes", 1, None, None),
        (2, "incomplete", None, None, None),
        (3, "incomplete", None, None, None),
    ]


def test_detection_check_reports_which_filter_excluded_each_notice(spark, tmp_path):
    overrides_by_filter = {
        None: {},
        "minute": {"second": 60},
        "band": {"north_m": 301},
        "heading": {"cog": 126},
        "speed": {"sog": 3.9},
        "roles": {"ship_type": "Tanker"},
        "hull": {"north_m": 141},
    }
    fleet = []
    for hour, overrides in enumerate(overrides_by_filter.values()):
        tug_fields = {"second": 0, "cog": 0, "ship_type": "Tug"} | overrides
        tug_fields["second"] += 3_600 * hour
        fleet += [report(CARGO, 3_600 * hour), report(TUG, **tug_fields)]
    tables = {
        "incident_notices": notices(
            *[(3_600 * hour, CARGO) for hour in range(len(overrides_by_filter))]
        )
    }
    actual = run_named_query(
        spark, tmp_path, "notice_detection_check", fleet, "notice_id lost_at", **tables
    )
    assert actual == list(enumerate(overrides_by_filter))


def test_clearances_are_binned_into_sectors_clockwise_from_course(spark, tmp_path):
    """A ship sails east past stationary vessels 100 m, 150 m, ... to starboard, with one far ahead."""
    fleet = [report(CARGO, 60 * minute, 0, 300 * minute) for minute in range(22)]
    fleet += [report(TUG + n, 60 * n, -50 * (n + 2), 300 * n, sog=0) for n in range(21)]
    fleet += [report(TUG + 30, 0, -1_000), report(TUG + 31, 0, 0, 1_850)]
    fleet.append(report(TUG + 32, 0, 1_855))
    columns = "sector length_class clearances vessels p05_m median_m"
    assert run_named_query(spark, tmp_path, "ship_domains", fleet, columns) == [
        (0, "medium", 1, 1, approx(1_850), approx(1_850)),
        (3, "medium", 21, 1, approx(150, abs=0.01), approx(600, abs=0.01)),
    ]
