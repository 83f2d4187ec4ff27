"""Tests for report validation and for course deltas between consecutive fixes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from closequarters import DEFAULTS, Settings
from closequarters.operators import cleaning
from closequarters.operators.sequencing import fixes_with_course_steps
from closequarters.plans.inputs import Inputs
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    TUG,
    make_dataframe,
    report,
    collect_rows,
)


def test_validation_status_uses_first_matching_rule(spark):
    (_, max_lat), (_, max_lon) = DEFAULTS.region.lat_range, DEFAULTS.region.lon_range
    cases = [
        ({"mmsi": "199999999", "sog": "99"}, "bad_mmsi"),
        ({"mmsi": "200000000"}, "accepted"),
        ({"mmsi": "799999999"}, "accepted"),
        ({"mmsi": "800000000"}, "bad_mmsi"),
        ({"mmsi": None}, "bad_mmsi"),
        ({"report_time": None, "latitude": "91"}, "bad_time"),
        ({"latitude": "91"}, "bad_position"),
        ({"longitude": None}, "bad_position"),
        ({"latitude": repr(max_lat), "longitude": repr(max_lon)}, "accepted"),
        ({"latitude": repr(max_lat + 1e-9), "sog": None}, "outside_area"),
        ({"sog": "-0.1"}, "bad_speed"),
        ({"sog": "0"}, "accepted"),
        ({"sog": "50"}, "accepted"),
        ({"sog": "50.1"}, "bad_speed"),
        ({"sog": None}, "bad_speed"),
    ]
    reports_df = make_dataframe(
        spark, [report(CARGO, 0) | fields for fields, _ in cases]
    )
    status_rows = (
        cleaning.cast_reports(reports_df).select(cleaning.validation_status()).collect()
    )
    assert [row[0] for row in status_rows] == [status for _, status in cases]
    assert cleaning.get_valid_fixes(reports_df).count() == sum(
        status == "accepted" for _, status in cases
    )


def test_type_overrides_take_precedence_and_defaults_fill_only_nulls(spark):
    reports = [
        report(CARGO, 0, ship_type="Tanker", vessel_length=None),
        report(TUG, 1, ship_type=None, vessel_length=0),
        report(TUG, 2, ship_type=""),
    ]
    overrides_df = make_dataframe(spark, [(CARGO, "Cargo")], "type_overrides")
    fixes = collect_rows(
        cleaning.get_valid_fixes(make_dataframe(spark, reports), overrides_df), "ts"
    )
    assert [(fix["vessel_type"], fix["length_m"]) for fix in fixes] == [
        ("Cargo", 20),
        ("Unknown", 0),
        ("", 90),
    ]


def test_course_delta_uses_previous_valid_fix_regardless_of_time_gap(spark):
    courses = {
        -1: 350,
        0: 10,
        40 * SECONDS_PER_DAY: 190,
        40 * SECONDS_PER_DAY + 1: None,
        41 * SECONDS_PER_DAY: 20,
    }
    reports = [report(CARGO, second, cog=cog) for second, cog in courses.items()]
    reports.append(report(CARGO, SECONDS_PER_DAY, cog=77, sog=102.3))
    fixes_df = cleaning.get_valid_fixes(make_dataframe(spark, reports))
    course_deltas = [
        fix["cog_delta"]
        for fix in collect_rows(fixes_with_course_steps(fixes_df), "ts")
    ]
    assert course_deltas == [0, 20, 180, None, 0]


def test_strict_mode_reports_malformed_field_even_in_rejected_row(spark):
    strict_settings = Settings(strict=True)
    incomplete_report = report(CARGO, 0, cog=None, vessel_length=None)
    assert (
        cleaning.get_valid_fixes(
            make_dataframe(spark, [incomplete_report]), settings=strict_settings
        ).count()
        == 1
    )

    # A malformed value, made up for the test.
    malformed_report = report(1, 0, vessel_length="85 m", source_file="feed.csv")
    with pytest.raises(
        PySparkException, match="malformed vessel_length '85 m' in feed.csv"
    ):
        cleaning.get_valid_fixes(
            make_dataframe(spark, [incomplete_report, malformed_report]),
            settings=strict_settings,
        ).count()


def test_track_points_plan_prunes_columns_and_parses_timestamp_once(
    spark, month_dir, capsys
):
    Inputs(spark, month_dir).points().explain("formatted")
    plan = capsys.readouterr().out
    required_columns = ("mmsi", "report_time", "latitude", "longitude", "sog", "cog")
    assert (
        f"ReadSchema: struct<{','.join(f'{name}:string' for name in required_columns)}>"
        in plan
    )
    assert plan.count("gettimestamp") == 1
