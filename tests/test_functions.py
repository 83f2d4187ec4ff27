"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from closequarters import Region, Settings
from closequarters.functions import cells, clock, geo, vessels
from tests.fleets import at, make_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            make_dataframe(spark, rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_parse_decimal_accepts_only_finite_decimal_numbers(evaluate):
    valid = {"1": 1, " 2.5 ": 2.5, "+.5": 0.5, "-3.": -3, "1e2": 100, "1E-2": 0.01}
    # Synthetic malformed values.
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1 2",
        "--1",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
    ]
    invalid += ["7d", "7f", "0x1p3", "\t7", "7\n", "٧"]
    parsed = evaluate(cells.parse_decimal("c"), "c string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_mmsi_accepts_only_64_bit_integers(evaluate):
    valid = {"002190001": 2_190_001, " +7 ": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "2.0", "2.9E8", str(2**63), "\t7", "7L"]
    parsed = evaluate(cells.parse_mmsi("c"), "c string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_report_time_is_strict_and_uses_utc(evaluate):
    invalid = [
        "29/02/2021 00:00:00",
        "01/12/2021 24:00:00",
        "01/12/2021 10:00:60",
        "1/12/2021 10:00:00",
    ]
    invalid += [
        " 01/12/2021 10:00:00",
        "01/12/2021",
        "2021-12-01T10:00:00",
        "01/01/0000 00:00:00",
        None,
    ]
    parsed = evaluate(
        cells.parse_report_time("c"), "c string", ["29/02/2020 23:59:59", *invalid]
    )
    assert parsed == [
        datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC),
        *[None] * len(invalid),
    ]


def test_dates_and_formatted_timestamps_use_utc_before_and_after_epoch(evaluate):
    times = [at(-1), datetime(1969, 12, 31, 23, 59, 1, tzinfo=UTC)]
    assert evaluate(clock.utc_date("t"), "t timestamp", times) == [
        date(2021, 12, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(clock.format_utc_timestamp("t"), "t timestamp", times) == [
        f"{t:%F %T}" for t in times
    ]


def test_time_grid_includes_both_ends_and_may_be_empty(evaluate):
    grid = clock.time_grid(col("a"), col("b"), 5)
    ticks = evaluate(grid, "a bigint, b bigint", [(-5, 5), (-7, 4), (1, 4)])
    assert ticks == [[-5, 0, 5], [-5, 0], None]


def test_great_circle_distance(evaluate):
    pairs = [
        (55, 14, 55, 14),
        (55, 14, 56, 14),
        (56, 14, 55, 14),
        (20, 0, -20, 180),
        (None, 14, 55, 14),
    ]
    distances = evaluate(
        geo.haversine_m(*"abcd"), "a double, b double, c double, d double", pairs
    )
    assert distances == pytest.approx(
        [0, 111_194.927, 111_194.927, math.pi * 6_371_000, None]
    )


def test_course_changes_use_shortest_angle(evaluate):
    courses = [(350, 10), (10, 350), (10, 190), (None, 5)]
    schema = "a double, b double"
    assert evaluate(geo.angular_difference("a", "b"), schema, courses) == [
        20,
        20,
        180,
        None,
    ]
    assert evaluate(geo.signed_turn("a", "b"), schema, courses) == [20, -20, -180, None]


def test_heading_falls_back_to_course_and_then_north(evaluate):
    reported = [(360, 5), (511, 5), (None, None), (-1, 5)]
    headings = evaluate(
        vessels.effective_heading("h", "c"), "h double, c double", reported
    )
    assert headings == [360, 5, 0, -1]


def test_label_falls_back_to_mmsi_when_name_is_missing(evaluate):
    rows = [("Åsa", 1), (" ", 2), ("", 3), (None, 4)]
    labels = evaluate(vessels.vessel_label("n", "m"), "n string, m bigint", rows)
    assert labels == ["Åsa", " ", "MMSI 3", "MMSI 4"]


def test_segment_distance_matches_brute_force(evaluate):
    rng = random.Random(0)
    intersecting = [
        (0, 0, 50, 0, 50, 90),
        (0, 60, 50, 90, 20, 270),
        (0, 0, 0, 0, 0, 0),
        (0, 50, 50, 90, 9, 0),
    ]
    offset = [(0, 100, 50, 90, 20, 270), (3, 4, 0, 0, 0, 0)]
    limits = [(-80, 80), (-80, 80), (0, 60), (0, 360), (0, 60), (0, 360)]
    cases = (
        intersecting
        + offset
        + [tuple(rng.uniform(*limit) for limit in limits) for _ in range(100)]
    )

    def brute_force_distance(
        north, east, half_length_a, heading_a, half_length_b, heading_b
    ):
        fractions = np.linspace(-1, 1, 601)
        a = fractions * half_length_a * np.exp(1j * math.radians(heading_a))
        b = fractions * half_length_b * np.exp(1j * math.radians(heading_b)) + complex(
            north, east
        )
        return np.abs(a[:, None] - b).min()

    offset, first, second = (tuple(map(col, names)) for names in ("ne", "ab", "cd"))
    projections = geo.project_segment(*offset, first, second), geo.project_segment(
        *offset, second, first
    )
    distance_expr = geo.segment_distance(*projections)
    distances = evaluate(
        distance_expr, ", ".join(f"{name} double" for name in "neabcd"), cases
    )
    assert distances[: len(intersecting)] == [0] * len(intersecting)
    assert distances == pytest.approx(
        [brute_force_distance(*case) for case in cases], abs=0.15
    )


@pytest.mark.parametrize(
    "region", [(89.9, 0, 50_000), (0, 179.9, 50_000), (55, 14, 0), (55, 14, math.nan)]
)
def test_invalid_regions_are_rejected(region):
    with pytest.raises(ValueError):
        Region(*region)


@pytest.mark.parametrize(
    "wrong", [{"step_s": 7}, {"bucket_s": 0}, {"half_window_s": 30}]
)
def test_inconsistent_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
