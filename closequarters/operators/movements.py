"""Single-vessel movements derived from track points: turns, braking, voyages and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from closequarters.functions.clock import seconds_between
from closequarters.functions.geo import angular_difference
from closequarters.functions.vessels import is_valid_course
from closequarters.operators.areas import join_area_circles
from closequarters.operators.points import (
    with_lookback_columns,
    step_metres,
    merge_consecutive_steps,
    vessel_day_window,
    with_previous,
)
from closequarters.operators.spans import to_instant_spans, sessionise
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

VOYAGE_GAP_S = 1_800
STILL_SOG = 0.5
HARD_BRAKING_KN = 3.0
MOORING_KINDS = ("harbour", "anchorage")


def sharp_turns(points: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per run of consecutive steps that each reach the sharp-turn threshold."""
    turn_deg = angular_difference("cog", "prev.cog")
    sharp_steps = (
        with_previous(points)
        .filter(
            is_valid_course("cog")
            & is_valid_course("prev.cog")
            & (turn_deg >= settings.sharp_turn_deg)
        )
        .withColumns(
            {"steps": lit(1), "total_turn_deg": turn_deg, "max_turn_deg": turn_deg}
        )
    )
    measures = {"steps": F.sum, "total_turn_deg": F.sum, "max_turn_deg": F.max}
    runs = merge_consecutive_steps(sharp_steps, {"prev": F.min, **measures})
    return runs.select(
        "mmsi", "start_ts", "end_ts", "prev.lat", "prev.lon", "prev.sog", *measures
    )


def detect_hard_braking(
    points: DataFrame, min_loss_kn: float = HARD_BRAKING_KN, lookback_s: int = 60
) -> DataFrame:
    """Return points at least ``min_loss_kn`` below the peak speed of the last ``lookback_s``."""
    peak = F.max(struct("sog", "ts")).over(
        vessel_day_window().rangeBetween(-lookback_s, -1)
    )
    speed_losses = with_lookback_columns(points, lookback_s, {"peak": peak}).selectExpr(
        "mmsi",
        "ts",
        "lat",
        "lon",
        "sog",
        "peak.ts AS peak_ts",
        "peak.sog AS peak_sog",
        "peak.sog - sog AS lost_kn",
    )
    return speed_losses.filter(col("lost_kn") >= min_loss_kn)


def voyages(points: DataFrame, gap_s: int = VOYAGE_GAP_S) -> DataFrame:
    """Sessionise each vessel's points into voyages, splitting at gaps longer than ``gap_s``."""
    position = struct("ts", "lat", "lon")
    steps = to_instant_spans(with_previous(points, gap_s)).withColumns(
        {
            "first": position,
            "last": position,
            "points": lit(1),
            "distance_m": coalesce(step_metres(), lit(0.0)),
            "max_sog": col("sog"),
        }
    )
    sums = dict.fromkeys(("points", "distance_m", "sog"), F.sum)
    measures = {"first": F.min, "last": F.max, "max_sog": F.max, **sums}
    return sessionise(steps, ["mmsi"], gap_s, measures).selectExpr(
        "mmsi",
        "start_ts",
        "end_ts",
        "first.lat AS start_lat",
        "first.lon AS start_lon",
        "last.lat AS end_lat",
        "last.lon AS end_lon",
        "points",
        "distance_m",
        "sog / points AS mean_sog",
        "max_sog",
    )


def stays(points: DataFrame, min_duration_s: int = 600) -> DataFrame:
    """Return each stationary period of at least ``min_duration_s``, with its mean position."""
    stationary_steps = with_previous(points).filter(
        (col("sog") < STILL_SOG) & (col("prev.sog") < STILL_SOG)
    )
    measures = {"prev": F.min, "steps": F.sum, "lat": F.sum, "lon": F.sum}
    runs = merge_consecutive_steps(
        stationary_steps.withColumn("steps", lit(1)), measures
    )
    # The sums only cover each step's end point, so add the run's start, the earliest ``prev``.
    return runs.filter(
        seconds_between("start_ts", "end_ts") >= min_duration_s
    ).selectExpr(
        "mmsi",
        "start_ts",
        "end_ts",
        "steps + 1 AS points",
        "(lat + prev.lat) / (steps + 1) AS lat",
        "(lon + prev.lon) / (steps + 1) AS lon",
    )


def with_mooring_area(vessel_stays: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``area_id`` of the smallest harbour or anchorage containing each stay, if any."""
    vessel_stays = stage(vessel_stays, "stays")
    stay_key = ["mmsi", "start_ts"]
    matches = join_area_circles(
        vessel_stays, areas.filter(col("area_kind").isin(*MOORING_KINDS))
    )
    smallest_area = min_by("area_id", struct("radius_m", "area_id")).alias("area_id")
    return vessel_stays.join(
        matches.groupBy(*stay_key).agg(smallest_area), stay_key, "left"
    )
