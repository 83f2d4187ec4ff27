"""Analyse the context of each episode: approach, evasive action, aftermath and witnesses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hypot,
    least,
    lit,
    pmod,
    struct,
    when,
)

from closequarters.functions.clock import seconds_between, add_seconds
from closequarters.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    initial_bearing,
    north_east_components,
    signed_turn,
)
from closequarters.operators.components import with_component
from closequarters.operators.detection import SIDES, explode_vessel_pairs
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.movements import detect_hard_braking, sharp_turns
from closequarters.operators.points import MAX_STEP_S, track_points, with_neighbours
from closequarters.operators.proximity import SearchRadius, grid_join
from closequarters.operators.search import EPISODE_GAP_S, EPISODE_KEY
from closequarters.operators.sequencing import TRACK_ORDER
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import (
    merge_spans_by_key,
    assign_session_numbers,
    with_session_bucket,
)
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

# The two minutes before and after the closest approach count as part of the encounter itself.
MEETING_S = 120
HEAD_ON_DEG = 170.0
STOPPED_SOG = 1.0
WITNESS_RANGE_M = 3_704.0

_PARTICIPANT_KEY = (*EPISODE_KEY, "mmsi")


def explode_participants(episodes: DataFrame) -> DataFrame:
    """Return one row per episode and vessel, with the episode key and ``closest_ts``."""
    return explode_vessel_pairs(episodes.select(*EPISODE_KEY, "closest_ts"))


def compute_episode_geometry(
    episodes: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the relative geometry of both vessels at their last fixes before each encounter."""
    lookback = TimeWindows(
        explode_participants(episodes), "closest_ts", settings.half_window_s, -MEETING_S
    )
    latest_fix = F.max(struct(*TRACK_ORDER)).alias("fix")
    fixes_by_second = lookback.narrow(fixes).groupBy("mmsi", "ts").agg(latest_fix)
    latest_aggs = [
        F.max(when(col("side") == side, col("fix"))).alias(side) for side in SIDES
    ]
    approach_fixes = (
        lookback.join(fixes_by_second).groupBy(*EPISODE_KEY).agg(*latest_aggs)
    )

    (north_a, east_a), (north_b, east_b) = (
        north_east_components(f"{s}.sog", f"{s}.heading") for s in SIDES
    )
    angle = F.abs(signed_turn("a.heading", "b.heading"))
    situation = (
        when(angle.isNull(), "unknown")
        .when(F.round(angle, 6) <= settings.min_crossing_deg, "parallel")
        .when(F.round(angle, 6) >= HEAD_ON_DEG, "head_on")
        .otherwise("crossing")
    )
    return episodes.join(approach_fixes, list(EPISODE_KEY), "left").select(
        *EPISODE_KEY,
        haversine_m("a.lat", "a.lon", "b.lat", "b.lon").alias("range_m"),
        _relative_bearing("a", "b").alias("bearing_from_a"),
        _relative_bearing("b", "a").alias("bearing_from_b"),
        angle.alias("heading_angle"),
        hypot(north_a - north_b, east_a - east_b).alias("relative_speed_kn"),
        situation.alias("situation"),
    )


def _relative_bearing(own: str, other: str) -> Column:
    true_bearing = initial_bearing(
        f"{own}.lat", f"{own}.lon", f"{other}.lat", f"{other}.lon"
    )
    relative = pmod(true_bearing - col(f"{own}.heading"), 360)
    return when(expr("a.lat != b.lat OR a.lon != b.lon"), relative)


def detect_evasive_actions(
    episodes: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each participant's first turn and braking on approach, and flag who acted first."""
    participants = explode_participants(episodes)
    window_s = settings.half_window_s
    lookback = TimeWindows(participants, "closest_ts", window_s, 0)
    # Pad the window: detecting the start of a manoeuvre needs the steps before and after a point.
    padded = TimeWindows(participants, "closest_ts", window_s + MAX_STEP_S, MAX_STEP_S)
    points = stage(track_points(padded.narrow(fixes)), "run-ups")
    turns = sharp_turns(points, settings).selectExpr(
        "mmsi", "start_ts AS ts", "true AS is_turn"
    )
    braking_events = detect_hard_braking(points).selectExpr(
        "mmsi", "ts", "false AS is_turn"
    )
    first_actions = (
        lookback.join(turns.unionByName(braking_events))
        .groupBy(*_PARTICIPANT_KEY)
        .agg(
            expr("min(ts) FILTER (WHERE is_turn) AS first_turn_ts"),
            expr("min(ts) FILTER (WHERE NOT is_turn) AS first_brake_ts"),
        )
    )
    lead_s = seconds_between(least("first_turn_ts", "first_brake_ts"), "closest_ts")
    filled_lead_s = coalesce(lead_s, lit(-1))
    return participants.join(first_actions, list(_PARTICIPANT_KEY), "left").select(
        *_PARTICIPANT_KEY,
        "first_turn_ts",
        "first_brake_ts",
        lead_s.alias("lead_s"),
        (
            filled_lead_s > F.min(filled_lead_s).over(Window.partitionBy(*EPISODE_KEY))
        ).alias("acted_first"),
    )


def assess_aftermath(
    episodes: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each participant's speed before and after, and if it stopped moving or reporting."""
    window_s = settings.half_window_s
    windows = TimeWindows(
        explode_participants(episodes), "closest_ts", window_s, window_s
    )
    points = with_neighbours(track_points(windows.histories(fixes)))
    encounter_end = add_seconds("closest_ts", MEETING_S)
    sog_before = when(col("ts") <= col("closest_ts"), col("sog"))
    sog_after = when(col("ts") > encounter_end, col("sog"))
    outcome = (
        when(count(sog_after) == 0, "silent")
        .when(F.min(sog_after) < STOPPED_SOG, "stopped")
        .otherwise("continued")
    )
    # The window always contains the matched fix, so ``next.ts`` covers the first point after it.
    later_timestamps = [
        when(col(ts) > encounter_end, col(ts)) for ts in ("ts", "next.ts")
    ]
    return (
        windows.join(points)
        .groupBy(*_PARTICIPANT_KEY)
        .agg(
            avg(sog_before).alias("sog_before"),
            avg(sog_after).alias("sog_after"),
            outcome.alias("fate"),
            F.min(coalesce(*later_timestamps)).alias("next_heard_ts"),
        )
    )


def find_witnesses(
    episodes: DataFrame,
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    range_m: float = WITNESS_RANGE_M,
) -> DataFrame:
    """Find other vessels with a fix within ``range_m`` of each episode during its time window."""
    lat_radius = math.degrees(range_m / EARTH_RADIUS_M)
    min_cos_lat = math.cos(math.radians(max(map(abs, settings.region.lat_range))))
    lon_radius = 2 * math.degrees(
        math.asin(min(1.0, range_m / (2 * EARTH_RADIUS_M) / min_cos_lat))
    )
    window_s = settings.half_window_s
    radius = SearchRadius(lit(lat_radius), lit(lon_radius), window_s, window_s)
    probes = episodes.selectExpr(
        *EPISODE_KEY, "mmsi_a AS mmsi", "closest_ts AS ts", "lat", "lon"
    )
    nearby = (
        grid_join(probes, fixes, fixes, radius)
        .withColumnsRenamed({f"{name}_p": name for name in EPISODE_KEY})
        .filter("mmsi_h != mmsi_b")
        .withColumn("nearest_m", haversine_m("lat_p", "lon_p", "lat_h", "lon_h"))
        .filter(col("nearest_m") <= range_m)
    )
    witnesses = nearby.groupBy(*EPISODE_KEY, col("mmsi_h").alias("witness_mmsi")).agg(
        F.sum("copies_h").alias("fixes"),
        F.min(struct("nearest_m", col("ts_h").alias("nearest_ts"))).alias("nearest"),
    )
    return witnesses.select(*EPISODE_KEY, "witness_mmsi", "fixes", "nearest.*")


def incidents(episodes: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Group episodes into incidents by linking those that share a vessel within ``gap_s``.

    To avoid pairwise comparison, each vessel's episodes are sessionised. Every episode becomes an
    edge between the sessions of its two vessels, and each connected component is one incident.
    """
    sides = with_session_bucket(explode_vessel_pairs(episodes), gap_s)
    sessions = assign_session_numbers(
        merge_spans_by_key(sides, ["mmsi", "piece"], {}), ["mmsi"], gap_s
    )
    sessionised = lookup_join(
        sides, sessions.select("mmsi", "piece", "span_no"), ["mmsi", "piece"]
    )
    node = struct("mmsi", "span_no")
    by_episode = sessionised.groupBy(*EPISODE_KEY, "end_ts", "sep_m")
    edges = stage(
        by_episode.agg(F.min(node).alias("src"), F.max(node).alias("dst")),
        "episode-links",
    )
    by_component = explode_vessel_pairs(with_component(edges, "src", edges)).groupBy(
        "component"
    )
    totals = by_component.agg(
        F.min(struct("start_ts", "mmsi_a", "mmsi_b")).alias("first"),
        F.max("end_ts").alias("end_ts"),
        count_if(col("side") == "a").alias("episodes"),
        count_distinct("mmsi").alias("vessels"),
        F.min("sep_m").alias("min_sep_m"),
    )
    first_episode_key = [f"first.{name}" for name in EPISODE_KEY]
    return totals.select(
        *first_episode_key, "end_ts", "episodes", "vessels", "min_sep_m"
    )
