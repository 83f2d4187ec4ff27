"""Separate episodes worth investigating from likely false positives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from closequarters.functions.clock import utc_date
from closequarters.operators import passes, quality
from closequarters.operators.detection import VESSEL_PAIR
from closequarters.operators.episodes import explode_participants
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.points import POINT_FIELDS, build_staged_track_days
from closequarters.operators.search import EPISODE_KEY, EncounterSearch
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage


def triage_episodes(search: EncounterSearch) -> DataFrame:
    """Return each episode's reconstructed distance, three flags and first matching verdict.

    ``bad_data``: one of the MMSIs was shared that day, or its position jumped at the encounter.
    ``in_company``: the vessels were travelling together, such as a tug and its tow.
    ``unconfirmed``: there are too few fixes to reconstruct the encounter.
    ``passed_clear``: the reconstructed tracks never came within the safety limit.
    ``close_call``: none of the above.
    """
    episodes = search.episode_spans
    settings = search.settings
    vessels = explode_participants(episodes).withColumn(
        "report_date", utc_date("closest_ts")
    )
    encounter_windows = TimeWindows(
        vessels, "closest_ts", settings.bucket_s, settings.bucket_s
    )
    all_fixes = search.fixes.select("mmsi", *POINT_FIELDS, "name", "copies")
    fixes = stage(encounter_windows.histories(all_fixes), "histories")
    shared_mmsis = stage(quality.shared_ids(fixes, count_names=False), "shared-ids")
    sessions = passes.find_proximity_sessions(fixes, settings).selectExpr(
        *VESSEL_PAIR, "start_ts AS joined_ts", "end_ts + INTERVAL 1 MINUTE AS parted_ts"
    )
    episode_sessions = episodes.join(sessions, list(VESSEL_PAIR))
    matches_by_flag = {
        "shared_id": lookup_join(
            vessels, shared_mmsis, ["mmsi", "report_date"], "left_semi"
        ),
        "position_jump": encounter_windows.join(
            quality.detect_position_jumps(build_staged_track_days(fixes))
        ),
        "in_company": episode_sessions.filter(
            "closest_ts >= joined_ts AND closest_ts < parted_ts"
        ),
    }
    flag_dfs = [
        df.select(*EPISODE_KEY, lit(name).alias("doubt"))
        for name, df in matches_by_flag.items()
    ]
    episode_flags = (
        reduce(DataFrame.union, flag_dfs)
        .groupBy(*EPISODE_KEY)
        .agg(*[F.max(col("doubt") == name).alias(name) for name in matches_by_flag])
    )
    verdict = (
        when(col("shared_id") | col("position_jump"), "bad_data")
        .when(col("in_company"), "in_company")
        .when(~col("refinable"), "unconfirmed")
        .when(col("cpa_sep_m") > settings.safety_limit_m, "passed_clear")
        .otherwise("close_call")
    )
    return (
        search.episode_reconstruction()
        .approaches()
        .join(episode_flags, list(EPISODE_KEY), "left")
        .fillna(False, list(matches_by_flag))
        .select(
            *EPISODE_KEY,
            "sep_m",
            "cpa_sep_m",
            *matches_by_flag,
            verdict.alias("verdict"),
        )
    )
