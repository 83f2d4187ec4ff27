"""Queries on episodes. An episode groups all encounters from one meeting of a vessel pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators import (
    approach,
    charts,
    episodes,
    reports,
    steering,
    traffic,
    triage,
)
from closequarters.operators.search import EPISODE_KEY
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def encounter_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per episode, with its time span, closest encounter and sharp turn flag."""
    return Inputs(spark, data_dir, settings).search().episodes


def episode_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each episode as a close call, clear pass, tow, or artefact of bad or sparse data."""
    search = Inputs(spark, data_dir, settings).search()
    return triage.triage_episodes(search)


def episode_charts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render an SVG of both tracks and their separation over time for each episode's closest case."""
    search = Inputs(spark, data_dir, settings).search()
    closest_cases = search.episode_spans.selectExpr(
        "mmsi_a", "mmsi_b", "closest_ts AS ts_a"
    )
    return charts.render_case_charts(search.reconstruction(only=closest_cases))


def rerank_by_closest_approach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 closest episodes by reconstructed distance.

    Raw distance can mislead because the paired fixes may be up to 59 seconds apart.
    """
    search = Inputs(spark, data_dir, settings).search()
    return reports.get_closest_episodes(search)


def hull_clearance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the minimum hull clearance in each episode, with a contact flag."""
    reconstruction = Inputs(spark, data_dir, settings).search().episode_reconstruction()
    gaps = reconstruction.cases.join(
        approach.compute_hull_gaps(reconstruction), reconstruction.key
    )
    return gaps.select(*EPISODE_KEY, "gap_ts", "min_gap_m", "contact")


def encounter_geometry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute range, bearings and relative speed before each episode.

    Each approach is classified as head-on, crossing or parallel.
    """
    search = Inputs(spark, data_dir, settings).search()
    return episodes.compute_episode_geometry(
        search.episode_spans, search.fixes, settings
    )


def evasive_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect turns and braking in the ten minutes before each episode, and who acted first."""
    search = Inputs(spark, data_dir, settings).search()
    return episodes.detect_evasive_actions(search.episode_spans, search.fixes, settings)


def steering_rule_assessment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify each episode's give-way vessel and check both vessels against the steering rules."""
    search = Inputs(spark, data_dir, settings).search()
    return steering.assess_steering(search.episode_reconstruction())


def encounter_aftermath(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each vessel continued, stopped moving or stopped reporting after an episode.

    The last two outcomes may indicate a collision.
    """
    search = Inputs(spark, data_dir, settings).search()
    return episodes.assess_aftermath(search.episode_spans, search.fixes, settings)


def encounter_witnesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find other vessels within two nautical miles and ten minutes of each episode."""
    search = Inputs(spark, data_dir, settings).search()
    return episodes.find_witnesses(search.episodes, search.fixes, settings)


def multi_vessel_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group episodes that share a vessel and are close in time into incidents."""
    search = Inputs(spark, data_dir, settings).search()
    return episodes.incidents(search.episode_spans)


def vessel_encounter_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vessel's episode rate per 100 hours under way."""
    search = Inputs(spark, data_dir, settings).search()
    return traffic.compute_encounter_rates(search.fixes, search.episodes)


def encounter_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each grid cell's traffic volume and episode rate per 100 vessel hours."""
    search = Inputs(spark, data_dir, settings).search()
    return traffic.compute_hotspots(search.fixes, search.episodes)
