"""Queries for encounter detection, detection rule variants and threshold tuning."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from closequarters.functions.clock import truncate_to_minute
from closequarters.operators import between_reports, passes, reports, tuning, vessels
from closequarters.operators.cleaning import stage_fixes
from closequarters.operators.copies import expand_duplicates, get_copies_upper_bound
from closequarters.operators.detection import (
    CANDIDATE_COLUMNS,
    CASE_KEY,
    ENCOUNTER_COLUMNS,
    match_candidates,
    match_encounters,
    roles_match,
)
from closequarters.operators.search import EncounterSearch
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def encounter_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return nearby cargo-tug report pairs crossing at speed, before the hull distance filter."""
    fixes = Inputs(spark, data_dir, settings).staged_fixes()
    search = EncounterSearch(fixes, settings, match_candidates(fixes, settings))
    return search.listed().select(*CANDIDATE_COLUMNS)


def detect_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cargo-tug report pairs crossing at speed within hull distance, with course changes."""
    return (
        Inputs(spark, data_dir, settings).search().listed().select(*ENCOUNTER_COLUMNS)
    )


def encounter_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the vessels, time and separation of every encounter, closest first."""
    return reports.list_encounters(Inputs(spark, data_dir, settings).search())


def closest_encounters_top(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 closest encounters, ranked by raw distance."""
    search = Inputs(spark, data_dir, settings).search()
    return reports.get_closest_encounters(search)


def encounter_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count encounters by day and vessel types, with subtotals, for safety reporting."""
    fixes = Inputs(spark, data_dir, settings).staged_fixes()
    return reports.summarise_encounters(match_encounters(fixes, settings), settings)


def encounters_across_minutes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encounters of reports under a minute apart, including those that the clock minute divides."""
    encounters = (
        Inputs(spark, data_dir, replace(settings, across_buckets=True))
        .search()
        .listed()
    )
    same_minute = (truncate_to_minute("ts_a") == truncate_to_minute("ts_b")).alias(
        "same_minute"
    )
    return encounters.select(
        *CASE_KEY, "ts_b", "sep_m", "cog_anomaly_detected", same_minute
    )


def encounters_symmetric_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect encounters between cargo and tug-like vessels regardless of MMSI order.

    ``added`` flags the encounters that asymmetric role matching misses.
    """
    encounters = (
        Inputs(spark, data_dir, replace(settings, symmetric_roles=True))
        .search()
        .listed()
    )
    added = (~roles_match(symmetric=False)).alias("added")
    return encounters.select(
        *CASE_KEY, "ts_b", "type_a", "type_b", "sep_m", "cog_anomaly_detected", added
    )


def encounters_with_filled_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect encounters after filling missing names, types and lengths from a vessel's reports."""
    inputs = Inputs(spark, data_dir, settings)
    enriched_fixes = vessels.get_enriched_fixes(
        inputs.reports, inputs.overrides, settings
    )
    fixes = stage_fixes(enriched_fixes, inputs.sample())
    matches = EncounterSearch(fixes, settings).matches
    detail_columns = ["name_a", "name_b", "type_a", "type_b", "len_a", "len_b"]
    return expand_duplicates(matches, get_copies_upper_bound(matches)).select(
        *CASE_KEY, "ts_b", *detail_columns, "sep_m"
    )


def proximity_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every minute in which two vessels of any type were within the 300 m proximity band."""
    fixes = Inputs(spark, data_dir, settings).staged_motion()
    return passes.find_proximity_minutes(fixes, settings)


def overtaking_near_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find close, fast passes on nearly the same heading, which the crossing filter excludes."""
    fixes = Inputs(spark, data_dir, settings).staged_motion("heading", "length_m")
    return passes.find_parallel_passes(fixes, settings)


def passes_between_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fast passes within the safety limit by interpolation, even if no reports are close."""
    points = Inputs(spark, data_dir, settings).track_days()
    return between_reports.find_interpolated_passes(points, settings)


def vessels_in_company(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find vessel pairs that moved together for at least ten minutes, such as tows and escorts."""
    fixes = Inputs(spark, data_dir, settings).staged_motion()
    return passes.find_proximity_sessions(fixes, settings)


def predicted_close_approaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict, for each minute, which pairs will breach the safety limit within ten minutes."""
    minute_points = Inputs(spark, data_dir, settings).minutes()
    return passes.predict_breaches(minute_points, settings)


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count encounters for each of 81 combinations of the four detection thresholds."""
    fixes = Inputs(spark, data_dir, settings).staged_fixes()
    return tuning.sweep_thresholds(fixes, settings)


def detection_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the report pairs remaining after each detection filter, per day."""
    fixes = Inputs(spark, data_dir, settings).staged_fixes()
    return tuning.compute_funnel(fixes, settings)


def estimate_encounters_from_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the size of a full search from a 10% sample of minutes."""
    fixes = Inputs(spark, data_dir, settings).corrected_fixes()
    return tuning.estimate_from_sample(fixes, settings)
