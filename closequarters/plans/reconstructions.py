"""Queries that reconstruct cases. A case is a vessel pair around side a's match timestamp."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closequarters.operators import approach, notices, reports
from closequarters.operators.areas import get_rejected_areas
from closequarters.operators.cleaning import apply_overrides
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def closest_incident_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the closest cargo-tug pair, with the time, location and any braking or turning."""
    search = Inputs(spark, data_dir, settings).search()
    return reports.format_incident_report(reports.build_case_reports(search.closest()))


def closest_incident_per_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest incident per valid watch area. Invalid areas are logged and skipped."""
    inputs = Inputs(spark, data_dir, settings)
    defect_counts = (
        get_rejected_areas(inputs.areas)
        .groupBy("defect")
        .agg(F.count("*"), F.min("area_id"))
    )
    for defect, count, example_id in defect_counts.collect():
        log.warning(
            "rejected %d watched area(s), such as %d: %s", count, example_id, defect
        )
    located_reports = apply_overrides(inputs.located(), inputs.overrides)
    return reports.find_closest_per_area(
        located_reports, inputs.areas, settings, inputs.sample()
    )


def reconstruct_encounters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's closest approach (time, location and distance), braking and turning."""
    search = Inputs(spark, data_dir, settings).search()
    return reports.build_case_reports(search)


def approach_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an incident report for every case, not just the closest."""
    return reports.format_incident_report(
        reconstruct_encounters(spark, data_dir, settings)
    )


def encounter_map_frames(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the map extent, labels, marker and caption for plotting each case."""
    search = Inputs(spark, data_dir, settings).search()
    return reports.map_frames(search)


def encounter_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both vessels' ordered reports in each case's 20-minute window, with speed changes."""
    return Inputs(spark, data_dir, settings).search().track_reconstruction().tracks()


def encounter_track_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each encounter track's endpoints, hardest braking and longest reporting gap."""
    return (
        Inputs(spark, data_dir, settings)
        .search()
        .track_reconstruction()
        .track_summaries()
    )


def resampled_encounter_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate both tracks of each case onto a shared five-second time grid."""
    return (
        Inputs(spark, data_dir, settings)
        .search()
        .position_reconstruction()
        .resampled_tracks()
    )


def separation_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's separation at five-second intervals, compared with the safety limit."""
    return (
        Inputs(spark, data_dir, settings).search().position_reconstruction().profiles()
    )


def safety_limit_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time and duration of safety limit breaches for each case."""
    search = Inputs(spark, data_dir, settings).search()
    return approach.find_limit_breaches(search.position_reconstruction())


def continuous_closest_approach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each case's closest approach in continuous time, while both tracks are observed."""
    search = Inputs(spark, data_dir, settings).search()
    return approach.compute_continuous_approaches(search.position_reconstruction())


def notice_reconstruction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the closest approach for each incident notice, whether detected or not."""
    inputs = Inputs(spark, data_dir, settings)
    return notices.reconstruct_notices(inputs.notices, inputs.fixes(), settings)


def notice_detection_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each reported incident was detected and, if not, which filter excluded it."""
    inputs = Inputs(spark, data_dir, settings)
    return notices.check_detection(inputs.notices, inputs.corrected_fixes(), settings)
