"""Queries on position reports, fixes and their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators import quality, untangling, vessels
from closequarters.operators.cleaning import (
    apply_overrides,
    get_ship_reports,
    cast_reports,
)
from closequarters.operators.sequencing import fixes_with_course_steps
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def typed_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast all reports to typed columns, fill in length and heading, and apply type overrides."""
    inputs = Inputs(spark, data_dir, settings)
    return apply_overrides(cast_reports(inputs.reports, settings), inputs.overrides)


def clean_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid in-region reports with the course change since the vessel's previous report."""
    return fixes_with_course_steps(Inputs(spark, data_dir, settings).corrected_fixes())


def vessel_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vessel's recorded types and whether they classify it as cargo, tug or tug-like."""
    inputs = Inputs(spark, data_dir, settings)
    return vessels.roles(inputs.fixes(), inputs.overrides)


def strict_cell_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the values that would fail a ``Settings(strict=True)`` run, per file and column."""
    reports = Inputs(spark, data_dir, settings).reports
    return quality.validate_cells(reports)


def approx_heavy_reporters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find MMSIs with over 1% of a delivery's reports, which are usually shared factory defaults."""
    reports = Inputs(spark, data_dir, settings).reports
    return quality.find_heavy_reporters(reports)


def shared_id_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days on which several vessels used one MMSI at once, making its track unreliable."""
    fixes = Inputs(spark, data_dir, settings).fixes()
    return quality.shared_ids(fixes)


def shared_id_boats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each shared MMSI into distinct vessels, with their locations, time ranges and names."""
    fixes = Inputs(spark, data_dir, settings).staged_motion("cog", "name")
    return untangling.summarise_shared_id_trails(fixes, settings)


def position_jumps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find track points with an implied speed above 50 knots."""
    points = Inputs(spark, data_dir, settings).points()
    return quality.detect_position_jumps(points)


def reporting_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find track gaps over ten minutes and attribute each to missing or filtered-out reports."""
    reports = Inputs(spark, data_dir, settings).reports
    return quality.detect_track_gaps(get_ship_reports(reports, settings), settings)
