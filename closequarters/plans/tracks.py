"""Queries on fleet-wide vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators import domains, movements, track_filters, traffic, vessels
from closequarters.operators.points import minute_positions
from closequarters.operators.sequencing import fixes_with_course_steps
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def track_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate fixes to one point per vessel and second, using their mean position."""
    return Inputs(spark, data_dir, settings).points()


def downsampled_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample tracks to the latest observed point per vessel and minute."""
    return Inputs(spark, data_dir, settings).minutes()


def fleet_minute_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate all vessel positions at minute boundaries for synchronised replay."""
    points = Inputs(spark, data_dir, settings).track_days()
    return minute_positions(points)


def despiked_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove outliers so that no segment of a daily track implies a speed above 50 knots."""
    points = Inputs(spark, data_dir, settings).track_days()
    return track_filters.despike(points)


def simplified_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify each track, keeping the interpolation error within 25 m."""
    points = Inputs(spark, data_dir, settings).track_days()
    return track_filters.simplify(points)


def smoothed_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Smooth the despiked tracks to reduce position noise."""
    points = Inputs(spark, data_dir, settings).track_days()
    return track_filters.smooth(points)


def sharp_turn_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect manoeuvres consisting of one or more sharp course changes."""
    points = Inputs(spark, data_dir, settings).track_days()
    return movements.sharp_turns(points, settings)


def rapid_deceleration_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find points where a vessel's speed had dropped by at least three knots within a minute."""
    points = Inputs(spark, data_dir, settings).track_days()
    return movements.detect_hard_braking(points)


def voyage_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each vessel's track into continuous voyages, with endpoints, length and speed."""
    points = Inputs(spark, data_dir, settings).track_days()
    return movements.voyages(points)


def approx_motion_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate speed and course change quantiles per vessel type, for threshold tuning."""
    fixes = Inputs(spark, data_dir, settings).corrected_fixes()
    return traffic.compute_motion_quantiles(fixes_with_course_steps(fixes))


def ship_domains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the clearance that moving vessels maintain, by vessel length and direction."""
    inputs = Inputs(spark, data_dir, settings)
    directory = vessels.directory(
        vessels.build_directory_entries(inputs.reports, settings)
    )
    return domains.ship_domains(
        minute_positions(inputs.track_days()), directory, settings
    )
