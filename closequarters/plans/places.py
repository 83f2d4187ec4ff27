"""Queries on watch areas and the locations where vessels are stationary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.operators import areas, movements, traffic
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def area_geofence_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reports and vessels per watch area, using both bounding box and circular geofences."""
    inputs = Inputs(spark, data_dir, settings)
    return areas.count_geofence_traffic(inputs.located(), inputs.areas)


def area_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionise each vessel's reports into watch area visits, with first and last seen times."""
    inputs = Inputs(spark, data_dir, settings)
    return areas.sessionise_visits(inputs.located(), inputs.areas)


def stationary_stays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find where vessels were stationary for ten minutes or more, with the harbour or anchorage."""
    inputs = Inputs(spark, data_dir, settings)
    return movements.with_mooring_area(
        movements.stays(inputs.track_days()), inputs.areas
    )


def mooring_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer harbours and anchorages from traffic. Proximity in these zones is not a hazard."""
    fixes = Inputs(spark, data_dir, settings).fixes()
    return traffic.find_mooring_areas(fixes)
