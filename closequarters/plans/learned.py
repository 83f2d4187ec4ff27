"""Queries that train a model on vessel tracks and apply it. Results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.models import flows, forecast, lanes, risk, roles
from closequarters.operators.points import (
    get_latest_per_minute,
    build_staged_track_days,
)
from closequarters.operators.search import EncounterSearch
from closequarters.operators.vessels import directory, build_directory_entries
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings


def vessel_role_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each vessel's role from its movement, with model confidence and the reported role."""
    inputs = Inputs(spark, data_dir, settings)
    vessel_directory = directory(build_directory_entries(inputs.reports, settings))
    return roles.classify_roles(inputs.points(), vessel_directory)


def incident_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each episode by its similarity to confirmed collisions and near misses."""
    inputs = Inputs(spark, data_dir, settings)
    return risk.score_episodes(inputs.search(), inputs.notices)


def position_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return predicted and actual positions five minutes ahead, per vessel and minute."""
    points = Inputs(spark, data_dir, settings).track_days()
    return forecast.forecast_positions(points)


def traffic_flow_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster traffic by position and direction; return each flow's centroid, size and spread."""
    minute_points = Inputs(spark, data_dir, settings).minutes()
    return flows.cluster_flows(minute_points, settings)


def course_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score course deviation from other traffic in the same area, per vessel and day."""
    minute_points = Inputs(spark, data_dir, settings).minutes()
    return flows.score_course_anomalies(minute_points)


def shipping_lane_network(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the network of shipping lanes and junctions, with the traffic and episodes in each."""
    search = EncounterSearch.over_reports(
        Inputs(spark, data_dir).reports, settings=settings
    )
    minute_points = get_latest_per_minute(build_staged_track_days(search.fixes))
    return lanes.build_lane_network(minute_points, search.episodes, settings)
