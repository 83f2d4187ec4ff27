"""Vessel role classification from movement, used to suggest corrections to missing or wrong types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    when,
)

from closequarters.functions.geo import angular_difference
from closequarters.functions.vessels import (
    TUG_LIKE_KEYWORDS,
    is_cargo,
    is_valid_course,
    contains_any,
)
from closequarters.models.forest import TEST, TRAIN, fit_predict_probabilities
from closequarters.operators.points import step_seconds, with_previous
from closequarters.operators.traffic import UNDER_WAY_SOG
from closequarters.sources.scratch import stage

ROLES = ("cargo", "tug_like", "neither")
UNINFORMATIVE_TYPES = ("undefined", "unknown")

_SPEED_THRESHOLDS_KN = (4, 6, 7, 8, 9, 10, 11, 12, 13, 15, 17, 19)
_TURN_THRESHOLDS_DEG = (1, 3, 10)
_INTERVAL_THRESHOLDS_S = (15, 45, 100)


def reported_role(ship_type: str) -> Column:
    """Map a reported ship type to one of ``ROLES``, or null if it is missing or uninformative."""
    workboat_keywords = [
        keyword for keyword in TUG_LIKE_KEYWORDS if keyword not in UNINFORMATIVE_TYPES
    ]
    role = (
        when(is_cargo(ship_type), "cargo")
        .when(contains_any(ship_type, workboat_keywords), "tug_like")
        .otherwise("neither")
    )
    return when(~lower(ship_type).isin(*UNINFORMATIVE_TYPES), role)


def build_movement_profiles(points: DataFrame) -> DataFrame:
    """Return each vessel's point count and ``features``: CDFs of speed, turn and report interval."""
    is_moving = col("sog") >= UNDER_WAY_SOG
    has_valid_turn = is_moving & is_valid_course("cog") & is_valid_course("prev.cog")
    steps = with_previous(points).select(
        "mmsi",
        "sog",
        when(is_moving, col("sog")).alias("speed"),
        when(has_valid_turn, angular_difference("cog", "prev.cog")).alias("turn"),
        step_seconds().alias("pause"),
    )
    thresholds = {
        "sog": (UNDER_WAY_SOG,),
        "speed": _SPEED_THRESHOLDS_KN,
        "turn": _TURN_THRESHOLDS_DEG,
        "pause": _INTERVAL_THRESHOLDS_S,
    }
    fractions_below = [
        expr(f"count_if({name} < {threshold}) / greatest(count({name}), 1)")
        for name in thresholds
        for threshold in thresholds[name]
    ]
    features = array(*fractions_below).alias("features")
    return steps.groupBy("mmsi").agg(count("*").alias("points"), features)


def classify_roles(
    points: DataFrame, directory: DataFrame, min_points: int = 20
) -> DataFrame:
    """Predict roles for vessels with at least ``min_points``, holding out a fifth of the labels."""
    labels = directory.select("mmsi", reported_role("ship_type").alias("label"))
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("mmsi") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    profiles = build_movement_profiles(points).filter(col("points") >= min_points)
    labelled = profiles.join(labels, "mmsi", "left").withColumn("split", split)
    examples = stage(labelled, "vessel-profiles")
    scored = fit_predict_probabilities(
        examples, ROLES, balanced=True, numTrees=60, maxDepth=6, minInstancesPerNode=3
    )
    confidence = array_max("probabilities")
    predicted_index = (array_position("probabilities", confidence) - 1).cast("int")
    predicted = get(lit(list(ROLES)), predicted_index)
    return scored.select(
        "mmsi",
        "label",
        "split",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )
