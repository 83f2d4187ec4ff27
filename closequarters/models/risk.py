"""Risk scoring for detected episodes, trained on the outcomes reported in crew notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from closequarters.models.forest import TEST, TRAIN, fit_predict_probabilities
from closequarters.operators.detection import VESSEL_PAIR
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.notices import with_vessel_pair
from closequarters.operators.search import EPISODE_KEY, EncounterSearch
from closequarters.sources.scratch import stage

DANGEROUS_OUTCOMES = ("collision", "near miss")

# Features are symmetric in the two sides, since their order only reflects the ids.
_FEATURES = (
    "cpa_sep_m",
    "sep_m",
    "least(min_sog_delta_a, min_sog_delta_b)",
    "greatest(min_sog_delta_a, min_sog_delta_b)",
    "sharp_turn",
    "encounters",
)


def find_dangerous_episodes(search: EncounterSearch, notices: DataFrame) -> DataFrame:
    """Return the keys of episodes that match a dangerous notice by vessel pair and time window."""
    dangerous_notices = with_vessel_pair(notices).filter(
        col("complete") & col("outcome").isin(*DANGEROUS_OUTCOMES)
    )
    incidents = dangerous_notices.selectExpr(
        *VESSEL_PAIR, "occurred_at AS ts"
    ).distinct()
    half_window_s = search.settings.half_window_s
    windows = TimeWindows(
        search.episodes, "closest_ts", half_window_s, half_window_s, VESSEL_PAIR
    )
    return windows.join(incidents).select(*EPISODE_KEY).distinct()


def score_episodes(search: EncounterSearch, notices: DataFrame) -> DataFrame:
    """Score each episode from 0 to 1 using its reconstruction, holding out a third of the pairs."""
    labels = find_dangerous_episodes(search, notices).withColumn("label", lit(True))
    is_held_out = (col("mmsi_a") + col("mmsi_b")) % 3 == 0
    features = [
        expr(f"coalesce(cast({feature} AS double), 0)") for feature in _FEATURES
    ]
    outcomes = search.episode_reconstruction(sequenced=True).outcomes()
    examples = outcomes.join(labels, list(EPISODE_KEY), "left").select(
        *EPISODE_KEY,
        col("label").isNotNull().alias("label"),
        when(is_held_out, TEST).otherwise(TRAIN).alias("split"),
        array(*features).alias("features"),
    )
    examples = stage(examples, "episode-features")
    scored = fit_predict_probabilities(
        examples, (False, True), numTrees=100, maxDepth=4, minInstancesPerNode=4
    )
    score = coalesce(col("probabilities")[1], lit(0.5))
    return scored.select(*EPISODE_KEY, "label", "split", score.alias("score"))
