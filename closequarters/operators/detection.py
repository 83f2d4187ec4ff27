"""Filters that classify a pair of fixes as an encounter between a cargo ship and a tug."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from closequarters.functions.vessels import is_cargo, is_tug, is_tug_like
from closequarters.operators.proximity import find_near_pairs, reaches_combined_speed
from closequarters.settings import DEFAULTS, Settings

SIDES = ("a", "b")
VESSEL_PAIR = ("mmsi_a", "mmsi_b")
CASE_KEY = (*VESSEL_PAIR, "ts_a")

# The prefix of the encounter sort key that does not depend on course deltas.
MATCH_ORDER = ("sep_m", *CASE_KEY, "ts_b")

_SIDE_FIELDS = ("mmsi", "name", "ts", "lat", "lon", "sog", "hdg", "len")
_SHORT_NAMES = {"heading": "hdg", "length_m": "len", "vessel_type": "type"}

CANDIDATE_COLUMNS = tuple(
    f"{field}_{side}" for side in SIDES for field in (*_SIDE_FIELDS, "cog_delta")
)
_PAIR_COLUMNS = tuple(f"{field}_{side}" for side in SIDES for field in _SIDE_FIELDS)
ENCOUNTER_COLUMNS = (
    *_PAIR_COLUMNS,
    "sep_m",
    "cog_anomaly_detected",
    "max_observed_cog_delta",
)


def pair_fixes(fixes: DataFrame, settings: Settings = DEFAULTS, **kwargs) -> DataFrame:
    """Run ``find_near_pairs`` with the filters' short column names (``hdg``, ``len``, ``type``)."""
    projected = fixes.drop("cog", "heading_raw", "nav_status").withColumnsRenamed(
        _SHORT_NAMES
    )
    return find_near_pairs(projected, settings, **kwargs)


def headings_cross(min_deg: Column | float) -> Column:
    """Check whether headings differ by more than ``min_deg``. Head-on counts; parallel does not."""
    heading_diff = F.abs(col("hdg_a") - col("hdg_b"))
    return (heading_diff > min_deg) & (heading_diff < 360 - min_deg)


def roles_match(symmetric: bool = False) -> Column:
    """Check for a cargo/tug pair. Unless ``symmetric``, a tug on side a must pass ``is_tug``."""
    a_is_tug = is_tug_like("type_a") if symmetric else is_tug("type_a")
    return (is_cargo("type_a") & is_tug_like("type_b")) | (
        a_is_tug & is_cargo("type_b")
    )


def within_hull_limit(margin_m: Column | float) -> Column:
    """Check whether the separation is at most the mean vessel length plus ``margin_m``."""
    return col("sep_m") <= (col("len_a") + col("len_b")) / 2 + margin_m


def pair_filters(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the filters that a near pair must pass, keyed by name in reporting order."""
    return {
        "heading": headings_cross(settings.min_crossing_deg),
        "speed": reaches_combined_speed(settings.min_combined_sog),
        "roles": roles_match(settings.symmetric_roles),
        "hull": within_hull_limit(settings.hull_margin_m),
    }


def count_passed_filters(settings: Settings = DEFAULTS) -> Column:
    """Count the ``pair_filters`` that a near pair passes before its first failure."""
    filters = list(pair_filters(settings).values())
    failures = [when(~condition, index) for index, condition in enumerate(filters)]
    return coalesce(*failures, lit(len(filters)))


def match_candidates(
    fixes: DataFrame, settings: Settings = DEFAULTS, **kwargs
) -> DataFrame:
    """Find nearby cargo/tug pairs crossing at speed, passing ``kwargs`` to ``find_near_pairs``."""
    kwargs.setdefault("between", (is_tug_like("type"), is_cargo("type")))
    pairs = pair_fixes(fixes, settings, at_speed=True, **kwargs)
    is_crossing = headings_cross(settings.min_crossing_deg)
    return pairs.filter(is_crossing & roles_match(settings.symmetric_roles))


def match_encounters(
    fixes: DataFrame, settings: Settings = DEFAULTS, **kwargs
) -> DataFrame:
    """Return the candidate pairs whose separation is within the hull limit."""
    candidates = match_candidates(fixes, settings, **kwargs)
    return candidates.filter(within_hull_limit(settings.hull_margin_m))


def with_course_steps(
    pairs: DataFrame, sequenced_fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add both fixes' course deltas, their maximum, and a sharp-turn flag.

    Only the first copy of a duplicated fix carries the course delta; the rest have a delta of 0.
    A pair with a duplicated fix is therefore split into two rows that divide its ``copies``.
    """
    for side in SIDES:
        course_deltas = sequenced_fixes.selectExpr(
            f"fix_id AS fix_id_{side}", "cog_delta"
        )
        split_copies = expr(
            f"stack(2, cog_delta, 1L, 0D, copies_{side} - 1) AS (step, share)"
        )
        pairs = (
            pairs.join(course_deltas, f"fix_id_{side}")
            .select("*", split_copies)
            .filter("share > 0")
            .drop("cog_delta", f"copies_{side}")
            .withColumnsRenamed(
                {"step": f"cog_delta_{side}", "share": f"copies_{side}"}
            )
        )
    return flag_turns(pairs.withColumn("copies", expr("copies_a * copies_b")), settings)


def flag_turns(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each pair's maximum course delta, treating nulls as 0, and a sharp-turn flag."""
    max_delta = greatest(*[coalesce(f"cog_delta_{side}", lit(0.0)) for side in SIDES])
    is_sharp = max_delta >= settings.sharp_turn_deg
    return pairs.withColumns(
        {"max_observed_cog_delta": max_delta, "cog_anomaly_detected": is_sharp}
    )


def encounter_sort_key() -> Column:
    """Return a struct of all ``ENCOUNTER_COLUMNS`` that totally orders encounters, closest first.

    Among pairs with the same separation, vessels and timestamps, the sharper turn sorts first.
    """
    negated_delta = (-col("max_observed_cog_delta")).alias("gentleness")
    tiebreakers = [name for name in ENCOUNTER_COLUMNS if name not in MATCH_ORDER]
    return struct(*MATCH_ORDER, negated_delta, *tiebreakers)


def get_closest_per_case(encounters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the closest encounter for each case, identified by vessel pair and ``ts_a``."""
    closest = encounters.groupBy(*by, *CASE_KEY).agg(
        F.min(encounter_sort_key()).alias("closest")
    )
    return closest.select(*by, *[f"closest.{name}" for name in ENCOUNTER_COLUMNS])


def explode_vessel_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per vessel, adding ``side`` and ``mmsi``."""
    return pairs.selectExpr("*", "stack(2, 'a', mmsi_a, 'b', mmsi_b) AS (side, mmsi)")
