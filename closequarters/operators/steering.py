"""Assess give-way duties and compliance per episode under the collision regulations (COLREGs).

The situation is classified at the first tick at which both tracks are known, and conduct is
assessed from there to the closest point of approach (CPA). Neither depends on a single report: a
manoeuvre must be sustained and confirmed by the positions. Reports do not include wind, visibility
or sound signals, so the result flags episodes for investigation and does not assign blame.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    expr,
    first,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import (
    KNOT_M_PER_S,
    haversine_m,
    initial_bearing,
    signed_turn,
)
from closequarters.functions.vessels import is_valid_course, contains_any
from closequarters.operators.detection import SIDES
from closequarters.operators.episodes import HEAD_ON_DEG, MEETING_S
from closequarters.operators.movements import HARD_BRAKING_KN
from closequarters.operators.reconstruction import Reconstruction
from closequarters.operators.search import EPISODE_KEY
from closequarters.operators.traffic import UNDER_WAY_SOG

# Navigational status keywords that require others to keep clear, from lowest to highest priority.
PRIVILEGES = (
    ("sailing",),
    ("fishing",),
    ("draught",),
    ("restricted", "not under command"),
)

# A vessel approaching from more than 22.5 degrees abaft the beam is overtaking.
ABAFT_THE_BEAM_DEG = 112.5
NEARLY_AHEAD_DEG = 22.5

# Minimum time before the CPA. Below this, an action is late and a run-up is too short to assess.
AMPLE_TIME_S = 60

_OTHER = dict(zip(SIDES, reversed(SIDES)))


def assess_steering(reconstruction: Reconstruction) -> DataFrame:
    """Return each episode's applicable rule and each vessel's duty, action and conduct.

    ``lead_s`` is how long before the CPA a vessel acted. ``rules_followed`` is null when no rule
    assigned duties or the run-up was not observed.
    """
    run_ups = _summarise_run_ups(reconstruction)
    assessed = reconstruction.cases.join(run_ups, reconstruction.key, "left")
    classification = _classify_situation(reconstruction.settings.safety_limit_m)
    assessed = assessed.withColumn("ruling", classification).select("*", "ruling.*")
    assessed = assessed.withColumns(
        {f"conduct_{side}": _assess_conduct(side) for side in SIDES}
    )
    side_columns = [
        f"{name}_{side}"
        for side in SIDES
        for name in ("duty", "action", "lead_s", "conduct")
    ]
    return assessed.selectExpr(
        *EPISODE_KEY,
        "cpa_sep_m",
        "situation",
        "rule",
        *side_columns,
        "conduct_a = 'complied' AND conduct_b = 'complied' AS rules_followed",
    )


def _summarise_run_ups(reconstruction: Reconstruction) -> DataFrame:
    """Return each vessel's initial state (structs ``a``, ``b``) and first action per case."""
    case_window = Window.partitionBy(*reconstruction.key)
    vessel_states = {side: _vessel_state(side) for side in SIDES}
    median_filter = partial(_apply_median_filter, key=reconstruction.key)
    ticks = (
        reconstruction.ticks(["sog", "cog", "heading", "nav_status"], median_filter)
        .filter("refinable AND sep_m IS NOT NULL")
        .select(
            *reconstruction.key, "tick", "sep_m", with_pushdown_barrier(**vessel_states)
        )
        .withColumn("first", F.min(struct("tick", *SIDES)).over(case_window))
        .withColumn("closest", F.min(struct("sep_m", "tick")).over(case_window))
        .filter("tick <= closest.tick")
    )
    action_aggs = []
    for side in SIDES:
        action = _classify_manoeuvre(
            col("first")[side], col(side), reconstruction.settings.sharp_turn_deg
        )
        lead_s = when(action.isNotNull(), expr("closest.tick - tick"))
        action_aggs += [
            max_by(action, lead_s).alias(f"action_{side}"),
            F.max(lead_s).alias(f"lead_s_{side}"),
        ]
    return ticks.groupBy(*reconstruction.key).agg(
        first("closest.sep_m").alias("cpa_sep_m"),
        expr("first(closest.tick - first.tick) AS run_up_s"),
        *[first(f"first.{side}").alias(side) for side in SIDES],
        *action_aggs,
    )


def _apply_median_filter(observations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply a three-report median filter to speed and course, and add position-derived motion.

    A median of three removes any single outlier without shifting a real change in time.
    ``made_kn`` and ``made_course`` are the speed and course made good to the next report.
    """
    track_window = Window.partitionBy(*key, "side").orderBy("t")

    def nearest_three_values(name: str) -> Column:
        neighbours = [
            expr(f"{window_fn}({name}, {offset}) IGNORE NULLS").over(track_window)
            for offset in (1, 2, 3)
            for window_fn in ("lag", "lead")
        ]
        return F.slice(array_compact(array(col(name), *neighbours)), 1, 3)

    def array_median(
        name: str, difference: Callable[[Column, Column], Column]
    ) -> Column:
        def sort_key(value: Column, index: Column) -> Column:
            total_deviation = aggregate(
                name, lit(0.0), lambda acc, x: acc + F.abs(difference(value, x))
            )
            return struct(F.round(total_deviation, 6), index, value.alias("value"))

        return array_min(transform(name, sort_key))["value"]

    course = coalesce(
        *[when(is_valid_course(name), col(name)) for name in ("cog", "heading")]
    )
    next_point = lead(struct("t", "lat", "lon")).over(track_window)
    segment_columns = "lat", "lon", "ahead.lat", "ahead.lon"
    return (
        observations.withColumn("cog", course)
        .withColumns(
            {
                "ahead": next_point,
                "sog": nearest_three_values("sog"),
                "cog": nearest_three_values("cog"),
            }
        )
        .withColumns(
            {
                "sog": array_median("sog", operator.sub),
                "cog": array_median("cog", signed_turn),
            }
        )
        .withColumn(
            "made_kn",
            haversine_m(*segment_columns) / expr("ahead.t - t") / KNOT_M_PER_S,
        )
        .withColumn("made_course", initial_bearing(*segment_columns))
        .drop("ahead")
    )


def _classify_manoeuvre(
    initial: Column, current: Column, sharp_turn_deg: float
) -> Column:
    """Classify a reported manoeuvre if the position-derived change reaches half its threshold."""
    turn, derived_turn = (
        signed_turn(initial["course"], current[x]) for x in ("course", "made_course")
    )
    speed_drop, derived_speed_drop = (
        initial["sog"] - current[x] for x in ("sog", "made_kn")
    )
    return (
        when(
            (turn >= sharp_turn_deg) & (2 * derived_turn >= sharp_turn_deg), "starboard"
        )
        .when((-turn >= sharp_turn_deg) & (-2 * derived_turn >= sharp_turn_deg), "port")
        .when(
            (speed_drop >= HARD_BRAKING_KN)
            & (2 * derived_speed_drop >= HARD_BRAKING_KN),
            "slowed",
        )
    )


def _vessel_state(side: str) -> Column:
    """Return a vessel's motion, privilege and relative ``bearing`` to the other at a tick."""
    fix, other = col(f"from_{side}"), _OTHER[side]
    under_way = fix["sog"] >= UNDER_WAY_SOG
    course = fix["cog"]
    true_bearing = initial_bearing(
        f"lat_{side}", f"lon_{side}", f"lat_{other}", f"lon_{other}"
    )
    privilege_ranks = [
        when(contains_any(fix["nav_status"], keywords), rank)
        for rank, keywords in enumerate(PRIVILEGES, 1)
    ]
    return struct(
        fix["sog"].alias("sog"),
        under_way.alias("under_way"),
        when(under_way, course).alias("course"),
        signed_turn(course, true_bearing).alias("bearing"),
        greatest(lit(0), *privilege_ranks).alias("privilege"),
        *[fix[name].alias(name) for name in ("made_kn", "made_course")],
    )


def _classify_situation(safety_limit_m: float) -> Column:
    """Return the situation, its rule and both vessels' duties. The first matching rule applies."""

    def build_ruling(
        situation: str, rule: int | None = None, *give_way_sides: str
    ) -> Column:
        duties = [
            ("give_way" if s in give_way_sides else "stand_on") if rule else None
            for s in SIDES
        ]
        return struct(
            lit(situation).alias("situation"),
            lit(rule).cast("int").alias("rule"),
            *[
                lit(duty).cast("string").alias(f"duty_{s}")
                for s, duty in zip(SIDES, duties)
            ],
        )

    def build_side_rulings(
        situation: str, rule: int, give_way_template: str
    ) -> list[Column]:
        return [
            when(
                expr(give_way_template.format(own=own, other=other)),
                build_ruling(situation, rule, own),
            )
            for own, other in _OTHER.items()
        ]

    insufficient_data = expr(
        f"run_up_s IS NULL OR run_up_s < {AMPLE_TIME_S} OR a.bearing + b.bearing IS NULL"
    )
    reciprocal_courses = F.abs(signed_turn("a.course", "b.course")) >= HEAD_ON_DEG
    both_ahead = greatest(F.abs("a.bearing"), F.abs("b.bearing")) <= NEARLY_AHEAD_DEG
    overtaking_template = (
        f"abs({{other}}.bearing) > {ABAFT_THE_BEAM_DEG} AND {{own}}.sog > {{other}}.sog"
    )
    crossing_template = (
        f"{{own}}.bearing BETWEEN 0 AND {ABAFT_THE_BEAM_DEG} AND {{other}}.bearing < 0"
    )
    return coalesce(
        when(insufficient_data, build_ruling("unknown")),
        *build_side_rulings(
            "lying_still", 2, "{own}.under_way AND NOT {other}.under_way"
        ),
        *build_side_rulings("overtaking", 13, overtaking_template),
        *build_side_rulings("privileged", 18, "{own}.privilege < {other}.privilege"),
        when(expr("a.privilege = 1 AND b.privilege = 1"), build_ruling("both_sailing")),
        when(reciprocal_courses & both_ahead, build_ruling("head_on", 14, *SIDES)),
        *build_side_rulings("crossing", 15, crossing_template),
        when(
            col("cpa_sep_m") <= safety_limit_m,
            build_ruling("close_quarters", 8, *SIDES),
        ),
        build_ruling("passing_clear"),
    )


def _assess_conduct(side: str) -> Column:
    """Check Rules 16 and 17: flag port turns, giving way late or never, and not standing on."""
    duty, action, lead_s = (
        col(f"{name}_{side}") for name in ("duty", "action", "lead_s")
    )
    port_turn_prohibited = col("situation").isin("head_on", "crossing")
    return when(
        duty.isNotNull(),
        when(port_turn_prohibited & (action == "port"), "turned_to_port")
        .when((duty == "give_way") & action.isNull(), "no_action")
        .when((duty == "give_way") & (lead_s < AMPLE_TIME_S), "acted_late")
        .when((duty == "stand_on") & (lead_s > MEETING_S), "did_not_stand_on")
        .otherwise("complied"),
    )
