"""Reconstruct each case: both vessel tracks, a shared time grid and the closest point of approach.

All cases are processed together. Fixes are aggregated to one observation per vessel and second
before the join to cases, so the number of rows sorted per case is bounded by its window length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from closequarters.functions.clock import seconds_between, time_grid
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import haversine_m
from closequarters.operators.copies import (
    expand_duplicates,
    get_copies_upper_bound,
    row_weight,
)
from closequarters.operators.detection import CASE_KEY, SIDES, explode_vessel_pairs
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.points import mean_position
from closequarters.operators.sequencing import TRACK_ORDER
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

TRACK_COLUMNS = (
    "side",
    "seq",
    "mmsi",
    "name",
    "ts",
    "lat",
    "lon",
    "sog",
    "cog",
    "heading",
)
APPROACH_COLUMNS = ("cpa_ts", "cpa_sep_m", "cpa_lat", "cpa_lon")

_AXES = ("lat", "lon")


@dataclass(frozen=True)
class Reconstruction:
    """Tables derived from ``cases``, which has one row per ``mmsi_a``, ``mmsi_b``, ``ts_a``.

    ``fixes`` must contain both vessels' fixes for every window, and should contain few other rows.
    Tables with speed deltas require sequenced fixes; positions and separations do not.
    """

    cases: DataFrame
    fixes: DataFrame
    settings: Settings = DEFAULTS
    by: Sequence[str] = ()

    @classmethod
    def from_fleet(
        cls,
        cases: DataFrame,
        fixes: DataFrame,
        settings: Settings = DEFAULTS,
        by: Sequence[str] = (),
    ) -> Reconstruction:
        """Create a reconstruction from all vessels' fixes, prefiltered by the case windows."""
        return cls(
            cases, build_case_windows(cases, settings, by).narrow(fixes), settings, by
        )

    @property
    def key(self) -> list[str]:
        """The columns that identify a case."""
        return [*self.by, *CASE_KEY]

    def tracks(self) -> DataFrame:
        """Return both vessels' reports in each window, numbered by ``seq``, with speed deltas.

        ``seq`` is derived from each fix's ordinal, which avoids sorting the windows again.
        """
        per_second = self._per_second(F.min("ordinal").alias("ordinal"))
        track_starts = per_second.groupBy(*self.key, "side", "mmsi").agg(
            F.min("ordinal").alias("start")
        )
        half_window_s = self.settings.half_window_s
        windows = TimeWindows(
            stage(track_starts, "track-starts"),
            "ts_a",
            half_window_s,
            half_window_s,
            [*self.by, "mmsi"],
        )
        window_fixes = windows.join(self.fixes, row_id="fix_id")
        return (
            expand_duplicates(window_fixes, get_copies_upper_bound(self.fixes))
            .withColumn("seq", expr("cast(ordinal - start + copy + 1 AS int)"))
            .selectExpr(
                *self.key,
                *TRACK_COLUMNS,
                "CASE WHEN copy > 0 THEN 0D WHEN seq > 1 THEN sog - prev_sog END AS sog_delta",
            )
        )

    def track_summaries(self) -> DataFrame:
        """Return the first and last fix, minimum speed delta and longest gap per case and side."""
        endpoint_aggs = [
            expr(f"{agg_func}({axis}, ordinal) AS {endpoint}_{axis}")
            for endpoint, agg_func in (("first", "min_by"), ("last", "max_by"))
            for axis in _AXES
        ]
        per_second = self._per_second(
            F.sum("copies").alias("fixes"), *endpoint_aggs, *_speed_delta_aggregates()
        )
        elapsed_s = seconds_between("prev_ts", "ts")
        gap_s = when(self._entered(), elapsed_s).when(col("fixes") > 1, 0)
        summaries = per_second.groupBy(*self.key, "side").agg(
            F.sum("fixes").alias("fixes"),
            count("*").alias("distinct_times"),
            F.min("ts").alias("first_ts"),
            *[min_by(f"first_{axis}", "ts").alias(f"first_{axis}") for axis in _AXES],
            F.max("ts").alias("last_ts"),
            *[max_by(f"last_{axis}", "ts").alias(f"last_{axis}") for axis in _AXES],
            F.min(self._least_step()).alias("min_sog_delta"),
            F.max(gap_s).alias("longest_gap_s"),
        )
        return summaries.withColumn(
            "refinable", F.min("fixes").over(Window.partitionBy(*self.key)) > 1
        )

    def observations(self, *aggregates: Column) -> DataFrame:
        """Aggregate fixes per case, side and second into mean position, count and ``aggregates``."""
        per_second = self._per_second(
            *mean_position(row_weight(self.fixes)), *aggregates
        )
        return per_second.withColumn("t", seconds_between("ts_a", "ts"))

    def legs(self) -> DataFrame:
        """Split each window at every observation of either side, so both tracks are linear per leg.

        A leg runs from ``t`` to ``next_t``, in seconds relative to ``ts_a``. ``from_<side>`` and
        ``to_<side>`` are that side's previous and next observations, null where there is none.
        ``refinable`` is true when both sides have more than one fix in the window.
        """
        return self._legs(self.observations())

    def ticks(
        self,
        latest: Sequence[str] = (),
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return both positions and ``sep_m`` per case and tick ``ts`` of the shared time grid.

        The ``latest`` columns are forward-filled into ``from_<side>`` from that side's last fix.
        ``transform`` is applied to the observations first, and may modify these columns or add more.
        """
        latest_aggs = [F.max(struct(*TRACK_ORDER))[name].alias(name) for name in latest]
        observations = self.observations(*latest_aggs)
        transformed = transform(observations) if transform else observations
        return self._ticks(
            self._legs(
                transformed, [*latest, *transformed.drop(*observations.columns).columns]
            )
        )

    def resampled_tracks(self) -> DataFrame:
        """Resample each side at every tick: null before its first fix, ``held`` after its last."""
        unpivot_expr = (
            "stack(2, 'a', ts, lat_a, lon_a, held_a, 'b', ts, lat_b, lon_b, held_b)"
        )
        return self.ticks().selectExpr(
            *self.key, f"{unpivot_expr} AS (side, ts, lat, lon, held)"
        )

    def profiles(self) -> DataFrame:
        """Return the separation and safety-limit flag at every tick of each refinable case."""
        within_limit = (col("sep_m") <= self.settings.safety_limit_m).alias(
            "within_limit"
        )
        held = (col("held_a") | col("held_b")).alias("held")
        return (
            self.ticks()
            .filter("refinable")
            .select(*self.key, "ts", "sep_m", within_limit, held)
        )

    def closest_ticks(self) -> DataFrame:
        """Return each side's fix count and, if refinable, the earliest closest tick per case.

        Cases with no fixes are omitted.
        """
        return self._closest(self.legs())

    def approaches(self) -> DataFrame:
        """Return ``cases`` with their closest point of approach, located at side a's position.

        A case that is not refinable falls back to the time, distance and position of its original
        match, where ``cases`` has those columns.
        """
        return self._or_as_matched(self.closest_ticks())

    def outcomes(self) -> DataFrame:
        """Return ``approaches`` with each side's minimum speed delta and the tracks' bounding box."""
        bounds = {
            f"{agg_func}_{axis}": (agg_func, axis)
            for agg_func in ("min", "max")
            for axis in _AXES
        }
        bbox_aggs = [
            expr(f"{agg_func}({axis}) AS {name}")
            for name, (agg_func, axis) in bounds.items()
        ]
        observations = self.observations(*bbox_aggs, *_speed_delta_aggregates())
        totals = {
            name: expr(f"{agg_func}({name})") for name, (agg_func, _) in bounds.items()
        }
        for side in SIDES:
            totals[f"min_sog_delta_{side}"] = expr(
                f"min(if(side = '{side}', step, NULL))"
            )
        legs = self._legs(
            observations.withColumn("step", self._least_step()), totals=totals
        )
        return self._or_as_matched(self._closest(legs, list(totals)))

    def _per_second(self, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per vessel and second, then range-join them to the case windows."""
        per_second = self.fixes.groupBy(*self.by, "mmsi", "ts").agg(*aggregates)
        return build_case_windows(
            self.cases.selectExpr(*self.key), self.settings, self.by
        ).join(per_second)

    def _entered(self) -> Column:
        """Return whether the fix preceding this second is also inside the window."""
        return seconds_between("prev_ts", "ts_a") <= self.settings.half_window_s

    def _least_step(self) -> Column:
        return least(when(self._entered(), col("entry_step")), "inner_step")

    def _legs(
        self,
        observations: DataFrame,
        latest: Sequence[str] = (),
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Build the legs. ``totals`` are extra per-case aggregates that reuse the same sort."""
        case_window = Window.partitionBy(*self.key).orderBy("t", "side")
        running_window = case_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = case_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state_expr = f"struct({', '.join(['t', *_AXES, *latest])})"
        side_exprs = [
            f"if(side = '{side}', {state_expr}, NULL) AS own_{side}" for side in SIDES
        ]
        columns = {
            name: aggregate.over(full_window)
            for name, aggregate in (totals or {}).items()
        }
        columns["opening"] = row_number().over(case_window) == 1
        columns["next_t"] = lead("t").over(case_window)
        for side in SIDES:
            columns[f"from_{side}"] = expr(f"last(own_{side}) IGNORE NULLS").over(
                running_window
            )
            columns[f"to_{side}"] = expr(f"lead(own_{side}) IGNORE NULLS").over(
                case_window
            )
            columns[f"fixes_{side}"] = expr(f"sum(if(side = '{side}', fixes, 0))").over(
                full_window
            )
        legs = observations.selectExpr("*", *side_exprs).withColumns(columns)
        return legs.selectExpr(
            *self.key, "t", *columns, "fixes_a > 1 AND fixes_b > 1 AS refinable"
        )

    def _ticks(self, legs: DataFrame) -> DataFrame:
        half_window_s = self.settings.half_window_s
        leg_start = expr(f"if(opening, {-half_window_s}, t)")
        leg_end = expr(f"coalesce(next_t - 1, {half_window_s})")
        side_exprs = [
            *[_position_at_tick(axis, side) for axis in _AXES for side in SIDES],
            *[
                f"to_{s} IS NULL AND (tick > from_{s}.t) IS TRUE AS held_{s}"
                for s in SIDES
            ],
        ]
        return (
            legs.withColumn(
                "tick", explode(time_grid(leg_start, leg_end, self.settings.step_s))
            )
            .selectExpr(
                "*", *side_exprs, "timestamp_seconds(unix_seconds(ts_a) + tick) AS ts"
            )
            .select(
                "*",
                with_pushdown_barrier(
                    sep_m=haversine_m("lat_a", "lon_a", "lat_b", "lon_b")
                ),
            )
        )

    def _closest(self, legs: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
        cpa_struct = "struct(sep_m AS cpa_sep_m, ts AS cpa_ts, lat_a AS cpa_lat, lon_a AS cpa_lon)"
        closest = expr(
            f"min(if(refinable AND sep_m IS NOT NULL, {cpa_struct}, NULL)) AS closest"
        )
        case_stats = expr(
            f"first(struct({', '.join(['fixes_a, fixes_b, refinable', *totals])})) AS shared"
        )
        cases = self._ticks(legs).groupBy(*self.key).agg(case_stats, closest)
        return cases.selectExpr(*self.key, "shared.*", "closest.*")

    def _or_as_matched(self, closest: DataFrame) -> DataFrame:
        fallbacks = zip(APPROACH_COLUMNS, ("ts_a", "sep_m", "lat_a", "lon_a"))
        cpa_cols = {
            name: coalesce(name, fallback)
            for name, fallback in fallbacks
            if fallback in self.cases.columns
        }
        return self.cases.join(closest, self.key).withColumns(cpa_cols)


def build_case_windows(
    cases: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> TimeWindows:
    """Build a reconstruction window centred on ``ts_a`` for each of the two vessels in a row."""
    half_window_s = settings.half_window_s
    return TimeWindows(
        explode_vessel_pairs(cases), "ts_a", half_window_s, half_window_s, [*by, "mmsi"]
    )


def _position_at_tick(axis: str, side: str) -> str:
    start, end = f"from_{side}", f"to_{side}"
    offset = (
        f"({end}.{axis} - {start}.{axis}) * (tick - {start}.t) / ({end}.t - {start}.t)"
    )
    return f"if(tick >= {start}.t, {start}.{axis} + coalesce({offset}, 0), NULL) AS {axis}_{side}"


def _speed_delta_aggregates() -> list[Column]:
    """Return aggregates of sequenced fixes: the speed delta into a second and the minimum within it."""
    inner_delta = (
        "least(if(prev_ts = ts, sog - prev_sog, NULL), if(copies > 1, 0D, NULL))"
    )
    return [
        expr("min(prev_ts) AS prev_ts"),
        expr("min_by(sog - prev_sog, ordinal) AS entry_step"),
        expr(f"min({inner_delta}) AS inner_step"),
    ]
