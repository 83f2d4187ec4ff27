"""Incrementally maintain one record per episode from daily CSV files arriving in any order.

Each run ingests new files, merges their fixes, recomputes encounters for the changed minutes, and
rebuilds only the affected episodes. It commits atomically, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from closequarters.functions.clock import HOUR_S, add_seconds, time_bucket, utc_date
from closequarters.jobs.fix_load import merge_fixes
from closequarters.jobs.history import (
    recompute_encounters,
    rebuild_cases,
    require_minute_pairing,
    read_time_spans,
)
from closequarters.jobs.landing import land_files
from closequarters.operators.detection import (
    CASE_KEY,
    VESSEL_PAIR,
    encounter_sort_key,
    flag_turns,
    explode_vessel_pairs,
)
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.search import EPISODE_GAP_S, EPISODE_KEY
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import to_instant_spans, sessionise
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.daily_files import DAILY_FILE_PATTERN
from closequarters.sources.scratch import stage
from closequarters.sources.store import Store, Transaction

CASES = "cases"
INCIDENTS = "incidents"

_SPAN_COLUMNS = (*EPISODE_KEY, "end_ts")


def update_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    pattern: str = DAILY_FILE_PATTERN,
) -> DataFrame:
    """Ingest new files from ``input_dir`` and return the incident register.

    Each row has an episode's span, encounter count and sharp-turn flag, plus the vessel names and
    reconstruction of its closest case. Late-arriving reports may create, extend or merge episodes,
    or change a reconstruction.
    """
    require_minute_pairing(settings)

    def merge(txn: Transaction, reports: DataFrame) -> None:
        changed_fixes = merge_fixes(txn, reports, overrides, settings)
        _update_episodes(
            txn, changed_fixes, _update_cases(txn, changed_fixes, settings), settings
        )

    store = Store(spark, output_dir)
    land_files(store, input_dir, pattern, merge)
    return store.read(INCIDENTS).drop("end_date")


def _update_cases(
    txn: Transaction, changed_fixes: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert and return the per-case aggregates for the changed minutes."""
    encounters = flag_turns(
        recompute_encounters(txn, changed_fixes, settings), settings
    )
    cases = encounters.groupBy(*CASE_KEY, utc_date("ts_a").alias("encounter_date")).agg(
        F.sum("copies").alias("encounters"),
        F.min(encounter_sort_key()).alias("closest"),
        F.max("cog_anomaly_detected").alias("sharp_turn"),
    )
    cases = stage(cases, CASES)
    txn.upsert(CASES, cases, CASE_KEY, "encounter_date", stale=cases)
    return cases


def _update_episodes(
    txn: Transaction, changed_fixes: DataFrame, cases: DataFrame, settings: Settings
) -> None:
    """Rebuild the episodes that contain one of ``cases`` or have a changed fix in their window."""
    half_window_s = settings.half_window_s
    candidates = to_instant_spans(cases, "ts_a").selectExpr(
        *_SPAN_COLUMNS, "true AS is_due"
    )
    existing = candidates.limit(0).withColumn("end_date", utc_date("end_ts"))
    if txn.has(INCIDENTS):
        min_date = changed_fixes.agg(
            F.min(utc_date(add_seconds("ts", -half_window_s - 2 * EPISODE_GAP_S)))
        ).first()[0]
        dates = [day for day in txn.dates(INCIDENTS) if min_date and day >= min_date]
        recent = txn.read(INCIDENTS, dates).select(
            *_SPAN_COLUMNS, "closest_ts", "end_date"
        )
        existing = stage(recent, "known-episodes")
        per_vessel = explode_vessel_pairs(existing).withColumnRenamed(
            "closest_ts", "ts"
        )
        affected = TimeWindows(
            changed_fixes, "ts", half_window_s, half_window_s
        ).narrow(per_vessel)
        same_pair = lookup_join(
            existing, cases.select(*VESSEL_PAIR).distinct(), VESSEL_PAIR, "inner"
        )
        candidates = candidates.union(affected.selectExpr(*_SPAN_COLUMNS, "true"))
        candidates = candidates.union(same_pair.selectExpr(*_SPAN_COLUMNS, "false"))
    spans = sessionise(
        candidates, VESSEL_PAIR, EPISODE_GAP_S, {"is_due": F.max}
    ).filter("is_due")
    spans = stage(spans.select(*_SPAN_COLUMNS), "episodes")
    stale = _join_to_spans(
        existing.selectExpr(*VESSEL_PAIR, "start_ts AS ts_a", "end_date"), spans
    )
    stale = stale.selectExpr(*VESSEL_PAIR, "ts_a AS start_ts", "end_date")
    txn.upsert(
        INCIDENTS,
        _build_incident_records(txn, spans, settings),
        EPISODE_KEY,
        "end_date",
        stale,
    )


def _build_incident_records(
    txn: Transaction, spans: DataFrame, settings: Settings
) -> DataFrame:
    episode_cases = _join_to_spans(read_time_spans(txn, CASES, spans, "ts_a"), spans)
    episodes = episode_cases.groupBy(*_SPAN_COLUMNS).agg(
        F.sum("encounters").alias("encounters"),
        F.min("closest").alias("closest"),
        F.max("sharp_turn").alias("sharp_turn"),
    )
    closest = episodes.select(
        *(*_SPAN_COLUMNS, "encounters", "closest.ts_a", "closest.sep_m", "sharp_turn"),
        *[f"closest.{name}" for name in ("name_a", "name_b", "lat_a", "lon_a")],
    )
    return (
        rebuild_cases(txn, stage(closest, "closest-cases"), settings)
        .drop("lat_a", "lon_a")
        .withColumnRenamed("ts_a", "closest_ts")
        .withColumn("end_date", utc_date("end_ts"))
    )


def _join_to_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-join each row to its vessel pair's span containing ``ts_a``, using hourly buckets."""
    hours = sequence(time_bucket("start_ts", HOUR_S), time_bucket("end_ts", HOUR_S))
    joined = df.withColumn("hour", time_bucket("ts_a", HOUR_S)).join(
        spans.withColumn("hour", explode(hours)), [*VESSEL_PAIR, "hour"]
    )
    return joined.filter("ts_a BETWEEN start_ts AND end_ts")
