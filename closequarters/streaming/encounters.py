"""Streaming jobs that detect encounters and update their reconstructions as new fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import utc_date
from closequarters.functions.vessels import is_encounter_eligible
from closequarters.jobs.history import (
    FIXES,
    recompute_encounters,
    rebuild_cases,
    require_minute_pairing,
    stage_new_fixes,
    read_time_spans,
)
from closequarters.operators.detection import CASE_KEY, explode_vessel_pairs
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.passes import PAIR_MINUTE_KEY, group_by_pair_and_minute
from closequarters.operators.spans import to_centred_spans
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage
from closequarters.sources.store import Transaction
from closequarters.streaming.feed import build_store_writer, extract_on_time_fixes

ALERTS = "encounter_alerts"
RECONSTRUCTIONS = "reconstructions"

_MATCH_COLUMNS = ("sep_m", "ts_b", "lat_a", "lon_a")


def encounter_alerts(
    reports: DataFrame,
    path: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Upsert the closest encounter per vessel pair and minute into ``encounter_alerts``."""
    require_minute_pairing(settings)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        eligible_fixes = extract_on_time_fixes(batch, overrides, settings).filter(
            is_encounter_eligible("vessel_type")
        )
        matches = _store_fixes_and_find_encounters(
            txn, stage_new_fixes(eligible_fixes), settings
        )
        closest = group_by_pair_and_minute(matches).agg(
            F.min(struct("sep_m", "ts_a", "ts_b")).alias("best")
        )
        alerts = closest.select(
            *PAIR_MINUTE_KEY,
            "best.ts_a",
            "best.ts_b",
            "best.sep_m",
            (col("best.sep_m") <= settings.safety_limit_m).alias("within_limit"),
            utc_date("minute_ts").alias("encounter_date"),
        )
        txn.upsert(ALERTS, alerts, PAIR_MINUTE_KEY, "encounter_date")

    return build_store_writer(reports, path, process_batch)


def reconstructions(
    reports: DataFrame,
    path: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Maintain one row per case in ``reconstructions``, rebuilt when its window gets a new fix."""
    require_minute_pairing(settings)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_fixes = stage_new_fixes(extract_on_time_fixes(batch, overrides, settings))
        matches = _store_fixes_and_find_encounters(txn, new_fixes, settings)
        cases = stage(_find_affected_cases(txn, new_fixes, matches, settings), "cases")
        rebuilt = rebuild_cases(txn, cases, settings)
        txn.upsert(RECONSTRUCTIONS, rebuilt, CASE_KEY, "encounter_date", stale=cases)

    return build_store_writer(reports, path, process_batch)


def _store_fixes_and_find_encounters(
    txn: Transaction, new_fixes: DataFrame, settings: Settings
) -> DataFrame:
    """Append new fixes and recompute all encounters, old and new, in the affected minutes."""
    txn.append(FIXES, new_fixes, "report_date", gather=False)
    return recompute_encounters(txn, new_fixes, settings)


def _find_affected_cases(
    txn: Transaction, new_fixes: DataFrame, matches: DataFrame, settings: Settings
) -> DataFrame:
    """Return the cases in ``matches`` plus stored cases with a new fix in or near their window."""
    half_window_s = settings.half_window_s
    affected = matches.select(*CASE_KEY, *_MATCH_COLUMNS)
    if txn.has(RECONSTRUCTIONS):
        stored_cases = read_time_spans(
            txn,
            RECONSTRUCTIONS,
            to_centred_spans(new_fixes, "ts", half_window_s),
            "ts_a",
        )
        case_vessels = explode_vessel_pairs(stored_cases).withColumn("ts", col("ts_a"))
        stale_cases = TimeWindows(new_fixes, "ts", half_window_s, half_window_s).narrow(
            case_vessels
        )
        affected = affected.unionByName(stale_cases.select(*affected.columns))
    closest = affected.groupBy(*CASE_KEY).agg(
        F.min(struct(*_MATCH_COLUMNS)).alias("best")
    )
    return closest.select(*CASE_KEY, "best.*", utc_date("ts_a").alias("encounter_date"))
