"""Streaming jobs for individual vessel tracks: sharp turns, reporting gaps and voyages.

A late fix can invalidate a turn, fill a gap or merge two voyages, so these tables are corrected
with upserts and always match a batch run over the on-time reports received so far.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from closequarters.jobs.history import (
    FIXES,
    VESSEL_SECOND_KEY,
    SegmentChanges,
    merge_track_segments,
    resequence_fixes,
    stage_new_fixes,
)
from closequarters.operators.movements import VOYAGE_GAP_S
from closequarters.operators.points import MAX_STEP_S, POINT_FIELDS
from closequarters.operators.spans import Measures, chain, to_instant_spans, sessionise
from closequarters.operators.traffic import UNDER_WAY_SOG
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.store import Transaction
from closequarters.streaming.feed import build_store_writer, extract_on_time_fixes

TURN_ALERTS = "turn_alerts"
SILENCE_ALERTS = "silence_alerts"
REPORTING_SESSIONS = "heard_spells"
VOYAGES = "voyages"


def turn_alerts(
    reports: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain one row in ``turn_alerts`` per vessel and second with a sharp course change."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_fixes = stage_new_fixes(extract_on_time_fixes(batch, None, settings))
        # Fixes that tie on these columns have the same course, so their order affects no delta.
        motion = new_fixes.select("mmsi", *POINT_FIELDS, "report_date")
        resequenced, stale_keys = resequence_fixes(txn, motion)
        txn.append(FIXES, new_fixes, "report_date", gather=False)
        alerts = (
            resequenced.filter(col("cog_delta") >= settings.sharp_turn_deg)
            .groupBy(*VESSEL_SECOND_KEY, "report_date")
            .agg(F.max("cog_delta").alias("turn_deg"))
        )
        txn.upsert(
            TURN_ALERTS, alerts, VESSEL_SECOND_KEY, "report_date", stale=stale_keys
        )

    return build_store_writer(reports, path, process_batch)


def voyages(
    reports: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    gap_s: int = VOYAGE_GAP_S,
) -> DataStreamWriter:
    """Maintain one row per completed or ongoing voyage in ``voyages``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        fixes = extract_on_time_fixes(batch, None, settings).selectExpr(
            "mmsi", "ts", "1L AS fixes", "sog AS max_sog"
        )
        _merge_sessions(txn, VOYAGES, fixes, gap_s, {"fixes": F.sum, "max_sog": F.max})

    return build_store_writer(reports, path, process_batch)


def silence_alerts(
    reports: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    silence_s: int = MAX_STEP_S,
) -> DataStreamWriter:
    """Record in ``silence_alerts`` when a moving vessel stops reporting and when it resumes.

    Timeouts use the latest event time of any vessel, so a replay gives the same alerts as a live run.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        fixes = extract_on_time_fixes(batch, None, settings).selectExpr(
            "mmsi", "ts", "struct(ts, sog) AS last"
        )
        changes = _merge_sessions(
            txn, REPORTING_SESSIONS, fixes, silence_s, {"last": F.max}
        )
        previous_clock_s = txn.progress.get("clock_s")
        max_event_time_s = greatest(
            F.max(unix_seconds("end_ts")), lit(previous_clock_s)
        )
        current_clock_s = txn.progress["clock_s"] = changes.pieces.agg(
            max_event_time_s
        ).first()[0]

        def is_timed_out(clock_s: int | None) -> Column:
            return col("end_ts") < timestamp_seconds(
                lit(clock_s).cast("long") - silence_s
            )

        def to_alerts(sessions: DataFrame) -> DataFrame:
            moving = sessions.filter(col("last.sog") >= UNDER_WAY_SOG)
            return moving.filter(is_timed_out(current_clock_s)).selectExpr(
                "mmsi",
                "end_ts AS last_ts",
                "last.sog AS last_sog",
                "resumed_ts",
                "resumed_date",
            )

        open_sessions = txn.read(REPORTING_SESSIONS, [None]).filter(
            ~is_timed_out(previous_clock_s)
        )
        alerts = to_alerts(changes.added).union(to_alerts(open_sessions)).distinct()
        stale = to_alerts(changes.withdrawn)
        txn.upsert(SILENCE_ALERTS, alerts, ["mmsi", "last_ts"], "resumed_date", stale)

    return build_store_writer(reports, path, process_batch)


def _merge_sessions(
    txn: Transaction, table: str, fixes: DataFrame, gap_s: int, measures: Measures
) -> SegmentChanges:
    """Sessionise the fixes by vessel and merge them with the sessions stored in ``table``."""
    new_sessions = sessionise(to_instant_spans(fixes), ["mmsi"], gap_s, measures)
    merge = partial(chain, keys=["mmsi"], gap_s=gap_s, measures=measures)
    return merge_track_segments(txn, table, new_sessions, merge)
