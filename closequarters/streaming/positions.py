"""Streaming jobs for positions: deduplicated fixes, latest vessel states and traffic per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import utc_date
from closequarters.jobs.history import (
    FIXES,
    stage_new_fixes,
    read_time_spans,
    read_fixes_in_changed_minutes,
)
from closequarters.operators.areas import join_area_circles
from closequarters.operators.cleaning import (
    FIX_COLUMNS,
    apply_overrides,
    get_located_reports,
    get_valid_fixes,
)
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import to_instant_spans
from closequarters.operators.vessels import get_latest_fixes
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage
from closequarters.sources.store import Transaction
from closequarters.streaming.feed import WATERMARK_DELAY, build_store_writer, is_on_time

UNTIMELY = "untimely"
VESSELS = "vessels"
VESSEL_WINDOWS = "vessel_windows"
WINDOWS = "windows"


def clean_fixes(
    reports: DataFrame,
    path: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Append deduplicated on-time fixes to ``fixes`` and quarantine the rest in ``untimely``."""
    columns = [name for name in FIX_COLUMNS if name != "heading_raw"] + ["report_date"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_fixes = stage_new_fixes(
            get_valid_fixes(batch, overrides, settings, keep=["file_date"])
        )
        on_time = new_fixes.filter(is_on_time()).select(*columns)
        stored = read_fixes_in_changed_minutes(txn, on_time).selectExpr(
            *columns, "true AS is_stored"
        )
        # One groupBy drops both duplicates and stored fixes; a set difference needs two shuffles.
        combined = on_time.selectExpr("*", "false AS is_stored").union(stored)
        deduplicated = combined.groupBy(*columns).agg(
            F.max("is_stored").alias("is_stored")
        )
        to_insert = deduplicated.filter("NOT is_stored").select(*columns)
        txn.append(FIXES, to_insert, "report_date", gather=False)
        txn.append(UNTIMELY, new_fixes.filter(~is_on_time()), "file_date")

    return build_store_writer(reports, path, process_batch)


def vessel_states(
    reports: DataFrame,
    path: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Upsert the latest fix per vessel into ``vessels``, with no limit on report lateness."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updates = stage(batch, VESSELS, txn.spark)
        txn.upsert(
            VESSELS, apply_overrides(updates, overrides), ["mmsi"], stale=updates
        )

    return build_store_writer(
        get_latest_fixes(get_valid_fixes(reports, None, settings)), path, process_batch
    )


def area_traffic(
    reports: DataFrame,
    path: str,
    areas: DataFrame,
    settings: Settings = DEFAULTS,
    window_s: int = 1_200,
    slide_s: int = 600,
) -> DataStreamWriter:
    """Maintain sliding-window traffic aggregates for each circular area in ``windows``.

    State is keyed by vessel and window, which avoids skew from busy areas and makes the distinct
    vessel count exact. Files must arrive in date order, as the watermark evicts older state.
    """
    on_time = get_located_reports(reports, settings, keep=["file_date"]).filter(
        is_on_time()
    )
    sliding_window = window("ts", f"{window_s} seconds", f"{slide_s} seconds")
    vessel_windows = (
        join_area_circles(on_time.select("mmsi", "ts", "lat", "lon", "sog"), areas)
        .withWatermark("ts", WATERMARK_DELAY)
        .groupBy("area_id", sliding_window, "mmsi")
        .agg(
            count("*").alias("reports"),
            F.sum("sog").alias("sog"),
            F.max("sog").alias("max_sog"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_date": utc_date("window.start"),
            }
        )
        .drop("window")
    )
    key = ["area_id", "window_start"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updates = stage(batch, VESSEL_WINDOWS, txn.spark)
        txn.upsert(
            VESSEL_WINDOWS, updates, [*key, "mmsi"], "window_date", stale=updates
        )
        spans = to_instant_spans(updates, "window_start")
        stored = read_time_spans(txn, VESSEL_WINDOWS, spans, "window_start")
        totals = (
            lookup_join(stored, updates.select(*key).distinct(), key, "left_semi")
            .groupBy(*key, "window_date")
            .agg(
                F.sum("reports").alias("reports"),
                count("*").alias("vessels"),
                (F.sum("sog") / F.sum("reports")).alias("mean_sog"),
                F.max("max_sog").alias("max_sog"),
            )
        )
        txn.upsert(WINDOWS, totals, key, "window_date", stale=updates)

    return build_store_writer(vessel_windows, path, process_batch)
