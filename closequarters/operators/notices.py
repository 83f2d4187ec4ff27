"""Reconstruct crew-reported incidents and validate encounter detection against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from closequarters.functions.clock import time_bucket
from closequarters.functions.columns import sum_if
from closequarters.operators.cleaning import stage_fixes
from closequarters.operators.detection import (
    CASE_KEY,
    VESSEL_PAIR,
    pair_fixes,
    pair_filters,
    count_passed_filters,
    explode_vessel_pairs,
)
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.reconstruction import APPROACH_COLUMNS, Reconstruction
from closequarters.settings import DEFAULTS, Settings

_EVENT_KEY = (*VESSEL_PAIR, "occurred_at")


def with_vessel_pair(notices: DataFrame) -> DataFrame:
    """Add ``mmsi_a``, ``mmsi_b`` and ``complete`` (has two distinct vessels and a timestamp)."""
    return notices.selectExpr(
        "*",
        "least(reporter_mmsi, other_mmsi) AS mmsi_a",
        "greatest(reporter_mmsi, other_mmsi) AS mmsi_b",
        "occurred_at IS NOT NULL AND (reporter_mmsi != other_mmsi) IS TRUE AS complete",
    )


def reconstruct_notices(
    notices: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closest approach for each notice, or the reason it cannot be reconstructed."""
    truncated_ts = timestamp_seconds(unix_seconds("occurred_at"))
    keyed_notices = with_vessel_pair(notices).withColumn("ts_a", truncated_ts)
    cases = keyed_notices.filter("complete").select(*CASE_KEY).distinct()
    is_complete = col("complete")
    verdict = (
        when(~is_complete, "incomplete")
        .when(col("refinable"), "reconstructed")
        .otherwise("too_few_fixes")
    )
    counts = [
        when(is_complete, coalesce(c, lit(0))).alias(c) for c in ("fixes_a", "fixes_b")
    ]
    reconstructed = keyed_notices.join(
        Reconstruction.from_fleet(cases, fixes, settings).closest_ticks(),
        list(CASE_KEY),
        "left",
    )
    return reconstructed.select(
        "notice_id", verdict.alias("verdict"), *counts, *APPROACH_COLUMNS
    )


def check_detection(
    notices: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each complete notice's encounter count, or the filter that rejected its last pair."""
    settings.require_shared_buckets("checking notices")
    complete_notices = with_vessel_pair(notices).filter("complete")
    events = complete_notices.select(*_EVENT_KEY).distinct()
    half_window_s = settings.half_window_s
    padded_s = half_window_s + settings.bucket_s
    padded_windows = TimeWindows(
        explode_vessel_pairs(events), "occurred_at", padded_s, padded_s
    )
    candidate_fixes = stage_fixes(padded_windows.narrow(fixes))

    # Aggregate by time bucket to check whether the vessels share one, without generating pairs.
    in_window = (
        F.abs(unix_micros("ts") - unix_micros("occurred_at"))
        <= half_window_s * 1_000_000
    )
    bucket_overlap = (
        padded_windows.join(candidate_fixes.select("mmsi", "ts").distinct())
        .filter((col("side") == "b") | in_window)
        .groupBy(*_EVENT_KEY, time_bucket("ts", settings.bucket_s))
        .agg((F.min("mmsi") != F.max("mmsi")).alias("shared"))
        .groupBy(*_EVENT_KEY)
        .agg(F.max("shared").alias("simultaneous"))
    )

    filter_names = list(pair_filters(settings))
    is_encounter = col("passed") == len(filter_names)
    pair_stats = (
        pair_fixes(candidate_fixes, settings)
        .groupBy(
            *VESSEL_PAIR,
            col("ts_a").alias("ts"),
            count_passed_filters(settings).alias("passed"),
        )
        .agg(F.sum("copies").alias("copies"), F.min("sep_m").alias("sep_m"))
    )
    event_stats = (
        TimeWindows(events, "occurred_at", half_window_s, half_window_s, VESSEL_PAIR)
        .join(pair_stats)
        .groupBy(*_EVENT_KEY)
        .agg(
            F.max("passed").alias("passed"),
            sum_if(is_encounter, "copies").alias("encounters"),
            F.min(when(is_encounter, col("sep_m"))).alias("min_sep_m"),
        )
    )
    failed_filter = (
        when(col("passed").isNotNull(), get(lit(filter_names), "passed"))
        .when(col("simultaneous"), "band")
        .otherwise("minute")
    )
    results = complete_notices.join(bucket_overlap, list(_EVENT_KEY), "left").join(
        event_stats, list(_EVENT_KEY), "left"
    )
    return results.select(
        "notice_id",
        "outcome",
        failed_filter.alias("lost_at"),
        coalesce("encounters", lit(0)).alias("encounters"),
        "min_sep_m",
    )
