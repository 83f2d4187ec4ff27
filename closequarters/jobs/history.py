"""Find the stored rows affected by new fixes, so the cost of a run scales with the new data.

Fixes are partitioned by ``report_date`` (the UTC event date, not the arrival date) and sorted by
time. Reads filter on literal time ranges, which are pushed down to the Parquet scan. Context outside
those ranges, such as a vessel's previous fix, comes from small tables of track segments.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, unix_seconds

from closequarters.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    truncate_to_minute,
    add_seconds,
    time_bucket,
    utc_date,
)
from closequarters.functions.vessels import is_encounter_eligible
from closequarters.operators.cleaning import (
    FIX_COLUMNS,
    stage_fixes,
    sample_for_partitioning,
)
from closequarters.operators.detection import match_encounters
from closequarters.operators.reconstruction import (
    APPROACH_COLUMNS,
    Reconstruction,
    build_case_windows,
)
from closequarters.operators.sequencing import deduplicate_if_skewed, sequence_fixes
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import (
    to_centred_spans,
    merge_spans_by_key,
    to_instant_spans,
    with_session_bucket,
)
from closequarters.settings import Settings
from closequarters.sources.scratch import stage
from closequarters.sources.store import Snapshot, Transaction

FIXES = "fixes"
TRACK_HOURS = "track_hours"
VESSEL_SECOND_KEY = ("mmsi", "ts")

# Above this limit, time ranges are merged across their shortest gaps to keep the filter cheap.
MAX_RANGES = 32

_EPOCH = date(1970, 1, 1)


def stage_new_fixes(fixes: DataFrame) -> DataFrame:
    """Add ``report_date`` to new fixes and stage them, so they are parsed only once.

    Sorting clusters each vessel's fixes, which improves compression here and in later shuffles.
    """
    fixes_with_date = fixes.withColumn("report_date", utc_date("ts"))
    return stage(fixes_with_date.sortWithinPartitions(*VESSEL_SECOND_KEY), "arrivals")


def require_minute_pairing(settings: Settings) -> None:
    """Raise unless paired fixes always share a clock minute, as ``recompute_encounters`` assumes."""
    if settings.across_buckets or MINUTE_S % settings.bucket_s:
        raise ValueError(
            "incremental detection needs time buckets that divide the clock minute"
        )


def read_time_spans(
    store: Snapshot,
    table: str,
    spans: DataFrame,
    ts_col: str = "ts",
    like: DataFrame | None = None,
) -> DataFrame:
    """Read a superset of the rows whose ``ts_col`` falls within ``spans``.

    The table must be partitioned by the date of ``ts_col``.
    """
    epoch_days = {day: (day - _EPOCH).days for day in store.dates(table)}
    ranges = _collect_time_ranges(spans) if epoch_days else []
    dates = [
        day
        for day, epoch_day in epoch_days.items()
        if any(start // DAY_S <= epoch_day <= end // DAY_S for start, end in ranges)
    ]
    predicates = [
        f"{ts_col} >= timestamp_seconds({start}) AND {ts_col} <= timestamp_seconds({end})"
        for start, end in ranges
    ]
    return store.read(table, dates, like).filter(" OR ".join(["false", *predicates]))


def read_fixes_in_changed_minutes(
    store: Snapshot, changed_fixes: DataFrame
) -> DataFrame:
    """Read the stored fixes for every minute that appears in ``changed_fixes``."""
    minute = truncate_to_minute("ts").alias("start_ts")
    minutes = stage(changed_fixes.select(minute).distinct(), "minutes")
    spans = minutes.withColumn("end_ts", add_seconds("start_ts", MINUTE_S - 1))
    stored = read_time_spans(store, FIXES, spans, like=changed_fixes).select(
        "*", minute
    )
    return lookup_join(stored, minutes, ["start_ts"], "left_semi").drop("start_ts")


def filter_by_vessels(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Filter ``stored`` to the vessels that appear in ``changed``."""
    return lookup_join(stored, changed.select("mmsi").distinct(), ["mmsi"], "left_semi")


def recompute_encounters(
    store: Snapshot, changed_fixes: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute all encounters, existing and new, in minutes where an eligible fix changed."""
    is_eligible = is_encounter_eligible("vessel_type")
    candidates = read_fixes_in_changed_minutes(
        store, changed_fixes.filter(is_eligible)
    ).filter(is_eligible)
    unused_columns = ("cog", "prev_cog", "heading_raw", "nav_status", "report_date")
    return match_encounters(
        stage_fixes(
            candidates.drop(*unused_columns), sample_for_partitioning(candidates)
        ),
        settings,
    )


def rebuild_cases(store: Snapshot, cases: DataFrame, settings: Settings) -> DataFrame:
    """Add closest-approach and braking metrics to the staged ``cases``, using the stored fixes."""
    stored = read_time_spans(
        store, FIXES, to_centred_spans(cases, "ts_a", settings.half_window_s)
    )
    window_fixes = (
        build_case_windows(cases, settings).narrow(stored).select(*FIX_COLUMNS)
    )
    staged_fixes = stage_fixes(window_fixes, sample_for_partitioning(window_fixes))
    outcomes = Reconstruction(cases, sequence_fixes(staged_fixes), settings).outcomes()
    braking_columns = ["min_sog_delta_a", "min_sog_delta_b"]
    return outcomes.select(
        *cases.columns, "refinable", *APPROACH_COLUMNS, *braking_columns
    )


class SegmentChanges(NamedTuple):
    """Result of a track segment merge.

    ``pieces`` holds the affected vessels' recent segments after the merge, ``added`` the subset
    that was inserted, and ``withdrawn`` the segments that were deleted.
    """

    pieces: DataFrame
    added: DataFrame
    withdrawn: DataFrame


def merge_track_segments(
    update: Transaction,
    table: str,
    new_segments: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> SegmentChanges:
    """Merge ``new_segments`` with the same vessels' stored segments using ``merge_fn``.

    Segments are partitioned by the start date of the vessel's next segment, with the latest one in
    the null partition. A fix cannot change a segment whose successor started before that fix, so
    older partitions are pruned. Only changed segments are written.
    """
    new_segments = stage(new_segments, "pieces")
    bounds = new_segments.agg(F.min(utc_date("start_ts")), F.min("mmsi"), F.max("mmsi"))
    min_date, *mmsi_range = bounds.first()
    dates = [
        None,
        *(day for day in update.dates(table) if min_date and day >= min_date),
    ]

    def with_next_start(segments: DataFrame) -> DataFrame:
        next_start = lead("start_ts").over(
            Window.partitionBy("mmsi").orderBy("start_ts")
        )
        return segments.withColumns(
            {"resumed_ts": next_start, "resumed_date": utc_date(next_start)}
        )

    recent = update.read(table, dates, with_next_start(new_segments)).filter(
        col("mmsi").between(*mmsi_range)
    )
    existing = stage(filter_by_vessels(recent, new_segments), "known-pieces")
    merged = with_next_start(
        merge_fn(existing.select(*new_segments.columns).union(new_segments))
    )
    columns = merged.columns
    combined = existing.selectExpr(*columns, "false AS is_now").union(
        merged.selectExpr("*", "true")
    )
    change_flags = F.max("is_now").alias("is_now"), F.min("is_now").alias("is_added")
    diff = stage(combined.groupBy(*columns).agg(*change_flags), table)
    predicates = "is_now", "is_added", "NOT is_now"
    changes = SegmentChanges(
        *(diff.filter(predicate).select(*columns) for predicate in predicates)
    )
    update.upsert(
        table, changes.added, ["mmsi", "start_ts"], "resumed_date", changes.withdrawn
    )
    return changes


def resequence_fixes(
    update: Transaction, new_fixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sequenced new and affected fixes, and the stale keys to overwrite.

    A stored ``(mmsi, ts)`` key is stale if it receives a new fix or directly follows one, regardless
    of the time gap. All fixes for a stale key are returned. ``new_fixes`` must not be stored yet.
    """
    fixes = deduplicate_if_skewed(_with_adjacent_fixes(update, new_fixes))
    sequenced = sequence_fixes(fixes, by=["piece"]).filter("is_new IS NOT NULL")
    sequenced = stage(
        sequenced.drop("piece", "fix_id", "prev_sog", "ordinal"), "resequenced"
    )
    incoming = sequenced.filter("is_new")
    existing = sequenced.filter("NOT is_new")
    candidates = existing.selectExpr(
        *VESSEL_SECOND_KEY, "report_date", "explode(array(ts, prev_ts)) AS near_ts"
    )
    stale_keys = candidates.distinct().join(
        incoming.selectExpr("mmsi", "ts AS near_ts").distinct(),
        ["mmsi", "near_ts"],
        "left_semi",
    )
    stale_keys = stage(stale_keys.drop("near_ts").distinct(), "reopened")
    return (
        incoming.unionByName(
            lookup_join(existing, stale_keys, stale_keys.columns, "left_semi")
        ),
        stale_keys,
    )


def _with_adjacent_fixes(update: Transaction, new_fixes: DataFrame) -> DataFrame:
    """Union ``new_fixes`` with the stored fixes needed to resequence them.

    These are the vessel's fixes in the same hours and at the first timestamp of its next hour with
    data. Each hour bucket (``piece``) also gets the vessel's preceding fix, with a null ``is_new``.
    """

    def merge_by_hour(segments: DataFrame) -> DataFrame:
        return merge_spans_by_key(
            with_session_bucket(segments, HOUR_S), hour_key, {"last": F.max}
        ).drop("piece")

    hour_key = ["mmsi", "piece"]
    hour_bucket = time_bucket("ts", HOUR_S).alias("piece")
    incoming = new_fixes.select("*", hour_bucket, lit(True).alias("is_new"))
    fix_spans = to_instant_spans(
        incoming.selectExpr("mmsi", "ts", "struct(ts, lat, lon, sog, cog) AS last")
    )
    prev_hour = lag(struct("last", "is_new")).over(
        Window.partitionBy("mmsi").orderBy("piece")
    )
    affected_hours = (
        with_session_bucket(
            merge_track_segments(
                update, TRACK_HOURS, merge_by_hour(fix_spans), merge_by_hour
            ).pieces,
            HOUR_S,
        )
        .join(incoming.select(*hour_key, "is_new").distinct(), hour_key, "left")
        .withColumn("before", prev_hour)
        .filter("is_new OR before.is_new")
        .selectExpr(
            *hour_key,
            "before.last",
            "start_ts",
            "if(is_new, end_ts, start_ts) AS end_ts",
        )
    )
    affected_hours = stage(affected_hours, "reopened-hours")
    stored = read_time_spans(update, FIXES, affected_hours, like=new_fixes).select(
        *new_fixes.columns, hour_bucket
    )
    existing = lookup_join(
        stored, affected_hours.select(*hour_key, "end_ts"), hour_key, "inner"
    ).filter("ts <= end_ts")
    existing = stage(existing.drop("end_ts"), "reopened-fixes")
    combined = incoming.unionByName(existing.withColumn("is_new", lit(False)))
    preceding_fixes = affected_hours.filter("last IS NOT NULL").select(
        *hour_key, "last.*"
    )
    return combined.unionByName(preceding_fixes, allowMissingColumns=True)


def _collect_time_ranges(spans: DataFrame) -> list[tuple[int, int]]:
    """Return epoch-second ranges covering ``spans``, collecting one row per hour to the driver."""
    hourly_spans = merge_spans_by_key(with_session_bucket(spans, HOUR_S), ["piece"], {})
    intervals = sorted(
        hourly_spans.select(unix_seconds("start_ts"), unix_seconds("end_ts")).collect()
    )
    if not intervals:
        return []
    gaps, max_end = [], intervals[0][1]
    for start, end in intervals:
        gaps += [(max_end, start)] if start > max_end + 1 else []
        max_end = max(max_end, end)
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    boundaries = [
        intervals[0][0],
        *(boundary for gap in sorted(largest_gaps) for boundary in gap),
        max_end,
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
