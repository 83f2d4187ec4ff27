"""Incrementally load cleaned fixes and their course deltas as deliveries arrive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from closequarters.jobs.deliveries import load_new_deliveries
from closequarters.jobs.history import (
    FIXES,
    VESSEL_SECOND_KEY,
    resequence_fixes,
    stage_new_fixes,
)
from closequarters.operators.cleaning import get_valid_fixes
from closequarters.operators.copies import get_copies_upper_bound
from closequarters.operators.sequencing import expand_sequenced_fixes
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.store import Store, Transaction


def load_fixes(
    store: Store,
    reports: DataFrame,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Merge the new deliveries in ``reports`` into the ``fixes`` table and return their dates."""
    merge_fn = partial(merge_fixes, overrides=overrides, settings=settings)
    return load_new_deliveries(store, reports, merge_fn)


def merge_fixes(
    update: Transaction,
    reports: DataFrame,
    overrides: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Upsert the fixes in ``reports``, recompute affected deltas and return all fixes written."""
    new_fixes = stage_new_fixes(
        get_valid_fixes(reports, overrides, settings, keep=["file_date"])
    )
    sequenced, stale_keys = resequence_fixes(update, new_fixes)
    expanded = expand_sequenced_fixes(
        sequenced, get_copies_upper_bound(sequenced), keep=["file_date", "report_date"]
    )
    update.upsert(
        FIXES,
        expanded,
        VESSEL_SECOND_KEY,
        "report_date",
        stale=stale_keys,
        gather=False,
    )
    return sequenced


def compute_daily_counts(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Count stored fixes, late-arriving fixes and sharp turns per date and vessel."""
    return (
        store.read(FIXES)
        .groupBy("report_date", "mmsi")
        .agg(
            count("*").alias("fixes"),
            count_if(col("file_date") > col("report_date")).alias("late_fixes"),
            count_if(col("cog_delta") >= settings.sharp_turn_deg).alias("sharp_turns"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
