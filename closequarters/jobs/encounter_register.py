"""Incrementally update the encounter register, which has one row per vessel pair and minute."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from closequarters.functions.clock import utc_date
from closequarters.jobs.deliveries import load_new_deliveries
from closequarters.jobs.fix_load import merge_fixes
from closequarters.jobs.history import recompute_encounters, require_minute_pairing
from closequarters.operators.detection import flag_turns
from closequarters.operators.passes import PAIR_MINUTE_KEY, group_by_pair_and_minute
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.store import Store, Transaction

REGISTER = "register"


def update_register(
    store: Store,
    reports: DataFrame,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Merge the new deliveries in ``reports`` into the register and return their dates.

    Only minutes with a new or updated fix are recomputed, using all stored fixes in those minutes.
    """
    require_minute_pairing(settings)

    def merge_batch(update: Transaction, new_reports: DataFrame) -> None:
        changed_fixes = merge_fixes(update, new_reports, overrides, settings)
        encounters = flag_turns(
            recompute_encounters(update, changed_fixes, settings), settings
        )
        arrival_date = greatest("file_date_a", "file_date_b")
        entries = group_by_pair_and_minute(encounters).agg(
            F.sum("copies").alias("encounters"),
            F.min("sep_m").alias("min_sep_m"),
            F.max("cog_anomaly_detected").alias("sharp_turn"),
            F.min(arrival_date).alias("first_known"),
            F.max(arrival_date).alias("last_known"),
        )
        entries_with_date = entries.withColumn("encounter_date", utc_date("minute_ts"))
        update.upsert(REGISTER, entries_with_date, PAIR_MINUTE_KEY, "encounter_date")

    return load_new_deliveries(store, reports, merge_batch)
