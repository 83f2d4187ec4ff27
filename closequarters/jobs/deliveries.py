"""Load each delivery (reports sharing a source file and ``file_date``) exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import scratch_scope, stage
from closequarters.sources.store import Store, Transaction, collect_distinct_dates

DELIVERIES = "deliveries"


def get_loaded_deliveries(store: Store) -> DataFrame:
    """Return the ``file_date`` and ``source_file`` of each delivery already loaded."""
    return store.read(DELIVERIES).select("delivery.*")


def load_new_deliveries(
    store: Store,
    reports: DataFrame,
    merge_fn: Callable[[Transaction, DataFrame], object],
) -> list[date]:
    """Pass the unprocessed deliveries in ``reports`` to ``merge_fn`` and return their dates.

    Deliveries are marked as loaded in the same commit as the writes made by ``merge_fn``. More
    files may arrive for a date at any time.
    """
    delivery_key = struct("file_date", "source_file").alias("delivery")
    incoming = reports.select(delivery_key).distinct()
    with scratch_scope():
        pending = stage(
            incoming.subtract(store.read(DELIVERIES, like=incoming)), DELIVERIES
        )
        if store.version and pending.isEmpty():
            return []
        dates = collect_distinct_dates(pending, "delivery.file_date")
        candidates = reports.filter(col("file_date").isin(dates) | isnull("file_date"))
        new_reports = lookup_join(
            candidates.select("*", delivery_key), pending, ["delivery"], "left_semi"
        )
        with store.update() as update:
            update.append(DELIVERIES, pending)
            merge_fn(update, new_reports.drop("delivery"))
    return dates
