"""Incrementally maintain each vessel's latest name, type and length as deliveries arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from closequarters.jobs.deliveries import load_new_deliveries
from closequarters.jobs.history import filter_by_vessels
from closequarters.operators.vessels import (
    directory,
    build_directory_entries,
    merge_entries,
)
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage
from closequarters.sources.store import Store, Transaction

DIRECTORY = "directory"


def update_directory(
    store: Store, reports: DataFrame, settings: Settings = DEFAULTS
) -> list[date]:
    """Upsert new deliveries, in any order, into the directory and return their dates."""

    def merge(txn: Transaction, new_reports: DataFrame) -> None:
        entries = stage(build_directory_entries(new_reports, settings), DIRECTORY)
        existing = filter_by_vessels(txn.read(DIRECTORY, like=entries), entries)
        txn.upsert(
            DIRECTORY,
            merge_entries(existing.unionByName(entries)),
            ["mmsi"],
            stale=existing,
        )

    return load_new_deliveries(store, reports, merge)


def read_directory(store: Store) -> DataFrame:
    """Return each vessel's latest attributes, first and last timestamps, and report count."""
    return directory(store.read(DIRECTORY))
