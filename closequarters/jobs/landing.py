"""Ingest each daily CSV file into a raw table exactly once, tracking files in a ledger."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    format_string,
    raise_error,
    regexp_extract,
)

from closequarters.sources.daily_files import (
    DAILY_FILE_PATTERN,
    DailyFile,
    inspect_files,
    read_files,
)
from closequarters.sources.folders import Folder
from closequarters.sources.store import Store, Transaction

RAW_REPORTS = "raw_reports"
LEDGER = "ledger"

_LEDGER_COLUMNS = ("file_name", "verdict", "landed_rows", "type_title")


def land_files(
    store: Store,
    input_dir: str,
    pattern: str = DAILY_FILE_PATTERN,
    on_landed: Callable[[Transaction, DataFrame], None] | None = None,
) -> DataFrame:
    """Append files in ``input_dir`` not yet in the ledger to the raw table; return the ledger.

    The new rows, their ledger entries and any writes by the ``on_landed`` callback are committed
    in one transaction. Files must be fully written before they appear in the folder.
    """
    spark = store.spark
    folder = Folder(store.spark, input_dir)
    all_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(folder.file_names(), "string")})
    )
    new_files = all_files.join(
        store.read(LEDGER, like=all_files), "file_name", "left_anti"
    )
    names = sorted(name for (name,) in new_files.collect())
    if names or not store.has(LEDGER):
        files = inspect_files(spark, folder, names, pattern)
        entries = spark.createDataFrame(
            [_build_ledger_entry(file) for file in files],
            "file_name string, verdict string, type_title string",
        )
        with store.update() as txn:
            txn.append(RAW_REPORTS, read_files(spark, folder, files))
            landed = txn.read_written(RAW_REPORTS)
            counts = landed.groupBy("file_name").agg(count("*").alias("landed_rows"))
            entries_with_counts = entries.join(counts, "file_name", "left").fillna(0)
            txn.append(LEDGER, entries_with_counts.select(*_LEDGER_COLUMNS))
            if on_landed:
                on_landed(txn, landed.withColumn("file_date", _date_from_file_name()))
    return store.read(LEDGER)


def read_landed_reports(store: Store) -> DataFrame:
    """Read the raw table as ``position_reports``, taking delivery dates from the file names."""
    missing_date_error = raise_error(
        format_string("no yyyy-MM-dd date in the name %s", "file_name")
    )
    reports = store.read(RAW_REPORTS).withColumn(
        "file_date", coalesce(_date_from_file_name(), missing_date_error)
    )
    return reports.withColumnRenamed("file_name", "source_file")


def _date_from_file_name() -> Column:
    return regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")


def _build_ledger_entry(file: DailyFile) -> tuple[str, str, str | None]:
    if file.readable:
        return file.name, "landed", file.title_of("ship_type")
    return file.name, "skipped" if file.titles is None else "refused", None
