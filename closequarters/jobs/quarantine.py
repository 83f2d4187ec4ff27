"""Validate raw reports and quarantine invalid ones with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct, when

from closequarters.functions.cells import parse_mmsi
from closequarters.operators.cleaning import ACCEPTED, validation_status, cast_reports
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.store import Store

QUARANTINE = "quarantine"


def validate_and_route_reports(
    store: Store, reports: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Write each report, unchanged and with its ``verdict``, to ``accepted`` or ``quarantine``.

    Both tables are written in a single pass, so every row ends up in exactly one of them.
    """
    with_raw_values = reports.withColumn("cells", struct(*reports.columns))
    typed = cast_reports(with_raw_values, settings, keep=["cells"])
    validated = typed.select("cells.*", validation_status(settings).alias("verdict"))
    target_table = when(col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE)
    with store.update() as txn:
        txn.replace_each(
            [ACCEPTED, QUARANTINE], validated.withColumn("table", target_table)
        )


def count_by_verdict(store: Store) -> DataFrame:
    """Count stored reports and distinct MMSIs per source file and verdict."""
    reports = store.read(ACCEPTED).unionByName(store.read(QUARANTINE))
    return reports.groupBy("source_file", "verdict").agg(
        count("*").alias("reports"), count_distinct(parse_mmsi("mmsi")).alias("vessels")
    )
