"""The report stream source and an exactly-once micro-batch sink for stores.

Jobs whose state is an aggregate keep it in Spark's state store. Jobs that would need days of raw
fixes as state use a date-partitioned table instead, where a hot key is spread over many tasks and
a batch reads back only the time ranges that it affects. All tables are append-only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import DataStreamWriter

from closequarters.functions.clock import utc_date
from closequarters.operators.cleaning import get_valid_fixes
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.store import Store, Transaction
from closequarters.sources.tables import SCHEMAS

MAX_DAYS_LATE = 2

# If files arrive in date order, no on-time report lags the latest event time by more than this.
WATERMARK_DELAY = f"{MAX_DAYS_LATE + 1} days"


def read_report_stream(
    spark: SparkSession, input_dir: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Stream raw reports from the Parquet files in ``input_dir``, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS["position_reports"])
    return reader.options(**(options or {})).parquet(input_dir)


def is_on_time() -> Column:
    """Check that a parsed report is dated 0 to ``MAX_DAYS_LATE`` days before its ``file_date``."""
    return datediff("file_date", utc_date("ts")).between(0, MAX_DAYS_LATE)


def extract_on_time_fixes(
    reports: DataFrame,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the valid fixes from reports that arrived on time."""
    fixes = get_valid_fixes(reports, overrides, settings, keep=["file_date"])
    return fixes.filter(is_on_time()).drop("file_date")


def build_store_writer(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that applies ``process_batch`` to the store at ``path`` once per micro-batch.

    The batch id is committed with the tables, so a batch that Spark replays after a restart is
    skipped. The stream's checkpoint is stored in the same folder. The store uses the caller's
    session, because a stateful stream disables adaptive query execution in its own.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(stream_df.sparkSession, path)
        if batch_id <= store.progress.get("batch", -1):
            # The tables are ahead of the checkpoint. Stateful operators must still process the rows.
            batch.write.format("noop").mode("append").save()
            return
        with store.update(batch=batch_id) as txn:
            process_batch(txn, batch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{path}/_checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
