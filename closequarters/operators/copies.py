"""Represent duplicate rows as a single row with a ``copies`` count.

Receivers duplicate reports, and a stuck feed can repeat one report indefinitely. Counting
duplicates before the first shuffle keeps them out of every sort and join; they are expanded again
only for results that list each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from closequarters.operators.skew import get_max_if_above

COPIES_PER_TASK = 100_000


def row_weight(df: DataFrame) -> Column:
    """Return the number of reports per row: ``copies``, or 1 if duplicates are not collapsed."""
    return col("copies") if "copies" in df.columns else lit(1)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def get_copies_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on ``copies`` in a staged DataFrame, for ``expand_duplicates``."""
    return get_max_if_above(df, "copies", COPIES_PER_TASK) or COPIES_PER_TASK


def expand_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    ``max_copies`` is an upper bound on ``copies``. Rows with more than ``COPIES_PER_TASK`` copies
    are split into chunks, and only those rows are shuffled.
    """
    copies = col("copies")
    chunks = df.withColumn("first_copy", lit(0).cast("long"))
    if max_copies > COPIES_PER_TASK:
        chunk_starts = explode(sequence(lit(0), copies - 1, lit(COPIES_PER_TASK)))
        skewed = df.filter(copies > COPIES_PER_TASK).withColumn(
            "first_copy", chunk_starts
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows into one task.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = skewed.repartition(num_partitions, *skewed.columns)
        chunks = chunks.filter(copies <= COPIES_PER_TASK).unionByName(repartitioned)
    last_copy = least(col("first_copy") + COPIES_PER_TASK, copies) - 1
    expanded = chunks.withColumn("copy", explode(sequence("first_copy", last_copy)))
    return expanded.drop("first_copy", "copies")
