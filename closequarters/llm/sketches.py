"""Mergeable quantile sketches, stored as DataFrames of ``bucket`` and ``count`` per group.

Buckets widen geometrically, so every quantile is within ``RELATIVE_ERROR`` of the true one, and a
sketch of values from 1e-9 to 1e9 has about 2,000 rows at most. Merging adds counts, which makes
the result independent of row order and partitioning. See Masson, Rim and Lee, "DDSketch",
VLDB 2019.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, value_column: str, group_columns: Sequence[str]) -> DataFrame:
    """Sketch a non-negative column per group. Nulls are skipped; zeros go in the null bucket."""
    bucket = ceil(log(_BUCKET_GROWTH_FACTOR, value_column)).alias("bucket")
    return df.filter(isnotnull(value_column)).groupBy(*group_columns, bucket).count()


def merge(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_columns``, to roll up finer groups or combine several batches."""
    return sketches.groupBy(*group_columns, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame,
    group_columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per name in ``probabilities``.

    Each quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*group_columns)
    cdf = sketches.withColumns(
        {
            "value": coalesce(
                2
                * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
                / (_BUCKET_GROWTH_FACTOR + 1),
                lit(0.0),
            ),
            "reached": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
        }
    )
    quantiles = [
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return cdf.groupBy(*group_columns).agg(F.sum("count").alias("count"), *quantiles)
