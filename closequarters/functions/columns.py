"""Small helpers shared by all column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive expressions in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the expression once per comparison, but
    cannot do so through a generator. The generator also starts a new method in the generated code,
    which keeps each method under the JVM's size limit for compilation.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean, with no floating-point error when all values are equal."""
    value, weight = column(value), column(weight)
    min_value = F.min(value)
    return when(min_value == F.max(value), min_value).otherwise(
        F.sum(value * weight) / F.sum(weight)
    )


def sum_if(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(column(condition), column(amount))), lit(0))
