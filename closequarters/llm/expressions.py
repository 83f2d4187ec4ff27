"""Column expressions for text and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    exp,
    lit,
    sequence,
    split,
    transform,
    translate,
    when,
)


def split_lowercase_words(text: Column, separators: str) -> Column:
    """Lowercase A-Z and split on spaces and ``separators``, dropping empty tokens."""
    spaces = " " * len(separators)
    normalized = translate(
        text, string.ascii_uppercase + separators, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every array element, which
    would make processing time quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the array 1, 2, ..., ``stop``, or an empty array if ``stop`` is less than 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array().cast("array<int>"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
