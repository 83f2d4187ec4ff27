"""Parsers for the string cells of a position report. Malformed values yield null, not an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nanvl,
    octet_length,
    try_to_timestamp,
    when,
)

from closequarters.functions.columns import ColumnOrName, column

REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Validate before casting: Spark's casts also accept NaN, hexadecimal, type suffixes and control
# characters as padding.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_CHARS_PATTERN = r"\A[ 0123456789+.eE-]+\z"


def parse_mmsi(cell: ColumnOrName) -> Column:
    """Parse an MMSI as a signed 64-bit integer, ignoring surrounding spaces."""
    cell = column(cell)
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("long"))


def parse_decimal(cell: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces."""
    cell = column(cell)
    number = when(cell.rlike(_DECIMAL_CHARS_PATTERN), cell).try_cast("double")
    # Modulo infinity turns an overflow into NaN. A comparison would parse the cell a second time.
    return nanvl(number % math.inf, lit(None))


def parse_report_time(cell: ColumnOrName) -> Column:
    """Parse a valid ``REPORT_TIME_FORMAT`` timestamp as UTC, regardless of session time zone."""
    cell = column(cell)
    utc_ts = try_to_timestamp(concat(cell, lit("Z")), lit(REPORT_TIME_FORMAT + "X"))
    has_valid_year = (octet_length(cell) == len(REPORT_TIME_FORMAT)) & ~cell.contains(
        "/0000"
    )
    return when(has_valid_year, utc_ts)


CELL_PARSERS = {
    "mmsi": parse_mmsi,
    "report_time": parse_report_time,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
    "sog": parse_decimal,
    "cog": parse_decimal,
    "heading": parse_decimal,
    "vessel_length": parse_decimal,
}


def malformed_text(col_name: str) -> Column:
    """Return the raw value of ``col_name`` if it is present but fails to parse, otherwise null."""
    return when(CELL_PARSERS[col_name](col_name).isNull(), col(col_name))
