"""Column expressions for vessel attributes: role, heading and label."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from closequarters.functions.columns import ColumnOrName, column

# Keywords that map a free-text vessel type to a role.
CARGO_KEYWORDS = ("cargo",)
TUG_KEYWORDS = ("tug",)
TUG_LIKE_KEYWORDS = ("tug", "towing", "craft", "work", "service", "other", "unknown")

UNKNOWN_TYPE = "Unknown"


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``keywords``, ignoring case."""
    return column(text).rlike("(?i)" + "|".join(map(re.escape, keywords)))


def is_cargo(vessel_type: ColumnOrName) -> Column:
    """Check whether the vessel type is a cargo ship."""
    return contains_any(vessel_type, CARGO_KEYWORDS)


def is_tug(vessel_type: ColumnOrName) -> Column:
    """Check whether the vessel type is explicitly a tug."""
    return contains_any(vessel_type, TUG_KEYWORDS)


def is_tug_like(vessel_type: ColumnOrName) -> Column:
    """Check whether the vessel type could be a tug or workboat, including unknown types."""
    return contains_any(vessel_type, TUG_LIKE_KEYWORDS)


def is_encounter_eligible(vessel_type: ColumnOrName) -> Column:
    """Check whether the vessel type is eligible for encounter detection."""
    return is_cargo(vessel_type) | is_tug_like(vessel_type)


def normalize_vessel_type(vessel_type: ColumnOrName) -> Column:
    """Trim and lowercase the vessel type for use as a grouping key."""
    return lower(trim(vessel_type))


def effective_heading(heading: ColumnOrName, cog: ColumnOrName) -> Column:
    """Return the reported heading if usable, falling back to the course and then to north."""
    heading = column(heading)
    return coalesce(when(heading <= 360, heading), cog, lit(0.0))


def is_valid_course(cog: ColumnOrName) -> Column:
    """Check whether ``cog`` is in [0, 360). Transmitters send 360 or more for "not available"."""
    cog = column(cog)
    return (cog >= 0) & (cog < 360)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def vessel_label(name: ColumnOrName, mmsi: ColumnOrName) -> Column:
    """Return a display label: the vessel name, or the MMSI if the name is null or empty."""
    return coalesce(nullif(name, lit("")), format_string("MMSI %d", mmsi))
