"""Sequence each vessel's fixes without sorting its entire track in a single task.

Each track is partitioned into hourly slices that are sorted independently. A slice starts with a
seed row that carries over the preceding state: the last earlier fix and the count of earlier fixes.
A slice that is still skewed, e.g. when many vessels share one MMSI, is split again in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    unix_seconds,
    when,
)

from closequarters.functions.clock import HOUR_S, time_bucket
from closequarters.functions.geo import angular_difference
from closequarters.operators.cleaning import FIX_COLUMNS, stage_fixes
from closequarters.operators.copies import expand_duplicates, get_copies_upper_bound
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.skew import find_skewed_keys, get_max_if_above
from closequarters.sources.scratch import stage

# Break timestamp ties on the remaining columns, so results do not depend on arrival order.
TRACK_ORDER = FIX_COLUMNS[1:]
SLICE_ROWS = 250_000

_SEED_COLUMNS = ("ts", "lat", "lon", "sog", "cog")
_STRIPS_PER_DEGREE = 10_000
_UNSPLIT_SLICE_ID = -(2**63)


def sequence_fixes(
    fixes: DataFrame, by: Sequence[str] = (), windows: TimeWindows | None = None
) -> DataFrame:
    """Add ``prev_ts``, ``prev_sog``, ``prev_cog``, ``cog_delta`` and ``ordinal`` to staged fixes.

    The values describe the first copy of each fix. The lookback to the previous fix is unbounded,
    and ``ordinal`` counts all earlier fixes of the vessel, including duplicates. If ``windows`` is
    given, only the hours that overlap those windows are sorted and returned.
    """
    vessel_keys = [*by, "mmsi"]
    bucketed = fixes.withColumn("hour", time_bucket("ts", HOUR_S))
    history = windows.histories(bucketed) if windows else bucketed
    target_fixes = windows.narrow(bucketed, HOUR_S) if windows else bucketed
    hourly_seeds = stage(_build_slice_seeds(history, vessel_keys, "hour"), "hours")
    seeded, slice_keys = _union_seed_rows(hourly_seeds, target_fixes), [
        *vessel_keys,
        "hour",
    ]

    split_exprs = {
        "second": unix_seconds("ts"),
        "strip": floor(col("lat") * _STRIPS_PER_DEGREE),
    }
    for name, split_expr in (
        split_exprs.items()
        if get_max_if_above(hourly_seeds, "size", SLICE_ROWS)
        else ()
    ):
        skewed_keys = find_skewed_keys(target_fixes, slice_keys, SLICE_ROWS)
        if skewed_keys is None:
            break
        target_fixes, seeded = (
            _split_skewed_slices(df, skewed_keys, slice_keys, name, split_expr)
            for df in (target_fixes, seeded)
        )
        seeded = _union_seed_rows(_build_slice_seeds(seeded, slice_keys, name), seeded)
        slice_keys.append(name)

    sort_cols = [name for name in TRACK_ORDER if name in fixes.columns]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*sort_cols)
    lag_cols = {
        f"prev_{name}": lag(name).over(slice_window) for name in ("ts", "sog", "cog")
    }
    return (
        seeded.withColumns({**lag_cols, "ordinal": _copies_before(slice_window)})
        .filter(col("fix_id").isNotNull())
        .drop(*slice_keys[len(vessel_keys) :])
        .withColumn("cog_delta", course_step())
    )


def _build_slice_seeds(
    df: DataFrame, parent_keys: Sequence[str], cut: str
) -> DataFrame:
    """Build one seed row per slice from the last fix of the previous slice.

    ``copies`` is the count of all earlier fixes, and ``size`` is the slice's own row count.
    """
    slice_stats = df.groupBy(*parent_keys, cut).agg(
        F.max(struct(*_SEED_COLUMNS)).alias("tail"),
        F.sum("copies").alias("copies"),
        count("*").alias("size"),
    )
    window = Window.partitionBy(*parent_keys).orderBy(cut)
    seeds = slice_stats.withColumns(
        {"tail": lag("tail").over(window), "copies": _copies_before(window)}
    )
    return seeds.select(*parent_keys, cut, "tail.*", "copies", "size")


def _union_seed_rows(seeds: DataFrame, df: DataFrame) -> DataFrame:
    return df.unionByName(
        seeds.filter("ts IS NOT NULL").drop("size"), allowMissingColumns=True
    )


def _split_skewed_slices(
    df: DataFrame,
    skewed_keys: DataFrame,
    slice_keys: Sequence[str],
    name: str,
    cut: Column,
) -> DataFrame:
    """Assign sub-slice IDs within skewed slices. Seed rows get the lowest ID so they sort first."""
    should_split = col("load").isNotNull() & col("fix_id").isNotNull()
    joined = df.join(skewed_keys, list(slice_keys), "left")
    return joined.withColumn(
        name, when(should_split, cut).otherwise(_UNSPLIT_SLICE_ID)
    ).drop("load")


def _copies_before(order: Window) -> Column:
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("copies").over(running_window) - col("copies")


def course_step() -> Column:
    """Return the course delta: 0 if ``prev_cog`` is null, null if only ``cog`` is null."""
    return when(col("prev_cog").isNull(), 0.0).otherwise(
        angular_difference("cog", "prev_cog")
    )


def expand_sequenced_fixes(
    sequenced: DataFrame, max_copies: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand sequenced fixes to one row per report.

    A duplicate directly follows an identical fix, so its course delta is 0.
    """
    prev_cog = when(col("copy") == 0, col("prev_cog")).otherwise(col("cog"))
    return (
        expand_duplicates(sequenced, max_copies)
        .withColumn("prev_cog", prev_cog)
        .select(*FIX_COLUMNS, "prev_cog", course_step().alias("cog_delta"), *keep)
    )


def deduplicate_if_skewed(fixes: DataFrame) -> DataFrame:
    """Prepare materialised ``fixes`` for ``sequence_fixes``. ``fix_id`` may not be unique.

    Deduplication costs a shuffle, so it runs only if a vessel has too many rows in one second
    to sort.
    """
    if find_skewed_keys(fixes, ["mmsi", "ts"], SLICE_ROWS) is None:
        return fixes.selectExpr("*", "1L AS copies", "0L AS fix_id")
    return stage_fixes(fixes)


def fixes_with_course_steps(fixes: DataFrame) -> DataFrame:
    """Return every row of ``fixes`` with ``prev_cog`` and ``cog_delta`` added.

    The fixes are shuffled only for the sort, unless a skewed second requires deduplicating first.
    """
    staging_cols = {
        "copies": lit(1).cast("long"),
        "fix_id": monotonically_increasing_id(),
    }
    staged = stage(fixes.withColumns(staging_cols), "fixes")
    if find_skewed_keys(staged, ["mmsi", "ts"], SLICE_ROWS) is None:
        return sequence_fixes(staged).select(*FIX_COLUMNS, "prev_cog", "cog_delta")
    deduplicated = stage_fixes(staged.drop(*staging_cols))
    return expand_sequenced_fixes(
        sequence_fixes(deduplicated), get_copies_upper_bound(deduplicated)
    )
