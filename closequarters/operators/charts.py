"""Render each case as an SVG chart: a map of both tracks above their separation over time.

Charts are built with Spark string functions, one row per case, so any number of cases can be
rendered in parallel without a plotting library.
"""

from __future__ import annotations

from pathlib import Path
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    cos,
    expr,
    format_string,
    greatest,
    least,
    lit,
    radians,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from closequarters.functions.clock import (
    seconds_between,
    add_seconds,
    format_utc_timestamp,
)
from closequarters.functions.columns import ColumnOrName, column
from closequarters.operators.detection import SIDES
from closequarters.operators.reconstruction import Reconstruction
from closequarters.operators.reports import with_map_frame
from closequarters.sources.scratch import stage

_TEMPLATE = Path(__file__).with_name("chart.svg")

# Dimensions of the template's two panels, in pixels.
_WIDTH = 800
_MAP_HEIGHT = 560
_PROFILE_HEIGHT = 160

_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def render_case_charts(reconstruction: Reconstruction) -> DataFrame:
    """Return each case's key columns and its complete chart in the ``svg`` column."""
    key = reconstruction.key
    settings = reconstruction.settings
    frames = stage(with_map_frame(reconstruction.outcomes()), "map-frames")
    chart_data = frames.join(_build_track_polylines(reconstruction, frames), key).join(
        _build_profile_polylines(reconstruction), key, "left"
    )
    y_max_m = coalesce("top_m", lit(2 * settings.safety_limit_m))
    template_values = {
        "caption": _escape_markup("caption"),
        "extent": format_string(
            "latitude %.3f to %.3f, longitude %.3f to %.3f",
            "lat_min",
            "lat_max",
            "lon_min",
            "lon_max",
        ),
        "closest": _position_to_xy("cpa_lat", "cpa_lon"),
        "closest_x": format_string(
            "%.1f", _time_to_x("cpa_ts", settings.half_window_s)
        ),
        "profile": col("profile"),
        "top_m": format_string("%.0f", y_max_m),
        "limit_m": lit(f"{settings.safety_limit_m:.0f}"),
        "limit_y": format_string(
            "%.1f", _distance_to_y(lit(settings.safety_limit_m), y_max_m)
        ),
        "from_time": format_utc_timestamp(add_seconds("ts_a", -settings.half_window_s)),
        "to_time": format_utc_timestamp(add_seconds("ts_a", settings.half_window_s)),
    }
    for side in SIDES:
        template_values[f"label_{side}"] = _escape_markup(f"label_{side}")
        template_values[f"track_{side}"] = col(f"track_{side}")

    svg_parts = []
    for text, field, _, _ in Formatter().parse(_TEMPLATE.read_text(encoding="utf-8")):
        svg_parts += [lit(text), template_values[field]] if field else [lit(text)]
    return chart_data.select(*key, concat_ws("", *svg_parts).alias("svg"))


def _build_track_polylines(
    reconstruction: Reconstruction, frames: DataFrame
) -> DataFrame:
    key = reconstruction.key
    extents = frames.select(*key, "lat_min", "lat_max", "lon_min", "lon_max")
    observations = reconstruction.observations().join(extents, key)
    projected = observations.withColumn("xy", _position_to_xy("lat", "lon"))
    return projected.groupBy(*key).agg(
        *[_polyline_points(f"side = '{s}'").alias(f"track_{s}") for s in SIDES]
    )


def _build_profile_polylines(reconstruction: Reconstruction) -> DataFrame:
    key = reconstruction.key
    settings = reconstruction.settings
    max_separation = F.max("sep_m").over(Window.partitionBy(*key))
    x = _time_to_x("ts", settings.half_window_s)
    y = _distance_to_y("sep_m", "top_m")
    return (
        reconstruction.profiles()
        .withColumn("top_m", greatest(max_separation, lit(2 * settings.safety_limit_m)))
        .withColumn("xy", format_string("%.1f,%.1f", x, y))
        .groupBy(*key, "top_m")
        .agg(_polyline_points("sep_m IS NOT NULL").alias("profile"))
    )


def _polyline_points(condition: str) -> Column:
    """Aggregate matching rows' ``xy`` in time order. A case has at most one per second."""
    vertices = sort_array(collect_list(when(expr(condition), struct("ts", "xy"))))
    return array_join(vertices["xy"], " ")


def _position_to_xy(lat: str, lon: str) -> Column:
    """Project a position to ``x,y`` pixels, fitting the case's full extent without distortion."""
    mid_lat = expr("(lat_min + lat_max) / 2")
    mid_lon = expr("(lon_min + lon_max) / 2")
    cos_lat = cos(radians(mid_lat))
    pixels_per_degree = least(
        _MAP_HEIGHT / expr("lat_max - lat_min"),
        _WIDTH / (expr("lon_max - lon_min") * cos_lat),
    )
    x = _WIDTH / 2 + (col(lon) - mid_lon) * cos_lat * pixels_per_degree
    y = _MAP_HEIGHT / 2 - (col(lat) - mid_lat) * pixels_per_degree
    return format_string("%.1f,%.1f", x, y)


def _time_to_x(ts: str, half_window_s: int) -> Column:
    return (seconds_between("ts_a", ts) / half_window_s + 1) * (_WIDTH / 2)


def _distance_to_y(distance_m: ColumnOrName, y_max_m: ColumnOrName) -> Column:
    return (1 - column(distance_m) / column(y_max_m)) * _PROFILE_HEIGHT


def _escape_markup(col_name: str) -> Column:
    text = regexp_replace(col_name, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")
    for character, entity in _MARKUP_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text
