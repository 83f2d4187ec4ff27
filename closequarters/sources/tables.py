"""The input tables and their schemas."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SCHEMAS = {
    "position_reports": (
        "mmsi string, report_time string, latitude string, longitude string, nav_status string, "
        "sog string, cog string, heading string, vessel_name string, ship_type string, "
        "vessel_length string, mobile_type string, destination string, source_file string, "
        "file_date date"
    ),
    "type_overrides": "mmsi bigint, vessel_type string",
    "watch_areas": (
        "area_id bigint, area_name string, area_kind string, center_lat double, "
        "center_lon double, radius_m double"
    ),
    "incident_notices": (
        "notice_id bigint, reporter_mmsi bigint, other_mmsi bigint, occurred_at timestamp, "
        "filed_at timestamp, outcome string, remarks string"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if not optional or error.getCondition() != "PATH_NOT_FOUND":
            raise
    log.warning("%s has no table %s, so it is taken to be empty", data_dir, name)
    return empty_table(spark, SCHEMAS[name])


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
