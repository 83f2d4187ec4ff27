"""Reader for a folder of daily CSV files with varying headers.

Spark applies one schema to all files in a read, by position, which would silently misalign values
in a file with a different column order. To avoid this, Spark tasks first fetch each file's header
line, and the files are then read in one splittable scan per distinct header.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, lit, replace, udf, url_decode
from pyspark.sql.types import StringType, StructField, StructType

from closequarters.sources import task_files
from closequarters.sources.folders import Folder, literal_path
from closequarters.sources.tables import empty_table

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(task_files)

DAILY_FILE_PATTERN = "aisdk-2021-12-*.csv"

# Maps each required column to its accepted header names, in order of preference.
HEADER_TITLES = {
    "mmsi": ("MMSI",),
    "report_time": ("# Timestamp", "Timestamp"),
    "latitude": ("Latitude",),
    "longitude": ("Longitude",),
    "nav_status": ("Navigational status",),
    "sog": ("SOG",),
    "cog": ("COG",),
    "heading": ("Heading",),
    "vessel_name": ("Name",),
    "ship_type": ("Ship type", "Vessel type"),
    "vessel_length": ("Length",),
}


@dataclass(frozen=True)
class DailyFile:
    """A file's name and header. ``titles`` is None if the name did not match the file pattern."""

    name: str
    titles: tuple[str, ...] | None = None

    def title_of(self, column: str) -> str | None:
        """Return this file's header name for ``column``, or None if it is missing."""
        return next(
            (title for title in HEADER_TITLES[column] if title in (self.titles or ())),
            None,
        )

    @property
    def missing_titles(self) -> list[str]:
        """The required columns missing from the header."""
        return [
            titles[0]
            for column, titles in HEADER_TITLES.items()
            if not self.title_of(column)
        ]

    @property
    def readable(self) -> bool:
        """Whether the file matched the pattern and has every required column."""
        return not self.missing_titles


def inspect_files(
    spark: SparkSession,
    folder: Folder,
    names: Sequence[str],
    pattern: str = DAILY_FILE_PATTERN,
) -> list[DailyFile]:
    """Read the headers of the ``names`` matching ``pattern`` and warn about missing columns."""
    matching_names = [(name,) for name in names if fnmatchcase(name, pattern)]
    first_line_udf = udf(task_files.first_line, "string", useArrow=True)
    headers = spark.createDataFrame(matching_names, "name string").select(
        "name", first_line_udf(concat(lit(f"{folder.path}/"), "name")).alias("line")
    )
    titles_by_file = {}
    for line, file_names in headers.groupBy("line").agg(collect_list("name")).collect():
        titles_by_file |= dict.fromkeys(file_names, tuple(next(csv.reader([line]))))
    files = [DailyFile(name, titles_by_file.get(name)) for name in names]
    for file in files:
        if file.name in titles_by_file and not file.readable:
            log.warning(
                "refused %s: no column %s", file.name, ", ".join(file.missing_titles)
            )
    return files


def read_files(
    spark: SparkSession, folder: Folder, files: Iterable[DailyFile]
) -> DataFrame:
    """Load the required columns of all readable ``files`` as strings, along with ``file_name``."""
    files_by_header = defaultdict(list)
    for file in files:
        if file.readable:
            files_by_header[file.titles].append(file)
    empty_df = empty_table(
        spark, ", ".join(f"{c} string" for c in ("file_name", *HEADER_TITLES))
    )
    scans = (
        _scan(spark, folder, file_group) for file_group in files_by_header.values()
    )
    return reduce(DataFrame.unionByName, scans, empty_df)


def read_daily_folder(
    spark: SparkSession, path: str, pattern: str = DAILY_FILE_PATTERN
) -> DataFrame:
    """Read reports from files in ``path`` that match ``pattern`` and have the required columns."""
    folder = Folder(spark, path)
    return read_files(
        spark, folder, inspect_files(spark, folder, folder.file_names(), pattern)
    )


def _scan(
    spark: SparkSession, folder: Folder, file_group: Sequence[DailyFile]
) -> DataFrame:
    titles = file_group[0].titles
    lowercase_titles = [title.lower() for title in titles]
    fields = [
        StructField(
            title if lowercase_titles.count(title.lower()) == 1 else f"_{i}",
            StringType(),
        )
        for i, title in enumerate(titles)
    ]
    paths = [literal_path(f"{folder.path}/{file.name}") for file in file_group]
    raw_df = spark.read.csv(
        paths, StructType(fields), header=True, escape='"', mode="PERMISSIVE"
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    columns = [
        raw_df[titles.index(file_group[0].title_of(column))].alias(column)
        for column in HEADER_TITLES
    ]
    return raw_df.select(file_name.alias("file_name"), *columns)
