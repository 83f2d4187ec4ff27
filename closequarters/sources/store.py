"""A store of Parquet tables with atomic multi-table commits.

Each update writes plain Parquet to ``version=<n>/table=<name>/[<date column>=<date>/]`` and commits
by creating a small manifest in ``_commits`` that lists the active folders. Readers use the latest
manifest, so an interrupted run has no visible effect and can safely be retried. Storage is
append-only: an upsert appends its rows and writes tombstones to ``<name>_withdrawn`` for the keys
whose earlier rows are superseded. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from closequarters.sources.folders import Folder, literal_path
from closequarters.sources.scratch import (
    PARQUET_OPTIONS,
    scratch_scope,
    stage,
    tasks_sized_for,
)
from closequarters.sources.tables import empty_table

# A date partition is compacted into one folder once appends have spread it over this many.
MAX_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Dates = Collection[date | None]


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. Their low cardinality makes this safe."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def _partition_value(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _withdrawn(table: str) -> str:
    return f"{table}_withdrawn"


class Snapshot:
    """A point-in-time view of a store's tables and its job's ``progress`` metadata."""

    def __init__(self, spark: SparkSession, path: str, state: dict):
        self.spark = spark
        self.path = path
        self._state = state

    @property
    def progress(self) -> dict:
        """Job metadata recorded with the commits, such as the last batch applied."""
        return self._state["progress"]

    def has(self, table: str) -> bool:
        """Return whether the table exists in this snapshot."""
        return table in self._state["tables"]

    def dates(self, table: str) -> list[date]:
        """Return the table's non-null partition dates, sorted."""
        return sorted(
            date.fromisoformat(value)
            for value in self._parts(table)
            if value != _NULL_PARTITION
        )

    def folders(self, table: str, dates: Dates | None = None) -> list[str]:
        """Return the table's Parquet folders, optionally restricted to ``dates``."""
        partitions = self._parts(table)
        selected = (
            partitions.keys()
            if dates is None
            else partitions.keys() & set(map(_partition_value, dates))
        )
        return [
            f"{self.path}/{folder}"
            for value in sorted(selected)
            for folder in partitions[value]
        ]

    def read(
        self, table: str, dates: Dates | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to ``dates``.

        If the table does not exist and ``like`` is given, return an empty table with its schema.
        """
        if not self.has(table):
            if like is None:
                raise LookupError(f"{self.path} has no table {table!r}")
            return empty_table(self.spark, like.schema)
        df = self._scan(table, self.folders(table, dates))
        if tombstone_folders := self.folders(_withdrawn(table), dates):
            tombstones = self._scan(_withdrawn(table), tombstone_folders)
            key_conditions = [
                df[name].eqNullSafe(tombstones[name])
                for name in tombstones.drop("version").columns
            ]
            df = df.join(
                tombstones,
                [*key_conditions, df.version < tombstones.version],
                "left_anti",
            )
        return df.drop("version")

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        columns = [*schema.names, "bigint(substring_index(version, '-', 1)) AS version"]
        schema.add("version", StringType())
        if not folders:
            return empty_table(self.spark, schema).selectExpr(*columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(literal_path, folders)).selectExpr(*columns)

    def _parts(self, table: str) -> dict[str, list[str]]:
        return self._state["tables"].get(table, {}).get("parts", {})


class Transaction(Snapshot):
    """An uncommitted update that reads its own writes. Each table may be written at most once."""

    def __init__(self, spark: SparkSession, path: str, state: dict):
        super().__init__(spark, path, state)
        self._folder = f"version={state['version']:06d}-{uuid.uuid4().hex[:12]}"

    def read_written(self, table: str) -> DataFrame:
        """Read only the rows that this transaction wrote to the table."""
        written_folders = [
            folder for folder in self.folders(table) if f"/{self._folder}/" in folder
        ]
        return self._scan(table, written_folders).drop("version")

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""
        for name in (table, _withdrawn(table)):
            self._state["tables"].pop(name, None)

    def replace(
        self, table: str, df: DataFrame, date_column: str | None = None
    ) -> None:
        """Replace the table with ``df``, partitioned by ``date_column`` if given."""
        self.drop(table)
        self.append(table, df, date_column)

    def append(
        self,
        table: str,
        df: DataFrame,
        date_column: str | None = None,
        gather: bool = True,
    ) -> None:
        """Append ``df`` to the table and compact any fragmented partitions.

        With ``gather=False`` the rows are not shuffled by date, and each task writes one file per
        date in its input. This suits large inputs that cover few dates.
        """
        fragmented_dates = [
            day
            for day in [*self.dates(table), None]
            for name in ([table] if date_column else []) + [_withdrawn(table)]
            if len(self._parts(name).get(_partition_value(day), ())) >= MAX_FOLDERS
        ]
        df = (
            df.unionByName(self.read(table, fragmented_dates))
            if fragmented_dates
            else df
        )
        for day in fragmented_dates:
            for name in (table, _withdrawn(table)):
                self._parts(name).pop(_partition_value(day), None)
        self._write(table, df, date_column, gather or bool(fragmented_dates))

    def replace_each(self, tables: Sequence[str], df: DataFrame) -> None:
        """Replace several tables in one pass, routing each row by its ``table`` column.

        The rows are staged and then filtered, as a partitioned write would sort each task's rows.
        """
        staged = stage(df, "tables")
        for table in tables:
            self.replace(table, staged.filter(staged["table"] == table).drop("table"))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        date_column: str | None = None,
        stale: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        """Append ``df`` and tombstone the existing rows that match ``stale`` on ``key`` and date.

        ``stale`` defaults to ``df``. Existing data is not read or rewritten, except by compaction.
        """
        if self._parts(table):
            if stale is None:
                stale = df = stage(df, table)
            tombstones = stale.select(
                *key, *([date_column] if date_column else [])
            ).distinct()
            self._write(_withdrawn(table), tombstones, date_column)
        self.append(table, df, date_column, gather)

    def _write(
        self, table: str, df: DataFrame, date_column: str | None, gather: bool = True
    ) -> None:
        folder = f"{self._folder}/table={table}"
        target = f"{self.path}/{folder}"
        if date_column:
            # Rebalancing gives few files for a small partition and many tasks for a large one.
            # Sorting lets a filter on time, or else on the vessel, skip most of a file.
            sort_columns = [
                date_column,
                *(name for name in ("ts", "mmsi") if name in df.columns),
            ]
            output_df = df.hint("rebalance", date_column) if gather else df
            sorted_df = output_df.sortWithinPartitions(*sort_columns)
            with tasks_sized_for(df):
                sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(
                    date_column
                ).parquet(target)
            names = Folder(self.spark, target).folder_names()
            written_folders = {
                name.split("=")[1]: f"{folder}/{name}" for name in names if "=" in name
            }
        else:
            with tasks_sized_for(df):
                df.write.options(**PARQUET_OPTIONS).parquet(target)
            written_folders = {_NULL_PARTITION: folder}
        self._register(table, df.schema, written_folders)

    def _register(
        self, table: str, schema: StructType, written_folders: dict[str, str]
    ) -> None:
        partitions = self._parts(table)
        for partition, folder in written_folders.items():
            partitions.setdefault(partition, []).append(folder)
        self._state["tables"][table] = {
            "schema": schema.jsonValue(),
            "parts": partitions,
        }


class Store(Snapshot):
    """The tables under ``path`` as of the latest commit. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._commits = Folder(spark, f"{path}/_commits")
        latest_commit = self._commits.last_name("*.json")
        initial_state = {"version": 0, "progress": {}, "tables": {}}
        state = (
            json.loads(self._commits.read_text(latest_commit))
            if latest_commit
            else initial_state
        )
        super().__init__(spark, Folder(spark, path).path, state)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and aborted versions, for a retention job to expire.

        The result also includes the folders of any transaction that is still in progress.
        """
        active = {
            folder for table in self._state["tables"] for folder in self.folders(table)
        }
        ancestors = {
            folder.rsplit("/", levels)[0] for folder in active for levels in (1, 2)
        }
        unused, pending = [], [self.path]
        while pending:
            parent = pending.pop()
            prefix = "version=" if parent == self.path else ""
            names = Folder(self.spark, parent).folder_names()
            children = {f"{parent}/{name}" for name in names if name.startswith(prefix)}
            pending += children & ancestors
            unused += children - ancestors - active
        return sorted(unused)

    @contextmanager
    def update(self, **progress) -> Iterator[Transaction]:
        """Open a transaction and commit it, along with ``progress``, if the block succeeds."""
        state = copy.deepcopy(self._state)
        state["version"] += 1
        state["progress"].update(progress)
        with scratch_scope():
            yield Transaction(self.spark, self.path, state)
        self._commits.create_text(f"{state['version']:012d}.json", json.dumps(state))
        self._state = state
