"""Intermediate tables in the cluster's shared checkpoint folder.

A result reused by several downstream steps is materialized once as Parquet. This truncates its
lineage, tolerates executor loss, lets each reader prune columns, and gives the optimizer
accurate size statistics.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from closequarters.sources.folders import TemporaryFolder

# High compression, with row groups small enough to split a file across several tasks.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

# In a sort or a hash table, fixes take about eight times their size on disk.
STORED_BYTES_PER_TASK = 32 << 20

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="closequarters-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the current scope or application ends."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), purpose)
    scoped_folders = _scratch_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


def stage(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None, **options
) -> DataFrame:
    """Materialize ``rows`` in a scratch folder and read them back, using ``spark`` if given.

    The writer's ``options`` take precedence over ``PARQUET_OPTIONS``.
    """
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, purpose)
    with tasks_sized_for(rows):
        rows.write.mode("append").options(**PARQUET_OPTIONS | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism to the largest source table of ``rows``.

    Spark splits files by compressed size and its shuffle partition count does not grow with the
    input, so grouping or sorting a large table would spill. Settings are only ever increased.
    """
    spark = rows.sparkSession
    num_tasks = estimate_scan_tasks(rows)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    overridden_keys = [
        key for key in defaults if num_tasks > int(original_conf[key] or defaults[key])
    ]
    for key in overridden_keys:
        spark.conf.set(key, num_tasks)
    try:
        yield
    finally:
        for key in overridden_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate the task count from the file size of the largest source table of ``rows``."""
    return math.ceil(_largest_scan_bytes(rows) / STORED_BYTES_PER_TASK)


def _largest_scan_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    relations = [
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return max((rel.sizeInBytes() for rel in file_relations), default=0)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()
