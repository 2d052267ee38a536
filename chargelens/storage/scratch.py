"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs and has a known size.
Each application works in a folder of its own, which is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chargelens.errors import ChargeLensError
from chargelens.session import broadcast_limit, get_shuffle_partitions
from chargelens.storage import files

# The size Spark reports for a source without statistics, such as an RDD.
_UNKNOWN_BYTES = 2**63 - 1

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_MATERIALIZATIONS: ContextVar[list[DataFrame]] = ContextVar(
    "tables_of_this_call"
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid for the lifetime of the application."""
    return f"{_get_application_folder(spark, _get_scratch_root(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized_df = files.read_parquet(spark, path, schema=df.schema)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCOPED_MATERIALIZATIONS.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Ignores other DataFrames."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def with_scratch_cleanup(func: Callable[..., None]) -> Callable[..., None]:
    """Wrap ``func`` to `release` everything it materializes after each call, for streaming micro-batches."""

    def wrapper(*args: Any) -> None:
        token = _SCOPED_MATERIALIZATIONS.set([])
        try:
            func(*args)
        finally:
            release(*_SCOPED_MATERIALIZATIONS.get())
            _SCOPED_MATERIALIZATIONS.reset(token)

    return wrapper


def keep(df: DataFrame, destination: str | None, name: str = "table") -> DataFrame:
    """Write ``df`` to the new directory ``destination`` and read it back. If None, use `materialize`."""
    if destination is None:
        return materialize(df, name)
    df.write.parquet(str(destination))
    return files.read_parquet(df.sparkSession, str(destination), schema=df.schema)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads or lookups, unless its sources are small.

    With small sources, recomputing the DataFrame is cheaper than writing it.
    """
    return df if is_small(df) else materialize(df)


def is_small(df: DataFrame) -> bool:
    """Return whether the total source size of ``df`` is within the `broadcast_limit`.

    Source size is an upper bound for filters, aggregations and many-to-one joins, which never add rows.
    """
    return estimate_source_bytes(df) <= broadcast_limit(df.sparkSession)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the distinct tables that ``df`` reads, without running a Spark job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    tables = set()
    while scans.hasNext():
        scan = scans.next()
        tables.add((scan.semanticHash(), int(scan.stats().sizeInBytes())))
    return sum(size for _, size in tables)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count of one per ``bytes_per_task`` of `estimate_source_bytes`, at least one per core.

    Falls back to the session's shuffle partition count if the size is unknown.
    """
    spark = df.sparkSession
    size = estimate_source_bytes(df)
    if size >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    return max(spark.sparkContext.defaultParallelism, size // bytes_per_task)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise ChargeLensError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    folder = files.qualify_path(spark, f"{root}/chargelens-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder
