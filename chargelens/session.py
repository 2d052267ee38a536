"""Spark session configuration and concurrent job execution."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 16
_LOCAL_TASK_ATTEMPTS = 2


def session_builder(app_name: str = "chargelens") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster config.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def local_session_builder(
    app_name: str = "chargelens", cores: int | None = None
) -> SparkSession.Builder:
    """Return a local-mode `session_builder` with the Spark UI disabled. Uses all cores by default."""
    cores = cores or os.cpu_count()
    return (
        session_builder(app_name)
        .master(f"local[{cores},{_LOCAL_TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.driver.memory", f"{max(2, cores)}g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration as ``spark`` but none of its temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the column expressions returned by ``build`` per SparkContext.

    Building a large expression takes thousands of JVM calls, a noticeable overhead for short jobs.
    """

    @cache
    def cached_build(context: SparkContext, *args, **kwargs) -> Result:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}
