"""Registry of built-in jobs for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargelens.plans import (
    benchmarks,
    extracts,
    health,
    history,
    loading,
    modelling,
    reporting,
    scoring,
    steps,
    streams,
    targeting,
)

_JOB_MODULES = (
    extracts,
    loading,
    steps,
    benchmarks,
    scoring,
    targeting,
    history,
    health,
    reporting,
    modelling,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
