"""Exceptions for failures that callers can handle."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class ChargeLensError(Exception):
    """Base class for all ChargeLens errors."""


class InvalidScope(ChargeLensError, ValueError):
    """The scope string is not a valid set of two-letter state codes."""


class ScopeMismatch(ChargeLensError):
    """The warehouse was built for a different set of states than the load requested."""


class UnusableSource(ChargeLensError):
    """An extract cannot be found, cannot be opened or lacks a required header."""


class SchemaMismatch(ChargeLensError):
    """A table's column names or types do not match the warehouse schema."""


class ConstraintViolation(ChargeLensError):
    """Tables violate a warehouse key constraint and were not published.

    ``violations`` maps each constraint to its violating row count. ``rows`` is the total number of
    violating rows, counting each row once.
    """

    def __init__(self, violations: Mapping[str, int], rows: int) -> None:
        super().__init__(violations, rows)
        self.violations, self.rows = violations, rows

    def __str__(self) -> str:
        return f"The tables violate {describe_violations(self.violations)}."


class WarehouseNotFound(ChargeLensError):
    """No published warehouse or table exists at the expected location."""


class ConcurrentUpdate(ChargeLensError):
    """A concurrent writer committed first; retry the job against the latest version."""


# Exceptions raised when reading a table that is missing, corrupt or has the wrong column types.
READ_FAILURES = (PySparkException, Py4JJavaError, ChargeLensError)


def describe_violations(violations: Mapping[str, int]) -> str:
    return ", ".join(
        f"{name} ({row_count} rows)" for name, row_count in violations.items()
    )


def summarize_error(error: Exception) -> str:
    """Return the first line of the error, omitting the query plan or Java stack trace Spark appends."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
