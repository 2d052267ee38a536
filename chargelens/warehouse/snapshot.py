"""Versioned snapshots of a warehouse's tables."""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from hashlib import sha256
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.errors import SchemaMismatch, WarehouseNotFound
from chargelens.frames import create_status_df, union_all
from chargelens.schema import TABLE_SCHEMAS
from chargelens.scope import Scope
from chargelens.session import run_concurrently
from chargelens.storage.files import list_files_recursive, read_parquet

Result = TypeVar("Result")


class _ThreadSafeCache:
    """A cache that computes each value once, even under concurrent access."""

    def __init__(self) -> None:
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    def recall(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a warehouse that provides consistent reads.

    A table consists of its location in ``paths`` plus any parts ``appended`` later. Tables in ``typed``
    were written by this library; the others are external. ``views`` holds the stored view definitions, and
    ``offered_keys`` the number of incoming keys per dimension in the latest load. ``checked`` holds each
    table's ``fingerprint`` and ``rows`` as of the last write that passed key constraint validation.

    Version 0 is unpublished: it represents an empty warehouse or tables stored outside a warehouse.
    """

    spark: SparkSession
    version: int
    paths: Mapping[str, str]
    scope: Scope | None = None
    published_at: datetime | None = None
    appended: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    typed: frozenset[str] = frozenset()
    views: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    offered_keys: Mapping[str, int] = field(default_factory=dict)
    checked: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    _memory: _ThreadSafeCache = field(
        default_factory=_ThreadSafeCache, repr=False, compare=False
    )

    def __contains__(self, name: str) -> bool:
        return name in self.paths

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. External schemas are validated first, since a missing column would read as null."""
        if name not in self.typed:
            self._memory.recall(
                ("columns", name, self.locations(name)),
                partial(self.check_columns, name),
            )
        return self.scan(name)

    def scan(self, name: str) -> DataFrame:
        """Lazily read a table with its expected schema. Files are listed once and not opened."""
        read = partial(
            read_parquet, self.spark, *self.locations(name), schema=TABLE_SCHEMAS[name]
        )
        return self._memory.recall(("scan", name, self.locations(name)), read)

    def locations(self, name: str) -> tuple[str, ...]:
        if name not in self:
            raise WarehouseNotFound(f"The warehouse has no table {name}.")
        return self.paths[name], *self.appended.get(name, ())

    def check_columns(self, name: str, *, every_file: bool = False) -> None:
        """Raise `SchemaMismatch` if a column is missing from the stored table or has the wrong type."""
        if not self.scan(name).inputFiles():
            return
        stored_df = read_parquet(
            self.spark, *self.locations(name), mergeSchema=every_file
        )
        actual = {(column.lower(), dtype) for column, dtype in stored_df.dtypes}
        expected = {
            (column.name, column.dataType.simpleString())
            for column in TABLE_SCHEMAS[name]
        }
        if expected - actual:
            raise SchemaMismatch(
                f"The stored {name} lacks {sorted(expected - actual)}."
            )

    def table_or_empty(self, name: str) -> DataFrame:
        return (
            self[name]
            if name in self
            else create_status_df(self.spark, [], TABLE_SCHEMAS[name].toDDL())
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables by name, treating missing tables as empty."""
        return run_concurrently(
            self.spark,
            {name: partial(self.table_or_empty, name) for name in TABLE_SCHEMAS},
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for all five tables, treating missing tables as empty."""
        cached_counts = self.checked_rows()
        count_dfs = [
            (self.scan(name) if name in self else self.spark.range(0)).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in TABLE_SCHEMAS
            if name not in cached_counts
        ]
        if cached_counts:
            count_dfs.append(
                create_status_df(
                    self.spark,
                    cached_counts.items(),
                    "table_name string, row_count bigint",
                )
            )
        return union_all(count_dfs)

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes when the table's files change, without opening them."""
        parts = self.locations(name) if name in self else ()
        if name not in self.typed:
            # Managed directories are write-once, but external tables may be modified in place.
            parts = sorted(
                file
                for path in parts
                for file in list_files_recursive(self.spark, path)
            )
        return sha256(repr(parts).encode()).hexdigest()

    def checked_rows(self) -> dict[str, int]:
        """Return the row count of each table whose fingerprint still matches the one in ``checked``."""
        return {
            name: metadata["rows"]
            for name, metadata in self.checked.items()
            if metadata["fingerprint"] == self.fingerprint(name)
        }

    def derived(
        self, compute: Callable[["Snapshot"], Result], *table_names: str
    ) -> Result:
        """Return ``compute(self)``, cached across callers and derived snapshots by ``table_names`` locations."""
        return self._memory.recall(
            (compute, *map(self.locations, table_names)), lambda: compute(self)
        )

    def with_tables(
        self, paths: Mapping[str, str], *, typed: bool = True
    ) -> "Snapshot":
        """Return a draft of the next version with the tables at ``paths`` added or replaced."""
        return replace(
            self,
            paths={**self.paths, **paths},
            appended={
                name: parts
                for name, parts in self.appended.items()
                if name not in paths
            },
            typed=self.typed.union(paths) if typed else self.typed.difference(paths),
        )

    def with_part(self, name: str, path: str) -> "Snapshot":
        """Return a draft of the next version with the rows at ``path`` appended to table ``name``."""
        if name not in self:
            return self.with_tables({name: path})
        return replace(
            self, appended={**self.appended, name: (*self.appended.get(name, ()), path)}
        )
