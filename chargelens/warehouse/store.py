"""Versioned warehouse storage that publishes the five tables and their scope atomically."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargelens.errors import (
    READ_FAILURES,
    ScopeMismatch,
    WarehouseNotFound,
    describe_violations,
    summarize_error,
)
from chargelens.quality.constraints import check_schema, build_constraint_report
from chargelens.schema import DIMENSION_KEYS
from chargelens.scope import Scope
from chargelens.session import run_concurrently
from chargelens.storage import files
from chargelens.storage.scratch import new_scratch_path
from chargelens.storage.versions import VersionedFolder
from chargelens.warehouse.snapshot import Snapshot

log = logging.getLogger(__name__)

DEFAULT_ROOT = "warehouses"


class Warehouse:
    """A versioned set of tables. Readers call `snapshot`; writers call `write_tables`, then `publish`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)
        self.folder = self._versions.folder

    @classmethod
    def for_scope(
        cls, spark: SparkSession, root: str, scope: Scope | str
    ) -> "Warehouse":
        """Return the warehouse for ``scope`` under ``root``, such as ``<root>/fl_ga``."""
        return cls(spark, f"{root}/{Scope.of(scope).joined('_').lower()}")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def working_copy(cls, source: Snapshot, folder: str | None = None) -> "Warehouse":
        """Create a shallow clone of ``source`` that shares its files, in scratch storage by default."""
        spark = source.spark
        warehouse = cls(spark, folder) if folder else cls.in_scratch(spark)
        paths = {
            name: files.qualify_path(spark, path) for name, path in source.paths.items()
        }
        warehouse.commit(replace(source, version=0, paths=paths))
        return warehouse

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = self._versions.latest_version()
        if version == 0:
            return Snapshot(self.spark, 0, {})
        manifest = self._versions.manifest(version)
        to_absolute = self._versions.absolute
        return Snapshot(
            self.spark,
            version,
            {name: to_absolute(path) for name, path in manifest["tables"].items()},
            None if manifest["states"] is None else Scope(tuple(manifest["states"])),
            datetime.fromisoformat(manifest["published_at"]),
            {
                name: tuple(map(to_absolute, parts))
                for name, parts in manifest.get("appended", {}).items()
            },
            frozenset(manifest.get("typed", ())),
            manifest.get("views", {}),
            manifest.get("offered_keys", {}),
            manifest.get("checked", {}),
        )

    def snapshot_to_load(self, scope: Scope) -> Snapshot:
        """Return the latest snapshot, or raise `ScopeMismatch` if it already has a different scope."""
        current = self.snapshot()
        if current.scope not in (None, scope):
            raise ScopeMismatch(
                f"{self.folder} holds {current.scope} and cannot take {scope}."
            )
        return current

    def write_table(self, name: str, table: DataFrame) -> str:
        """Stage a table in a new directory, not yet visible to readers, and return its path."""
        check_schema(name, table)
        path = self._versions.new_data_path(name)
        table.write.parquet(path)
        return path

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Run `write_table` for several tables concurrently."""
        writes = {
            name: partial(self.write_table, name, table)
            for name, table in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def publish(self, base: Snapshot, paths: Mapping[str, str]) -> Snapshot:
        """Commit a new version on top of ``base`` with the tables at ``paths`` added or replaced."""
        return self.commit(base.with_tables(paths))

    def commit(self, draft: Snapshot) -> Snapshot:
        """Commit a draft snapshot as the next version.

        Raises `ConcurrentUpdate` if the draft's base snapshot is no longer the latest.
        """
        published = replace(
            draft, version=draft.version + 1, published_at=datetime.now(timezone.utc)
        )
        to_relative = self._versions.relative
        manifest = {
            "states": draft.scope and draft.scope.states,
            "published_at": published.published_at.isoformat(),
            "tables": {name: to_relative(path) for name, path in draft.paths.items()},
            "appended": {
                name: list(map(to_relative, parts))
                for name, parts in draft.appended.items()
            },
            "typed": sorted(draft.typed),
            "views": draft.views,
            "offered_keys": draft.offered_keys,
            "checked": draft.checked,
        }
        self._versions.publish(published.version, manifest)
        log.info("Published version %d of %s", published.version, self.folder)
        return published

    def adopt(self, paths: Mapping[str, str], scope: Scope | None = None) -> Snapshot:
        """Publish external Parquet tables in place, logging validation failures as warnings.

        The source files are never copied or modified.
        """
        base = self.snapshot()
        qualified_paths = {
            name: files.qualify_path(self.spark, path) for name, path in paths.items()
        }
        draft = replace(
            base.with_tables(qualified_paths, typed=False), scope=scope or base.scope
        )
        return self._commit_with_warnings(draft, list(paths))

    def replace_table(self, name: str, table: DataFrame) -> Snapshot:
        """Publish a new version with one table replaced, logging key violations as warnings.

        Use `chargelens.warehouse.writes.replace_rows` to reject violations instead.
        """
        draft = self.snapshot().with_tables({name: self.write_table(name, table)})
        return self._commit_with_warnings(draft, [name])

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """See `VersionedFolder.unused_paths`."""
        return self._versions.unused_paths(keep_versions)

    def _commit_with_warnings(
        self, draft: Snapshot, changed_tables: list[str]
    ) -> Snapshot:
        if DIMENSION_KEYS.keys() & changed_tables:
            # The other dimensions may never have been validated, and the same fact table scan covers them.
            changed_tables = [*changed_tables, *DIMENSION_KEYS]
        try:
            if violations := build_constraint_report(
                draft.tables(), changed_tables
            ).violations:
                log.warning(
                    "The tables of %s now violate %s.",
                    self.folder,
                    describe_violations(violations),
                )
        except READ_FAILURES as error:
            log.warning(
                "The keys of %s could not be checked: %s",
                self.folder,
                summarize_error(error),
            )
        return self.commit(draft)


def find_warehouse(
    spark: SparkSession,
    folder: str | None = None,
    scope: Scope | str | None = None,
    root: str = DEFAULT_ROOT,
) -> Warehouse:
    """Find a warehouse by ``folder`` or by ``scope`` under ``root``, defaulting to the latest under ``root``."""
    if folder is not None and scope is not None:
        raise ValueError("Name a warehouse folder or a scope, not both.")
    if folder is not None:
        requested = Warehouse(spark, folder)
    elif scope is not None:
        requested = Warehouse.for_scope(spark, root, scope)
    else:
        requested = None
    if requested and requested.snapshot().version:
        return requested

    publish_times = {
        name: published_at
        for name in files.list_names(spark, root)
        if (published_at := Warehouse(spark, f"{root}/{name}").snapshot().published_at)
    }
    if publish_times and not requested:
        latest_name = max(publish_times, key=publish_times.get)
        log.info(
            "Taking the newest of the %d warehouses under %s: %s",
            len(publish_times),
            root,
            latest_name,
        )
        return Warehouse(spark, f"{root}/{latest_name}")
    raise WarehouseNotFound(
        f"There is no warehouse in {requested.folder if requested else root}. "
        f"Warehouses under {root}: {', '.join(publish_times) or 'none'}."
    )
