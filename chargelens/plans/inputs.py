"""Input tables and shared setup steps for jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import peers, scoring
from chargelens.schema import BENCHMARKS, FACTS, GEOGRAPHY, PROCEDURES, PROVIDERS
from chargelens.sources import tables
from chargelens.storage.files import read_parquet
from chargelens.storage.scratch import new_scratch_path
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse


class DataFolder:
    """Lazy scans of the tables in one folder, each stored as ``<name>.parquet`` (a file or a folder).

    If the folder is a warehouse, the five stored tables are read from its latest snapshot.
    All access is read-only.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def raw_lines(self) -> DataFrame:
        """The latest extract as string columns, with its original headers."""
        return read_parquet(self.spark, self.path(tables.RAW_LINES))

    @cached_property
    def legacy_lines(self) -> DataFrame:
        """The legacy extract as string columns, with its original headers."""
        return read_parquet(self.spark, self.path(tables.LEGACY_LINES))

    @cached_property
    def downloads(self) -> DataFrame:
        """Downloaded CSV files and ZIP archives as raw bytes."""
        return self._read(tables.DOWNLOADS, tables.DOWNLOAD_SCHEMA)

    @cached_property
    def catalogs(self) -> DataFrame:
        """Snapshots of the publisher's JSON catalog."""
        return self._read(tables.CATALOGS, tables.CATALOG_SCHEMA)

    @cached_property
    def definitions(self) -> DataFrame:
        """SQL definitions of analysts' tables, views and indexes."""
        return self._read(tables.DEFINITIONS, tables.DEFINITION_SCHEMA)

    @cached_property
    def replies(self) -> DataFrame:
        """Recorded responses and errors from a hosted model, by provider and code."""
        return self._read(tables.REPLIES, tables.REPLY_SCHEMA)

    @cached_property
    def stored(self) -> Snapshot:
        """Snapshot of the five tables written by a previous load."""
        snapshot = Warehouse(self.spark, self.folder).snapshot()
        if snapshot.version:
            return snapshot
        paths = {name: self.path(table) for name, table in tables.STORED_TABLES.items()}
        return Snapshot(self.spark, 0, paths)

    @cached_property
    def providers(self) -> DataFrame:
        return self.stored[PROVIDERS]

    @cached_property
    def procedures(self) -> DataFrame:
        return self.stored[PROCEDURES]

    @cached_property
    def geography(self) -> DataFrame:
        return self.stored[GEOGRAPHY]

    @cached_property
    def facts(self) -> DataFrame:
        return self.stored[FACTS]

    @cached_property
    def benchmarks(self) -> DataFrame:
        return self.stored[BENCHMARKS]

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), schema=schema)


def resolve_output_folder(
    spark: SparkSession, destination: str | None, label: str
) -> str:
    """Return ``destination`` if given, otherwise a new scratch path."""
    return str(destination or new_scratch_path(spark, label))


def working_copy(data: DataFolder, destination: str | None = None) -> Warehouse:
    """Create a warehouse as a shallow clone of the stored tables, sharing any files it doesn't replace."""
    return Warehouse.working_copy(data.stored, destination)


def load_eligible_facts(data: DataFolder) -> DataFrame:
    """Load the stored facts that have a markup and a peer group."""
    return peers.get_eligible_facts(data.facts, data.providers)


def load_scored_facts(data: DataFolder) -> DataFrame:
    """Load the eligible facts and score their markups against recomputed baselines."""
    return scoring.score_markups(load_eligible_facts(data))


def load_flagged_facts(data: DataFolder) -> DataFrame:
    """Load the scored facts flagged by the markup rule."""
    return scoring.get_flagged_facts(data.facts, data.providers)


def load_markup_anomalies(data: DataFolder) -> DataFrame:
    """Load the flagged facts, formatted for reporting."""
    return scoring.find_markup_anomalies(data.facts, data.providers)
