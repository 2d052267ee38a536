"""Jobs that load a release into a warehouse or one of its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators import dimensions, facts
from chargelens.operators.standardize import get_loadable_lines
from chargelens.plans.inputs import DataFolder, resolve_output_folder, working_copy
from chargelens.schema import DIMENSION_KEYS, FACTS, GEOGRAPHY, PROCEDURES, PROVIDERS
from chargelens.scope import ALL_STATES, DEFAULT_SCOPE, Scope
from chargelens.storage.scratch import keep
from chargelens.warehouse.export import export_warehouse, read_export
from chargelens.warehouse.load import (
    summarize_snapshot,
    summarize_load_changes,
    load_release,
)
from chargelens.warehouse.load_downloads import load_downloads, load_from_catalogs
from chargelens.warehouse.load_states import load_each_state
from chargelens.warehouse.store import Warehouse


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    scope: Scope | str = DEFAULT_SCOPE,
    destination: str | None = None,
) -> DataFrame:
    """Load a scope into a new warehouse twice to simulate a rerun, then summarize the result."""
    raw_lines = DataFolder(spark, data_dir).raw_lines
    warehouse = _open_warehouse(spark, destination)
    load_release(raw_lines, warehouse, scope)
    return summarize_snapshot(load_release(raw_lines, warehouse, scope))


def warehouse_reload(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the latest release into a copy of the stored warehouse and report row count changes per table."""
    data = DataFolder(spark, data_dir)
    warehouse = working_copy(data, destination)
    before = warehouse.snapshot()
    return summarize_load_changes(
        before, load_release(data.raw_lines, warehouse, ALL_STATES)
    )


def strict_state_loads(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build one warehouse per state, rejecting any state with a malformed numeric value."""
    root = resolve_output_folder(spark, destination, "warehouses")
    return load_each_state(DataFolder(spark, data_dir).raw_lines, root)


def archive_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load all downloaded CSV files and archives into one warehouse, and report each file's status."""
    return load_downloads(
        DataFolder(spark, data_dir).downloads, _open_warehouse(spark, destination)
    )


def catalog_to_warehouse(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Find the extract in each catalog and load the referenced downloads into one warehouse."""
    data = DataFolder(spark, data_dir)
    return load_from_catalogs(
        data.catalogs, data.downloads, _open_warehouse(spark, destination)
    )


def release_backfill(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the legacy release and then the latest, and return each provider as first loaded."""
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(spark, destination)
    legacy = load_release(data.legacy_lines, warehouse, ALL_STATES)
    latest = load_release(data.raw_lines, warehouse, ALL_STATES)
    legacy_providers = legacy[PROVIDERS].select(
        c.NPI, F.lit("legacy").alias("first_release")
    )
    fact_counts = latest[FACTS].groupBy(c.NPI).agg(F.count("*").alias("fact_rows"))
    return (
        latest[PROVIDERS]
        .join(legacy_providers, c.NPI, "left")
        .join(fact_counts, c.NPI, "left")
        .fillna({"first_release": "latest", "fact_rows": 0})
    )


def provider_insert_new(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Insert new providers from the latest release into a copy of the provider dimension."""
    return _insert_new_dimension_rows(
        DataFolder(spark, data_dir), PROVIDERS, dimensions.build_providers, destination
    )


def procedure_insert_new(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Insert new codes from the latest release into a copy of the procedure dimension."""
    return _insert_new_dimension_rows(
        DataFolder(spark, data_dir),
        PROCEDURES,
        dimensions.build_procedures,
        destination,
    )


def geography_insert_new(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Insert new ZIP codes from the latest release into a copy of the geography dimension."""
    return _insert_new_dimension_rows(
        DataFolder(spark, data_dir), GEOGRAPHY, dimensions.build_geography, destination
    )


def fact_reload(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite a working copy's fact table with the latest release, warning about orphan keys."""
    data = DataFolder(spark, data_dir)
    new_facts = facts.build_facts(get_loadable_lines(data.raw_lines))
    return working_copy(data, destination).replace_table(FACTS, new_facts)[FACTS]


def fact_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the latest release, including corrections, into a new copy of the stored facts."""
    data = DataFolder(spark, data_dir)
    lines = get_loadable_lines(data.raw_lines, keep=(c.PUBLISHED_AT, c.RECEIVED_AT))
    return keep(facts.upsert_facts(data.facts, lines), destination, FACTS).drop(
        c.FACT_ID
    )


def star_flat_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export facts, dimensions and stored baselines as one denormalized table, partitioned by state."""
    folder = resolve_output_folder(spark, destination, "export")
    export_warehouse(DataFolder(spark, data_dir).stored, folder)
    return read_export(spark, folder)


def _open_warehouse(spark: SparkSession, destination: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, destination, "warehouse"))


def _insert_new_dimension_rows(
    data: DataFolder,
    name: str,
    build_dimension: Callable[[DataFrame], DataFrame],
    destination: str | None,
) -> DataFrame:
    incoming = build_dimension(get_loadable_lines(data.raw_lines))
    merged = dimensions.insert_new(data.stored[name], incoming, [DIMENSION_KEYS[name]])
    return keep(merged, destination, name)
