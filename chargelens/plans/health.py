"""Data quality jobs for the stored warehouse and the SQL definitions built on it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.frames import create_status_df, union_all
from chargelens.operators.peers import benchmarks_from_star
from chargelens.plans.inputs import (
    DataFolder,
    load_eligible_facts,
    load_markup_anomalies,
    load_scored_facts,
    working_copy,
)
from chargelens.quality import constraints, coverage, definitions, integrity
from chargelens.schema import DIMENSION_KEYS, GEOGRAPHY
from chargelens.scope import ALL_STATES
from chargelens.session import create_isolated_session
from chargelens.storage.files import read_parquet
from chargelens.warehouse import diagnostics, views
from chargelens.warehouse.load import load_release
from chargelens.warehouse.maintenance import reconcile, refresh_benchmarks
from chargelens.warehouse.store import Warehouse


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full health check: legacy names, row counts, specialties, orphans and benchmark coverage."""
    data = DataFolder(spark, data_dir)
    return diagnostics.diagnose(
        spark, working_copy(data).folder, definitions=data.definitions
    )


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a warehouse without geography or views twice, then summarize its registered SQL objects."""
    snapshot = DataFolder(spark, data_dir).stored
    paths = {name: path for name, path in snapshot.paths.items() if name != GEOGRAPHY}
    warehouse = Warehouse.working_copy(replace(snapshot, paths=paths, views={}))
    reconcile(warehouse)
    return views.summarize_registered_objects(reconcile(warehouse))


def stored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the views once and summarize them from a new session after each phase.

    The phases are storing the views, refreshing the benchmarks and reloading the warehouse.
    """
    data = DataFolder(spark, data_dir)
    warehouse = working_copy(data)
    phases = {
        "stored": lambda: views.store_views(warehouse),
        "refreshed": lambda: refresh_benchmarks(warehouse),
        "reloaded": lambda: load_release(data.raw_lines, warehouse, ALL_STATES),
    }
    rows = []
    for phase, run_phase in phases.items():
        run_phase()
        totals = views.summarize_views(
            views.open_warehouse(create_isolated_session(spark), warehouse.folder)
        )
        rows += [(phase, *row) for row in totals.collect()]
    return create_status_df(spark, rows, f"phase string, {totals.schema.toDDL()}")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and status of each stored table, without reconciling the warehouse."""
    snapshot = DataFolder(spark, data_dir).stored
    return diagnostics.run_checks(spark, diagnostics.build_table_checks(snapshot))


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and status of each scoring view, using the stored benchmarks."""
    snapshot = DataFolder(spark, data_dir).stored
    return diagnostics.run_checks(spark, diagnostics.build_view_checks(snapshot))


def benchmark_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count peer groups in the stored and recomputed benchmarks. A count of zero is a warning."""
    data = DataFolder(spark, data_dir)
    tables = {
        "stored": data.benchmarks,
        "refreshed": benchmarks_from_star(data.facts, data.providers),
    }
    return union_all(
        coverage.benchmark_presence(table).select(F.lit(label).alias("benchmarks"), "*")
        for label, table in tables.items()
    )


def top_specialties(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top specialties by provider count."""
    return integrity.get_top_specialties(DataFolder(spark, data_dir).providers, limit)


def sample_fact_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact with the lowest ID as column-value pairs, to preview the table."""
    return integrity.get_sample_fact(DataFolder(spark, data_dir).facts)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against the warehouse's type, key and not-null constraints."""
    # Read without an explicit schema, since the stored data types are also validated.
    snapshot = DataFolder(spark, data_dir).stored
    tables = {
        name: read_parquet(spark, *snapshot.locations(name)) for name in snapshot.paths
    }
    return constraints.check_constraints(tables)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider, procedure and ZIP keys in the fact table that have no matching dimension row."""
    data = DataFolder(spark, data_dir)
    return integrity.find_orphan_keys(
        data.facts, {name: data.stored[name] for name in DIMENSION_KEYS}
    )


def duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate service lines, which inflate volumes and peer counts."""
    return integrity.duplicate_facts(DataFolder(spark, data_dir).facts)


def peer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible facts covered by a stored benchmark, by specialty."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_peer_coverage(load_eligible_facts(data), data.benchmarks)


def anomaly_benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peer groups whose current anomalies go undetected because they have no stored benchmark."""
    data = DataFolder(spark, data_dir)
    return coverage.find_missing_benchmarks(
        load_markup_anomalies(data), data.benchmarks
    )


def fairness_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored benchmarks cover every eligible fact and every current anomaly."""
    data = DataFolder(spark, data_dir)
    return coverage.fairness(load_scored_facts(data), data.benchmarks).drop(
        "anomaly_rows"
    )


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SQL definitions with legacy column names replaced by canonical ones."""
    return definitions.rewrite_definitions(DataFolder(spark, data_dir).definitions)


def legacy_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables, views and indexes whose definitions still use legacy column names."""
    return definitions.find_legacy_names(DataFolder(spark, data_dir).definitions)


def legacy_name_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all objects that use a legacy column name, along with their transitive dependents."""
    return definitions.trace_legacy_name_impact(DataFolder(spark, data_dir).definitions)
