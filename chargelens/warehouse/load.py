"""Release loading: insert new keys into the dimensions, and overwrite the facts and benchmarks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.errors import InvalidScope, ScopeMismatch, UnusableSource
from chargelens.frames import create_status_df, union_all
from chargelens.functions.numbers import total
from chargelens.operators import peers
from chargelens.operators.dimensions import build_dimensions
from chargelens.operators.facts import MERGE_ACTION, build_facts, upsert_facts
from chargelens.operators.standardize import get_loadable_lines
from chargelens.quality.constraints import enforce_constraints
from chargelens.schema import (
    BENCHMARKS,
    DIMENSION_KEYS,
    FACTS,
    GEOGRAPHY,
    PROCEDURES,
    PROVIDERS,
    find_missing_required_fields,
)
from chargelens.scope import ALL_STATES, DEFAULT_SCOPE, Scope
from chargelens.sources.extracts import read_extracts
from chargelens.storage.scratch import materialize
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def load_release(
    source: DataFrame | str | Sequence[str],
    warehouse: Warehouse,
    scope: Scope | str = DEFAULT_SCOPE,
    *,
    strict: bool = False,
    allow_empty: bool = True,
) -> Snapshot:
    """Load the lines in ``scope`` from an all-string DataFrame, or from CSV files and ZIP archives.

    The scope and headers are validated before anything is written. Malformed numbers become null,
    or fail the load if ``strict``. A release with no loadable lines logs a warning if ``allow_empty``
    and raises `UnusableSource` otherwise. The load is atomic: a failure leaves the warehouse unchanged.
    """
    scope = Scope.of(scope)
    warehouse.snapshot_to_load(scope)
    if isinstance(source, DataFrame):
        require_key_headers(source)
        # A column-pruned scan per table is cheaper than materializing every column.
        lines = get_loadable_lines(source, scope, strict=strict)
    else:
        raw_df = read_extracts(warehouse.spark, source)
        lines = materialize(get_loadable_lines(raw_df, scope, strict=strict))
    return load_lines(lines, warehouse, scope, allow_empty=allow_empty)


def require_key_headers(raw_df: DataFrame) -> None:
    """Raise `UnusableSource` if key columns are missing, since loading would empty the fact table."""
    if missing_fields := find_missing_required_fields(raw_df.columns):
        raise UnusableSource(
            f"The extract has no header for {', '.join(missing_fields)}."
        )


def load_lines(
    lines: DataFrame, warehouse: Warehouse, scope: Scope, *, allow_empty: bool = True
) -> Snapshot:
    """Write the five tables from `get_loadable_lines` output, validate their keys and publish atomically."""
    base_snapshot = warehouse.snapshot_to_load(scope)
    paths = warehouse.write_tables(build_tables(lines, _get_dimensions(base_snapshot)))
    return _validate_and_publish(
        warehouse, base_snapshot.with_tables(paths), scope, allow_empty
    )


def merge_release(raw_df: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Upsert new and corrected lines from an all-string DataFrame, retaining unmatched facts.

    Only lines in the warehouse's scope are merged; see `upsert_facts` for version precedence.
    Existing facts have no specialty column, so benchmarks are rebuilt using the provider's specialty.
    """
    timestamp_columns = (c.PUBLISHED_AT, c.RECEIVED_AT)
    require_key_headers(raw_df)
    if not set(timestamp_columns) <= set(raw_df.columns):
        raise UnusableSource(
            f"Versions of a line cannot be ordered without {' and '.join(timestamp_columns)}."
        )
    base_snapshot = warehouse.snapshot()
    scope = base_snapshot.scope or ALL_STATES
    lines = get_loadable_lines(raw_df, scope, keep=timestamp_columns)

    merged_facts = upsert_facts(base_snapshot[FACTS], lines).drop(MERGE_ACTION)
    paths = warehouse.write_tables(
        build_dimensions(lines, _get_dimensions(base_snapshot)) | {FACTS: merged_facts}
    )
    staged = base_snapshot.with_tables(paths)
    benchmarks_path = warehouse.write_table(
        BENCHMARKS, peers.build_star_benchmark_table(staged[FACTS], staged[PROVIDERS])
    )
    return _validate_and_publish(
        warehouse,
        staged.with_tables({BENCHMARKS: benchmarks_path}),
        scope,
        allow_empty=True,
    )


def run_load_requests(
    raw_df: DataFrame, requests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Load ``raw_df`` for each (warehouse folder, scope text) request in order and return their statuses.

    The status is 'loaded', 'refused' if the warehouse has a different scope, or 'invalid' if the scope
    cannot be parsed. Refused and invalid requests change nothing and don't stop later requests.
    """
    spark = raw_df.sparkSession
    outcomes = []
    for request_no, (folder, scope_text) in enumerate(requests, start=1):
        warehouse = Warehouse(spark, folder)
        try:
            scope = Scope.of(scope_text)
            load_release(raw_df, warehouse, scope)
            outcome = (str(scope), "loaded")
        except ScopeMismatch:
            outcome = (str(scope), "refused")
        except InvalidScope:
            outcome = (None, "invalid")
        snapshot = warehouse.snapshot()
        outcomes.append(
            (request_no, *outcome, snapshot[FACTS].count() if FACTS in snapshot else 0)
        )
    return create_status_df(
        spark, outcomes, "request_no int, scope string, status string, facts bigint"
    )


def build_tables(
    lines: DataFrame,
    existing_dimensions: Mapping[str, DataFrame],
    within: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the five warehouse tables from ``lines``, extending any ``existing_dimensions``."""
    return build_dimensions(lines, existing_dimensions, within) | {
        FACTS: build_facts(lines, *within),
        BENCHMARKS: peers.to_benchmark_table(peers.benchmarks(lines, within)),
    }


def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return a single-row summary of a loaded warehouse: scope, row counts and control totals."""
    row_count = F.count("*")
    metrics_df = union_all(
        [
            snapshot[PROVIDERS].agg(row_count.alias("providers")),
            snapshot[PROCEDURES].agg(row_count.alias("procedures")),
            snapshot[GEOGRAPHY].agg(row_count.alias("zips")),
            snapshot[FACTS].agg(
                row_count.alias("facts"), total(c.SERVICES).alias("total_services")
            ),
            snapshot[BENCHMARKS].agg(
                row_count.alias("benchmark_groups"),
                total(c.PEER_COUNT).alias("benchmarked_lines"),
                F.avg(c.BASELINE).alias("mean_peer_markup"),
            ),
        ]
    )
    column_order = (
        "providers",
        "procedures",
        "zips",
        "facts",
        "benchmark_groups",
        "benchmarked_lines",
        "total_services",
        "mean_peer_markup",
    )
    scope = F.lit(snapshot.scope and str(snapshot.scope)).cast("string")
    return metrics_df.agg(
        scope.alias("scope"), *(F.max(name).alias(name) for name in column_order)
    )


def summarize_load_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return incoming, added and removed row counts per table for the load between two snapshots."""
    counts_df = union_all(
        [
            before.row_counts().withColumnRenamed("row_count", "before"),
            after.row_counts().withColumnRenamed("row_count", "after"),
            create_status_df(
                after.spark,
                after.offered_keys.items(),
                "table_name string, keys bigint",
            ),
        ]
    )
    rows_before = F.max("before")
    rows_after = F.max("after")
    is_overwritten = F.col("table_name").isin(FACTS, BENCHMARKS)
    rows_removed = F.when(is_overwritten, rows_before).otherwise(0)
    return counts_df.groupBy("table_name").agg(
        rows_before.alias("rows_before"),
        F.when(is_overwritten, rows_after)
        .otherwise(F.max("keys"))
        .alias("rows_offered"),
        (rows_after - rows_before + rows_removed).alias("rows_added"),
        rows_removed.alias("rows_removed"),
        rows_after.alias("rows_after"),
    )


def _get_dimensions(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {name: snapshot[name] for name in DIMENSION_KEYS if name in snapshot}


def _validate_and_publish(
    warehouse: Warehouse, staged: Snapshot, scope: Scope, allow_empty: bool
) -> Snapshot:
    report = enforce_constraints(staged.tables())
    if not report.rows[FACTS]:
        if not allow_empty:
            raise UnusableSource(
                f"The release has no loadable line for {scope}, and would leave no facts."
            )
        log.warning(
            "The release has no loadable line for %s; %s now has no facts.",
            scope,
            warehouse.folder,
        )
    log.info(
        "Loaded %s: %s",
        scope,
        ", ".join(f"{name} {count:,}" for name, count in report.rows.items()),
    )
    # Every loaded line becomes a fact, so the fact table's foreign keys are the incoming dimension keys.
    return warehouse.commit(replace(staged, scope=scope, offered_keys=report.used_keys))
