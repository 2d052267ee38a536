"""Append, overwrite and delete operations that enforce the warehouse's schemas and key constraints.

Writes are atomic. An invalid schema raises `SchemaMismatch` before anything is written. If a write would
violate a key constraint in any table, `ConstraintViolation` reports the keys and the number of violating
rows. Missing tables are treated as empty, and deletes never cascade.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.errors import ConstraintViolation, SchemaMismatch
from chargelens.frames import create_status_df
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.quality.constraints import enforce_constraints
from chargelens.schema import BENCHMARKS, FACTS, PROVIDERS, TABLE_SCHEMAS
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse

_WRITE_RESULT_SCHEMA = (
    "write_no int, status string, violations bigint, providers bigint, facts bigint, benchmarks bigint, "
    "reason string"
)


def append_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> Snapshot:
    """Append ``rows`` to table ``name`` without rewriting existing rows."""
    base = warehouse.snapshot()
    return _publish_if_valid(
        warehouse, base.with_part(name, warehouse.write_table(name, rows))
    )


def replace_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> Snapshot:
    """Overwrite table ``name`` with ``rows``."""
    base = warehouse.snapshot()
    return _publish_if_valid(
        warehouse, base.with_tables({name: warehouse.write_table(name, rows)})
    )


def delete_rows(
    warehouse: Warehouse, name: str, criteria: Column | DataFrame
) -> Snapshot:
    """Delete rows matching ``criteria``: a predicate, or a DataFrame whose columns are the join keys."""
    base = warehouse.snapshot()
    table = base.table_or_empty(name)
    if isinstance(criteria, DataFrame):
        remaining_df = lookup_join_aggregate(
            table, criteria.distinct(), criteria.columns, "left_anti"
        )
    else:
        remaining_df = table.where(~F.coalesce(criteria, F.lit(False)))
    return _publish_if_valid(
        warehouse, base.with_tables({name: warehouse.write_table(name, remaining_df)})
    )


def run_writes(
    warehouse: Warehouse, writes: Sequence[Callable[[Warehouse], Snapshot]]
) -> DataFrame:
    """Run the writes in order and return the status and committed row counts after each one.

    The status is 'published', 'refused' (with the violating row count in ``violations``) or 'wrong_type'.
    Rejected writes report a ``reason``, leave the tables unchanged and do not block later writes.
    """
    results = []
    for write_no, write in enumerate(writes, start=1):
        try:
            write(warehouse)
            status, violations, reason = "published", 0, None
        except SchemaMismatch as error:
            status, violations, reason = "wrong_type", None, str(error)
        except ConstraintViolation as error:
            status, violations, reason = "refused", error.rows, str(error)
        counts = dict(warehouse.snapshot().row_counts().collect())
        results.append(
            (
                write_no,
                status,
                violations,
                counts[PROVIDERS],
                counts[FACTS],
                counts[BENCHMARKS],
                reason,
            )
        )
    return create_status_df(warehouse.spark, results, _WRITE_RESULT_SCHEMA)


def _publish_if_valid(warehouse: Warehouse, draft: Snapshot) -> Snapshot:
    """Enforce key constraints on tables changed by any writer since they last passed, then commit."""
    # Fingerprint first, so a file modified during validation is revalidated by the next write.
    fingerprints = {name: draft.fingerprint(name) for name in TABLE_SCHEMAS}
    cached_counts = draft.checked_rows()
    counts = (
        cached_counts
        | enforce_constraints(draft.tables(), TABLE_SCHEMAS.keys() - cached_counts).rows
    )
    checked = {
        name: {"fingerprint": fingerprints[name], "rows": counts[name]}
        for name in TABLE_SCHEMAS
    }
    return warehouse.commit(replace(draft, checked=checked))
