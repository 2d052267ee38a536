"""End-to-end audit pipeline, from source extract to audit memos."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from chargelens.reports.memos import write_memos
from chargelens.scope import DEFAULT_SCOPE, Scope
from chargelens.session import run_concurrently
from chargelens.warehouse.diagnostics import build_health_checks, run_checks
from chargelens.warehouse.load import load_release
from chargelens.warehouse.maintenance import initialize_warehouse
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse
from chargelens.warehouse.views import billing_elasticity_anomalies


class AuditResult(NamedTuple):
    snapshot: Snapshot
    health: DataFrame
    memos: DataFrame


def run_audit(
    source: DataFrame | str | Sequence[str],
    warehouse: Warehouse,
    reports_folder: str,
    scope: Scope | str = DEFAULT_SCOPE,
    *,
    strict: bool = False,
    allow_empty: bool = True,
    **memo_options,
) -> AuditResult:
    """Load ``source``, reconcile the warehouse, run health checks and write memos on the top anomalies.

    The health checks and memos read the same published snapshot. See `write_memos` for ``memo_options``.
    """
    spark = warehouse.spark
    load_release(source, warehouse, scope, strict=strict, allow_empty=allow_empty)
    snapshot = initialize_warehouse(warehouse, for_checks=True)
    anomalies = billing_elasticity_anomalies(snapshot)
    steps = {
        "health": lambda: run_checks(spark, build_health_checks(snapshot)),
        "memos": lambda: write_memos(
            anomalies, reports_folder, snapshot.scope, **memo_options
        ),
    }
    return AuditResult(snapshot, **run_concurrently(spark, steps))
