"""Warehouse health checks.

Checks run concurrently and each returns a list of findings. A check that cannot read its tables reports
'ERROR' without stopping the others. Checks that need the facts' specialties share one `get_census` result.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from chargelens.errors import READ_FAILURES, summarize_error
from chargelens.frames import create_status_df
from chargelens.operators import scoring
from chargelens.quality import coverage, integrity
from chargelens.quality.definitions import find_legacy_names
from chargelens.schema import BENCHMARKS, FACTS, PROCEDURES, PROVIDERS, TABLE_SCHEMAS
from chargelens.scope import Scope
from chargelens.session import run_concurrently
from chargelens.warehouse.maintenance import get_census, initialize_warehouse
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import DEFAULT_ROOT, Warehouse, find_warehouse

log = logging.getLogger(__name__)


class Finding(NamedTuple):
    check_name: str
    subject: str
    value: float | None
    status: str


@dataclass(frozen=True)
class Check:
    """A health check. ``subjects`` are the (check name, subject) pairs reported as errors if ``run`` fails."""

    run: Callable[[], list[Finding]]
    subjects: tuple[tuple[str, str], ...] = ()

    def __call__(self) -> list[Finding]:
        try:
            return self.run()
        except READ_FAILURES as error:
            log.error("A check could not be completed: %s", summarize_error(error))
            return [
                Finding(name, subject, None, "ERROR") for name, subject in self.subjects
            ]


def diagnose(
    spark: SparkSession,
    folder: str | None = None,
    state: Scope | str | None = None,
    *,
    root: str = DEFAULT_ROOT,
    definitions: DataFrame | None = None,
) -> DataFrame:
    """Run health checks on the warehouse identified by ``folder`` or ``state``; see `find_warehouse`.

    ``definitions`` are first scanned for legacy names. The other checks run on a reconciled working
    copy that shares the warehouse's files; the warehouse itself is not modified.
    """
    original_snapshot = find_warehouse(spark, folder, state, root).snapshot()
    findings = [] if definitions is None else build_legacy_name_check(definitions)()

    try:
        snapshot = initialize_warehouse(
            Warehouse.working_copy(original_snapshot), for_checks=True
        )
    except READ_FAILURES as error:
        snapshot = original_snapshot
        log.error(
            "Checking the tables as stored, since reconciling failed: %s",
            summarize_error(error),
        )
    return _build_report(
        spark, findings + _collect_findings(spark, build_health_checks(snapshot))
    )


def run_checks(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    """Run and log ``checks``; return ``check_name``, ``subject``, ``value`` and ``status``."""
    return _build_report(spark, _collect_findings(spark, checks))


def build_health_checks(snapshot: Snapshot) -> list[Check]:
    """Build all health checks for ``snapshot`` without reconciling it."""
    return [
        *build_table_checks(snapshot),
        *build_view_checks(snapshot),
        Check(partial(_log_sample_fact, snapshot)),
        Check(
            partial(_report_top_specialties, snapshot), (("top_specialty", PROVIDERS),)
        ),
        Check(
            partial(_check_orphans, snapshot),
            (("orphans", "rows"), ("orphans", "percent")),
        ),
        Check(
            partial(_check_fairness, snapshot),
            (
                ("coverage", "eligible"),
                ("fairness", "unmatched"),
                ("fairness", "anomaly_gap"),
            ),
        ),
    ]


def build_table_checks(snapshot: Snapshot) -> list[Check]:
    """Build a row count check per table, reporting 'OK', 'EMPTY', or 'ERROR' on a schema mismatch."""

    def check_table(name: str) -> list[Finding]:
        snapshot.check_columns(name, every_file=True)
        row_count = snapshot.scan(name).count()
        if name == BENCHMARKS and not row_count:
            log.warning("There are no benchmarks, so no markup can be scored.")
        return [Finding("table_rows", name, row_count, "OK" if row_count else "EMPTY")]

    return [
        Check(partial(check_table, name), (("table_rows", name),))
        for name in TABLE_SCHEMAS
    ]


def build_view_checks(snapshot: Snapshot) -> list[Check]:
    """Build a row count check per standard scoring view, reporting 'OK' or 'ZERO'."""
    row_counters = {
        "billing_elasticity_anomalies": lambda: _get_markup_fairness(
            snapshot
        ).anomaly_rows,
        "em_upcoding_anomalies": partial(_count_upcoding_anomalies, snapshot),
        "provider_peer_benchmark": lambda: get_census(snapshot).variance_rows(
            snapshot[PROCEDURES]
        ),
    }

    def check_view(name: str) -> list[Finding]:
        row_count = row_counters[name]()
        return [Finding("view_rows", name, row_count, "OK" if row_count else "ZERO")]

    return [
        Check(partial(check_view, name), (("view_rows", name),))
        for name in row_counters
    ]


def build_legacy_name_check(definitions: DataFrame) -> Check:
    """Build a check that counts the stored definitions still using legacy column names."""
    return Check(
        lambda: [
            _expect_zero(
                "legacy_names", "objects", find_legacy_names(definitions).count()
            )
        ],
        (("legacy_names", "objects"),),
    )


def _log_sample_fact(snapshot: Snapshot) -> list[Finding]:
    for column_name, value in integrity.get_sample_fact(snapshot[FACTS]).collect():
        log.info("sample fact: %s = %s", column_name, value)
    return []


def _report_top_specialties(snapshot: Snapshot) -> list[Finding]:
    top_specialties = integrity.get_top_specialties(snapshot[PROVIDERS]).collect()
    return [
        Finding("top_specialty", specialty, count, "OK")
        for specialty, count in top_specialties
    ]


def _count_upcoding_anomalies(snapshot: Snapshot) -> int:
    return scoring.find_upcoding_anomalies(snapshot[FACTS], snapshot[PROVIDERS]).count()


def _check_orphans(snapshot: Snapshot) -> list[Finding]:
    summary = get_census(snapshot).orphans().first().asDict()
    return [
        _expect_zero("orphans", subject, value) for subject, value in summary.items()
    ]


def _get_markup_fairness(snapshot: Snapshot) -> Row:
    return snapshot.derived(_compute_markup_fairness, FACTS, PROVIDERS, BENCHMARKS)


def _compute_markup_fairness(snapshot: Snapshot) -> Row:
    scored_df = scoring.score_markups(
        get_census(snapshot).eligible(), snapshot[BENCHMARKS]
    )
    return coverage.fairness(scored_df, snapshot[BENCHMARKS]).first()


def _check_fairness(snapshot: Snapshot) -> list[Finding]:
    metrics = _get_markup_fairness(snapshot)
    return [
        Finding("coverage", "eligible", metrics.eligible_rows, "OK"),
        _expect_zero("fairness", "unmatched", metrics.unmatched_rows),
        _expect_zero("fairness", "anomaly_gap", metrics.anomaly_gap),
    ]


def _expect_zero(check_name: str, subject: str, value: float) -> Finding:
    return Finding(check_name, subject, value, "WARN" if value > 0 else "OK")


def _collect_findings(spark: SparkSession, checks: Iterable[Check]) -> list[Finding]:
    results = run_concurrently(spark, dict(enumerate(checks)))
    return [finding for findings in results.values() for finding in findings]


def _build_report(spark: SparkSession, findings: list[Finding]) -> DataFrame:
    for finding in findings:
        level = logging.INFO if finding.status == "OK" else logging.WARNING
        log.log(level, "%s %s: %s [%s]", *finding)
    schema = "check_name string, subject string, value double, status string"
    return create_status_df(spark, findings, schema)
