"""Check the output of each built-in job against its DuckDB reference query."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from chargelens import columns as c
from chargelens.plans import benchmarks_sql, loading_sql, reporting_sql
from chargelens.plans.index import discover_jobs
from chargelens.plans.inputs import DataFolder
from chargelens.storage.scratch import estimate_source_bytes
from tests.comparing import assert_matches_sql
from tests.overlapping import run_selected_cases

JOBS = discover_jobs()

# Jobs with columns the reference SQL cannot reproduce: surrogate keys or free-form text.
PARTIAL_SQL_REFERENCES = {
    "fact_reload": (loading_sql.RELOADED_FACTS_WITHOUT_IDS, c.FACT_ID),
    "benchmark_refresh": (benchmarks_sql.BENCHMARKS_FROM_STAR, c.BENCHMARK_ID),
    "memo_batch": (reporting_sql.MEMOS_WITHOUT_TEXT, "memo_text"),
    "anomaly_worklist": (reporting_sql.WORKLIST_WITHOUT_SUMMARIES, "summary"),
    "audit_narrative": (reporting_sql.NARRATIVE_FIGURES, "narrative"),
    "memo_fields": (reporting_sql.MEMO_FIELDS_WITHOUT_LABELS, "label"),
    "recorded_narratives": (
        reporting_sql.RECORDED_PROVENANCE,
        "narrative",
        "narrative_note",
    ),
}
# Rerun with broadcast joins disabled to exercise the code paths used for large tables.
LARGE_JOIN_JOBS = (
    "billing_elasticity_anomalies",
    "provider_peer_benchmark",
    "markup_against_other_providers",
    "peer_percentile_ranks",
    "duplicate_facts",
    "provider_risk_profile",
    "stream_markup_alerts",
    "stream_provider_insert",
    "diagnostics_report",
    "warehouse_reconcile",
)
# Rerun with a broadcast threshold that only the providers exceed, so facts are filtered before the join.
SCREENING_JOBS = ("billing_elasticity_anomalies", "escalation_queue", "view_counts")


def get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


def is_analysis_job(name: str) -> bool:
    return JOBS[name].__module__.endswith(
        (".benchmarks", ".scoring", ".targeting", ".history")
    )


JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS if name in PARTIAL_SQL_REFERENCES or get_reference_sql(name)
]
# Each case is (job name, dataset, broadcast mode).
CASES = [
    *((name, "sample", "default") for name in JOBS_WITH_REFERENCE_SQL),
    *(
        (name, "odd", "default")
        for name in JOBS_WITH_REFERENCE_SQL
        if is_analysis_job(name)
    ),
    *((name, "sample", "nothing") for name in LARGE_JOIN_JOBS),
    *(
        (name, dataset, "summaries")
        for name in SCREENING_JOBS
        for dataset in ("sample", "odd")
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir) -> Iterator[dict[tuple, Future]]:
    def compare(case: tuple[str, str, str]) -> None:
        name, dataset, broadcast_mode = case
        session = spark.newSession()
        input_dir = odd_dir if dataset == "odd" else data_dir
        thresholds = {
            "nothing": -1,
            "summaries": estimate_source_bytes(DataFolder(session, input_dir).providers)
            - 1,
        }
        if broadcast_mode in thresholds:
            session.conf.set(
                "spark.sql.autoBroadcastJoinThreshold", thresholds[broadcast_mode]
            )
        sql, *ignored_columns = PARTIAL_SQL_REFERENCES.get(name) or [
            get_reference_sql(name)
        ]
        assert_matches_sql(
            JOBS[name](session, input_dir).drop(*ignored_columns), sql, input_dir
        )

    yield from run_selected_cases(request, compare)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
