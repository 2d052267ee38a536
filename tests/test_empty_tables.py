"""Test every built-in job on input tables that have a schema but no rows, as in a new deployment."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from chargelens.plans.index import discover_jobs
from chargelens.schema import STANDARD_FIELDS, TABLE_SCHEMAS
from chargelens.sources import tables
from tests.builders import write_parquet
from tests.overlapping import run_selected_cases

JOBS = discover_jobs()
INPUT_SCHEMAS = {
    tables.RAW_LINES: tables.RAW_LINE_SCHEMA,
    tables.LEGACY_LINES: ", ".join(f"{name} string" for name in STANDARD_FIELDS),
    tables.DOWNLOADS: tables.DOWNLOAD_SCHEMA,
    tables.CATALOGS: tables.CATALOG_SCHEMA,
    tables.DEFINITIONS: tables.DEFINITION_SCHEMA,
    tables.REPLIES: tables.REPLY_SCHEMA,
    **{
        stored_name: TABLE_SCHEMAS[name]
        for name, stored_name in tables.STORED_TABLES.items()
    },
}
# Reports that return rows even for empty input. All other jobs return no rows.
FIXED_ROW_COUNTS = {
    "benchmark_presence": 2,
    "constraint_violations": 11,
    "diagnostics_report": 14,
    "fairness_verdict": 1,
    "raw_column_profile": 17,
    "stored_views": 9,
    "table_counts": 5,
    "threshold_sweep": 20,
    "view_counts": 3,
    "warehouse_load": 1,
    "warehouse_reconcile": 8,
    "warehouse_reload": 5,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    folder = tmp_path_factory.mktemp("empty")
    for table_name, schema in INPUT_SCHEMAS.items():
        write_parquet(folder / f"{table_name}.parquet", [], schema)
    yield from run_selected_cases(
        request, lambda name: JOBS[name](spark.newSession(), str(folder)).collect()
    )


@pytest.mark.parametrize("case", JOBS)
def test_job_handles_empty_input(results, case):
    assert len(results[case].result()) == FIXED_ROW_COUNTS.get(case, 0)
