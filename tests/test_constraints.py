"""Tests for key constraint checks: fact table scan counts, and counting each violating row once."""

import pytest

from chargelens.errors import ConstraintViolation
from chargelens.quality.constraints import check_constraints, enforce_constraints
from chargelens.schema import (
    BENCHMARKS,
    FACTS,
    GEOGRAPHY,
    PROCEDURES,
    PROVIDERS,
    TABLE_SCHEMAS,
)
from chargelens.storage.scratch import estimate_source_bytes
from tests.builders import (
    make_fact,
    make_fact_table,
    make_procedure_table,
    make_provider_table,
    table,
)
from tests.recording import recording

VALID_FACT_COUNT = 1000


def make_tables_with_facts(spark, *extra_facts: dict) -> dict:
    """Build valid tables, appending `extra_facts` after the facts with ids 1 to `VALID_FACT_COUNT`."""
    return {
        PROVIDERS: make_provider_table(spark, {"1": "Heart"}),
        PROCEDURES: make_procedure_table(spark, "99213"),
        GEOGRAPHY: table(spark, [("00501", "FL")], TABLE_SCHEMAS[GEOGRAPHY]),
        FACTS: make_fact_table(
            spark, [*[make_fact()] * VALID_FACT_COUNT, *extra_facts]
        ),
        BENCHMARKS: table(spark, [(1, "Heart", "99213")], TABLE_SCHEMAS[BENCHMARKS]),
    }


def test_large_fact_table_without_nulls_is_scanned_twice(spark, configure):
    tables = make_tables_with_facts(spark)
    configure(
        "spark.sql.autoBroadcastJoinThreshold", estimate_source_bytes(tables[FACTS]) - 1
    )
    with recording(spark) as event_log:
        report = enforce_constraints(tables)
    assert report.rows == dict(zip(TABLE_SCHEMAS, (1, 1, 1, VALID_FACT_COUNT, 1)))
    assert event_log.rows_read // VALID_FACT_COUNT == 2


@pytest.mark.parametrize(
    "orphans, passes",
    [
        ([make_fact(npi="2")] * 3, 2),
        (
            [
                make_fact(npi="2"),
                make_fact(npi="2", code="X", zip=""),
                make_fact(zip=""),
            ],
            3,
        ),
    ],
)
def test_facts_are_rescanned_only_when_multiple_foreign_keys_are_violated(
    spark, orphans, passes
):
    tables = make_tables_with_facts(spark, *orphans)
    with recording(spark) as event_log, pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(tables)
    assert (exc_info.value.rows, event_log.rows_read // VALID_FACT_COUNT) == (3, passes)


@pytest.mark.parametrize(
    "facts, rows",
    [
        (
            [
                make_fact(fact_id=1),
                make_fact(fact_id=1),
                make_fact(fact_id=None),
                make_fact(fact_id=None),
            ],
            5,
        ),
        ([make_fact(npi=None, code=None), make_fact(zip=None)], 2),
        ([make_fact(fact_id=None, npi=None), make_fact(fact_id=1, zip=None)], 3),
        ([make_fact(npi=None), make_fact(npi="2", zip=None), make_fact(npi="2")], 3),
        (
            [
                make_fact(fact_id=1, npi="2"),
                make_fact(npi="2", code="X"),
                make_fact(code="X", zip=""),
                make_fact(code=None),
            ],
            5,
        ),
    ],
)
def test_null_keys_and_duplicate_ids_count_once_per_row(
    spark, nothing_is_small, facts, rows
):
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(make_tables_with_facts(spark, *facts))
    assert exc_info.value.rows == rows


def test_empty_tables_satisfy_all_constraints(spark):
    tables = {name: table(spark, [], schema) for name, schema in TABLE_SCHEMAS.items()}
    assert [row[1:] for row in check_constraints(tables).collect()] == [
        (0, 0, True)
    ] * 11
    assert enforce_constraints(tables).rows == dict.fromkeys(TABLE_SCHEMAS, 0)
