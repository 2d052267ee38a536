"""Tests for atomic writes that enforce key constraints and for views persisted with the warehouse."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens import errors
from chargelens.rules import MarkupRule
from chargelens.schema import (
    BENCHMARKS,
    FACTS,
    GEOGRAPHY,
    PROCEDURES,
    PROVIDERS,
    TABLE_SCHEMAS,
)
from chargelens.warehouse.load import load_release
from chargelens.warehouse.maintenance import reconcile
from chargelens.warehouse.store import Warehouse
from chargelens.warehouse.views import open_warehouse, store_views
from chargelens.warehouse.writes import (
    append_rows,
    delete_rows,
    replace_rows,
    run_writes,
)
from tests.builders import (
    make_fact,
    make_fact_table,
    make_provider_table,
    make_raw_line,
    make_raw_table,
    table,
    write_parquet,
)
from tests.recording import recording


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with ten fact rows (IDs 1 to 10) for provider 1, one with a 10% markup."""
    target = Warehouse(spark, tmp_path / "warehouse")
    load_release(
        make_raw_table(
            spark,
            *[make_raw_line(npi="1")] * 9,
            make_raw_line(npi="1", submitted="220"),
        ),
        target,
    )
    return target


def test_append_adds_part_and_replace_drops_all_parts(spark, warehouse):
    before = warehouse.snapshot()
    append_rows(warehouse, FACTS, make_fact_table(spark, [make_fact(fact_id=11)]))
    after = Warehouse(spark, warehouse.folder).snapshot()
    assert after.paths == before.paths and (
        before[FACTS].count(),
        after[FACTS].count(),
    ) == (10, 11)
    assert Warehouse.working_copy(after).snapshot()[FACTS].count() == 11
    assert warehouse.unused_paths(keep_versions=1) == []

    assert (
        replace_rows(warehouse, FACTS, make_fact_table(spark, [make_fact()]))[
            FACTS
        ].count()
        == 1
    )
    assert warehouse.unused_paths(keep_versions=1) == sorted(after.locations(FACTS))


def test_rejected_write_reports_violations_and_leaves_warehouse_unchanged(
    spark, warehouse
):
    facts_df = make_fact_table(
        spark,
        [
            make_fact(fact_id=11),
            make_fact(fact_id=1, npi="2"),
            make_fact(fact_id=12, zip=None),
        ],
    )
    with pytest.raises(errors.ConstraintViolation) as exc_info:
        append_rows(warehouse, FACTS, facts_df)
    assert exc_info.value.violations == {
        "pk_facts": 2,
        "fk_provider": 1,
        "not_null_facts": 1,
    }
    assert exc_info.value.rows == 3
    with pytest.raises(errors.SchemaMismatch, match=c.SERVICES):
        replace_rows(warehouse, FACTS, facts_df.withColumn(c.SERVICES, F.lit("20")))
    assert warehouse.snapshot().version == 1


def test_delete_keeps_rows_where_predicate_is_null_and_does_not_cascade(
    spark, warehouse
):
    append_rows(
        warehouse,
        PROVIDERS,
        make_provider_table(spark, {"2": "Skin", "3": None, "4": None}),
    )
    with pytest.raises(errors.ConstraintViolation, match=r"fk_provider \(10 rows\)"):
        delete_rows(warehouse, PROVIDERS, F.isnotnull(c.SPECIALTY))
    delete_rows(warehouse, PROVIDERS, F.col(c.SPECIALTY) == "Skin")
    snapshot = delete_rows(
        warehouse, PROVIDERS, table(spark, [("4",), ("4",), (None,)], f"{c.NPI} string")
    )
    assert sorted(row[c.NPI] for row in snapshot[PROVIDERS].collect()) == ["1", "3"]


def add_benchmark(warehouse: Warehouse, number: int):
    benchmark_df = table(
        warehouse.spark, [(-number, "Skin", str(number))], TABLE_SCHEMAS[BENCHMARKS]
    )
    return append_rows(warehouse, BENCHMARKS, benchmark_df)


def test_write_scans_only_tables_with_affected_constraints(spark, warehouse):
    add_benchmark(warehouse, 1)
    writes = [
        partial(add_benchmark, number=2),
        partial(add_benchmark, number=2),
        partial(
            append_rows, name=PROVIDERS, rows=make_provider_table(spark, {"2": None})
        ),
    ]
    with recording(spark) as metrics:
        outcomes = (
            run_writes(Warehouse(spark, warehouse.folder), writes)
            .drop("reason")
            .collect()
        )
    assert outcomes == [
        (1, "published", 0, 1, 10, 3),
        (2, "refused", 2, 1, 10, 3),
        (3, "published", 0, 2, 10, 3),
    ]
    assert [metrics.scans_of(name) for name in (FACTS, PROCEDURES, GEOGRAPHY)] == [
        1,
        0,
        0,
    ]


def test_write_is_rejected_for_violations_from_unvalidated_changes(spark, warehouse):
    validated_snapshot = add_benchmark(warehouse, 1)
    warehouse.replace_table(
        FACTS,
        make_fact_table(
            spark, [make_fact(), make_fact(fact_id=1), make_fact(npi=None), make_fact()]
        ),
    )
    paths = {
        name: validated_snapshot.paths[name] for name in (PROVIDERS, FACTS, BENCHMARKS)
    }
    incomplete_warehouse = Warehouse.working_copy(
        replace(validated_snapshot, paths=paths)
    )
    for invalid_warehouse, violations, invalid_row_count, fact_count in (
        (warehouse, {"pk_facts": 2, "not_null_facts": 1}, 3, 4),
        (incomplete_warehouse, {"fk_procedure": 10, "fk_geography": 10}, 10, 10),
    ):
        with pytest.raises(errors.ConstraintViolation) as exc_info:
            add_benchmark(invalid_warehouse, 2)
        assert (exc_info.value.violations, exc_info.value.rows) == (
            violations,
            invalid_row_count,
        )
        assert (
            dict(invalid_warehouse.snapshot().row_counts().collect())[FACTS]
            == fact_count
        )


def test_external_table_is_revalidated_after_its_files_change(warehouse, tmp_path):
    parquet_path = tmp_path / "zips" / "part.parquet"
    write_parquet(parquet_path, [("00501", "FL")], TABLE_SCHEMAS[GEOGRAPHY])
    warehouse.adopt({GEOGRAPHY: str(parquet_path.parent)})
    add_benchmark(warehouse, 1)
    write_parquet(parquet_path, [], TABLE_SCHEMAS[GEOGRAPHY])
    with pytest.raises(errors.ConstraintViolation, match=r"fk_geography \(10 rows\)"):
        add_benchmark(warehouse, 2)
    assert dict(warehouse.snapshot().row_counts().collect())[GEOGRAPHY] == 0


def test_stored_views_are_lazy_and_reflect_table_updates(
    spark, warehouse, nothing_is_small
):
    def count_flagged_rows() -> int:
        reader_session = spark.newSession()
        open_warehouse(reader_session, warehouse.folder)
        return reader_session.sql("SELECT count(*) FROM v_slight_markups").first()[0]

    with recording(spark) as metrics:
        store_views(warehouse, {"v_slight_markups": MarkupRule(factor=1.05)})
        open_warehouse(spark, warehouse.folder)
    assert metrics.jobs == 0 and count_flagged_rows() == 1
    append_rows(
        warehouse, FACTS, make_fact_table(spark, [make_fact(fact_id=11, submitted=225)])
    )
    reconcile(warehouse)
    assert (
        count_flagged_rows() == 2
        and spark.table("v_billing_elasticity_anomalies").isEmpty()
    )
