import re
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens import errors
from chargelens.operators.facts import upsert_facts
from chargelens.operators.standardize import get_loadable_lines
from chargelens.quality.constraints import check_constraints, enforce_constraints
from chargelens.schema import (
    BENCHMARKS,
    FACTS,
    GEOGRAPHY,
    PROCEDURES,
    PROVIDERS,
    TABLE_SCHEMAS,
)
from chargelens.scope import ALL_STATES, Scope
from chargelens.storage.files import locate_in_task
from chargelens.warehouse.diagnostics import diagnose, run_checks, build_table_checks
from chargelens.warehouse.export import export_warehouse, read_export
from chargelens.warehouse.load import load_release, merge_release, run_load_requests
from chargelens.warehouse.load_states import load_each_state
from chargelens.warehouse.maintenance import reconcile
from chargelens.warehouse.store import Warehouse, find_warehouse
from tests.builders import (
    make_fact,
    make_fact_table,
    make_raw_line,
    make_raw_table,
    table,
    write_parquet,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


def stored(folder: Path, **rows_by_table) -> dict[str, str]:
    return {
        name: write_parquet(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }


def test_reload_preserves_dimension_rows_and_replaces_facts_and_benchmarks(
    spark, warehouse, tmp_path
):
    old_release = make_raw_table(
        spark,
        make_raw_line(npi="1", last_name=None, first_name="Aa"),
        make_raw_line(npi="1", last_name="Old", first_name=None, code="gone"),
    )
    new_release = make_raw_table(
        spark, *[make_raw_line(npi="1", last_name="New")] * 2, make_raw_line(npi="2")
    )
    first_snapshot = load_release(old_release, warehouse, "FL")
    second_snapshot = load_release(new_release, warehouse, "fl")

    names = second_snapshot[PROVIDERS].select(c.NPI, c.LAST_NAME, c.FIRST_NAME)
    assert sorted(names.collect()) == [("1", "Old", None), ("2", "Abel", None)]
    assert dict(second_snapshot.row_counts().collect()) == dict(
        zip(TABLE_SCHEMAS, (2, 2, 1, 3, 1))
    )
    fact_ids = {row.fact_id for row in second_snapshot[FACTS].collect()}
    assert len(fact_ids) == 3 and min(fact_ids) > 0
    computed_at = (
        second_snapshot[BENCHMARKS].first().computed_at.replace(tzinfo=timezone.utc)
    )
    assert abs(datetime.now(timezone.utc) - computed_at) < timedelta(minutes=10)

    assert first_snapshot[FACTS].count() == warehouse.snapshot(1)[FACTS].count() == 2
    assert warehouse.unused_paths(keep_versions=2) == []
    assert warehouse.unused_paths(keep_versions=1) == sorted(
        first_snapshot.paths.values()
    )
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    copied_snapshot = Warehouse(spark, tmp_path / "copy").snapshot()
    assert (
        copied_snapshot.scope == Scope.of("FL")
        and "/copy/" in copied_snapshot.paths[FACTS]
    )


def test_failed_load_leaves_snapshot_unchanged_and_needs_no_cleanup(
    spark, warehouse, tmp_path
):
    before = warehouse.adopt(
        stored(tmp_path, fact_provider_services=[make_fact(fact_id=7)])
    )
    with pytest.raises(Exception, match="Not a readable double"):
        load_release(
            make_raw_table(spark, make_raw_line(services="$5")),
            warehouse,
            "FL",
            strict=True,
        )
    assert warehouse.snapshot() == before

    raw_with_out_of_scope_error = make_raw_table(
        spark, make_raw_line(), make_raw_line(state="NC", allowed="$5")
    )
    after = load_release(raw_with_out_of_scope_error, warehouse, "FL", strict=True)
    assert (after.version, after[FACTS].select(c.NPI).collect()) == (
        2,
        [("0000000001",)],
    )
    unused_paths = warehouse.unused_paths()
    assert unused_paths and not set(unused_paths) & set(after.paths.values())


def test_primary_key_violation_prevents_publish(spark, warehouse, tmp_path):
    warehouse.adopt(stored(tmp_path, dim_procedures=[("A", "one"), ("A", "two")]))
    with pytest.raises(errors.ConstraintViolation, match=r"pk_procedures \(2 rows\)"):
        load_release(make_raw_table(spark, make_raw_line()), warehouse)
    assert warehouse.snapshot().version == 1


def test_invalid_requests_are_rejected_before_writing(spark, warehouse, tmp_path):
    raw = make_raw_table(spark, make_raw_line())
    with pytest.raises(errors.UnusableSource, match="hcpcs_cd"):
        load_release(raw.drop(c.CODE), warehouse)
    with pytest.raises(errors.InvalidScope):
        load_release(raw, warehouse, "FLA")
    assert not list(tmp_path.iterdir())

    requests = [(warehouse.folder, scope) for scope in ("F", "ga, fl", "FL")]
    assert run_load_requests(raw, requests).collect() == [
        (1, None, "invalid", 0),
        (2, "FL,GA", "loaded", 1),
        (3, "FL", "refused", 1),
    ]
    with pytest.raises(errors.ScopeMismatch):
        load_release(raw, warehouse, ALL_STATES)
    assert warehouse.snapshot().version == 1


def test_publish_from_stale_snapshot_raises_concurrent_update(warehouse):
    for version in range(1, 7):
        base_snapshot = warehouse.snapshot()
        assert warehouse.publish(base_snapshot, {}).version == version
    with pytest.raises(errors.ConcurrentUpdate):
        warehouse.publish(base_snapshot, {})


def test_find_warehouse_by_folder_scope_or_recency(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(errors.WarehouseNotFound, match="none"):
        find_warehouse(spark, root=root)
    for scope in ("NC", "GA,FL", "AL"):
        Warehouse.for_scope(spark, root, scope).adopt({}, Scope.of(scope))
    assert find_warehouse(spark, root=root).folder.endswith("/al")
    assert find_warehouse(spark, scope="fl, ga", root=root).folder.endswith("/fl_ga")
    assert find_warehouse(spark, f"{root}/nc").snapshot().scope == Scope.of("NC")
    with pytest.raises(errors.WarehouseNotFound, match="al, fl_ga, nc"):
        find_warehouse(spark, scope="TX", root=root)
    with pytest.raises(ValueError, match="not both"):
        diagnose(spark, f"{root}/nc", "NC")


def test_load_each_state_rejects_only_states_with_invalid_numbers(spark, tmp_path):
    root = str(tmp_path)
    load_each_state(make_raw_table(spark, make_raw_line(npi="earlier")), root)
    raw = make_raw_table(
        spark,
        make_raw_line(),
        make_raw_line(state="GA", allowed="0"),
        make_raw_line(state="NC", beneficiaries="<11", payment="NaN"),
        make_raw_line(state="NC"),
        make_raw_line(state="FLA"),
        make_raw_line(npi=None, payment="NaN"),
    )
    assert sorted(load_each_state(raw, root).collect()) == [
        ("FL", 1, 0, "loaded", 2, 1, 1),
        ("GA", 1, 0, "loaded", 1, 1, 0),
        ("NC", 2, 2, "refused", 0, 0, 0),
    ]
    ga_snapshot = find_warehouse(spark, scope="GA", root=root).snapshot()
    assert dict(ga_snapshot.row_counts().collect()) == dict(
        zip(TABLE_SCHEMAS, (1, 1, 1, 1, 0))
    )
    assert ga_snapshot[GEOGRAPHY].collect() == [("00501", "GA")]
    assert not list(tmp_path.rglob("*NC*")) and not (tmp_path / "nc").exists()


def test_reconcile_creates_missing_tables_and_refreshes_benchmarks_and_views(
    spark, warehouse, tmp_path
):
    facts = [make_fact(fact_id=n, submitted=200 if n else 350) for n in range(10)]
    paths = stored(
        tmp_path,
        fact_provider_services=facts,
        dim_providers=[{c.NPI: "1", c.SPECIALTY: "Heart"}],
        dim_benchmarks=[(1, "Stale", "99213")],
    )
    warehouse.adopt(paths)
    snapshot = reconcile(warehouse)
    assert snapshot.paths[FACTS].endswith(paths[FACTS])
    assert (
        spark.read.parquet(snapshot.paths[GEOGRAPHY]).schema == TABLE_SCHEMAS[GEOGRAPHY]
    )
    assert spark.sql(f"SELECT {c.SPECIALTY} FROM dim_benchmarks").collect() == [
        ("Heart",)
    ]
    assert spark.sql(
        "SELECT fact_id FROM v_billing_elasticity_anomalies"
    ).collect() == [(0,)]


def test_checks_continue_when_table_is_unreadable(spark, warehouse, tmp_path, caplog):
    paths = stored(
        tmp_path, fact_provider_services=[make_fact(fact_id=5)], dim_procedures=[]
    )
    # Deliberately corrupt the Parquet file.
    Path(paths[PROCEDURES]).write_bytes(b"not a Parquet file at all")
    warehouse.adopt(paths)
    with caplog.at_level("INFO", "chargelens"):
        findings = {
            row.subject: row[2:] for row in diagnose(spark, warehouse.folder).collect()
        }
    assert (
        findings[PROCEDURES] == findings["provider_peer_benchmark"] == (None, "ERROR")
    )
    assert findings[FACTS] == (1, "OK")
    assert findings[BENCHMARKS] == (0, "EMPTY")
    assert findings["em_upcoding_anomalies"] == (0, "ZERO")
    assert findings["percent"] == (100, "WARN")
    assert "fact_id = 5" in caplog.text and "no benchmarks" in caplog.text
    assert warehouse.snapshot().version == 1


def test_checks_continue_when_reconcile_fails(spark, warehouse, tmp_path):
    paths = stored(tmp_path, dim_providers=[{c.NPI: "1", c.SPECIALTY: "Heart"}])
    warehouse.adopt(paths | {FACTS: str(tmp_path / "lost")})
    findings = {
        row.subject: row.status for row in diagnose(spark, warehouse.folder).collect()
    }
    assert (findings[FACTS], findings["rows"], findings["Heart"]) == (
        "ERROR",
        "ERROR",
        "OK",
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        (PROCEDURES, f"{c.CODE} string, {c.DESCRIPTION} int"),
        (GEOGRAPHY, "other string"),
        (FACTS, TABLE_SCHEMAS[FACTS].simpleString().replace(c.SUBMITTED, "charge")),
    ],
    ids=["wrong type", "missing columns", "renamed column"],
)
def test_schema_mismatch_is_reported_as_error(
    spark, warehouse, tmp_path, name, columns
):
    paths = stored(tmp_path, **{table_name: [{}] for table_name in TABLE_SCHEMAS})
    snapshot = warehouse.adopt(
        paths | {name: write_parquet(tmp_path / "other.parquet", [{}], columns)}
    )
    expected = {table_name: table_name == name for table_name in TABLE_SCHEMAS}
    for findings in (
        diagnose(spark, warehouse.folder),
        run_checks(spark, build_table_checks(snapshot)),
    ):
        counts = findings.where("check_name = 'table_rows'").collect()
        assert {row.subject: row.status == "ERROR" for row in counts} == expected
    with pytest.raises(errors.SchemaMismatch):
        snapshot[name]


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    snapshot = load_release(
        make_raw_table(spark, make_raw_line()),
        Warehouse(spark, tmp_path / "wh[2025] {a,b}"),
    )
    export_warehouse(snapshot, str(tmp_path / "out[1]"))
    assert read_export(spark, str(tmp_path / "out[1]"), "FL").count() == 1


def test_empty_release_is_logged_or_rejected(spark, warehouse, caplog):
    load_release(make_raw_table(spark, make_raw_line()), warehouse)
    with pytest.raises(errors.UnusableSource, match="no loadable line"):
        load_release(make_raw_table(spark), warehouse, allow_empty=False)
    assert warehouse.snapshot()[FACTS].count() == 1
    assert (
        load_release(make_raw_table(spark), warehouse)[FACTS].isEmpty()
        and "has no facts" in caplog.text
    )


def test_replace_table_logs_foreign_key_violations(spark, warehouse, caplog):
    load_release(make_raw_table(spark, make_raw_line(npi="1")), warehouse)
    snapshot = warehouse.replace_table(
        FACTS,
        make_fact_table(spark, [make_fact(), make_fact(npi="2"), make_fact(npi="3")]),
    )
    assert (
        snapshot[FACTS].count() == 3 and "violate fk_provider (2 rows)." in caplog.text
    )


def test_load_each_state_rejects_only_states_with_key_violations(spark, tmp_path):
    root = str(tmp_path / "states")
    ga_warehouse = Warehouse.for_scope(spark, root, "GA")
    ga_warehouse.adopt(stored(tmp_path, dim_procedures=[("A", "one"), ("A", "two")]))
    results = load_each_state(
        make_raw_table(spark, make_raw_line(), make_raw_line(state="GA")), root
    )
    assert sorted(results.collect()) == [
        ("FL", 1, 0, "loaded", 1, 1, 1),
        ("GA", 1, 0, "refused", 0, 0, 0),
    ]
    assert ga_warehouse.snapshot().version == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_constraint_detects_violations(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = {
        PROVIDERS: [{c.NPI: "1"}, {c.NPI: "1"}, {c.NPI: None}, {c.NPI: ""}],
        PROCEDURES: [("99213", None), (None, None)],
        GEOGRAPHY: [],
        FACTS: [
            make_fact(fact_id=1),
            make_fact(fact_id=1, npi="2", code="X"),
            make_fact(npi=None, zip=None),
        ],
        BENCHMARKS: [(1, "A", "X"), (2, "A", "X"), (2, None, "X"), (3, "B", "X")],
    }
    tables = {name: table(spark, rows[name], TABLE_SCHEMAS[name]) for name in rows}
    assert {row[0]: row[1:3] for row in check_constraints(tables).collect()} == {
        "pk_providers": (4, 3),
        "pk_procedures": (2, 1),
        "pk_geography": (0, 0),
        "pk_facts": (3, 3),
        "pk_benchmarks": (4, 2),
        "unique_peer_key": (4, 2),
        "not_null_facts": (3, 1),
        "not_null_benchmarks": (4, 1),
        "fk_provider": (3, 1),
        "fk_procedure": (3, 1),
        "fk_geography": (3, 2),
    }
    with pytest.raises(errors.ConstraintViolation) as exc_info:
        enforce_constraints(tables)
    violations = dict(re.findall(r"(\w+) \((\d+) rows", str(exc_info.value)))
    assert violations == {
        row[0]: str(row[2])
        for row in check_constraints(tables).collect()
        if not row.passed
    }
    assert exc_info.value.rows == 3 + 1 + 3 + 3

    wrong_type_facts = tables[FACTS].withColumn(c.ZIP, F.col(c.ZIP).cast("int"))
    with pytest.raises(errors.SchemaMismatch, match=c.ZIP):
        check_constraints(tables | {FACTS: wrong_type_facts})


def test_upsert_replaces_entire_row_with_latest_version(spark):
    facts = make_fact_table(
        spark,
        [
            make_fact(npi="kept", services=9),
            make_fact(npi="kept", services=1),
            make_fact(npi="known"),
        ],
    )
    late_received_at = datetime(2025, 4, 1)
    raw = make_raw_table(
        spark,
        make_raw_line(
            npi="known",
            place=None,
            services="5",
            published_at=None,
            received_at=late_received_at,
        ),
        make_raw_line(npi="known", place=" ", services=None),
        make_raw_line(npi="new", services="2", submitted="300"),
        make_raw_line(npi="new", services="3", submitted=None),
    )
    merged = upsert_facts(
        facts, get_loadable_lines(raw, keep=(c.PUBLISHED_AT, c.RECEIVED_AT))
    )
    assert_same_rows(
        merged.select(c.NPI, c.SERVICES, "merge_action").collect(),
        [("kept", 1.0, "kept"), ("known", None, "updated"), ("new", 2.0, "inserted")],
    )


def test_merge_preserves_unmatched_facts_and_scope(spark, warehouse):
    load_release(
        make_raw_table(spark, make_raw_line(npi="kept"), make_raw_line(npi="known")),
        warehouse,
        "FL",
    )
    changes = make_raw_table(
        spark,
        make_raw_line(npi="known", submitted="500", specialty="Skin"),
        make_raw_line(npi="new", code="X", zip="2"),
        make_raw_line(npi="elsewhere", state="NC"),
    )
    with pytest.raises(errors.UnusableSource, match=c.PUBLISHED_AT):
        merge_release(changes.drop(c.PUBLISHED_AT), warehouse)

    for version in (2, 3):
        merged = merge_release(changes, warehouse)
        assert (merged.version, merged.scope) == (version, Scope.of("FL"))
        charges = dict(merged[FACTS].select(c.NPI, c.SUBMITTED).collect())
        assert charges == {"kept": 200, "known": 500, "new": 200}
        baselines = merged[BENCHMARKS].select(*c.PEER_KEY, c.BASELINE)
        assert sorted(baselines.collect()) == [
            ("Heart", "99213", 3.5),
            ("Heart", "X", 2.0),
        ]
    assert dict(merged.row_counts().collect()) == dict(
        zip(TABLE_SCHEMAS, (3, 2, 2, 3, 2))
    )


def test_export_preserves_invalid_states_and_is_replaced_on_rerun(
    spark, warehouse, tmp_path
):
    states = {"1": "FL", "2": "", "3": None, "4": "é/=.."}
    paths = stored(
        tmp_path,
        fact_provider_services=[make_fact(zip=zip_code) for zip_code in [*states, "5"]],
        dim_providers=[{c.NPI: "1"}],
        dim_procedures=[("99213", "")],
        dim_geography=states.items(),
        dim_benchmarks=[],
    )
    folder = str(tmp_path / "export")
    export_path = Path(
        locate_in_task(export_warehouse(warehouse.adopt(paths), folder))[1]
    )
    assert sorted(path.name for path in export_path.glob("state=*")) == [
        "state=FL",
        "state=UNKNOWN",
    ]
    assert dict(
        read_export(spark, folder).select(c.ZIP, c.STATE).collect()
    ) == states | {"5": None}
    assert read_export(spark, folder, "FL").count() == 1

    export_warehouse(warehouse.replace_table(FACTS, make_fact_table(spark, [])), folder)
    assert read_export(spark, folder).count() == 0
