"""Key constraint and schema validation for the warehouse. Parquet enforces neither, so the data is checked."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.errors import ConstraintViolation, SchemaMismatch
from chargelens.frames import explode_structs, make_struct, create_status_df, union_all
from chargelens.functions.numbers import total
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.schema import (
    BENCHMARKS,
    DIMENSION_KEYS,
    FACTS,
    GEOGRAPHY,
    PROCEDURES,
    PROVIDERS,
    TABLE_SCHEMAS,
)
from chargelens.session import built_once, run_concurrently
from chargelens.storage.scratch import is_small

_PRIMARY_KEYS = {
    PROVIDERS: "pk_providers",
    PROCEDURES: "pk_procedures",
    GEOGRAPHY: "pk_geography",
    FACTS: "pk_facts",
    BENCHMARKS: "pk_benchmarks",
}
_FOREIGN_KEYS = {
    PROVIDERS: "fk_provider",
    PROCEDURES: "fk_procedure",
    GEOGRAPHY: "fk_geography",
}
_NOT_NULL = {FACTS: "not_null_facts", BENCHMARKS: "not_null_benchmarks"}
_REQUIRED_COLUMNS = {FACTS: list(DIMENSION_KEYS.values()), BENCHMARKS: list(c.PEER_KEY)}
_UNIQUE_PEER_KEY = "unique_peer_key"
_ALL_CONSTRAINTS = (
    *_PRIMARY_KEYS.values(),
    *_FOREIGN_KEYS.values(),
    *_NOT_NULL.values(),
    _UNIQUE_PEER_KEY,
)
_CONSTRAINTS_BY_TABLE = {
    **{name: (_PRIMARY_KEYS[name],) for name in DIMENSION_KEYS},
    FACTS: (_PRIMARY_KEYS[FACTS], _NOT_NULL[FACTS], *_FOREIGN_KEYS.values()),
    BENCHMARKS: (_PRIMARY_KEYS[BENCHMARKS], _NOT_NULL[BENCHMARKS], _UNIQUE_PEER_KEY),
}


class ConstraintReport(NamedTuple):
    """Counts of violations per failed constraint, rows per table, and distinct referenced keys per dimension."""

    violations: dict[str, int]
    rows: dict[str, int]
    used_keys: dict[str, int]


def check_schema(name: str, table: DataFrame) -> None:
    """Raise `SchemaMismatch` unless the columns and types of ``table`` match the schema for ``name``."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in TABLE_SCHEMAS[name]
    }
    actual = set(table.dtypes)
    if actual != expected:
        raise SchemaMismatch(
            f"{name} lacks {sorted(expected - actual)} and should not have {sorted(actual - expected)}."
        )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return checked and violating row counts per primary key, unique, not-null and foreign key constraint."""
    all_constraints = create_status_df(
        tables[FACTS].sparkSession, zip(_ALL_CONSTRAINTS), "constraint_name string"
    )
    counts = union_all(
        [all_constraints, *(check() for check in _plan_constraint_checks(tables))]
    )
    return _sum_by_constraint(counts).withColumn("passed", F.col("violations") == 0)


def build_constraint_report(
    tables: Mapping[str, DataFrame], changed: Collection[str] = TABLE_SCHEMAS
) -> ConstraintReport:
    """Concurrently run the checks from `check_constraints` that involve the ``changed`` tables."""

    def run_check(check: Callable[[], DataFrame]) -> list[Row]:
        # A foreign key check emits one row of counts per distinct key value.
        key_count = F.count_if(
            (F.col("checked") > 0)
            & F.col("constraint_name").isin(*_FOREIGN_KEYS.values())
        )
        return _sum_by_constraint(check(), key_count.alias("keys")).collect()

    jobs = {
        index: partial(run_check, check)
        for index, check in enumerate(_plan_constraint_checks(tables, changed))
    }
    checked = Counter()
    violations = Counter()
    used_keys = Counter()
    for name, *sums in chain.from_iterable(
        run_concurrently(tables[FACTS].sparkSession, jobs).values()
    ):
        for counter, amount in zip((checked, violations, used_keys), sums):
            counter[name] += amount
    return ConstraintReport(
        {name: violations[name] for name in _ALL_CONSTRAINTS if violations[name]},
        {
            name: checked[key]
            for name, key in _PRIMARY_KEYS.items()
            if name in changed or key in checked
        },
        {name: used_keys[constraint] for name, constraint in _FOREIGN_KEYS.items()},
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], changed: Collection[str] = TABLE_SCHEMAS
) -> ConstraintReport:
    """Run `build_constraint_report` and raise `ConstraintViolation` if any of the eleven constraints fails.

    Tables not in ``changed`` must already have passed validation together.
    """
    report = build_constraint_report(tables, changed)
    if report.violations:
        invalid_count = sum(
            _count_invalid_rows(tables, name, report) for name in TABLE_SCHEMAS
        )
        raise ConstraintViolation(report.violations, invalid_count)
    return report


def _count_invalid_rows(
    tables: Mapping[str, DataFrame], name: str, report: ConstraintReport
) -> int:
    """Count the rows in table ``name`` that violate at least one constraint.

    The table is rescanned only if multiple constraints failed, since ``report`` may then double-count rows.
    """
    counts = [
        count
        for constraint, count in report.violations.items()
        if constraint in _CONSTRAINTS_BY_TABLE[name]
    ]
    if len(counts) < 2:
        return sum(counts)
    table = valid_rows = tables[name]
    primary_key = TABLE_SCHEMAS[name].names[:1]

    def exclude_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return lookup_join_aggregate(
            rows, table.groupBy(*keys).count().where("count > 1"), keys, "left_anti"
        )

    if _PRIMARY_KEYS[name] in report.violations:
        valid_rows = exclude_duplicate_keys(
            valid_rows.dropna(subset=primary_key), primary_key
        )
    if _NOT_NULL.get(name) in report.violations:
        valid_rows = valid_rows.dropna(subset=_REQUIRED_COLUMNS[name])
    if name == BENCHMARKS and _UNIQUE_PEER_KEY in report.violations:
        valid_rows = exclude_duplicate_keys(valid_rows, c.PEER_KEY)
    for dimension, key in DIMENSION_KEYS.items():
        if name == FACTS and _FOREIGN_KEYS[dimension] in report.violations:
            valid_rows = lookup_join_aggregate(
                valid_rows, tables[dimension].select(key).distinct(), [key], "left_semi"
            )
    return report.rows[name] - valid_rows.count()


def _plan_constraint_checks(
    tables: Mapping[str, DataFrame], changed: Collection[str] = TABLE_SCHEMAS
) -> list[Callable[[], DataFrame]]:
    """Return independent checks, each producing ``constraint_name``, ``checked`` and ``broken`` columns."""
    for name in TABLE_SCHEMAS:
        check_schema(name, tables[name])
    facts = tables[FACTS]
    benchmarks = tables[BENCHMARKS]
    dimensions = [
        name for name in DIMENSION_KEYS if name in changed or FACTS in changed
    ]
    checks = [
        ({FACTS, *DIMENSION_KEYS}, lambda: _check_dimension_keys(tables, dimensions)),
        ({FACTS}, lambda: _check_not_null(facts, FACTS)),
        (
            {FACTS},
            lambda: _check_unique_ids(_find_candidate_duplicate_ids(facts), FACTS),
        ),
        ({BENCHMARKS}, lambda: _check_not_null(benchmarks, BENCHMARKS)),
        (
            {BENCHMARKS},
            lambda: _check_unique_ids(
                benchmarks.select(F.col(c.BENCHMARK_ID).alias("id")), BENCHMARKS
            ),
        ),
        ({BENCHMARKS}, lambda: _check_unique_peer_keys(benchmarks)),
    ]
    return [
        check for input_tables, check in checks if input_tables.intersection(changed)
    ]


def _sum_by_constraint(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = total("checked").alias("rows_checked"), total("broken").alias("violations")
    return counts.groupBy("constraint_name").agg(*sums, *extra_aggs)


def _check_dimension_keys(
    tables: Mapping[str, DataFrame], dimensions: Sequence[str]
) -> DataFrame:
    """Check the primary keys of ``dimensions`` and the fact table's foreign keys, scanning each table once.

    Counting fact references and dimension rows per key in one aggregation avoids three fact table joins.
    """
    foreign_keys = F.posexplode(
        F.array(*(DIMENSION_KEYS[name] for name in dimensions))
    ).alias("dimension", "key")
    key_occurrences = [
        tables[FACTS].select(foreign_keys, F.lit(True).alias("is_use"))
    ] + [
        tables[name].selectExpr(
            f"{index} AS dimension", f"{DIMENSION_KEYS[name]} AS key", "false AS is_use"
        )
        for index, name in enumerate(dimensions)
    ]
    return (
        union_all(key_occurrences)
        .groupBy("dimension", "key")
        .agg(
            F.count_if("is_use").alias("uses"),
            F.count_if(~F.col("is_use")).alias("rows"),
        )
        .select(_key_violation_counts(*dimensions))
    )


@built_once
def _key_violation_counts(*dimensions: str) -> Column:
    def get_constraint_name(constraints: Mapping[str, str]) -> Column:
        return F.get(F.lit([constraints[name] for name in dimensions]), "dimension")

    row_count = F.col("rows")
    reference_count = F.col("uses")
    pk_violations = F.when(F.isnull("key") | (row_count > 1), row_count)
    fk_violations = F.when(F.isnotnull("key") & (row_count == 0), reference_count)
    return explode_structs(
        [
            make_struct(
                constraint_name=get_constraint_name(_PRIMARY_KEYS),
                checked=row_count,
                broken=pk_violations,
            ),
            make_struct(
                constraint_name=get_constraint_name(_FOREIGN_KEYS),
                checked=reference_count,
                broken=fk_violations,
            ),
            *_checked_row_counts(
                FACTS, F.when(F.col("dimension") == 0, reference_count)
            ),
        ]
    )


def _checked_row_counts(name: str, rows: Column) -> list[Column]:
    """Record ``rows`` as checked for the primary key and not-null checks, which only see candidate violations."""
    constraints = _PRIMARY_KEYS[name], _NOT_NULL[name]
    return [
        make_struct(constraint_name=constraint, checked=rows, broken=0)
        for constraint in constraints
    ]


def _check_not_null(table: DataFrame, name: str) -> DataFrame:
    """Flag rows with a null primary key or required column. Parquet skips row groups without nulls."""
    null_conditions = {
        _PRIMARY_KEYS[name]: F.isnull(TABLE_SCHEMAS[name].names[0]),
        _NOT_NULL[name]: reduce(or_, map(F.isnull, _REQUIRED_COLUMNS[name])),
    }
    counts = (
        make_struct(constraint_name=constraint, checked=0, broken=is_null.cast("int"))
        for constraint, is_null in null_conditions.items()
    )
    return table.where(reduce(or_, null_conditions.values())).select(
        explode_structs(counts)
    )


def _check_unique_ids(ids: DataFrame, name: str) -> DataFrame:
    duplicates = ids.groupBy("id").count().where("id IS NOT NULL AND count > 1")
    counts = make_struct(
        constraint_name=_PRIMARY_KEYS[name], checked=0, broken=F.col("count")
    )
    return duplicates.select(explode_structs([counts]))


def _check_unique_peer_keys(benchmarks: DataFrame) -> DataFrame:
    row_count = F.col("count")
    violations = F.when(
        F.isnotnull(c.SPECIALTY) & F.isnotnull(c.CODE) & (row_count > 1), row_count
    )
    counts = make_struct(
        constraint_name=_UNIQUE_PEER_KEY, checked=row_count, broken=violations
    )
    return (
        benchmarks.groupBy(*c.PEER_KEY)
        .count()
        .select(explode_structs([counts, *_checked_row_counts(BENCHMARKS, row_count)]))
    )


def _find_candidate_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return each fact ``id`` that may be duplicated, without shuffling every id.

    Ids are packed into a bitmap of 64-bit words. A word with as many set bits as rows has no duplicates.
    """
    ids = facts.select(
        F.col(c.FACT_ID).alias("id"), F.shiftright(c.FACT_ID, 6).alias("word")
    )
    if is_small(ids):
        return ids
    bit_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(id & 63))")))
    bitmap_words = ids.groupBy("word").agg(
        (F.count("*") > bit_count).alias("has_repeat")
    )
    return lookup_join_aggregate(
        ids, bitmap_words.where("has_repeat"), ["word"], "left_semi"
    )
