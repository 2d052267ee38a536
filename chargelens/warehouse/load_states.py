"""Load one warehouse per state from a national extract without rescanning it for each state."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.errors import describe_violations
from chargelens.frames import create_status_df, union_all
from chargelens.functions.numbers import total
from chargelens.operators.standardize import (
    clean_text_fields,
    has_required_keys,
    malformed_measure_count,
    cast_measures,
)
from chargelens.quality.constraints import build_constraint_report
from chargelens.schema import BENCHMARKS, DIMENSION_KEYS, FACTS, PROVIDERS
from chargelens.scope import STATE_CODE_PATTERN, Scope
from chargelens.session import run_concurrently
from chargelens.storage import files
from chargelens.warehouse.load import build_tables, require_key_headers
from chargelens.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_REPORTED_TABLES = {
    PROVIDERS: "providers",
    FACTS: "facts",
    BENCHMARKS: "benchmark_groups",
}


def load_each_state(raw: DataFrame, root: str) -> DataFrame:
    """Load each two-letter state into its own warehouse under ``root``, with strict validation.

    A single malformed number or key violation rejects the entire state without affecting the others.
    Returns each state's load status and published row counts.
    """
    require_key_headers(raw)
    has_state_code = F.col(c.STATE).rlike(rf"\A{STATE_CODE_PATTERN}\z")
    cleaned = (
        clean_text_fields(raw)
        .where(has_required_keys() & has_state_code)
        .withColumn("state", F.col(c.STATE))
    )
    # Safe to collect: there are at most 26 x 26 state codes.
    state_counts = (
        cleaned.groupBy("state")
        .agg(F.count("*"), total(malformed_measure_count()))
        .collect()
    )
    accepted_states = [
        state for state, _, malformed_count in state_counts if not malformed_count
    ]

    lines = cast_measures(cleaned.where(F.col("state").isin(accepted_states)))
    loaded_states, written_tables = _publish_by_state(lines, accepted_states, root)

    counts_schema = "state string, lines bigint, malformed_values bigint"
    metric_dfs = [create_status_df(raw.sparkSession, state_counts, counts_schema)] + [
        written_tables[name]
        .where(F.col("state").isin(loaded_states))
        .select("state", F.lit(1).alias(label))
        for name, label in _REPORTED_TABLES.items()
    ]
    return (
        union_all(metric_dfs)
        .groupBy("state")
        .agg(
            total("lines").alias("lines"),
            total("malformed_values").alias("malformed_values"),
            F.when(F.col("state").isin(loaded_states), "loaded")
            .otherwise("refused")
            .alias("status"),
            *(F.count(label).alias(label) for label in _REPORTED_TABLES.values()),
        )
    )


def _publish_by_state(
    lines: DataFrame, states: list[str], root: str
) -> tuple[list[str], dict[str, DataFrame]]:
    """Write each table once, partitioned by state, and publish each valid state's partitions as its tables.

    Returns the published states and the written tables.
    """
    spark = lines.sparkSession
    warehouses = {state: Warehouse.for_scope(spark, root, state) for state in states}
    base_snapshots = {
        state: warehouses[state].snapshot_to_load(Scope.of(state)) for state in states
    }
    existing_dimensions = {}
    for name in DIMENSION_KEYS:
        state_dfs = [
            base[name].withColumn("state", F.lit(state))
            for state, base in base_snapshots.items()
            if name in base
        ]
        if state_dfs:
            existing_dimensions[name] = union_all(state_dfs)

    tables = build_tables(lines, existing_dimensions, within=["state"])
    folder = files.qualify_path(spark, f"{root}/by-state/{uuid.uuid4().hex}")
    writes = {
        name: partial(table.write.parquet, f"{folder}/{name}", partitionBy="state")
        for name, table in tables.items()
    }
    run_concurrently(spark, writes)

    written_tables = {
        name: files.read_parquet(spark, f"{folder}/{name}", schema=tables[name].schema)
        for name in tables
    }
    all_states_valid = not build_constraint_report(
        _prefix_keys_with_state(written_tables)
    ).violations

    def publish_state(state: str) -> bool:
        paths = {name: f"{folder}/{name}/state={state}" for name in tables}
        # Spark creates no partition directory for a state with no benchmark rows.
        files.make_folder(spark, paths[BENCHMARKS])
        draft = replace(base_snapshots[state].with_tables(paths), scope=Scope.of(state))
        if not all_states_valid and (
            violations := build_constraint_report(draft.tables()).violations
        ):
            log.error(
                "Refusing %s, whose tables would violate %s.",
                state,
                describe_violations(violations),
            )
            return False
        warehouses[state].commit(draft)
        return True

    results = run_concurrently(
        spark, {state: partial(publish_state, state) for state in states}
    )
    return [
        state for state, is_published in results.items() if is_published
    ], written_tables


def _prefix_keys_with_state(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prefix each dimension key with its state so that one constraint check covers all states."""

    def prefix_keys(table: DataFrame) -> DataFrame:
        keys = {*DIMENSION_KEYS.values()}.intersection(table.columns)
        return table.withColumns({key: F.concat("state", key) for key in keys}).drop(
            "state"
        )

    return {name: prefix_keys(table) for name, table in tables.items()}
