"""Scoring views, stored in the warehouse as a rule and its thresholds and never materialized.

Definitions carry over to later versions. Opening a view only builds its query plan over one snapshot's
tables, so no Spark job runs until it is queried.
"""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import union_all
from chargelens.functions.legacy_names import replace_legacy_names
from chargelens.functions.numbers import total
from chargelens.operators import scoring
from chargelens.rules import (
    MARKUP_RULE,
    UPCODING_RULE,
    VARIANCE_RULE,
    MarkupRule,
    UpcodingRule,
    VarianceRule,
)
from chargelens.schema import BENCHMARKS, FACTS, PROCEDURES, PROVIDERS, TABLE_SCHEMAS
from chargelens.warehouse.snapshot import Snapshot
from chargelens.warehouse.store import Warehouse, find_warehouse

Rule = MarkupRule | UpcodingRule | VarianceRule

STANDARD_VIEWS: Mapping[str, Rule] = {
    "v_billing_elasticity_anomalies": MARKUP_RULE,
    "v_em_upcoding_anomalies": UPCODING_RULE,
    "v_provider_peer_benchmark": VARIANCE_RULE,
}
_POINTS_COLUMN_BY_RULE = {
    MarkupRule: c.MARKUP_POINTS,
    UpcodingRule: c.UPCODING_POINTS,
    VarianceRule: c.VARIANCE_POINTS,
}


def store_views(
    warehouse: Warehouse, views: Mapping[str, Rule] = STANDARD_VIEWS
) -> Snapshot:
    """Publish a new version that creates or replaces the given views."""
    return warehouse.commit(with_views(warehouse.snapshot(), views))


def with_views(snapshot: Snapshot, views: Mapping[str, Rule]) -> Snapshot:
    """Return a draft of the next version with the given views added or replaced."""
    definitions = {
        name: {"rule": type(rule).__name__, "settings": asdict(rule)}
        for name, rule in views.items()
    }
    return replace(snapshot, views={**snapshot.views, **definitions})


def get_view_rules(snapshot: Snapshot) -> dict[str, Rule]:
    """Return each view's rule, with stored definitions overriding the standard ones."""
    rule_types = {rule_type.__name__: rule_type for rule_type in _POINTS_COLUMN_BY_RULE}
    stored_rules = {
        name: rule_types[view["rule"]](**view["settings"])
        for name, view in snapshot.views.items()
    }
    return {**STANDARD_VIEWS, **stored_rules}


def open_warehouse(spark: SparkSession, folder: str) -> Snapshot:
    """Run `register_views` on the latest snapshot in ``folder``. Call again to pick up newer versions."""
    snapshot = find_warehouse(spark, folder).snapshot()
    register_views(snapshot)
    return snapshot


def register_views(snapshot: Snapshot) -> None:
    """Register the snapshot's five tables and its views as temporary views for `spark.sql`."""
    tables = {name: snapshot.scan(name) for name in TABLE_SCHEMAS}
    views = {
        name: _build_view(tables, rule)
        for name, rule in get_view_rules(snapshot).items()
    }
    for name, df in (tables | views).items():
        df.createOrReplaceTempView(name)


def run_sql(snapshot: Snapshot, statement: str) -> DataFrame:
    """Run Spark SQL over the snapshot's tables and views. Legacy column names are supported."""
    spark = snapshot.spark
    for name in snapshot.paths.keys() - snapshot.typed:
        snapshot.check_columns(name)
    register_views(snapshot)
    return spark.sql(
        spark.range(1).select(replace_legacy_names(F.lit(statement))).first()[0]
    )


def billing_elasticity_anomalies(snapshot: Snapshot) -> DataFrame:
    """Return the rows of ``v_billing_elasticity_anomalies`` for a job that reads them immediately."""
    rule = get_view_rules(snapshot)["v_billing_elasticity_anomalies"]
    return scoring.find_markup_anomalies(
        snapshot[FACTS], snapshot[PROVIDERS], snapshot[BENCHMARKS], rule
    )


def summarize_registered_objects(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each registered table and view, plus total risk points for views."""

    def summarize(name: str, kind: str, *metrics: Column) -> DataFrame:
        labels = F.lit(name).alias("object_name"), F.lit(kind).alias("object_kind")
        return snapshot.spark.table(name).agg(
            *labels, F.count("*").alias("row_count"), *metrics
        )

    table_summaries = [summarize(name, "table") for name in TABLE_SCHEMAS]
    view_summaries = [
        summarize(name, "view", _total_points(rule))
        for name, rule in get_view_rules(snapshot).items()
    ]
    return union_all(table_summaries + view_summaries)


def summarize_views(snapshot: Snapshot) -> DataFrame:
    """Query each registered view by name for its row count, distinct providers and total risk points."""
    return union_all(
        snapshot.spark.sql("SELECT * FROM IDENTIFIER(:view)", {"view": name}).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(c.NPI).alias("providers"),
            _total_points(rule),
        )
        for name, rule in get_view_rules(snapshot).items()
    )


def _total_points(rule: Rule) -> Column:
    return total(_POINTS_COLUMN_BY_RULE[type(rule)]).alias("total_points")


def _build_view(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    facts = tables[FACTS]
    providers = tables[PROVIDERS]
    if isinstance(rule, MarkupRule):
        return scoring.find_markup_anomalies(
            facts, providers, tables[BENCHMARKS], rule, lazy=True
        )
    if isinstance(rule, VarianceRule):
        return scoring.compute_peer_variance(
            facts, providers, tables[PROCEDURES], rule, lazy=True
        )
    return scoring.find_upcoding_anomalies(facts, providers, rule)
