"""Checks for orphan foreign keys and duplicate facts, plus previews of table contents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import explode_structs, make_struct, union_all
from chargelens.functions.numbers import percent, total, total_if
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.schema import DIMENSION_KEYS, GEOGRAPHY, PROCEDURES, PROVIDERS

_DIMENSION_LABELS = {
    PROVIDERS: "provider",
    PROCEDURES: "procedure",
    GEOGRAPHY: "geography",
}


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys missing from ``dimensions`` (keyed by table name), with row and payment totals."""
    key_structs = {
        name: make_struct(
            dimension=_DIMENSION_LABELS[name], missing_key=F.col(DIMENSION_KEYS[name])
        )
        for name in dimensions
    }
    referenced_keys = (
        facts.select(
            explode_structs(key_structs.values()),
            (F.col(c.PAYMENT) * F.col(c.SERVICES)).alias("paid"),
        )
        .groupBy("dimension", "missing_key")
        .agg(F.count("*").alias("fact_rows"), total("paid").alias("total_payment"))
    )
    existing_keys = union_all(
        table.select(explode_structs([key_structs[name]]))
        for name, table in dimensions.items()
    )
    fact_count = facts.agg(F.count("*")).scalar()
    return referenced_keys.join(
        existing_keys, ["dimension", "missing_key"], "left_anti"
    ).select(
        "dimension",
        "missing_key",
        "fact_rows",
        percent(F.col("fact_rows"), fact_count).alias("pct_of_facts"),
        "total_payment",
    )


def duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return duplicated service lines with their number of distinct ``versions`` and surplus services.

    The surplus is summed over the older rows. Subtracting the latest row from the total would avoid
    the join, but small volumes next to a very large one would be lost to floating-point rounding.
    """
    # A struct key makes the join null-safe, so lines with a null place still match.
    keyed_facts = facts.select(
        c.FACT_ID, F.struct(*c.LINE_IDENTITY).alias("line"), *c.MEASURES
    )
    duplicates = (
        keyed_facts.groupBy("line")
        .agg(
            F.min(c.FACT_ID).alias("first_fact_id"),
            F.max(c.FACT_ID).alias("last_fact_id"),
        )
        .where(F.col("first_fact_id") < F.col("last_fact_id"))
    )
    is_older = F.col(c.FACT_ID) < F.col("last_fact_id")
    return (
        lookup_join_aggregate(keyed_facts, duplicates, ["line"])
        .groupBy("line", "first_fact_id", "last_fact_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct(F.struct(*c.MEASURES)).alias("versions"),
            total_if(is_older, F.col(c.SERVICES)).alias("surplus_services"),
        )
        .select(
            "line.*",
            "fact_rows",
            "versions",
            "first_fact_id",
            "last_fact_id",
            "surplus_services",
        )
    )


def get_top_specialties(providers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the specialties with the most ``providers``, breaking ties by name in ascending order."""
    return (
        providers.where(F.isnotnull(c.SPECIALTY))
        .groupBy(c.SPECIALTY)
        .agg(F.count("*").alias("providers"))
        .orderBy(F.desc("providers"), c.SPECIALTY)
        .limit(limit)
    )


def get_sample_fact(facts: DataFrame) -> DataFrame:
    """Unpivot the fact with the lowest id into (``column_name``, ``value``) rows; empty if there are no facts."""
    entries = (
        make_struct(column_name=name, value=F.col(name).cast("string"))
        for name in facts.columns
    )
    return facts.orderBy(c.FACT_ID).limit(1).select(explode_structs(entries))
