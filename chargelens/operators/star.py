"""Star schema joins from facts to dimensions and benchmarks. Join keys must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.joins import SkewProfile, lookup_join


def with_providers(
    rows: DataFrame,
    providers: DataFrame,
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join provider attributes on NPI. Unmatched rows are dropped by default."""
    return lookup_join(rows, providers, [c.NPI], how, skew)


def with_procedures(
    rows: DataFrame,
    procedures: DataFrame,
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join procedure descriptions on code. Unmatched rows are dropped by default."""
    return lookup_join(rows, procedures, [c.CODE], how, skew)


def with_state(
    rows: DataFrame, geography: DataFrame, default_state: str | None = None
) -> DataFrame:
    """Look up ``state`` by ZIP, falling back to ``default_state``. All rows are kept."""
    states = geography.select(c.ZIP, F.col(c.STATE).alias("state"))
    joined_df = lookup_join(rows, states, [c.ZIP], "left")
    return joined_df.withColumn("state", F.coalesce("state", F.lit(default_state)))


def with_benchmarks(
    rows: DataFrame,
    benchmarks: DataFrame,
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join the stored baseline and size of each row's peer group. A null specialty never matches."""
    return lookup_join(
        rows,
        benchmarks.select(*c.PEER_KEY, c.BASELINE, c.PEER_COUNT),
        c.PEER_KEY,
        how,
        skew,
    )


def flatten(
    facts: DataFrame,
    providers: DataFrame,
    procedures: DataFrame,
    geography: DataFrame,
    benchmarks: DataFrame,
) -> DataFrame:
    """Denormalize facts that have a matching provider and procedure. State and baseline may be null."""
    enriched_facts = with_procedures(with_providers(facts, providers), procedures)
    facts_with_geography = lookup_join(enriched_facts, geography, [c.ZIP], "left")
    return with_benchmarks(facts_with_geography, benchmarks, "left").select(
        c.FACT_ID,
        c.NPI,
        *c.PROVIDER_ATTRIBUTES,
        c.CODE,
        c.DESCRIPTION,
        c.ZIP,
        c.STATE,
        c.PLACE,
        *c.MEASURES,
        c.BASELINE,
        c.PEER_COUNT,
    )
