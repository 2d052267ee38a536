"""Individual load and scoring steps, exposed for tracing the lineage of a row or metric."""

from pyspark.sql import DataFrame, SparkSession

from chargelens import columns as c
from chargelens.operators import dimensions, facts, peers, scoring, standardize, star
from chargelens.plans.inputs import DataFolder
from chargelens.scope import DEFAULT_SCOPE, Scope


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw extract with standard column names, before any cleaning."""
    return standardize.resolve_aliases(DataFolder(spark, data_dir).raw_lines)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten text columns of the raw extract with whitespace trimmed."""
    return standardize.clean_text_fields(DataFolder(spark, data_dir).raw_lines).drop(
        *c.MEASURES
    )


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five measures to numeric types, keeping the raw values for comparison."""
    raw_measures = standardize.resolve_aliases(
        DataFolder(spark, data_dir).raw_lines
    ).select(*c.MEASURES)
    return standardize.cast_measures(
        raw_measures.withColumns(
            {f"{name}_as_received": raw_measures[name] for name in c.MEASURES}
        )
    )


def filter_states(
    spark: SparkSession, data_dir: str, scope: Scope | str = DEFAULT_SCOPE
) -> DataFrame:
    """Filter standardized lines to the states in ``scope``, including lines with missing keys."""
    lines = standardize.standardize(DataFolder(spark, data_dir).raw_lines)
    return lines.where(standardize.in_scope(scope))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized lines that have an NPI, HCPCS code and ZIP code, regardless of state."""
    return standardize.standardize(DataFolder(spark, data_dir).raw_lines).where(
        standardize.has_required_keys()
    )


def dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension from the latest release."""
    return dimensions.build_providers(_load_lines(spark, data_dir))


def dim_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure dimension from the latest release."""
    return dimensions.build_procedures(_load_lines(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the latest release, with one row per ZIP code."""
    return dimensions.build_geography(_load_lines(spark, data_dir))


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact columns from the latest release, before surrogate IDs are assigned."""
    return facts.select_fact_columns(_load_lines(spark, data_dir))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential fact IDs from 1, ordering by the fact columns so reruns are deterministic."""
    return facts.with_dense_ids(fact_projection(spark, data_dir), c.FACT_ID)


def markup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release's benchmark-eligible lines with their markup."""
    return peers.eligible_lines(_load_lines(spark, data_dir))


def join_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored facts to providers, adding provider names and specialty."""
    data = DataFolder(spark, data_dir)
    return star.with_providers(data.facts, data.providers)


def join_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored facts to procedures, adding the procedure description."""
    data = DataFolder(spark, data_dir)
    return star.with_procedures(data.facts, data.procedures)


def join_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored facts to stored benchmarks, adding the baseline and peer count."""
    benchmarks = DataFolder(spark, data_dir).benchmarks
    return star.with_benchmarks(join_providers(spark, data_dir), benchmarks)


def join_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored facts to the peer means used for variance scoring."""
    return scoring.with_peer_stats(join_providers(spark, data_dir))


def peer_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas between each fact's amounts and its peer means, before risk points are assigned."""
    procedures = DataFolder(spark, data_dir).procedures
    return scoring.compute_peer_deltas(join_providers(spark, data_dir), procedures)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.get_loadable_lines(DataFolder(spark, data_dir).raw_lines)
