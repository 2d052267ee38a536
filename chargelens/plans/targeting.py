"""Jobs that use anomaly flags to select providers and locations for audit."""

from pyspark.sql import DataFrame, SparkSession

from chargelens import columns as c
from chargelens.analysis import relations, targeting
from chargelens.operators import scoring
from chargelens.operators.ranking import GROUP_ROWS, POSITION
from chargelens.operators.standardize import clean_text_fields
from chargelens.plans.inputs import (
    DataFolder,
    load_flagged_facts,
    load_markup_anomalies,
    load_scored_facts,
)


def top_anomalies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top markup anomalies nationwide, ranked from 1."""
    ranked_anomalies = scoring.get_top_anomalies(
        load_markup_anomalies(DataFolder(spark, data_dir)), limit
    )
    return ranked_anomalies.withColumnRenamed(POSITION, "anomaly_rank").drop(GROUP_ROWS)


def top_anomalies_by_state(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top markup anomalies in each state, scored against national peers."""
    data = DataFolder(spark, data_dir)
    return targeting.get_top_anomalies_by_state(
        load_flagged_facts(data), data.geography, limit
    )


def escalation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers with a markup over 40% above the peer baseline for immediate escalation."""
    return targeting.escalation_queue(load_flagged_facts(DataFolder(spark, data_dir)))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible 5% sample of flagged providers for record audit, stratified by specialty."""
    return targeting.sample_flagged_providers(
        load_flagged_facts(DataFolder(spark, data_dir)), seed=seed
    )


def provider_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three risk scores per provider to identify those flagged by multiple rules."""
    data = DataFolder(spark, data_dir)
    return targeting.provider_risk_profile(data.facts, data.providers, data.procedures)


def flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged lines and their excess charges by state and specialty, with subtotals."""
    data = DataFolder(spark, data_dir)
    return targeting.summarize_flags(load_scored_facts(data), data.geography)


def zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected flag counts per ZIP code, given its specialty and procedure mix."""
    data = DataFolder(spark, data_dir)
    return targeting.find_zip_hotspots(load_scored_facts(data), data.geography)


def shared_address_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers connected by shared addresses so related practices can be audited together."""
    raw_lines = DataFolder(spark, data_dir).raw_lines
    return relations.find_address_networks(
        clean_text_fields(raw_lines, keep=[c.STREET])
    )


def similar_billing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs with large, highly similar code sets, a sign of templated billing."""
    return relations.find_similar_providers(DataFolder(spark, data_dir).facts)


def codes_billed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code pairs frequently billed by the same providers, as a baseline for a provider's code mix."""
    return relations.find_frequent_code_pairs(DataFolder(spark, data_dir).facts)
