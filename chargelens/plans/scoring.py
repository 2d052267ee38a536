"""Jobs that score service lines and providers and run sensitivity analyses on the scores."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.analysis import distributions, sensitivity
from chargelens.operators import scoring
from chargelens.plans.inputs import (
    DataFolder,
    load_eligible_facts,
    load_markup_anomalies,
)


def billing_elasticity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a markup over 20% above their specialty and code baseline (at least 10 peers)."""
    return load_markup_anomalies(DataFolder(spark, data_dir))


def em_upcoding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with at least 50 office visits who bill more than half of them at level 5."""
    data = DataFolder(spark, data_dir)
    return scoring.find_upcoding_anomalies(data.facts, data.providers)


def provider_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's allowed and paid amounts with peer means and assign variance risk points."""
    data = DataFolder(spark, data_dir)
    return scoring.compute_peer_variance(data.facts, data.providers, data.procedures)


def em_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's office visits by level, with provider and specialty mean levels."""
    data = DataFolder(spark, data_dir)
    return distributions.summarize_visit_levels(data.facts, data.providers)


def peer_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible line's exact peer percentile rank for comparative billing reports."""
    return distributions.compute_percentile_ranks(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def robust_markup_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markup outliers using the peer median and MAD, which are robust to a few extreme charges."""
    return distributions.find_mad_outliers(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def markup_against_other_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leave-one-provider-out markup outliers, so a dominant provider cannot skew its own baseline."""
    return sensitivity.find_leave_one_out_outliers(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markup flags across a grid of margins and minimum peer counts."""
    return sensitivity.threshold_sweep(load_eligible_facts(DataFolder(spark, data_dir)))


def flag_changes_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose flag would be raised or cleared by refreshing the stored benchmarks."""
    data = DataFolder(spark, data_dir)
    return sensitivity.find_flag_changes(load_eligible_facts(data), data.benchmarks)


def scope_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose flag differs between national and state peer groups."""
    data = DataFolder(spark, data_dir)
    return sensitivity.compare_national_and_state_flags(
        load_eligible_facts(data), data.geography
    )
