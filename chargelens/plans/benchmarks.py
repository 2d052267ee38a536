"""Jobs that compute and refresh peer benchmarks and analyze their underlying distributions."""

from pyspark.sql import DataFrame, SparkSession

from chargelens import columns as c
from chargelens.analysis import distributions, releases
from chargelens.operators import peers
from chargelens.operators.standardize import get_loadable_lines
from chargelens.operators.star import with_providers
from chargelens.plans.inputs import DataFolder, load_eligible_facts, working_copy
from chargelens.schema import BENCHMARKS
from chargelens.warehouse.maintenance import refresh_benchmarks


def benchmarks_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national benchmarks directly from the raw release, using the specialty on each line."""
    return peers.benchmarks(get_loadable_lines(DataFolder(spark, data_dir).raw_lines))


def benchmarks_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmarks a refresh would store, using each provider's specialty. Nothing is written."""
    data = DataFolder(spark, data_dir)
    return peers.benchmarks_from_star(data.facts, data.providers)


def benchmark_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and overwrite a working copy's stale benchmarks from its facts and providers."""
    warehouse = working_copy(DataFolder(spark, data_dir))
    return refresh_benchmarks(warehouse)[BENCHMARKS].drop(c.COMPUTED_AT)


def peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer group's mean allowed amount, payment and volume for variance scoring."""
    data = DataFolder(spark, data_dir)
    return peers.peer_stats(with_providers(data.facts, data.providers))


def weighted_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume-weighted and unweighted benchmarks to show bias from low-volume lines or facilities."""
    return distributions.compute_weighted_benchmarks(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def clipped_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer baselines, iteratively sigma-clipping markups until no outliers remain."""
    return distributions.compute_sigma_clipped_benchmarks(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of markup per peer group, for threshold tuning."""
    return distributions.estimate_markup_quantiles(
        load_eligible_facts(DataFolder(spark, data_dir))
    )


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct providers per code and state, since peer group sizes only count lines."""
    data = DataFolder(spark, data_dir)
    return distributions.estimate_distinct_providers(data.facts, data.geography)


def benchmark_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drifted or obsolete stored baselines, and peer groups that have no stored baseline."""
    data = DataFolder(spark, data_dir)
    return releases.measure_benchmark_staleness(
        load_eligible_facts(data), data.benchmarks
    )


def benchmark_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between benchmarks grouped by line-level and provider-level specialty."""
    return releases.compare_benchmark_definitions(
        get_loadable_lines(DataFolder(spark, data_dir).raw_lines)
    )
