"""Coverage checks that every scorable fact has a stored benchmark for its specialty and code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.numbers import percent, total, total_if


def compute_peer_coverage(eligible: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Per non-blank specialty, the eligible lines with and without a benchmark."""
    groups = eligible.where(_has_specialty()).groupBy(*c.PEER_KEY).count()
    eligible_count = total("count")
    covered_count = total_if(F.col("covered"), F.col("count"))
    return (
        _with_coverage_flag(groups, benchmarks)
        .groupBy(c.SPECIALTY)
        .agg(
            eligible_count.alias("eligible_rows"),
            covered_count.alias("covered_rows"),
            (eligible_count - covered_count).alias("unmatched_rows"),
            F.count_if(~F.col("covered")).alias("unmatched_codes"),
            percent(covered_count, eligible_count).alias("coverage_pct"),
        )
    )


def find_missing_benchmarks(anomalies: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return peer groups that have markup anomalies but no benchmark, with their ``anomaly_rows`` count."""
    groups = anomalies.groupBy(*c.PEER_KEY).agg(F.count("*").alias("anomaly_rows"))
    return groups.join(benchmarks, list(c.PEER_KEY), "left_anti")


def benchmark_presence(benchmarks: DataFrame) -> DataFrame:
    """Return one row with the number of stored peer groups and a status, 'WARN' if there are none."""
    group_count = F.count("*")
    return benchmarks.agg(
        group_count.alias("benchmark_groups"),
        F.when(group_count > 0, "OK").otherwise("WARN").alias("status"),
    )


def fairness(scored: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Return a one-row summary where ``passed`` is true if benchmarks cover all scorable and all flagged lines.

    ``scored`` is the output of `chargelens.operators.scoring.score_markups`. The last column,
    ``anomaly_rows``, counts its flagged lines.
    """
    groups = scored.groupBy(*c.PEER_KEY).agg(
        F.count_if(_has_specialty()).alias("lines"),
        F.count_if(c.FLAGGED).alias("anomalies"),
    )
    eligible_count = total("lines")
    covered_count = total_if(F.col("covered"), F.col("lines"))
    uncovered_anomalies = total_if(~F.col("covered"), F.col("anomalies"))
    summary = _with_coverage_flag(groups, benchmarks).agg(
        eligible_count.alias("eligible_rows"),
        covered_count.alias("covered_rows"),
        (eligible_count - covered_count).alias("unmatched_rows"),
        percent(covered_count, eligible_count).alias("coverage_pct"),
        uncovered_anomalies.alias("anomaly_gap"),
        ((eligible_count == covered_count) & (uncovered_anomalies == 0)).alias(
            "passed"
        ),
        total("anomalies").alias("anomaly_rows"),
    )
    benchmark_count = benchmarks.agg(F.count("*")).scalar()
    return summary.select(benchmark_count.alias("benchmark_groups"), "*")


def _has_specialty() -> Column:
    return F.trim(c.SPECIALTY) != ""


def _with_coverage_flag(groups: DataFrame, benchmarks: DataFrame) -> DataFrame:
    benchmark_keys = benchmarks.select(*c.PEER_KEY, F.lit(True).alias("covered"))
    return groups.join(benchmark_keys, list(c.PEER_KEY), "left").fillna(
        {"covered": False}
    )
