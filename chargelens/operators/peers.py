"""Peer group benchmarks. A peer group is the set of lines that share a specialty and procedure code.

Means are unweighted, computed over lines rather than providers, and include the line being scored.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.numbers import round_half_away
from chargelens.operators.facts import with_surrogate_ids
from chargelens.operators.joins import SkewProfile
from chargelens.operators.star import with_providers
from chargelens.session import built_once

AMOUNT_DECIMALS = 4
BASELINE_DECIMALS = 6


def markup() -> Column:
    """Return the ratio of the submitted charge to the allowed amount."""
    return F.try_divide(c.SUBMITTED, c.ALLOWED)


def is_priced() -> Column:
    """Return whether a line has a submitted charge and a positive allowed amount."""
    return F.isnotnull(c.SUBMITTED) & (F.col(c.ALLOWED) > 0)


def is_variance_peer() -> Column:
    """Return whether all three measures used by `peer_stats` are non-null."""
    return F.isnotnull(c.ALLOWED) & F.isnotnull(c.PAYMENT) & F.isnotnull(c.SERVICES)


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Filter to priced lines and add their ``markup``."""
    return lines.where(is_priced()).withColumn(c.MARKUP, markup())


def eligible_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from `filter_priced_lines` that have a specialty, and therefore a peer group."""
    return filter_priced_lines(lines).where(F.isnotnull(c.SPECIALTY))


def get_eligible_facts(
    facts: DataFrame, providers: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Apply the `eligible_lines` criteria to facts, taking the specialty from the provider dimension."""
    return with_providers(
        filter_priced_lines(facts), providers.where(F.isnotnull(c.SPECIALTY)), skew=skew
    )


def benchmarks(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the mean amounts, mean markup and size of each peer group in a batch or stream.

    The markup is a mean of ratios, not a ratio of means. Lines are grouped by their own specialty.
    """
    return (
        eligible_lines(lines).groupBy(*within, *c.PEER_KEY).agg(*benchmark_aggregates())
    )


def benchmark_aggregates() -> list[Column]:
    """Return the aggregates used by `benchmarks`. Lines whose amounts and markup are all null are ignored."""
    return [*_mean_amount_aggregates(), *_baseline_aggregates()]


def benchmarks_from_star(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute `benchmarks` using each provider's single specialty from the provider dimension."""
    return benchmarks(with_providers(facts, providers))


def compute_baselines(eligible: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute only the `benchmarks` columns the markup rule needs, from pre-filtered eligible lines."""
    return eligible.groupBy(*within, *c.PEER_KEY).agg(*_baseline_aggregates())


def to_benchmark_table(
    groups: DataFrame, computed_at: datetime | None = None
) -> DataFrame:
    """Add surrogate ids and the UTC run timestamp (default: now) to `benchmarks` output."""
    run_time = computed_at or datetime.now(timezone.utc)
    if run_time.tzinfo:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    timestamp = F.lit(run_time.isoformat()).cast("timestamp_ntz")
    return with_surrogate_ids(groups, c.BENCHMARK_ID).withColumn(
        c.COMPUTED_AT, timestamp
    )


def build_star_benchmark_table(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Return `benchmarks_from_star` with ids and a run timestamp, ready to be written."""
    return to_benchmark_table(benchmarks_from_star(facts, providers))


def peer_stats(lines: DataFrame) -> DataFrame:
    """Compute the unrounded mean allowed amount, payment and services per peer group for the variance score.

    Eligibility differs from `benchmarks`: all three measures must be non-null, zero and negative
    values are included, and the submitted charge is ignored.
    """
    return (
        lines.where(is_variance_peer())
        .groupBy(*c.PEER_KEY)
        .agg(
            F.avg(c.ALLOWED).alias(c.PEER_ALLOWED),
            F.avg(c.PAYMENT).alias(c.PEER_PAYMENT),
            F.avg(c.SERVICES).alias(c.PEER_SERVICES),
            F.count("*").alias(c.GROUP_SIZE),
        )
    )


@built_once
def _mean_amount_aggregates() -> list[Column]:
    source_cols = {
        c.PEER_SUBMITTED: c.SUBMITTED,
        c.PEER_ALLOWED: c.ALLOWED,
        c.PEER_PAYMENT: c.PAYMENT,
    }
    return [
        round_half_away(F.avg(source_cols[name]), AMOUNT_DECIMALS).alias(name)
        for name in source_cols
    ]


@built_once
def _baseline_aggregates() -> list[Column]:
    return [
        round_half_away(F.avg(c.MARKUP), BASELINE_DECIMALS).alias(c.BASELINE),
        F.count(c.MARKUP).alias(c.PEER_COUNT),
    ]
