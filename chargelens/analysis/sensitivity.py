"""Sensitivity of markup flags to thresholds, baseline staleness and peer group definition.

``eligible`` is always the output of `peers.get_eligible_facts` or `peers.eligible_lines`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import create_status_df, union_all
from chargelens.functions.numbers import round_half_away, total
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.peers import BASELINE_DECIMALS
from chargelens.operators.scoring import score_markups
from chargelens.operators.star import with_state
from chargelens.rules import MARKUP_RULE, MarkupRule
from chargelens.storage.scratch import materialize_if_large


def threshold_sweep(
    eligible: DataFrame,
    margins_pct: Sequence[int] = (10, 20, 40, 60, 100),
    min_peers: Sequence[int] = (5, 10, 20, 50),
) -> DataFrame:
    """Count flagged lines, providers and peer groups for each margin and minimum peer count.

    Each line's flags are packed into a bitmask, so rows are only exploded by setting after
    aggregation. The bitmask is a signed long, which limits a sweep to 63 settings.
    """
    settings = list(product(margins_pct, min_peers))
    if len(settings) > 63:
        raise ValueError(
            "A sweep takes at most 63 combinations of margin and peer count."
        )
    bits = [1 << index for index in range(len(settings))]
    flagged = (
        score_markups(eligible)
        .select(
            c.NPI, *c.PEER_KEY, _flag_bitmask(margins_pct, min_peers).alias("verdicts")
        )
        .where(F.col("verdicts") != 0)
    )
    # One row per provider, peer group and distinct bitmask, each contributing to the matching count.
    grouped_flags = flagged.groupingSets(
        [[c.NPI], list(c.PEER_KEY), ["verdicts"]], *flagged.columns
    ).agg(
        F.bit_or("verdicts").alias("fired"),
        F.when(F.grouping(c.NPI) == 0, 1).alias("providers"),
        F.when(F.grouping(c.CODE) == 0, 1).alias("groups"),
        F.when(F.grouping("verdicts") == 0, F.count("*")).alias("lines"),
    )
    counts = (
        grouped_flags.withColumn("bit", F.explode(F.lit(bits)))
        .where(F.col("fired").bitwiseAND(F.col("bit")) != 0)
        .select("bit", "lines", "providers", "groups")
    )
    settings_df = create_status_df(
        eligible.sparkSession,
        [(bit, *setting) for bit, setting in zip(bits, settings)],
        "bit long, margin_pct int, min_peers int",
    )
    return (
        union_all([counts, settings_df])
        .groupBy("bit")
        .agg(
            F.max("margin_pct").alias("margin_pct"),
            F.max("min_peers").alias("min_peers"),
            *(
                total(name).alias(f"flagged_{name}")
                for name in ("lines", "providers", "groups")
            ),
        )
        .drop("bit")
    )


def find_flag_changes(
    eligible: DataFrame, benchmarks: DataFrame, rule: MarkupRule = MARKUP_RULE
) -> DataFrame:
    """Find lines whose flag would be 'raised' or 'cleared' by refreshing the stored benchmarks."""
    fresh_scores = score_markups(eligible, rule=rule).drop(c.PEER_COUNT)
    renamed = fresh_scores.withColumnsRenamed(
        {c.BASELINE: "fresh_baseline", c.FLAGGED: "fresh_flag"}
    )
    combined_scores = score_markups(renamed, benchmarks, rule)
    return combined_scores.where(F.col(c.FLAGGED) != F.col("fresh_flag")).select(
        c.FACT_ID,
        c.NPI,
        *c.PEER_KEY,
        c.MARKUP,
        F.col(c.BASELINE).alias("stored_baseline"),
        "fresh_baseline",
        F.when(F.col("fresh_flag"), "raised").otherwise("cleared").alias("flag_change"),
    )


def compare_national_and_state_flags(
    eligible: DataFrame, geography: DataFrame, rule: MarkupRule = MARKUP_RULE
) -> DataFrame:
    """Find lines flagged against either the national or the state baseline, but not both."""
    lines_with_state = with_state(eligible, geography)
    # Roll up national metrics from the state totals so the lines are aggregated only once.
    national_window = Window.partitionBy(*c.PEER_KEY)
    national_peers = F.sum("lines").over(national_window)
    metrics = {
        "national_baseline": _baseline(
            F.sum("markups").over(national_window), national_peers
        ),
        "national_peers": national_peers,
        "state_baseline": _baseline(F.col("markups"), F.col("lines")),
        "state_peers": F.col("lines"),
    }
    keys = ["state", *c.PEER_KEY]
    baselines = (
        _aggregate_markups(lines_with_state, keys)
        .withColumns(metrics)
        .select(*keys, *metrics)
    )

    def is_flagged(scope: str) -> Column:
        return rule.fires(
            F.col(c.MARKUP), F.col(f"{scope}_baseline"), F.col(f"{scope}_peers")
        )

    flagged_in = F.when(is_flagged("national"), "national").otherwise("state")
    return (
        lookup_join_aggregate(lines_with_state, baselines, keys)
        .where(is_flagged("national") != is_flagged("state"))
        .select(c.FACT_ID, "state", c.MARKUP, *metrics, flagged_in.alias("flagged_in"))
    )


def find_leave_one_out_outliers(
    eligible: DataFrame, rule: MarkupRule = MARKUP_RULE
) -> DataFrame:
    """Find lines that are flagged when their own provider is excluded from the peer group.

    A line is ``masked`` if it is not flagged against the standard baseline, which includes its provider.
    """
    lines = materialize_if_large(
        eligible.select(c.FACT_ID, c.NPI, *c.PEER_KEY, c.MARKUP)
    )
    provider_stats = materialize_if_large(
        _aggregate_markups(lines, [*c.PEER_KEY, c.NPI])
    )

    def is_outlier(markup_col: str) -> Column:
        return rule.fires(
            F.col(markup_col), F.col("others_baseline"), F.col("other_lines")
        )

    candidates = (
        _add_leave_one_out_baselines(provider_stats)
        .where(is_outlier("highest"))
        .select(
            *c.PEER_KEY, c.NPI, "baseline", "peers", "others_baseline", "other_lines"
        )
    )
    is_masked = ~rule.fires(F.col(c.MARKUP), F.col("baseline"), F.col("peers"))
    return (
        lookup_join_aggregate(lines, candidates, [*c.PEER_KEY, c.NPI])
        .where(is_outlier(c.MARKUP))
        .select(
            *lines.columns, "others_baseline", "other_lines", is_masked.alias("masked")
        )
    )


def _flag_bitmask(margins_pct: Sequence[int], min_peers: Sequence[int]) -> Column:
    """Build a bitmask of the settings that flag a scored line, in ``product(margins_pct, min_peers)`` order.

    The multiplication shifts a copy of the peer count mask to the offset of each exceeded margin.
    """
    markup = F.col(c.MARKUP)
    baseline = F.col(c.BASELINE)
    peer_count = F.col(c.PEER_COUNT)
    margin_mask = sum(
        (markup > baseline * ((100 + margin) / 100)).cast("long")
        * (1 << index * len(min_peers))
        for index, margin in enumerate(margins_pct)
    )
    peer_mask = sum(
        (peer_count >= minimum).cast("long") * (1 << index)
        for index, minimum in enumerate(min_peers)
    )
    return margin_mask * peer_mask


def _add_leave_one_out_baselines(provider_stats: DataFrame) -> DataFrame:
    """Add leave-one-out and overall peer group means to the per-provider output of `_aggregate_markups`.

    Subtracting a very large provider sum from the group total would cause catastrophic cancellation.
    Sums are therefore bucketed by order of magnitude, and each is subtracted only from its own bucket.
    """
    provider_stats = provider_stats.withColumn(
        "magnitude", F.floor(F.log1p(F.abs("markups")))
    )
    peer_window = Window.partitionBy(*c.PEER_KEY)
    preceding = peer_window.orderBy("magnitude").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = peer_window.orderBy("magnitude").rowsBetween(
        1, Window.unboundedFollowing
    )
    other_buckets_sum = sum(
        F.coalesce(F.sum("alike").over(frame), F.lit(0))
        for frame in (preceding, following)
    )
    buckets = (
        provider_stats.groupBy(*c.PEER_KEY, "magnitude")
        .agg(F.sum("markups").alias("alike"), F.sum("lines").alias("alike_lines"))
        .withColumns(
            {
                "unlike": other_buckets_sum,
                "peers": F.sum("alike_lines").over(peer_window),
            }
        )
    )
    is_singleton_bucket = F.col("alike_lines") == F.col("lines")
    bucket_remainder = F.when(is_singleton_bucket, 0.0).otherwise(
        F.col("alike") - F.col("markups")
    )
    other_lines = F.col("peers") - F.col("lines")
    return lookup_join_aggregate(
        provider_stats, buckets, [*c.PEER_KEY, "magnitude"]
    ).withColumns(
        {
            "baseline": _baseline(F.col("alike") + F.col("unlike"), F.col("peers")),
            "others_baseline": F.try_divide(
                F.col("unlike") + bucket_remainder, other_lines
            ),
            "other_lines": other_lines,
        }
    )


def _aggregate_markups(eligible: DataFrame, keys: Sequence[str]) -> DataFrame:
    return eligible.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.sum(c.MARKUP).alias("markups"),
        F.max(c.MARKUP).alias("highest"),
    )


def _baseline(markup_sum: Column, line_count: Column) -> Column:
    return round_half_away(markup_sum / line_count, BASELINE_DECIMALS)
