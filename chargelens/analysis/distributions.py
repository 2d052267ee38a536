"""Distribution statistics for billing within peer groups.

``eligible`` is always the output of `peers.get_eligible_facts`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import grain
from chargelens.functions.numbers import percent, ratio_if_positive, total_if
from chargelens.operators.clipping import compute_clipped_means
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.medians import compute_median_and_mad
from chargelens.operators.ranking import GROUP_ROWS, RANK, with_descending_rank
from chargelens.operators.star import with_state
from chargelens.rules import MARKUP_RULE, UPCODING_RULE
from chargelens.storage.scratch import materialize_if_large

# Makes the median absolute deviation (MAD) of normal data comparable to a standard deviation.
_MAD_SCALE = 0.6745
_QUANTILES = {"markup_p50": 0.5, "markup_p90": 0.9, "markup_p99": 0.99}


def compute_percentile_ranks(eligible: DataFrame) -> DataFrame:
    """Compute each line's exact markup rank and percentile within its peer group.

    The percentile is the percentage of the group's lines with an equal or lower markup.
    """
    lines = eligible.select(c.FACT_ID, *c.PEER_KEY, c.MARKUP)
    peer_count = F.col(GROUP_ROWS)
    return with_descending_rank(lines, c.MARKUP, c.FACT_ID, c.PEER_KEY).select(
        c.FACT_ID,
        *c.PEER_KEY,
        F.col(c.MARKUP).alias("markup_ratio"),
        peer_count.alias("peer_count"),
        F.col(RANK).alias("markup_rank"),
        percent(peer_count - F.col(RANK) + 1, peer_count).alias("percentile"),
    )


def find_mad_outliers(
    eligible: DataFrame, min_peers: int = MARKUP_RULE.min_peers, min_z: float = 3.5
) -> DataFrame:
    """Find markups with a robust z-score above ``min_z``, using the peer group's exact median and MAD."""
    lines = materialize_if_large(
        eligible.select(c.FACT_ID, c.NPI, *c.PEER_KEY, c.MARKUP)
    )
    peer_stats = compute_median_and_mad(
        lines, c.MARKUP, c.PEER_KEY, min_rows=min_peers
    ).toDF(*c.PEER_KEY, "peer_count", "peer_median", "peer_mad")
    deviation = F.col(c.MARKUP) - F.col("peer_median")
    return (
        lookup_join_aggregate(lines, peer_stats, c.PEER_KEY)
        .withColumn(
            "robust_z", ratio_if_positive(deviation * _MAD_SCALE, F.col("peer_mad"))
        )
        .where(F.col("robust_z") > min_z)
        .select(*lines.columns, "peer_median", "peer_mad", "robust_z", "peer_count")
    )


def compute_sigma_clipped_benchmarks(
    eligible: DataFrame, min_peers: int = MARKUP_RULE.min_peers
) -> DataFrame:
    """Compute each peer group's mean markup before and after iterative 3-sigma clipping.

    Groups with fewer than ``min_peers`` lines are excluded.
    """
    return compute_clipped_means(
        eligible, c.MARKUP, c.PEER_KEY, min_rows=min_peers
    ).toDF(
        *c.PEER_KEY,
        "peer_count",
        "plain_markup",
        "kept_count",
        "clipped_markup",
        "rounds",
    )


def estimate_markup_quantiles(
    eligible: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 markup of each peer group using mergeable sketches."""
    estimates = F.percentile_approx(
        c.MARKUP, list(_QUANTILES.values()), round(1 / rank_error)
    )
    return eligible.groupBy(*c.PEER_KEY).agg(
        F.count("*").alias("peer_count"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_distinct_providers(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Count lines and estimate distinct providers (about 1% error) by state and code, with all subtotals.

    HyperLogLog sketches are built from the facts once, then merged to produce the subtotals.
    """
    sketches = (
        with_state(facts, geography, c.UNKNOWN).groupBy(c.CODE, "state")
        # Hash the NPI first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64(c.NPI), 14).alias("sketch"),
        )
    )
    return (
        sketches.cube("state", c.CODE)
        .agg(
            grain({"state": "state", c.CODE: "code"}),
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_providers"),
        )
        .select("grain", "state", c.CODE, "lines", "approx_providers")
    )


def compute_weighted_benchmarks(eligible: DataFrame) -> DataFrame:
    """Compute volume-weighted and unweighted baselines and a price index per place of service."""
    services = F.col(c.SERVICES)
    place_stats = (
        eligible.where(services > 0)
        .groupBy(*c.PEER_KEY, F.coalesce(c.PLACE, F.lit(c.UNKNOWN)).alias(c.PLACE))
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(c.NPI).alias("providers"),
            F.sum(services).alias("total_services"),
            F.avg(c.MARKUP).alias("plain_markup"),
            F.sum(F.col(c.ALLOWED) * services).alias("allowed"),
            F.sum(F.col(c.SUBMITTED) * services).alias("submitted"),
        )
    )
    peer_window = Window.partitionBy(*c.PEER_KEY)
    price = F.try_divide("allowed", "total_services")
    overall_price = F.sum("allowed").over(peer_window) / F.sum("total_services").over(
        peer_window
    )
    return place_stats.withColumns(
        {
            "weighted_allowed": price,
            "weighted_markup": F.try_divide("submitted", "allowed"),
            "place_index": F.try_divide(price, overall_price),
        }
    ).drop("allowed", "submitted")


def summarize_visit_levels(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's office visit volume by level, its mean level and the specialty mean."""
    code = F.col(c.CODE)
    level_codes = dict(enumerate(UPCODING_RULE.visit_codes, start=1))
    volume_cols = {level: f"volume_level_{level}" for level in level_codes}
    volumes = (
        facts.where(code.isin(*level_codes.values()))
        .groupBy(c.NPI)
        .agg(
            *(
                total_if(code == level_codes[i], F.col(c.SERVICES)).alias(
                    volume_cols[i]
                )
                for i in level_codes
            )
        )
    )
    provider_volumes = materialize_if_large(
        volumes.join(providers.select(c.NPI, c.SPECIALTY), c.NPI, "left")
    )
    visits = sum(F.col(name) for name in volume_cols.values())
    weighted_sum = sum(F.col(name) * level for level, name in volume_cols.items())
    specialty_means = provider_volumes.groupBy(c.SPECIALTY).agg(
        ratio_if_positive(F.sum(weighted_sum), F.sum(visits)).alias(
            "specialty_mean_level"
        )
    )
    return lookup_join_aggregate(
        provider_volumes, specialty_means, [c.SPECIALTY], "left"
    ).select(
        c.NPI,
        c.SPECIALTY,
        *volume_cols.values(),
        visits.alias(c.ALL_VISITS),
        ratio_if_positive(weighted_sum, visits).alias("mean_level"),
        "specialty_mean_level",
    )
