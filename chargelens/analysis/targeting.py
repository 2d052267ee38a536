"""Prioritize providers and regions for audit.

``scored`` is always the output of `scoring.score_markups`. Functions that use only flagged rows also
accept the output of `scoring.get_flagged_facts`, which gives the same result at lower cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import grain
from chargelens.functions.numbers import percent, ratio_if_positive, total, total_if
from chargelens.operators import peers, scoring
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.ranking import GROUP_ROWS, POSITION, with_position
from chargelens.operators.star import with_providers, with_state
from chargelens.rules import ESCALATION_FACTOR, MARKUP_RULE, UPCODING_RULE
from chargelens.storage.scratch import materialize_if_large


def escalation_queue(scored: DataFrame, factor: float = ESCALATION_FACTOR) -> DataFrame:
    """Return providers with a flagged markup above ``factor`` times a positive baseline."""
    markup = F.col(c.MARKUP)
    baseline = F.col(c.BASELINE)
    is_escalated = (baseline > 0) & (markup > baseline * factor)
    excess_ratio = F.try_divide(markup, baseline)
    worst_line = F.min(F.when(is_escalated, F.struct(-excess_ratio, c.FACT_ID)))
    return (
        scored.where(c.FLAGGED)
        .groupBy(c.NPI, c.SPECIALTY)
        .agg(
            F.count("*").alias("flagged_lines"),
            F.count_if(is_escalated).alias("escalated_lines"),
            F.sort_array(F.collect_set(F.when(is_escalated, F.col(c.CODE)))).alias(
                "escalated_codes"
            ),
            F.max(F.when(is_escalated, excess_ratio)).alias("worst_factor"),
            worst_line[c.FACT_ID].alias("worst_fact_id"),
        )
        .where(F.col("escalated_lines") > 0)
    )


def get_top_anomalies_by_state(
    scored: DataFrame, geography: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` highest flagged markups in each state.

    Spark applies the row number limit before the shuffle, so each state's task receives few rows.
    """
    flagged = with_state(scored.where(c.FLAGGED), geography, c.UNKNOWN)
    state_window = Window.partitionBy("state").orderBy(*scoring.anomaly_sort_order())
    return (
        flagged.select("*", *scoring.display_ratio_columns())
        .withColumn("state_rank", F.row_number().over(state_window))
        .where(F.col("state_rank") <= limit)
        .select(
            "state",
            "state_rank",
            c.FACT_ID,
            c.NPI,
            c.CODE,
            c.SHOWN_MARKUP,
            c.SHOWN_BASELINE,
        )
    )


def sample_flagged_providers(
    scored: DataFrame, one_in: int = 20, seed: int = 1
) -> DataFrame:
    """Sample one in ``one_in`` flagged providers, stratified by specialty and rounded up per stratum.

    Providers are ordered by a seeded hash of the NPI, so the sample is deterministic regardless of
    row order and is not biased toward providers with many lines.
    """
    strata = materialize_if_large(
        scored.where(c.FLAGGED).select(c.SPECIALTY, c.NPI).distinct()
    )
    ranked = with_position(
        strata, [F.xxhash64(F.lit(seed), c.NPI), c.NPI], within=[c.SPECIALTY]
    )
    return ranked.where(F.col(POSITION) <= F.ceil(F.col(GROUP_ROWS) / one_in)).select(
        c.SPECIALTY,
        F.col(POSITION).alias("draw_no"),
        F.col(GROUP_ROWS).alias("stratum_size"),
        c.NPI,
    )


def provider_risk_profile(
    facts: DataFrame, providers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Compute each provider's elasticity, upcoding and variance scores, and count the rules triggered."""
    measures = (c.SERVICES, c.SUBMITTED, c.ALLOWED, c.PAYMENT)
    lines = materialize_if_large(
        with_providers(facts, providers).select(
            c.FACT_ID, c.NPI, *c.PEER_KEY, *measures
        )
    )
    baselines = materialize_if_large(
        peers.compute_baselines(peers.eligible_lines(lines))
    )
    # Variance points apply only to lines whose code is in the procedure dimension.
    peer_means = peers.peer_stats(lines).join(procedures, c.CODE, "left_semi")
    markup = ratio_if_positive(F.col(c.SUBMITTED), F.col(c.ALLOWED))
    markup_scores = scoring.score_markups(lines.withColumn(c.MARKUP, markup), baselines)
    scored = scoring.score_variance(
        lookup_join_aggregate(markup_scores, peer_means, c.PEER_KEY, "left")
    )

    provider_scores = scored.groupBy(c.NPI).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(c.FLAGGED).alias("elasticity_lines"),
        F.when(F.bool_or(c.FLAGGED), MARKUP_RULE.points).alias("elasticity_points"),
        F.when(
            UPCODING_RULE.fires(*scoring.visit_aggregates()), UPCODING_RULE.points
        ).alias("upcoding_points"),
        F.count_if(F.col(c.VARIANCE_POINTS) > 0).alias("variance_lines"),
        F.max(c.VARIANCE_POINTS).alias("variance_points"),
    )
    rules = ("elasticity", "upcoding", "variance")
    rules_hit = sum((F.col(f"{rule}_points") > 0).cast("int") for rule in rules)
    profiles = providers.select(c.NPI, c.SPECIALTY).join(provider_scores, c.NPI, "left")
    return profiles.fillna(0).withColumn("rules_hit", rules_hit)


def summarize_flags(scored: DataFrame, geography: DataFrame) -> DataFrame:
    """Summarize flagged lines, providers and excess charges by state and specialty, with all subtotals."""
    is_flagged = F.col(c.FLAGGED)
    excess = (F.col(c.SUBMITTED) - F.col(c.BASELINE) * F.col(c.ALLOWED)) * F.col(
        c.SERVICES
    )
    # Pre-aggregate by provider so the cube expands the aggregated rows instead of every line.
    per_provider = (
        with_state(scored, geography, c.UNKNOWN)
        .groupBy("state", c.SPECIALTY, _flagged_npi())
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_flagged).alias("flags"),
            total_if(is_flagged, excess).alias("excess"),
        )
    )
    metrics = {
        "eligible_lines": F.sum("lines"),
        "flagged_lines": F.sum("flags"),
        "flagged_providers": F.count_distinct("flagged_npi"),
        "flagged_pct": percent(F.sum("flags"), F.sum("lines")),
        "excess_charges": total("excess"),
    }
    return (
        per_provider.cube("state", c.SPECIALTY)
        .agg(
            grain({"state": "state", c.SPECIALTY: "specialty"}),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "state", c.SPECIALTY, *metrics)
    )


def find_zip_hotspots(
    scored: DataFrame, geography: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Compare each ZIP's observed flag count with the count expected from its peer group mix.

    ZIPs with fewer than ``min_lines`` eligible lines are excluded.
    """
    counts = materialize_if_large(
        scored.groupBy(c.ZIP, *c.PEER_KEY, _flagged_npi()).agg(
            F.count("*").alias("lines"), F.count_if(c.FLAGGED).alias("flags")
        )
    )
    flag_rates = counts.groupBy(*c.PEER_KEY).agg(
        (F.sum("flags") / F.sum("lines")).alias("flag_rate")
    )
    expected_flags = F.sum(F.col("lines") * F.col("flag_rate"))
    metrics = {
        "eligible_lines": F.sum("lines"),
        "flagged_lines": F.sum("flags"),
        "flagged_providers": F.count_distinct("flagged_npi"),
        "expected_flags": expected_flags,
        "flag_ratio": ratio_if_positive(F.sum("flags"), expected_flags),
    }
    zip_stats = (
        lookup_join_aggregate(counts, flag_rates, c.PEER_KEY)
        .groupBy(c.ZIP)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where(F.col("eligible_lines") >= min_lines)
    )
    return with_state(zip_stats, geography).select(c.ZIP, "state", *metrics)


def _flagged_npi() -> Column:
    return F.when(F.col(c.FLAGGED), F.col(c.NPI)).alias("flagged_npi")
