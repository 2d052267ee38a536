"""The three outlier scores: markup, upcoding and variance from peers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.numbers import round_half_away, total_if
from chargelens.operators import peers
from chargelens.operators.joins import SkewProfile, lookup_join, lookup_join_aggregate
from chargelens.operators.ranking import top_rows
from chargelens.operators.star import with_benchmarks, with_procedures, with_providers
from chargelens.rules import (
    MARKUP_RULE,
    UPCODING_RULE,
    VARIANCE_RULE,
    MarkupRule,
    UpcodingRule,
    VarianceRule,
)
from chargelens.storage.scratch import is_small, materialize, materialize_if_large

_PROVIDER_COLUMNS = (c.NPI, c.LAST_NAME, c.FIRST_NAME, c.SPECIALTY)


def score_markups(
    eligible: DataFrame,
    benchmarks: DataFrame | None = None,
    rule: MarkupRule = MARKUP_RULE,
    within: Sequence[str] = (),
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Give every eligible line its peers' baseline and count, and the verdict ``flagged``.

    Baselines come from the stored ``benchmarks``, and a line that has none there is not flagged.
    Without ``benchmarks`` they are computed afresh, apart for each value of ``within``.
    """
    if benchmarks is None:
        fresh = peers.compute_baselines(eligible, within)
        compared = lookup_join_aggregate(
            eligible, fresh, [*within, *c.PEER_KEY], skew=skew
        )
    else:
        compared = with_benchmarks(eligible, benchmarks, "left", skew)
    fires = rule.fires(F.col(c.MARKUP), F.col(c.BASELINE), F.col(c.PEER_COUNT))
    return compared.withColumn(c.FLAGGED, F.coalesce(fires, F.lit(False)))


def get_flagged_facts(
    facts: DataFrame,
    providers: DataFrame,
    benchmarks: DataFrame | None = None,
    rule: MarkupRule = MARKUP_RULE,
    *,
    lazy: bool = False,
) -> DataFrame:
    """The rows of `score_markups` that are flagged, for the facts of a warehouse.

    On large tables this first runs jobs that make the plan cheaper, unless it is to be ``lazy``.
    """
    skew = SkewProfile(facts, [c.NPI], [c.CODE], lazy=lazy)
    if not is_small(providers):
        # Finding a fact's specialty then takes a shuffle, which most facts can be spared.
        if benchmarks is None and not lazy:
            benchmarks = materialize(
                peers.compute_baselines(
                    peers.get_eligible_facts(facts, providers, skew)
                )
            )
        if benchmarks is not None:
            facts = _prefilter_by_min_threshold(facts, benchmarks, rule, lazy)
    eligible = peers.get_eligible_facts(facts, providers, skew)
    return score_markups(eligible, benchmarks, rule, skew=skew).where(c.FLAGGED)


def display_ratio_columns() -> list[Column]:
    """A scored line's markup and baseline as reports show them. The rule tests the unrounded one."""
    return [
        round_half_away(F.col(c.MARKUP), 2).alias(c.SHOWN_MARKUP),
        round_half_away(F.col(c.BASELINE), 2).alias(c.SHOWN_BASELINE),
    ]


def find_markup_anomalies(
    facts: DataFrame,
    providers: DataFrame,
    benchmarks: DataFrame | None = None,
    rule: MarkupRule = MARKUP_RULE,
    *,
    lazy: bool = False,
) -> DataFrame:
    """The `flagged_facts` as reports show them, against stored ``benchmarks`` or fresh baselines."""
    return get_flagged_facts(facts, providers, benchmarks, rule, lazy=lazy).select(
        c.FACT_ID,
        *_PROVIDER_COLUMNS,
        c.CODE,
        c.SUBMITTED,
        c.ALLOWED,
        *display_ratio_columns(),
        F.col(c.PEER_COUNT).alias(c.GROUP_SIZE),
        F.lit(rule.points).alias(c.MARKUP_POINTS),
    )


def anomaly_sort_order() -> list[Column | str]:
    """The order of anomalies in every report. It leaves no ties."""
    return [F.desc(c.SHOWN_MARKUP), c.NPI, c.CODE, c.SUBMITTED, c.ALLOWED, c.FACT_ID]


def get_top_anomalies(anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` highest `markup_anomalies`, numbered from 1 in ``position``."""
    return top_rows(anomalies, anomaly_sort_order(), limit)


def visit_aggregates(rule: UpcodingRule = UPCODING_RULE) -> tuple[Column, Column]:
    """Two aggregates: the services on the top visit level, and those on all levels."""
    code, services = F.col(c.CODE), F.col(c.SERVICES)
    return total_if(code == rule.visit_codes[-1], services), total_if(
        code.isin(*rule.visit_codes), services
    )


def compute_visit_volumes(
    lines: DataFrame, by: Sequence[str] = (c.NPI,), rule: UpcodingRule = UPCODING_RULE
) -> DataFrame:
    """The `visit_totals` of a batch or a stream, for each value of ``by`` that has a visit line."""
    top_visits, all_visits = visit_aggregates(rule)
    visits = lines.where(F.col(c.CODE).isin(*rule.visit_codes))
    return visits.groupBy(*by).agg(
        top_visits.alias(c.TOP_VISITS), all_visits.alias(c.ALL_VISITS)
    )


def find_upcoding_anomalies(
    facts: DataFrame, providers: DataFrame, rule: UpcodingRule = UPCODING_RULE
) -> DataFrame:
    """The providers that the upcoding rule flags, whether or not they have a specialty."""
    top_visits = F.col(c.TOP_VISITS)
    all_visits = F.col(c.ALL_VISITS)
    flagged = compute_visit_volumes(facts, rule=rule).where(
        rule.fires(top_visits, all_visits)
    )
    share = F.try_divide(top_visits, all_visits) * 100
    return flagged.join(providers, c.NPI).select(
        *_PROVIDER_COLUMNS,
        c.TOP_VISITS,
        c.ALL_VISITS,
        round_half_away(share, 2).alias("level_5_utilization_share"),
        F.lit(rule.points).alias(c.UPCODING_POINTS),
    )


def with_peer_stats(lines: DataFrame, skew: SkewProfile | None = None) -> DataFrame:
    """Join lines to their group's `peer_stats`, even those that are not peers themselves."""
    return lookup_join_aggregate(lines, peers.peer_stats(lines), c.PEER_KEY, skew=skew)


def compute_peer_deltas(
    lines: DataFrame, procedures: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """How far each line's allowed amount and payment lie from its peers' means.

    ``lines`` are facts with their providers. A line whose code is not in ``procedures`` still counts
    as a peer but is not returned. A zero mean gives no percentage.
    """
    amounts = {
        "allowed": (c.ALLOWED, c.PEER_ALLOWED),
        "payment": (c.PAYMENT, c.PEER_PAYMENT),
    }
    deltas, percentages = [], []
    for label, (amount, mean) in amounts.items():
        delta = F.col(amount) - F.col(mean)
        percentage = F.try_divide(delta, mean) * 100
        deltas.append(round_half_away(delta, 2).alias(f"{label}_amt_delta_vs_peer"))
        percentages.append(
            round_half_away(percentage, 2).alias(f"{label}_amt_pct_vs_peer")
        )
    return with_procedures(with_peer_stats(lines, skew), procedures, skew=skew).select(
        c.FACT_ID,
        *_PROVIDER_COLUMNS,
        c.CODE,
        c.DESCRIPTION,
        c.PLACE,
        c.SERVICES,
        c.ALLOWED,
        c.PAYMENT,
        c.PEER_ALLOWED,
        c.PEER_PAYMENT,
        c.PEER_SERVICES,
        c.GROUP_SIZE,
        *deltas,
        *percentages,
    )


def score_variance(
    compared: DataFrame, rule: VarianceRule = VARIANCE_RULE
) -> DataFrame:
    """Add the variance points to lines that have their peers' means."""
    points = rule.score(F.col(c.ALLOWED), F.col(c.PEER_ALLOWED), F.col(c.GROUP_SIZE))
    return compared.withColumn(c.VARIANCE_POINTS, points)


def compute_peer_variance(
    facts: DataFrame,
    providers: DataFrame,
    procedures: DataFrame,
    rule: VarianceRule = VARIANCE_RULE,
    *,
    lazy: bool = False,
) -> DataFrame:
    """`peer_deltas` of a warehouse with their points. Lines that score 0 stay.

    On large tables the peers' means are computed at once, so that they can be broadcast, unless ``lazy``.
    """
    skew = SkewProfile(facts, [c.NPI], [c.CODE], lazy=lazy)
    lines = with_providers(facts, providers, skew=skew)
    return score_variance(compute_peer_deltas(lines, procedures, skew), rule)


def _prefilter_by_min_threshold(
    facts: DataFrame, benchmarks: DataFrame, rule: MarkupRule, lazy: bool
) -> DataFrame:
    """Leave out the facts that stay within even the lowest limit that any specialty has for their code."""
    limits = (
        benchmarks.where(F.col(c.PEER_COUNT) >= rule.min_peers)
        .groupBy(c.CODE)
        .agg(F.min(rule.limit(F.col(c.BASELINE))).alias("_limit"))
    )
    if not lazy:
        limits = materialize_if_large(limits)
    if not is_small(limits):
        return facts
    return (
        lookup_join(facts, limits, [c.CODE])
        .where(peers.markup() > F.col("_limit"))
        .drop("_limit")
    )
