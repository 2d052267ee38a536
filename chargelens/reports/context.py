"""Column expressions shared by all reports to describe an anomaly from `find_markup_anomalies`."""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import make_struct
from chargelens.functions.cleaning import clean_text
from chargelens.functions.formatting import (
    format_dollars,
    format_full_name,
    format_ratio,
    shown,
)
from chargelens.session import built_once

# (minimum points, label) pairs. Scores below every threshold are 'LOW'.
RISK_TIERS = ((35, "HIGH"), (20, "MEDIUM"))


def risk_tier(tiers: Sequence[tuple[int, str]] = RISK_TIERS) -> Column:
    points = F.col(c.MARKUP_POINTS)
    tier_cases = (
        F.when(points >= min_points, label)
        for min_points, label in sorted(tiers, reverse=True)
    )
    return F.coalesce(*tier_cases, F.lit("LOW"))


def context_columns(tiers: Sequence[tuple[int, str]] = RISK_TIERS) -> list[Column]:
    """Return the anomaly as four struct columns: provider, procedure, billing metrics and risk assessment."""
    return [
        make_struct(
            npi=F.col(c.NPI),
            first_name=F.col(c.FIRST_NAME),
            last_name_or_org=F.col(c.LAST_NAME),
            specialty=F.col(c.SPECIALTY),
        ).alias("provider"),
        make_struct(hcpcs_code=F.col(c.CODE)).alias("procedure"),
        make_struct(
            avg_submitted_charge_usd=F.col(c.SUBMITTED),
            avg_medicare_allowed_amt_usd=F.col(c.ALLOWED),
            provider_markup_ratio=F.col(c.SHOWN_MARKUP),
            peer_group_markup_baseline=F.col(c.SHOWN_BASELINE),
            peer_group_size_service_lines=F.col(c.GROUP_SIZE),
        ).alias("billing_metrics"),
        make_struct(
            elasticity_risk_points=F.col(c.MARKUP_POINTS),
            risk_tier=risk_tier(tiers),
        ).alias("risk_assessment"),
    ]


def build_audit_context(
    anomalies: DataFrame, tiers: Sequence[tuple[int, str]] = RISK_TIERS
) -> DataFrame:
    """Return each anomaly as a nested record for case management systems."""
    return anomalies.select(c.FACT_ID, *context_columns(tiers))


@built_once
def display_values() -> dict[str, Column]:
    """Return the anomaly's values formatted for display in reports. The values are never null."""
    return {
        "npi": shown(F.col(c.NPI)),
        "name": shown(clean_text(format_full_name(c.FIRST_NAME, c.LAST_NAME))),
        "specialty": shown(F.col(c.SPECIALTY)),
        "code": shown(F.col(c.CODE)),
        "submitted": shown(format_dollars(c.SUBMITTED)),
        "allowed": shown(format_dollars(c.ALLOWED)),
        "markup": shown(format_ratio(F.col(c.SHOWN_MARKUP))),
        "baseline": shown(format_ratio(F.col(c.SHOWN_BASELINE))),
        "peers": shown(F.col(c.GROUP_SIZE)),
        "points": shown(F.col(c.MARKUP_POINTS)),
        "tier": risk_tier(),
    }


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the matching string column from ``values``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values[name])
    return F.concat(*parts)
