"""Boundary tests for the markup, upcoding and variance rules, with hand-computed expected values."""

import pytest

from chargelens import columns as c
from chargelens.operators import peers, scoring
from chargelens.operators.dimensions import build_providers
from chargelens.operators.facts import build_facts
from chargelens.operators.standardize import get_loadable_lines
from chargelens.rules import MarkupRule
from chargelens.schema import BENCHMARKS, TABLE_SCHEMAS
from tests.builders import (
    make_fact,
    make_fact_table,
    make_procedure_table,
    make_provider_table,
    make_raw_line,
    make_raw_table,
    table,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def providers(spark):
    return make_provider_table(
        spark, {"1": "Heart", "2": "Heart", "3": "Heart", "blank": " ", "none": None}
    )


def make_facts_with_charges(code, *charges, **overrides):
    return [make_fact(code=code, submitted=amount, **overrides) for amount in charges]


def test_markup_rule_thresholds(spark, providers):
    charges_with_outlier = [200] * 9 + [350]
    facts = make_fact_table(
        spark,
        make_facts_with_charges("ten peers", *charges_with_outlier)
        + make_facts_with_charges("nine peers", *charges_with_outlier[1:], None)
        + make_facts_with_charges("nine peers", 200, allowed=0)
        + make_facts_with_charges("exactly 20% above", *[200] * 5, *[300] * 5)
        + make_facts_with_charges("whole amounts", *[200] * 9, 299)
        + make_facts_with_charges("blank specialty", *charges_with_outlier, npi="blank")
        + make_facts_with_charges("no specialty", *charges_with_outlier, npi="none")
        + make_facts_with_charges("no provider", *charges_with_outlier, npi="unknown"),
    )
    output_columns = (
        c.CODE,
        c.SHOWN_MARKUP,
        c.SHOWN_BASELINE,
        c.GROUP_SIZE,
        c.MARKUP_POINTS,
    )
    assert_same_rows(
        scoring.find_markup_anomalies(facts, providers)
        .select(*output_columns)
        .collect(),
        [
            ("ten peers", 3.5, 2.15, 10, 35),
            ("whole amounts", 2.99, 2.1, 10, 35),
            ("blank specialty", 3.5, 2.15, 10, 35),
        ],
    )
    custom_flagged = scoring.find_markup_anomalies(
        facts, providers, rule=MarkupRule(9, factor=1.5, points=7)
    )
    assert_same_rows(
        custom_flagged.select(c.CODE, c.MARKUP_POINTS).collect(),
        [("ten peers", 7), ("nine peers", 7), ("blank specialty", 7)],
    )


def test_markup_rule_skips_missing_or_null_stored_benchmarks(spark, providers):
    benchmarks = {"whole": (1.0, 10), "no ratio": (None, 10), "no count": (1.0, None)}
    rows = [
        {c.SPECIALTY: "Heart", c.CODE: code, c.BASELINE: ratio, c.PEER_COUNT: count}
        for code, (ratio, count) in benchmarks.items()
    ]
    facts = make_fact_table(
        spark, [make_fact(code=code) for code in [*benchmarks, "absent"]]
    )
    flagged = scoring.find_markup_anomalies(
        facts, providers, table(spark, rows, TABLE_SCHEMAS[BENCHMARKS])
    )
    assert flagged.select(c.CODE).collect() == [("whole",)]


def test_upcoding_rule_thresholds(spark, providers):
    volumes = {
        "1": {"99215": 26, "99213": 24, "G0001": 1000},
        "2": {"99215": 25, "99213": 25},
        "3": {"99215": 49},
        "none": {"99215": 50, "99211": None},
        "blank": {"99215": None},
        "unknown": {"99215": 500},
    }
    facts = make_fact_table(
        spark,
        [
            make_fact(npi=npi, code=code, services=services)
            for npi, services_by_code in volumes.items()
            for code, services in services_by_code.items()
        ],
    )
    flagged = scoring.find_upcoding_anomalies(facts, providers).drop(
        c.LAST_NAME, c.FIRST_NAME
    )
    assert_same_rows(
        flagged.collect(),
        [("1", "Heart", 26.0, 50.0, 52.0, 30), ("none", None, 50.0, 50.0, 100.0, 30)],
    )


def test_variance_rule_thresholds(spark, providers):
    allowed_amounts = [140, 125, 75, 60]
    facts = make_fact_table(
        spark,
        [
            make_fact(code="twenty", allowed=allowed)
            for allowed in allowed_amounts + [100] * 16
        ]
        + [
            make_fact(code="twenty", allowed=200, payment=None),
            make_fact(code="twenty", allowed=None),
        ]
        + [
            make_fact(code="nineteen", allowed=allowed)
            for allowed in allowed_amounts + [100] * 15
        ]
        + [make_fact(code="free", allowed=0)] * 20
        + [make_fact(code="unlisted"), make_fact(code="twenty", npi="none")],
    )
    procedures = make_procedure_table(spark, "twenty", "nineteen", "free")
    rows = scoring.compute_peer_variance(facts, providers, procedures).collect()
    assert len(rows) == 22 + 19 + 20

    scored = {(row[c.CODE], row[c.ALLOWED]): row for row in rows}
    points = {
        key: row[c.VARIANCE_POINTS]
        for key, row in scored.items()
        if row[c.VARIANCE_POINTS]
    }
    assert points == {("twenty", 140): 40, ("twenty", 125): 20, ("twenty", 200): 40}
    non_peer_row = scored["twenty", 200]
    assert (non_peer_row[c.PEER_ALLOWED], non_peer_row[c.GROUP_SIZE]) == (100, 20)
    assert (
        non_peer_row.allowed_amt_pct_vs_peer,
        non_peer_row.payment_amt_delta_vs_peer,
    ) == (100, None)
    assert scored["free", 0].allowed_amt_pct_vs_peer is None


def test_benchmarks_group_by_line_or_provider_specialty(spark):
    lines = get_loadable_lines(
        make_raw_table(
            spark,
            make_raw_line(specialty="A", submitted="100", allowed="10", payment=None),
            make_raw_line(
                specialty="B", submitted="100", allowed="100", payment="0.00005"
            ),
        )
    )
    assert_same_rows(
        peers.benchmarks(lines).drop(c.CODE).collect(),
        [("A", 100.0, 10.0, None, 10.0, 1), ("B", 100.0, 100.0, 0.0001, 1.0, 1)],
    )
    star_benchmarks = peers.benchmarks_from_star(
        build_facts(lines), build_providers(lines)
    )
    assert star_benchmarks.drop(c.CODE).collect() == [
        ("A", 100.0, 55.0, 0.0001, 5.5, 2)
    ]
