import bisect
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.analysis import distributions, relations, sensitivity, targeting
from chargelens.operators import peers
from chargelens.operators.standardize import clean_text_fields
from chargelens.plans import benchmarks, health
from chargelens.plans.common_sql import FACTS
from chargelens.schema import GEOGRAPHY, TABLE_SCHEMAS
from chargelens.sources.tables import DEFINITION_SCHEMA
from tests.builders import (
    make_fact,
    make_fact_table,
    make_provider_table,
    make_raw_line,
    make_raw_table,
    table,
    write_parquet,
)
from tests.comparing import assert_same_rows, connect


def eligible(spark, facts):
    specialties = {row[c.NPI]: "Heart" for row in facts}
    return peers.get_eligible_facts(
        make_fact_table(spark, facts), make_provider_table(spark, specialties)
    )


@pytest.mark.parametrize("own_charge", [300.0, 1e22])
def test_leave_one_out_baseline_excludes_own_charges(spark, own_charge):
    facts = [make_fact(npi=f"other{n}", submitted=210) for n in range(10)]
    facts += [make_fact(npi="dominant", submitted=own_charge)] * 90
    outliers_df = sensitivity.find_leave_one_out_outliers(eligible(spark, facts))
    actual_df = outliers_df.select(c.NPI, "others_baseline", "other_lines", "masked")
    assert_same_rows(actual_df.collect(), [("dominant", 2.1, 10, True)] * 90)


def test_threshold_sweep_includes_settings_with_no_flags(spark):
    sweep_df = sensitivity.threshold_sweep(
        eligible(spark, [make_fact()] * 4 + [make_fact(submitted=300)])
    )
    counts = {(row.margin_pct, row.min_peers): row[2:] for row in sweep_df.collect()}
    assert len(counts) == 20
    nonzero_counts = {
        setting: totals for setting, totals in counts.items() if totals != (0, 0, 0)
    }
    assert nonzero_counts == {(10, 5): (1, 1, 1), (20, 5): (1, 1, 1)}


def test_stratified_audit_sample_is_exact_size_unbiased_and_deterministic(spark):
    stratum_sizes = {"large": 4001, "twenty": 20, " ": 1}
    rows = [
        (specialty, f"{n:05d}", True)
        for specialty, size in stratum_sizes.items()
        for n in range(size)
    ]
    rows += [("large", "00000", True)] * 3000 + [("large", "unflagged", False)]
    schema = f"{c.SPECIALTY} string, {c.NPI} string, {c.FLAGGED} boolean"

    def draw_sample(lines, seed=1):
        return sorted(
            targeting.sample_flagged_providers(
                table(spark, lines, schema), seed=seed
            ).collect()
        )

    sample = draw_sample(rows)
    assert [row[:3] for row in sample] == sorted(
        (specialty, i + 1, size)
        for specialty, size in stratum_sizes.items()
        for i in range(math.ceil(size / 20))
    )
    large_stratum_npis = {
        int(row[c.NPI]) for row in sample if row[c.SPECIALTY] == "large"
    }
    assert len(large_stratum_npis) == 201
    assert sum(large_stratum_npis) / 201 / 4001 == pytest.approx(0.5, abs=0.07)
    assert draw_sample(rows[::-1]) == sample != draw_sample(rows, seed=2)


def test_quantile_estimates_are_within_their_rank_error(spark):
    rng = random.Random(7)
    charges = {"wide": [rng.lognormvariate(5, 1) for _ in range(20_000)], "one": [-5.0]}
    charges["tied"] = [100.0] * 95 + [900.0] * 5
    facts = [
        make_fact(code=code, submitted=s, allowed=1)
        for code in charges
        for s in charges[code]
    ]
    rows = distributions.estimate_markup_quantiles(
        eligible(spark, facts).repartition(7)
    ).collect()
    assert len(rows) == 3
    for row in rows:
        values = sorted(charges[row[c.CODE]])
        assert row.peer_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.002) * len(
                values
            )
            assert bisect.bisect_right(values, estimate) >= (quantile - 0.002) * len(
                values
            )


def test_distinct_provider_estimates_are_within_tolerance_at_every_grain(
    spark, data_dir
):
    cursor = connect(data_dir).execute(
        f"""WITH {FACTS} SELECT place, code, count(*), count(DISTINCT npi)
            FROM (SELECT coalesce(state, 'UNKNOWN') AS place, code, npi FROM facts)
            GROUP BY CUBE (place, code)"""
    )
    exact_counts = {row[:2]: row[2:] for row in cursor.fetchall()}
    rows = benchmarks.approx_distinct_providers(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        line_count, provider_count = exact_counts[row.state, row[c.CODE]]
        assert row.lines == line_count
        assert row.approx_providers == pytest.approx(provider_count, rel=0.03)


def test_provider_is_counted_once_in_rollup_totals(spark):
    facts_df = make_fact_table(
        spark,
        [
            make_fact(npi="", zip="1"),
            make_fact(npi="", zip="2"),
            make_fact(npi="", zip="3"),
        ],
    )
    geography_df = table(spark, [("1", "FL"), ("2", None)], TABLE_SCHEMAS[GEOGRAPHY])
    estimates_df = distributions.estimate_distinct_providers(
        facts_df, geography_df
    ).where(F.isnull(c.CODE))
    assert_same_rows(
        estimates_df.drop(c.CODE).collect(),
        [("all", None, 3, 1), ("state", "FL", 1, 1), ("state", "UNKNOWN", 2, 1)],
    )


def test_networks_link_providers_transitively_by_shared_address(spark):
    addresses = [
        ("3", "1 Elm St", "1"),
        ("2", " 1 ELM st", "1"),
        ("2", "2 Oak St", "1"),
        ("4", "2 Oak St", "1"),
        ("4", "3 Ash St", "1"),
        ("1", "3 Ash St", "1"),
        ("1", "3 Ash St", "1"),
        ("5", "1 Elm St", "2"),
        ("6", " ", "1"),
    ]
    raw_df = make_raw_table(
        spark,
        *(make_raw_line(npi=n, street=s, zip=z, state=None) for n, s, z in addresses),
    )
    networks_df = relations.find_address_networks(
        clean_text_fields(raw_df, keep=[c.STREET])
    )
    assert sorted(networks_df.collect()) == [
        ("1", 1, "1", 4),
        ("2", 2, "1", 4),
        ("3", 1, "1", 4),
        ("4", 2, "1", 4),
        ("5", 1, "5", 1),
    ]


def test_co_billing_counts_are_exact_with_chunked_matrices(spark, monkeypatch):
    monkeypatch.setattr(relations, "_MATRIX_CELLS", 100)
    rng = random.Random(8)
    codes = [f"{letter}{n}" for letter in "aZé" for n in range(8)]
    profiles = [rng.sample(codes, rng.randint(1, 9)) for _ in range(150)] + [
        codes + ["rare"]
    ]
    facts = [
        make_fact(npi=str(n), code=code)
        for n, profile in enumerate(profiles)
        for code in profile * 2
    ]
    pair_counts = Counter(
        pair for profile in profiles for pair in combinations(sorted(profile), 2)
    )
    pairs_df = relations.find_frequent_code_pairs(make_fact_table(spark, facts))
    assert_same_rows(
        pairs_df.select("code_a", "code_b", "providers_both").collect(),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 5],
    )


def test_impact_follows_dependencies_to_the_nearest_legacy_name(spark, tmp_path):
    definitions = {
        "root_b": "SELECT Rndrng_Npi FROM root_a",
        "root_a": "-- Rndrng_Prvdr_Type",
        "two words": "Rndrng_Npi",
        "tie": 'SELECT 1 FROM root_b JOIN "root_a"',
        "côté": "FROM tie, loop",
        "loop": "FROM [côté], loop",
        "near_miss": "FROM root_a2, ROOT_A, éroot_a, two words WHERE Rndrng_Npi2",
        "automatic": None,
    }
    rows = [(name, "view", sql) for name, sql in definitions.items()]
    write_parquet(tmp_path / "schema_objects.parquet", rows, DEFINITION_SCHEMA)
    roots_by_depth = defaultdict(dict)
    for name, depth, root in health.legacy_name_impact(spark, str(tmp_path)).collect():
        roots_by_depth[depth][name] = root
    assert roots_by_depth == {
        0: {"root_a": "root_a", "root_b": "root_b", "two words": "two words"},
        1: {"tie": "root_a"},
        2: {"côté": "root_a"},
        3: {"loop": "root_a"},
    }
