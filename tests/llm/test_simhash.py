import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelens.frames import create_status_df
from chargelens.llm import pigeonhole, simhash
from chargelens.llm.hamming import find_hamming_components
from tests.llm import brute_force
from tests.llm.builders import documents, prose


def make_clustered_hashes(seed: int) -> list[int]:
    """Generate signed hashes: a random walk of 1-6 bit flips per step, a dense cluster and a group sharing 32 bits."""
    rng = random.Random(seed)

    def flip_bits(value: int, num_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))

    hashes = [rng.getrandbits(64)]
    for _ in range(500):
        hashes.append(flip_bits(hashes[-1], rng.randint(1, 6)))
    hashes += [flip_bits(2**64 - 1, rng.randint(0, 5), width=20) for _ in range(400)]
    hashes += [rng.getrandbits(32) for _ in range(300)]
    return [value - 2**64 * (value >> 63) for value in hashes]


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_reference(spark, shingle_words):
    texts = [None, "", " \t", "One", "a b c", "A\x0bb\r\nc  d", "É é\xa0x\x1cy 𝐀 z z"]
    texts += ["a b " * 9, prose(0, 500)]
    rows = (
        documents(spark, texts)
        .select("doc_id", simhash.fingerprint("text", shingle_words))
        .collect()
    )
    expected = [brute_force.fingerprint(text, shingle_words) for text in texts]
    assert [fingerprint % 2**64 for _, fingerprint in sorted(rows)] == expected


@pytest.mark.parametrize(
    "max_distance, broadcast_limit", [(0, "10m"), (4, "10m"), (4, "-1"), (5, "10m")]
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, configure, max_distance, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    hashes = make_clustered_hashes(max_distance)
    hashes_df = create_status_df(spark, zip(hashes), "code long")
    components_df = find_hamming_components(
        hashes_df, max_distance, postings_per_shard=16
    )
    groups = defaultdict(set)
    for fingerprint, component in components_df.collect():
        groups[component].add(fingerprint)
    expected = {
        group
        for group in brute_force.hamming_groups(hashes, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected


def test_allocates_lowest_cost_valid_thresholds():
    costs = [
        np.sort(np.random.default_rng(seed).exponential(size=(200, 6)) ** 3)
        for seed in range(3)
    ]
    valid_choices = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for i, actual in enumerate(pigeonhole.allocate_thresholds(costs)):
        expected = min(
            valid_choices,
            key=lambda choice: sum(cost[i, t + 1] for cost, t in zip(costs, choice)),
        )
        assert tuple(actual) == expected


def test_correlated_bits_are_grouped_into_unprobed_partition():
    rng = np.random.default_rng(0)
    correlated_bits = range(0, 63, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    hashes = (
        rng.integers(-(2**63), 2**63, 50_000) & ~mask
        | rng.integers(2, size=50_000) * mask
    )
    groups = pigeonhole.group_bits(pigeonhole.bit_products(hashes), len(hashes), 3)
    assert sorted(np.concatenate(groups)) == list(range(64)) and set(
        correlated_bits
    ) <= set(groups[0])
    plan = pigeonhole.ProbePlan(groups, pigeonhole.histograms(hashes, groups), 4)
    assert {tuple(row) for row in plan.thresholds(hashes[:100])} <= {
        (-1, 1, 2),
        (-1, 2, 1),
    }


def test_uses_fewer_bit_partitions_for_billions_of_hashes():
    assert [
        pigeonhole.choose_partition_count(num_hashes, 4)
        for num_hashes in (0, 10**6, 10**10)
    ] == [3, 3, 2]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 2000) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, f"{text_a} more"),
        (None, text_a.upper()),
        (5, text_b),
    ]
    rows += [
        (None, text_c),
        (None, text_c),
        (9, None),
        (8, " "),
        *((100 + n, text_d) for n in range(300)),
    ]
    docs = create_status_df(spark, rows, "doc_id long, text string").repartition(4)
    actual = simhash.drop_near_duplicates(docs).collect()
    assert len(actual) == 5 and set(actual) == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, " "),
        (100, text_d),
    }
    group_sizes_df = (
        simhash.near_duplicate_groups(docs).groupBy("component_id").agg(F.count("*"))
    )
    assert dict(group_sizes_df.collect()) == {5: 5, None: 2, 8: 2, 100: 300}
