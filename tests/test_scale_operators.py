"""Test the scalable replacements for windows and self-joins against brute-force results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chargelens.operators.clipping import compute_clipped_means
from chargelens.operators.graphs import connected_components, find_nearest_roots
from chargelens.operators.joins import SkewProfile, lookup_join
from chargelens.operators.medians import compute_median_and_mad
from chargelens.operators.ranking import top_rows, with_descending_rank, with_position
from chargelens.operators.similarity import find_similar_sets
from tests.builders import table
from tests.comparing import assert_same_rows
from tests.recording import recording

VALUE_SCHEMA = "id long, kind string, value double"
EDGE_SCHEMA = "node string, target string"


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing of small partitions so that groups span multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "hot": [rng.lognormvariate(1, 0.8) for _ in range(900)] + [1e9, -40.0],
        "mostly tied": [2.5] * 700 + [rng.uniform(0, 5) for _ in range(99)],
        "nearly equal": [3 + step * 1e-13 for step in range(300)] + [3.05],
        "far apart": [1e-300, 0.0, -0.0, 5.0] * 3,
        "on the limit": [1.0] * 9 + [7.0],
        "": [4.0],
        "pair": [1.0, 100.0],
    }


def make_grouped_rows(groups) -> list[tuple]:
    pairs = [(kind, value) for kind, values in groups.items() for value in values]
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_is_small, how):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["absent"] * 200 + [str(n) for n in range(200)]
    )
    df = table(spark, list(enumerate(keys)), "id long, key string")
    lookup_rows = [("hot", 0), (None, 1)] + [(str(n), n) for n in range(100, 300)]
    lookup_df = table(spark, lookup_rows, "key string, name int")
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("lazy", [False, True])
def test_salted_lookup_distributes_hot_key(spark, nothing_is_small, many_tasks, lazy):
    df = table(
        spark, [(n, n if n % 2 else 0) for n in range(8000)], "id long, key long"
    )
    lookup_df = table(spark, [(n,) for n in range(8000)], "key long")
    joined = lookup_join(
        df, lookup_df, ["key"], skew=SkewProfile(df, ["key"], lazy=lazy)
    )
    partition_ids = joined.select(F.spark_partition_id()).collect()
    assert (
        len(partition_ids) == 8000 and max(Counter(partition_ids).values()) < 8000 / 4
    )


@pytest.mark.parametrize("key", ["first", "second"])
def test_lazy_skew_profile_balances_each_join_key(
    spark, nothing_is_small, many_tasks, key
):
    rows = [(n, n if n % 2 else 0, 1 if n % 2 else n) for n in range(8000)]
    df = table(spark, rows, "id long, first long, second long")
    lookup_df = table(spark, [(n,) for n in range(8000)], f"{key} long")
    joined = lookup_join(
        df, lookup_df, [key], skew=SkewProfile(df, ["first"], ["second"], lazy=True)
    )
    with recording(spark) as metrics:
        partition_ids = joined.select(F.spark_partition_id()).collect()
    assert (
        len(partition_ids) == 8000 and max(Counter(partition_ids).values()) < 8000 / 4
    )
    assert metrics.scans_of(df.inputFiles()[0].rpartition("/")[2]) == 2


@pytest.mark.parametrize(
    "keys", [[], [None] * 50, ["hot"] * 300 + [None, "", "absent", "rare"]]
)
def test_lazy_lookup_handles_null_keys_duplicates_and_empty_input(
    spark, nothing_is_small, keys
):
    df = table(
        spark, [(n // 2, key) for n, key in enumerate(keys)], "id long, key string"
    )
    lookup_df = table(
        spark,
        [("hot", 0), (None, 1), ("", 2), ("rare", 3), ("rare", 3)],
        "key string, name int",
    )
    joined = lookup_join(
        df, lookup_df, ["key"], "left", SkewProfile(df, ["id"], ["key"], lazy=True)
    )
    assert Counter(joined.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )


def test_salted_lookup_distributes_duplicate_rows(spark, nothing_is_small, many_tasks):
    df = spark.range(8000, numPartitions=40).select(
        (F.col("id") % 2 * F.col("id")).alias("key")
    )
    lookup_df = table(spark, [(n,) for n in range(8000)], "key long")
    partition_ids = (
        lookup_join(df, lookup_df, ["key"]).select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_ids) == 8000 and max(Counter(partition_ids).values()) < 8000 / 3
    )


def test_positions_are_consecutive_across_partitions(spark, many_tasks, groups):
    rows = make_grouped_rows(groups)
    numbered = with_position(table(spark, rows, VALUE_SCHEMA), [F.desc("value"), "id"])
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, position, len(rows)) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(numbered.collect(), expected)


def test_ties_share_rank_across_partitions(spark, many_tasks, groups):
    rows = make_grouped_rows(groups)
    ranked = with_descending_rank(
        table(spark, rows, VALUE_SCHEMA), "value", "id", ["kind"]
    )
    expected = [
        (
            row_id,
            kind,
            value,
            1 + sum(other > value for other in groups[kind]),
            len(groups[kind]),
        )
        for row_id, kind, value in rows
    ]
    assert_same_rows(ranked.collect(), expected)


@pytest.mark.parametrize("max_gathered", [0, 300, 100_000])
def test_median_and_mad_are_exact(spark, groups, max_gathered):
    df = table(spark, make_grouped_rows(groups), VALUE_SCHEMA)
    actual = compute_median_and_mad(df, "value", ["kind"], max_gathered=max_gathered)
    expected = []
    for kind, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected.append((kind, len(values), median, mad))
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize("max_gathered", [0, 880, 100_000])
def test_sigma_clipping_iterates_until_no_outliers_remain(spark, groups, max_gathered):
    def sigma_clip(values, iterations=0):
        mean = statistics.fmean(values)
        threshold = 3 * statistics.pstdev(values) + 1e-9
        inliers = [value for value in values if abs(value - mean) <= threshold]
        return (
            (len(values), mean, iterations)
            if inliers == values
            else sigma_clip(inliers, iterations + 1)
        )

    df = table(spark, make_grouped_rows(groups), VALUE_SCHEMA)
    clipped = compute_clipped_means(
        df, "value", ["kind"], min_rows=10, max_gathered=max_gathered
    )
    expected = [
        (kind, len(values), statistics.fmean(values), *sigma_clip(values))
        for kind, values in groups.items()
        if len(values) >= 10
    ]
    assert max(row[-1] for row in expected) > 3
    assert_same_rows(clipped.collect(), expected)


@pytest.mark.parametrize("max_gathered", [0, 100_000])
def test_null_and_non_finite_values_are_ignored_for_any_group_size(spark, max_gathered):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, None, *map(float, ["nan", "nan", "inf", "-inf"])]
    df = table(
        spark,
        make_grouped_rows({"mixed": values, "unusable": values[5:]}),
        VALUE_SCHEMA,
    )
    options = {"value": "value", "within": ["kind"], "max_gathered": max_gathered}
    assert compute_median_and_mad(df, **options).collect() == [("mixed", 5, 3, 1)]
    assert compute_clipped_means(df, **options).collect() == [("mixed", 5, 3, 5, 3, 0)]


@pytest.mark.parametrize("limit, max_gathered", [(10, 100), (5, 100), (10, 2), (5, 2)])
def test_top_rows_have_unique_positions_for_any_limit(spark, limit, max_gathered):
    expected_count = min(limit, 8)
    top = top_rows(spark.range(0, 8, 1, 4), ["id"], limit, max_gathered)
    assert sorted(top.collect()) == [
        (n, n + 1, expected_count) for n in range(expected_count)
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(300)] + [
        ("alone", "alone"),
        ("a", "b"),
        ("b", "a"),
    ]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    component_by_node = {}
    for edge in edges:
        if edge[0] != edge[1]:
            merged = frozenset().union(
                *(component_by_node.get(node, {node}) for node in edge)
            )
            component_by_node |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for node, component in connected_components(
        table(spark, edges, EDGE_SCHEMA)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_find_nearest_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    edges = [(f"chain{n + 1}", f"chain{n}") for n in range(300)]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("self", "self"),
        ("tie", "r2"),
        ("tie", "r1"),
    ]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(330)]
    roots = ["chain0", "r1", "r2", "r3", "r4", "unlinked"]

    expected, frontier, depth = {}, {root: root for root in roots}, 0
    while frontier:
        expected |= {node: (depth, root) for node, root in frontier.items()}
        candidates = [
            (frontier[dst], node)
            for node, dst in edges
            if dst in frontier and node not in expected
        ]
        frontier, depth = {
            node: root for root, node in sorted(candidates, reverse=True)
        }, depth + 1

    actual = find_nearest_roots(
        table(spark, edges, EDGE_SCHEMA), table(spark, zip(roots), "node string")
    )
    assert_same_rows(actual.collect(), expected.items())


@pytest.mark.parametrize(
    "tuning", [{}, {"tile_rows": 3, "row_cost": 0}], ids=["default", "split"]
)
def test_find_similar_sets_returns_each_matching_pair_once(spark, tuning):
    rng = random.Random(4)
    items = [f"i{n}" for n in range(150)]
    sets = [set(rng.sample(items, rng.randint(8, 20))) for _ in range(250)]
    for template in sets[:25] + [sets[0]] * 20:
        shared_items = rng.sample(sorted(template), len(template) - rng.randint(0, 3))
        sets.append({*shared_items, *rng.sample(items, rng.randint(0, 2))})
    sets += [sets[1]] * 8 + [
        set(items[:14]),
        set(items[:20]),
        set(items),
        {"i1"},
        {"i1"},
    ]

    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]
    sets_df = table(spark, enumerate(map(list, sets)), "id long, items array<string>")
    assert_same_rows(
        find_similar_sets(sets_df, Fraction(7, 10), **tuning).collect(), expected
    )
