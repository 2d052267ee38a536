"""Exact set similarity self-join using Jaccard similarity.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With items sorted by ascending frequency,
two similar sets must have their first common item within a short prefix of both, their second within
a slightly longer prefix, and so on. Sets are therefore only compared within buckets keyed by such a
sequence of items (the ``path``). Large buckets are repeatedly split by one more item while doing so
reduces the estimated cost. Buckets that remain large contain near-duplicates, whose pairs belong in
the output, and are partitioned into tiles of bounded size. No step introduces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.frames import union_all
from chargelens.operators.joins import lookup_join, lookup_join_aggregate
from chargelens.session import get_shuffle_partitions
from chargelens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)

_MIN_SPLIT_SAVING = 0.2


def find_similar_sets(
    sets_df: DataFrame,
    threshold: Fraction,
    *,
    tile_rows: int = 1024,
    row_cost: float = 128,
) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity at or above ``threshold``.

    ``sets_df`` must have a unique ``id`` and an array of distinct ``items`` per row.
    Returns ``id_a`` < ``id_b``, ``shared`` (intersection size) and ``similarity``. ``row_cost`` is the
    cost of shuffling one row, measured in comparisons. Like ``tile_rows``, it only affects performance.
    """
    sets_df = materialize(sets_df.select("id", F.sort_array("items").alias("items")))
    # Deduplicate identical sets so they are compared once, using the smallest id as the representative.
    distinct_sets_df = materialize_if_large(
        sets_df.groupBy("items").agg(
            F.min("id").alias("original"), F.count("*").alias("copies")
        )
    )
    buckets_df = _split_into_leaf_buckets(
        _sort_items_by_frequency(distinct_sets_df), threshold, row_cost
    )
    matches_df = _find_matches_in_buckets(buckets_df, threshold, tile_rows)
    return _expand_to_duplicates(
        matches_df, sets_df, distinct_sets_df.where(F.col("copies") > 1), tile_rows
    )


def _sort_items_by_frequency(distinct_sets_df: DataFrame) -> DataFrame:
    """Sort each set's items by ascending global frequency.

    Returns one row per ``set`` with the sorted items in ``rest``, a 64-bit bitmap of their hashes in
    ``bits``, and an empty ``path``.
    """
    set_metadata = F.struct("original", "copies", F.size("items").alias("size"))
    items_df = distinct_sets_df.select(
        set_metadata.alias("set"), F.explode("items").alias("item")
    )
    return (
        lookup_join_aggregate(items_df, items_df.groupBy("item").count(), ["item"])
        .groupBy("set")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "rest"
            ),
            F.bit_or(F.expr("shiftleft(1L, pmod(hash(item), 64))")).alias("bits"),
        )
        .withColumn("path", F.slice("rest", 1, 0))
    )


def _split_into_leaf_buckets(
    to_split_df: DataFrame, threshold: Fraction, row_cost: float
) -> DataFrame:
    """Split buckets while it is safe and reduces cost, and return the leaf rows with ``bucket_rows``."""
    min_overlap = F.ceil(
        F.col("set.size") * threshold.numerator / threshold.denominator
    ).cast("int")
    remaining_overlap = min_overlap - F.size("path")
    # Skipping past this prefix would leave too few items to reach the minimum overlap.
    prefix_items = F.slice("rest", 1, F.size("rest") - remaining_overlap + 1)
    leaf_dfs = []
    while True:
        bucketed_df = materialize(
            to_split_df.select(
                "*", F.posexplode(prefix_items).alias("skipped", "item")
            ).select(
                "set",
                "bits",
                F.array_append("path", F.col("item")).alias("path"),
                F.slice("rest", F.col("skipped") + 2, F.size("rest")).alias("rest"),
            )
        )
        prefixes_df = bucketed_df.select(
            "path", remaining_overlap.alias("missing"), prefix_items.alias("next_items")
        )
        plan_df, metrics = materialize_with_metrics(
            _plan_bucket_splits(prefixes_df, row_cost), splits=F.count_if("split")
        )
        planned_df = lookup_join(bucketed_df, plan_df, ["path"])
        leaf_dfs.append(planned_df.where(~F.col("split")))
        if not metrics["splits"]:
            return union_all(leaf_dfs)
        to_split_df = planned_df.where("split")


def _plan_bucket_splits(prefixes_df: DataFrame, row_cost: float) -> DataFrame:
    """Return ``bucket_rows`` and a ``split`` flag for each bucket with at least two sets.

    A bucket is flagged if splitting it loses no matches and sufficiently reduces the estimated cost.
    """
    child_buckets_df = (
        prefixes_df.select(
            "path", "missing", F.posexplode_outer("next_items").alias("place", "item")
        )
        .groupBy("path", "item")
        .agg(
            F.count("*").cast("double").alias("rows"),
            # A set can appear in several child buckets, so count it only in the first.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("sets"),
            F.min("missing").alias("missing"),
        )
    )
    set_count = F.sum("sets")
    split_cost = F.sum(F.col("rows") * (F.col("rows") + row_cost))
    # Sets whose path already meets the minimum overlap may share no further item, so splitting
    # could lose their matches.
    is_safe = F.min("missing") > 0
    should_split = is_safe & (
        split_cost < F.pow(set_count, 2) * (1 - _MIN_SPLIT_SAVING)
    )
    buckets_df = child_buckets_df.groupBy("path").agg(
        set_count.alias("bucket_rows"), should_split.alias("split")
    )
    return buckets_df.where(F.col("bucket_rows") > 1)


def _find_matches_in_buckets(
    buckets_df: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    assigned_tile = _assign_tile("set.original", F.col("bucket_rows"), tile_rows)
    exploded_tiles = _explode_tiles(F.col("bucket_rows"), tile_rows)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return buckets_df.select(
            "path",
            F.col("set").alias(side),
            F.col("bits").alias(f"bits_{side}"),
            F.col("rest").alias(f"rest_{side}"),
            assigned_tile.alias(f"tile_{side}"),
            exploded_tiles.alias(f"tile_{other_side}"),
        )

    total_size = F.col("a.size") + F.col("b.size")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    # Bitmap filter: each differing bit implies an item in only one set, which cheaply prunes most pairs.
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    max_overlap = F.shiftright(total_size - hamming_distance, 1)
    # The overlap is exact in the bucket keyed by the pair's first common items, and too low elsewhere.
    bucket_overlap = F.size("path") + F.size(F.array_intersect("rest_a", "rest_b"))
    return (
        _join_tiles(
            build_join_side("a", "b"),
            build_join_side("b", "a"),
            ["path", "tile_a", "tile_b"],
            "inner",
        )
        .where(
            (F.col("a.original") < F.col("b.original"))
            & meets_threshold(max_overlap)
            & meets_threshold(bucket_overlap)
        )
        .groupBy("a", "b")
        .agg(F.max(bucket_overlap).alias("shared"))
    )


def _expand_to_duplicates(
    matches_df: DataFrame,
    sets_df: DataFrame,
    duplicate_groups_df: DataFrame,
    tile_rows: int,
) -> DataFrame:
    """Expand matches between representatives to all duplicates, including pairs of identical sets."""
    set_metadata = F.struct("original", "copies", F.size("items").alias("size"))
    pairs_df = matches_df.unionByName(
        duplicate_groups_df.select(
            set_metadata.alias("a"),
            set_metadata.alias("b"),
            F.size("items").alias("shared"),
        )
    )
    duplicates_df = lookup_join(sets_df, duplicate_groups_df, ["items"]).select(
        "id", "original", _assign_tile("id", F.col("copies"), tile_rows).alias("tile")
    )
    for side in ("a", "b"):
        tiled_df = pairs_df.select(
            "*",
            f"{side}.original",
            _explode_tiles(F.col(f"{side}.copies"), tile_rows).alias("tile"),
        )
        pairs_df = _join_tiles(
            tiled_df, duplicates_df, ["original", "tile"], "left"
        ).select(*pairs_df.columns, F.coalesce("id", "original").alias(f"id_{side}"))
    union_size = F.col("a.size") + F.col("b.size") - F.col("shared")
    return pairs_df.where(
        (F.col("a.original") != F.col("b.original")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )


def _join_tiles(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Sort-merge join tiles using a fixed number of partitions.

    Tiles cost far more to process than their size suggests, so Spark must not coalesce their
    partitions or broadcast them.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    return left_df.join(
        right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys, how
    )


def _assign_tile(id_col: str, rows: Column, tile_rows: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.ceil(rows / tile_rows))


def _explode_tiles(rows: Column, tile_rows: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(rows / tile_rows) - 1))
