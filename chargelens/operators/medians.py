"""Exact medians for groups of any size, without sorting or collecting large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.frames import union_all
from chargelens.operators.groups import MAX_COLLECTED_ROWS, split_by_group_size
from chargelens.operators.joins import lookup_join
from chargelens.storage.scratch import materialize_with_metrics, materialize_if_large

# The initial histogram's bins are about 3% wide. The full range of doubles spans at most 46,000 bins.
_COARSE_BINS_PER_UNIT = 32
_FINE_BINS = 65_536


def compute_median_and_mad(
    rows: DataFrame,
    value: str,
    within: Sequence[str],
    *,
    min_rows: int = 1,
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute ``group_rows``, ``median`` and ``spread`` for groups of at least ``min_rows``.

    ``spread`` is the median absolute deviation (MAD). For even counts, the median is the mean of the
    two middle values. Null, NaN and infinite values are ignored.
    """
    small_groups, large_groups = split_by_group_size(
        rows, value, within, min_rows, max_gathered
    )
    sorted_deviations = F.sort_array(
        F.transform("values", lambda x: F.abs(x - F.col("median")))
    )
    small_group_stats = (
        small_groups.withColumn("median", _median_of_sorted("values"))
        .withColumn("values", sorted_deviations)
        .select(
            *within,
            F.size("values").cast("long").alias("group_rows"),
            "median",
            _median_of_sorted("values").alias("spread"),
        )
    )
    if large_groups is None:
        return small_group_stats
    medians = _medians_by_histograms(large_groups, within)
    deviation = F.abs(F.col("value") - F.col("median")).alias("value")
    mads = _medians_by_histograms(
        lookup_join(large_groups, medians, within).select(*within, deviation), within
    )
    return small_group_stats.unionByName(
        medians.join(
            mads.select(*within, F.col("median").alias("spread")), list(within)
        )
    )


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower, upper = (F.get(array_col, F.shiftright(n, 1)) for n in (size - 1, size))
    return (lower + upper) / 2


def _medians_by_histograms(values: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute each group's exact median by repeatedly subdividing the histogram bin that contains it."""
    candidates = values.withColumns(
        {"below": F.lit(0), "group_rows": F.lit(None).cast("long")}
    )
    bin_index = F.floor(F.asinh("value") * _COARSE_BINS_PER_UNIT)
    results = []
    while True:
        bounds, metrics = materialize_with_metrics(
            _find_median_bins(candidates, within, bin_index),
            open=F.count_if(F.isnull("median")),
        )
        results.append(
            bounds.where(F.isnotnull("median")).select(*within, "group_rows", "median")
        )
        if not metrics["open"]:
            return union_all(results)

        low, high = F.col("low"), F.col("high")
        unresolved = lookup_join(values, bounds.where(F.isnull("median")), within)
        candidates = materialize_if_large(
            unresolved.where(F.col("value").between(low, high))
        )
        values = candidates.select(*within, "value")
        bin_index = F.floor((F.col("value") - low) / (high - low) * _FINE_BINS)


def _find_median_bins(
    candidates: DataFrame, within: Sequence[str], bin_index: Column
) -> DataFrame:
    """Return each group's median bounds, the row count ``below`` them, and the median if resolved."""
    group_window = Window.partitionBy(*within)
    bin_rows = F.col("rows")
    rows_below = F.col("below")
    group_size = F.col("group_rows")
    bins = (
        candidates.groupBy(*within, "below", "group_rows", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "below": rows_below
                + F.sum(bin_rows).over(group_window.orderBy("bin"))
                - bin_rows,
                "group_rows": F.coalesce(
                    group_size, F.sum(bin_rows).over(group_window)
                ),
            }
        )
    )

    def value_at_rank(rank: Column) -> Column:
        is_bin_min = (rank == rows_below + 1) | (F.col("low") == F.col("high"))
        exact_value = F.when(is_bin_min, F.col("low")).when(
            rank == rows_below + bin_rows, F.col("high")
        )
        return F.max(
            F.when(rank.between(rows_below + 1, rows_below + bin_rows), exact_value)
        )

    lower_rank = F.floor((group_size + 1) / 2)
    upper_rank = F.floor(group_size / 2) + 1
    return (
        bins.where((rows_below < upper_rank) & (rows_below + bin_rows >= lower_rank))
        .groupBy(*within, "group_rows")
        .agg(
            ((value_at_rank(lower_rank) + value_at_rank(upper_rank)) / 2).alias(
                "median"
            ),
            F.min("below").alias("below"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
