"""Separate groups small enough to collect into an array from those that need distributed processing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.operators.joins import lookup_join
from chargelens.storage.scratch import materialize_with_metrics

# Keeps a collected array of doubles under 1 MB.
MAX_COLLECTED_ROWS = 100_000


class GroupedValues(NamedTuple):
    """``small`` has one row per group with a sorted ``values`` array; ``large`` has one row per ``value``."""

    small: DataFrame
    large: DataFrame | None


def split_by_group_size(
    rows: DataFrame, value: str, within: Sequence[str], min_rows: int, max_gathered: int
) -> GroupedValues:
    """Split groups by size, collecting those with at most ``max_gathered`` rows into sorted arrays.

    Non-finite values are dropped from all groups before counting. Groups under ``min_rows`` or with a
    null in ``within`` are excluded. ``large`` is None if no group exceeds ``max_gathered``.
    """
    values = rows.select(*within, F.col(value).alias("value")).where(
        F.abs("value") < float("inf")
    )
    is_large = F.col("count") > max_gathered
    group_sizes, metrics = materialize_with_metrics(
        values.groupBy(*within).count().where(F.col("count") >= min_rows),
        large=F.count_if(is_large),
    )
    small_groups = (
        lookup_join(values, group_sizes.where(~is_large), within, "left_semi")
        .groupBy(*within)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
    )
    large_groups = (
        lookup_join(values, group_sizes.where(is_large), within, "left_semi")
        if metrics["large"]
        else None
    )
    return GroupedValues(small_groups, large_groups)
