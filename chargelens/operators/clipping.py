"""Outlier-resistant group means using iterative sigma clipping."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.frames import union_all
from chargelens.operators.groups import MAX_COLLECTED_ROWS, split_by_group_size
from chargelens.operators.joins import lookup_join
from chargelens.storage.scratch import materialize_with_metrics, materialize_if_large

_RESULT_TYPES = {
    "all_rows": "long",
    "plain_mean": "double",
    "kept_rows": "long",
    "clipped_mean": "double",
    "clippings": "int",
}
# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-9


def compute_clipped_means(
    rows: DataFrame,
    value: str,
    within: Sequence[str],
    *,
    min_rows: int = 1,
    num_stddevs: float = 3.0,
    max_gathered: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute the count and mean before and after sigma clipping for groups of at least ``min_rows``.

    Each iteration removes values more than ``num_stddevs`` population standard deviations from the
    mean; ``clippings`` counts the iterations that removed any. Null, NaN and infinite values are ignored.
    """
    rows = materialize_if_large(rows.select(*within, value))
    small_groups, large_groups = split_by_group_size(
        rows, value, within, min_rows, max_gathered
    )

    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def sigma_clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, num_stddevs) for values in groups],
            columns=list(_RESULT_TYPES),
        )

    results = [
        small_groups.select(*within, sigma_clip_udf("values").alias("it")).select(
            *within, "it.*"
        )
    ]
    if large_groups is not None:
        results += _sigma_clip_distributed(large_groups, within, num_stddevs)
    return union_all(results)


def _sigma_clip(
    values: np.ndarray, num_stddevs: float
) -> tuple[int, float, int, float, int]:
    inliers, iterations = values, 0
    while (
        is_outlier := np.abs(inliers - inliers.mean())
        > num_stddevs * inliers.std() + _TOLERANCE
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return len(values), values.mean(), len(inliers), inliers.mean(), iterations


def _sigma_clip_distributed(
    values: DataFrame, within: Sequence[str], num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the results for the groups that converge in each iteration.

    A group's inliers always form a contiguous value range, so each iteration filters the rows
    instead of rewriting them and shuffles only a few aggregates per group.
    """
    max_deviation = F.stddev_pop("value") * num_stddevs + _TOLERANCE
    low = F.avg("value") - max_deviation
    high = F.avg("value") + max_deviation
    aggregates = [
        F.count("*").alias("kept_rows"),
        F.avg("value").alias("clipped_mean"),
        ((F.min("value") < low) | (F.max("value") > high)).alias("has_far_values"),
        F.greatest(F.min("value"), low).alias("low"),
        F.least(F.max("value"), high).alias("high"),
    ]
    stats = values.groupBy(*within).agg(
        F.count("*").alias("all_rows"), F.avg("value").alias("plain_mean"), *aggregates
    )
    is_active = F.col("has_far_values") & ~F.isnan("low")
    for iteration in count():
        stats, metrics = materialize_with_metrics(stats, open=F.count_if(is_active))
        yield stats.where(~is_active).withColumn("clippings", F.lit(iteration)).select(
            *within, *_RESULT_TYPES
        )
        if not metrics["open"]:
            return
        stats = (
            lookup_join(values, stats.where(is_active), within)
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*within, "all_rows", "plain_mean")
            .agg(*aggregates)
        )
