"""Skew-aware many-to-one joins that broadcast small tables and otherwise salt hot keys."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from chargelens import columns as c
from chargelens.session import broadcast_limit, get_shuffle_partitions
from chargelens.storage.scratch import (
    is_small,
    materialize,
    materialize_with_metrics,
    materialize_if_large,
    estimate_source_bytes,
)

_SLOTS_PER_TASK = 32
_SHARES_PER_TASK = 4


class SkewProfile:
    """Detects hot keys in ``rows`` for one or more sets of join keys.

    All key sets are counted in one scan, the first time a join needs a shuffle. The counts are reused by any
    join on these rows, or rows derived from them, whose keys include one of the sets. A ``lazy`` profile runs
    no job of its own: the counts become part of the join plans and are computed once per query.
    """

    def __init__(
        self, rows: DataFrame, *key_sets: Sequence[str], lazy: bool = False
    ) -> None:
        self.rows = rows
        self.key_sets = key_sets
        self.lazy = lazy

    def for_join(self, keys: Sequence[str]) -> tuple[Column, DataFrame | None]:
        """Return the hash bucket expression and a table of hot buckets (None if no skew was found).

        The table holds each hot bucket's id, ``_slot``, and its number of salt values, ``_ways``.
        """
        set_index = next(
            i for i, key_set in enumerate(self.key_sets) if set(key_set) <= set(keys)
        )
        bucket_counts, metrics = self._loads
        bucket_counts = bucket_counts.where(F.col("_set") == set_index)
        row_count = F.col("count")
        num_splits = get_shuffle_partitions(self.rows.sparkSession) * _SHARES_PER_TASK
        if self.lazy:
            threshold = F.greatest(F.lit(1.0), F.col("_rows") / num_splits)
        else:
            threshold = max(1.0, (metrics["rows"] or 0) / num_splits)
            if (metrics[f"heaviest_{set_index}"] or 0) <= threshold:
                return self._slots[set_index], None
        hot_buckets = bucket_counts.where(row_count > threshold).select(
            "_slot", F.ceil(row_count / threshold).alias("_ways")
        )
        return self._slots[set_index], hot_buckets

    @cached_property
    def _slots(self) -> list[Column]:
        """Hash bucket expression per key set. Bucketing bounds the count table's size by the partition count."""
        num_buckets = F.lit(
            get_shuffle_partitions(self.rows.sparkSession) * _SLOTS_PER_TASK
        )
        return [F.pmod(F.xxhash64(*keys), num_buckets) for keys in self.key_sets]

    @cached_property
    def _loads(self) -> tuple[DataFrame, dict[str, Any]]:
        buckets = self.rows.select(
            F.posexplode(F.array(*self._slots)).alias("_set", "_slot")
        )
        buckets = buckets.groupBy("_set", "_slot").count()
        if self.lazy:
            # A total per key set would cost a separate scan per join. The global window only holds bucket counts.
            total_rows = F.sum("count").over(Window.partitionBy()) / len(self.key_sets)
            return buckets.withColumn("_rows", total_rows), {}
        max_counts = {
            f"heaviest_{set_index}": F.max(
                F.when(F.col("_set") == set_index, F.col("count"))
            )
            for set_index in range(len(self.key_sets))
        }
        return materialize_with_metrics(
            buckets, rows=F.sum("count") / len(self.key_sets), **max_counts
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join ``rows`` to a stored lookup ``table`` that is unique on ``keys``. Null keys never match.

    The table is broadcast only if its files are within the session's broadcast threshold. Otherwise
    both sides are shuffled and the hot keys in ``skew``, profiled from ``rows`` by default, are salted.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if is_small(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return _salted_join(rows, table, keys, how, skew or SkewProfile(rows, keys))


def lookup_join_aggregate(
    rows: DataFrame,
    aggregate: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Run `lookup_join` against an aggregate, computing it first to get its size unless ``skew`` is lazy.

    Use this instead of a window over a group, which would shuffle the whole group to one task.
    """
    return lookup_join(
        rows,
        aggregate if skew and skew.lazy else materialize_if_large(aggregate),
        keys,
        how,
        skew,
    )


def prune_lookup_table(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the join keys present in ``batch``, for use in `lookup_join`.

    As long as the batch's distinct keys can be broadcast, the table is scanned but not shuffled.
    """
    if is_small(table):
        return table
    return materialize(
        lookup_join_aggregate(table, batch.select(*keys).distinct(), keys, "left_semi")
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, skew: SkewProfile
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count."""
    spark = rows.sparkSession
    # A shuffle hash join avoids the sort, provided each partition of the table fits in memory.
    fits_in_memory = estimate_source_bytes(table) <= broadcast_limit(
        spark
    ) * get_shuffle_partitions(spark)
    strategy = "shuffle_hash" if fits_in_memory else "merge"
    bucket, hot_buckets = skew.for_join(keys)
    if hot_buckets is None:
        return rows.join(table.hint(strategy), list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_slot", bucket).join(
            F.broadcast(hot_buckets), "_slot", "left"
        )
        return bucketed.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_ways", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(_row_hash(rows), num_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_table.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting that spreads even exact duplicates and is stable across task retries."""
    if c.FACT_ID in rows.columns:
        # Hashing only the id is sufficient and preserves predicate pushdown and column pruning.
        return F.xxhash64(c.FACT_ID)
    atomic_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    return F.xxhash64(*atomic_cols, F.spark_partition_id())
