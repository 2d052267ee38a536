"""Exact Hamming-distance clustering of 64-bit codes without an all-pairs comparison."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm import pigeonhole
from chargelens.operators.graphs import connected_components
from chargelens.operators.joins import lookup_join
from chargelens.session import get_shuffle_partitions
from chargelens.storage.scratch import materialize, materialize_with_metrics, release

POSTINGS_PER_SHARD = 512


def find_hamming_components(
    codes_df: DataFrame, max_distance: int, postings_per_shard: int = POSTINGS_PER_SHARD
) -> DataFrame:
    """Return ``code`` and ``component`` for each distinct code within ``max_distance`` of another.

    Each distinct code is indexed by its value in every bit partition. It then probes the buckets within
    its thresholds, and the resulting candidates are verified. Skewed buckets are split into shards of
    about ``postings_per_shard`` codes. All shards are probed, so no edge is missed. Each task reduces its
    verified edges to a spanning forest, so a cluster's full set of pairs is never shuffled or stored.
    """
    if not 0 <= max_distance < pigeonhole.BITS:
        raise ValueError(
            f"The distance must be from 0 to {pigeonhole.BITS - 1}, not {max_distance}."
        )
    distinct_df, metrics = materialize_with_metrics(
        codes_df.select("code").dropna().distinct(), codes=F.count("*")
    )
    plan = plan_probes(distinct_df, metrics["codes"], max_distance)

    index_df = _assign_buckets(distinct_df, plan.buckets)
    skewed_df = materialize(
        index_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / postings_per_shard).alias("shards"))
        .where(F.col("shards") > 1)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    postings_df = materialize(
        lookup_join(index_df, skewed_df, ["bucket"], "left")
        .groupBy("bucket", F.pmod(F.xxhash64("code"), num_shards).alias("shard"))
        .agg(F.collect_list("code").alias("members"))
    )
    # Repartition explicitly: each code expands into dozens of probes, so input size understates the tasks needed.
    repartitioned_df = distinct_df.repartition(
        get_shuffle_partitions(codes_df.sparkSession), "code"
    )
    probes_df = lookup_join(
        _assign_buckets(repartitioned_df, plan.probes), skewed_df, ["bucket"], "left"
    ).select(
        "bucket", "code", F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard")
    )

    def is_neighbor(candidate: Column) -> Column:
        # Each edge is found from both endpoints, so emit it only from the smaller code.
        return (candidate > F.col("code")) & (
            F.bit_count(candidate.bitwiseXOR(F.col("code"))) <= max_distance
        )

    neighbors_df = (
        lookup_join(probes_df, postings_df, ["bucket", "shard"])
        .where(F.array_max("members") > F.col("code"))
        .select("code", F.filter("members", is_neighbor).alias("near"))
    )
    edges_df = neighbors_df.mapInArrow(
        _build_spanning_forests, "node long, target long"
    )
    components_df = connected_components(edges_df)
    release(distinct_df, skewed_df, postings_df)
    return components_df.withColumnRenamed("node", "code")


def plan_probes(
    distinct_df: DataFrame, num_codes: int, max_distance: int
) -> pigeonhole.ProbePlan:
    """Choose the bit partitions and build their histograms from statistics over all ``num_codes`` codes."""
    cooccurrence = _sum_over_batches(distinct_df, pigeonhole.bit_products)
    groups = pigeonhole.group_bits(
        cooccurrence,
        num_codes,
        pigeonhole.choose_partition_count(num_codes, max_distance),
    )
    counts = _sum_over_batches(
        distinct_df, partial(pigeonhole.histograms, groups=groups)
    )
    return pigeonhole.ProbePlan(groups, counts, max_distance)


def _sum_over_batches(
    codes_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of ``count_fn`` over all batches of codes. It must return a fixed-shape array."""
    zero_counts = count_fn(np.empty(0, np.int64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["code"].to_numpy()) for batch in batches), zero_counts
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        codes_df.mapInArrow(sum_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    total = zero_counts.copy()
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _assign_buckets(
    codes_df: DataFrame,
    bucket_fn: Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, codes in bucket_fn(batch["code"].to_numpy()):
                yield pa.record_batch({"bucket": buckets, "code": codes})

    return codes_df.mapInArrow(bucket_partition, "bucket long, code long")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield an edge from every non-root code to the smallest code in its local component."""
    for batch in batches:
        sources = batch["code"].take(pc.list_parent_indices(batch["near"]))
        endpoints = np.concatenate(
            [sources.to_numpy(), batch["near"].flatten().to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        edges = node_indices.reshape(2, -1)
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "target": nodes[root[is_non_root]]}
        )
