"""Cluster providers by billing pattern, regardless of their reported specialty."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.profiles import FEATURES
from chargelens.storage.scratch import materialize_with_metrics

_MIN_TASKS = 8
_PROVIDERS_PER_TASK = 1_000_000
# Features with a standard deviation below this are constant up to rounding error.
_MIN_DEVIATION = 1e-12


def cluster_providers(
    features: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardized output of `build_billing_features`.

    Adds ``cluster_id`` and ``sq_distance``, the squared distance to the cluster centroid.
    """
    features, stats = materialize_with_metrics(
        features,
        providers=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"deviation_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    z_scores = [
        (F.col(name) - stats[f"mean_{name}"]) / stddev
        for name in FEATURES
        if (stddev := stats[f"deviation_{name}"] or 0) > _MIN_DEVIATION
    ]
    if not z_scores:
        return features.withColumns({"cluster_id": F.lit(0), "sq_distance": F.lit(0.0)})

    points = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    # k-means initialization samples per partition, so partition and sort deterministically from the data.
    num_partitions = max(
        _MIN_TASKS, math.ceil(stats["providers"] / _PROVIDERS_PER_TASK)
    )
    partitioned_points = points.repartition(num_partitions, c.NPI).sortWithinPartitions(
        c.NPI
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="cluster_id"
    )

    assignments = k_means.fit(partitioned_points).transform(points).drop("features")
    centroids = assignments.groupBy("cluster_id").agg(
        F.array(*map(F.avg, z_scores)).alias("centre")
    )
    sq_distance = sum(
        (z_score - F.col("centre")[axis]) ** 2 for axis, z_score in enumerate(z_scores)
    )
    return lookup_join_aggregate(assignments, centroids, ["cluster_id"]).select(
        *features.columns, "cluster_id", sq_distance.alias("sq_distance")
    )
