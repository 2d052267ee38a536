"""Graph algorithms implemented as iterative joins. Edges have the columns ``node`` and ``target``.

Adjacency lists are never collected, so node degree is unbounded. Each iteration is materialized to
shared storage, which truncates lineage and tolerates executor loss.
"""

from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.frames import explode_structs, make_struct, union_all
from chargelens.operators.joins import lookup_join, lookup_join_aggregate
from chargelens.session import get_shuffle_partitions
from chargelens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
    release,
)

_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another; the component id is a member node.

    Each iteration contracts nodes into nearby nodes with a lower hash. This shrinks the graph by a
    constant factor regardless of topology, so even a long chain takes O(log n) iterations and the
    total cost is a small multiple of the first iteration. The partition count shrinks with the graph.
    """
    mappings = []
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    previous = []
    for seed in count():
        endpoints = (
            F.least("node", "target").alias("node"),
            F.greatest("node", "target").alias("target"),
        )
        unique_edges = (
            edges.where(F.col("node") != F.col("target")).select(*endpoints).distinct()
        )
        graph, metrics = materialize_with_metrics(
            unique_edges.coalesce(num_partitions), edges=F.count("*")
        )
        release(*previous)
        if not metrics["edges"]:
            break
        num_partitions = ceil(metrics["edges"] / _EDGES_PER_TASK)
        previous = [graph]
        mappings.append(_choose_representatives(graph, seed, num_partitions))
        edges = _map_to_representatives(
            _map_to_representatives(graph, "node", mappings[-1]), "target", mappings[-1]
        )

    if not mappings:
        return graph.toDF("node", "component")
    representatives = mappings.pop()
    while mappings:
        representatives = materialize_if_large(
            _map_to_representatives(mappings.pop(), "leader", representatives)
        )
    return representatives.select("node", F.col("leader").alias("component"))


def find_nearest_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node``, ``depth`` and ``root`` for each node that can reach one of ``roots`` via ``edges``.

    ``depth`` is the shortest path length. Ties are broken by the root that sorts first.

    The search maintains a table of paths. A resolved path ends at a root and has a null ``target``;
    an active path ends at a target whose own shortest path may still improve.
    """
    one_step = F.lit(1).cast("long").alias("steps")
    paths = union_all(
        [
            edges.where(F.col("node") != F.col("target")).select(
                "node", "target", one_step
            ),
            roots.select("node", F.lit(0).alias("steps"), F.col("node").alias("root")),
        ]
    )
    paths, metrics = materialize_with_metrics(
        paths, open=F.count("target"), improved=F.count("root")
    )
    # No shortest path exceeds the edge count. Without this bound, paths around a cycle would double forever.
    max_steps = metrics["open"]
    while metrics["open"] and metrics["improved"]:
        previous = paths
        paths, metrics = materialize_with_metrics(
            _extend_paths(previous).where(F.col("steps") <= max_steps),
            open=F.count("target"),
            improved=F.count_if(F.isnull("target") & F.col("is_new")),
        )
        release(previous)
    return paths.where(F.isnull("target")).select(
        "node", F.col("steps").cast("int").alias("depth"), "root"
    )


def _choose_representatives(
    edges: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    def hash_priority(name: str) -> Column:
        return make_struct(hash=F.xxhash64(F.lit(seed), name), node=F.col(name))

    min_endpoint = F.least(hash_priority("node"), hash_priority("target"))
    parents = materialize_if_large(
        edges.select(
            F.explode(F.array("node", "target")).alias("end"),
            min_endpoint.alias("lower"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("lower")["node"].alias("leader"))
        .coalesce(num_partitions)
    )
    representatives = materialize(
        _map_to_representatives(
            _map_to_representatives(parents, "leader", parents), "leader", parents
        ).coalesce(num_partitions)
    )
    release(parents)
    return representatives


def _map_to_representatives(
    rows: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup_join(rows, mapping, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each active path by its target's best resolved path, keeping the shortest per node and target.

    A target with exactly one active path is skipped by pointer jumping, which halves chain lengths
    in each iteration. A target with none cannot improve further, so paths to it become inactive.
    """
    is_active = F.isnotnull("target")
    next_hops = paths.groupBy(F.col("node").alias("via")).agg(
        F.min(F.when(~is_active, F.struct("steps", "root"))).alias("best"),
        F.min(F.when(is_active, F.struct("steps", "target"))).alias("next"),
        F.count("target").alias("ways"),
    )
    steps = F.col("steps")
    null_node = F.lit(None).cast(paths.schema["node"].dataType)
    resolved = make_struct(
        target=null_node, steps=steps + F.col("best.steps"), root=F.col("best.root")
    )
    shortcut = make_struct(
        target=F.col("next.target"), steps=steps + F.col("next.steps"), root=null_node
    )
    unchanged = make_struct(target=F.col("via"), steps=steps, root=null_node)
    next_active = (
        F.when(F.col("best.steps") == 0, None)
        .when(F.col("ways") == 1, shortcut)
        .when(F.col("ways") > 1, unchanged)
    )
    active_paths = paths.where(is_active).select(
        "node", F.col("target").alias("via"), "steps"
    )
    candidates = (
        lookup_join_aggregate(active_paths, next_hops, ["via"])
        .select(
            "node",
            explode_structs([resolved, next_active]),
            F.lit(True).alias("is_new"),
        )
        .where(F.isnotnull("steps") & ~F.col("target").eqNullSafe(F.col("node")))
    )
    resolved_paths = paths.where(~is_active).withColumn("is_new", F.lit(False))
    return (
        resolved_paths.unionByName(candidates)
        .groupBy("node", "target")
        .agg(F.min(F.struct("steps", "root", "is_new")).alias("best"))
        .select("node", "target", "best.*")
    )
