"""Exact top-k search by inner product, score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Each dimension is treated as a term, with the vector's component as its impact. Vectors are hash
partitioned into shards and queries into blocks of bounded size. Each task indexes one shard and
searches it for one query block, and the per-shard results are merged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelens.storage.scratch import materialize_with_metrics

_IMPACT_LEVELS = 32
_QUERY_BATCH_SIZE = 128
# Once the candidates shrink to this fraction of a shard, rescoring is cheaper than scanning more postings.
_RESCORE_FRACTION = 0.05
# Bounds are too loose for pruning until the residual is at most this fraction of the total squared norm.
_EARLY_TERMINATION_THRESHOLD = 0.1
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``, clamped to a long. Return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Matches on the query's own id are excluded,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Rows with a
    null id, vector or component are dropped, and identical rows are deduplicated. Queries with the same id
    share one ranking. Shorter vectors are zero-padded, and scores are clamped to the long range.

    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """
    vectors, n_shards = _assign_partitions(vectors, "shard", shard_rows)
    queries, n_blocks = _assign_partitions(queries, "block", block_rows)

    def replicate(rows: DataFrame, name: str, n_copies: int) -> DataFrame:
        return rows.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    shard_hits = (
        replicate(queries, "shard", n_shards)
        .groupBy("shard", "block")
        .cogroup(replicate(vectors, "block", n_blocks).groupBy("shard", "block"))
        .applyInArrow(search_cogroup, from_arrow_schema(_RESULT_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Segment(NamedTuple):
    """A posting list segment: the ``rows`` whose values in ``dimension`` are approximated by ``impact``."""

    dimension: int
    impact: float
    rows: np.ndarray


class ImpactLevel(NamedTuple):
    """The segments at one quantized magnitude, and each vector's residual norm (``unread``) after them."""

    segments: list[Segment]
    unread: np.ndarray


class ImpactIndex:
    """An inverted index of one shard's vectors, with postings segmented by descending quantized impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        residual = vectors.astype(np.float64)
        self.norms = np.linalg.norm(residual, axis=1)
        magnitude = np.abs(residual)
        quantized = np.ceil(
            magnitude / max(magnitude.max(initial=0) / _IMPACT_LEVELS, 1)
        ).astype(np.int8)

        self.levels = []
        for level in np.unique(quantized[quantized > 0])[::-1]:
            segments = []
            for postings in (
                (quantized == level) & (vectors > 0),
                (quantized == level) & (vectors < 0),
            ):
                for dimension in np.flatnonzero(postings.any(axis=0)):
                    rows = np.flatnonzero(postings[:, dimension])
                    segments.append(
                        Segment(dimension, residual[rows, dimension].mean(), rows)
                    )
                    residual[rows, dimension] -= segments[-1].impact
            self.levels.append(
                ImpactLevel(
                    segments,
                    np.linalg.norm(residual, axis=1) + _ROUNDING_TOLERANCE * self.norms,
                )
            )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query id, vector id, exact score) for each query's top ``k`` matches."""
        for query_index, rows in self.possible_members(query_ids, queries, k):
            scores = self._exact_scores(queries[query_index], rows)
            for hit_index in np.lexsort((self.ids[rows], ~scores))[:k]:
                yield query_ids[query_index], self.ids[rows[hit_index]], scores[
                    hit_index
                ]

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the candidate rows for its top ``k`` that remain after pruning.

        By the Cauchy-Schwarz inequality, a score differs from its accumulator by at most the query norm
        times the vector's residual norm. A row is pruned once its upper bound falls below the lower
        bounds of ``k`` others. A query terminates early when nearly all rows are pruned.
        """
        active_queries, weights = np.arange(len(queries)), queries.T.astype(np.float64)
        accumulators = np.where(self.ids[:, None] == query_ids, -np.inf, 0.0)
        levels = self.levels or [ImpactLevel([], self.norms)]
        for level in levels:
            for dimension, impact, rows in level.segments:
                accumulators[rows] += impact * weights[dimension]
            is_last = level is levels[-1]
            if (
                not is_last
                and level.unread @ level.unread
                > _EARLY_TERMINATION_THRESHOLD * (self.norms @ self.norms)
            ):
                continue

            error_bound = level.unread[:, None] * np.linalg.norm(weights, axis=0)
            kth = max(len(self.ids) - k, 0)
            threshold = np.partition(accumulators - error_bound, kth, axis=0)[kth].clip(
                max=_LONG.max
            )
            is_candidate = (
                (accumulators + error_bound).clip(min=_LONG.min) >= threshold
            ) & (accumulators > -np.inf)
            is_done = is_last | (
                is_candidate.sum(axis=0) <= k + _RESCORE_FRACTION * len(self.ids)
            )
            for column in np.flatnonzero(is_done):
                yield active_queries[column], np.flatnonzero(is_candidate[:, column])
            if is_done.all():
                return
            active_queries = active_queries[~is_done]
            weights, accumulators = (
                np.ascontiguousarray(matrix[:, ~is_done])
                for matrix in (weights, accumulators)
            )

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if (
            self.norms[rows].max(initial=0) * np.linalg.norm(query.astype(np.float64))
            < _LONG.max / 2
        ):
            return self.vectors[rows] @ query
        bigint_scores = self.vectors[rows].astype(object) @ query.astype(object)
        return bigint_scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _assign_partitions(
    rows: DataFrame, name: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash partition id in column ``name``, and the partition count."""
    typed_rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_rows, metrics = materialize_with_metrics(
        typed_rows.where(
            F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
        ).distinct(),
        rows=F.count("*"),
    )
    n_partitions = max(1, -(-metrics["rows"] // rows_per_partition))
    return (
        valid_rows.withColumn(
            name,
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_partitions)).cast("int"),
        ),
        n_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard) and k > 0):
        return _RESULT_SCHEMA.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"], n_dims)
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE)
    )
    hits = [
        hit
        for batch in batches
        for hit in index.search(query_ids[batch], queries[batch], k)
    ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_RESULT_SCHEMA)).T),
        schema=_RESULT_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
