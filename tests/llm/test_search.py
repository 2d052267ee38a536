import random

import numpy as np
import pytest

from chargelens.frames import create_status_df
from chargelens.llm.search import ImpactIndex, quantize, top_k
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, vector array<long>"
VECTOR_GENERATORS = {
    "dense": lambda rng: [round(rng.gauss(0, 40)) for _ in range(16)],
    "ties": lambda rng: rng.choices([-1, 0, 0, 1], k=3),
    "ragged": lambda rng: rng.choices(range(-500, 500), k=rng.randint(0, 5)),
    "zeros": lambda rng: [0, 0],
    "huge": lambda rng: rng.choices(
        [-(2**63), 2**63 - 1, 2**55, 2**55 + 1, -3, 0, 1], k=3
    ),
}


@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, kind):
    rng = random.Random(kind)
    vectors = [(i - 50, VECTOR_GENERATORS[kind](rng)) for i in range(400)]
    input_dfs = (
        create_status_df(spark, rows, VECTOR_SCHEMA) for rows in (vectors[::9], vectors)
    )
    result = top_k(*input_dfs, k=5, shard_rows=150, block_rows=20)
    assert sorted(result.collect()) == brute_force.top_k(vectors[::9], vectors, 5)


def test_top_k_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (3, [3e38, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [-float("inf")]),
    ]
    embeddings = create_status_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    result = top_k(vectors.where("vec_id = 1 OR vec_id > 3"), vectors, 5)
    assert sorted(result.collect()) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, 127 * 256)]
    assert (
        top_k(vectors, vectors.limit(0), 5).count()
        == top_k(vectors.limit(0), vectors, 5).count()
        == 0
    )


def test_search_terminates_early_before_lowest_impact_postings():
    vectors = np.random.default_rng(0).laplace(0, 30, (3000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(3000), vectors)
    max_impacts = [
        max(abs(segment.impact) for segment in level.segments) for level in index.levels
    ]
    assert max_impacts == sorted(max_impacts, reverse=True)

    # Corrupt the last level so that the search fails if it reads it.
    index.levels[-1] = index.levels[-1]._replace(segments=None)
    results = list(index.search(np.array([-1]), vectors[:1], 1))
    assert results == [
        (-1, (vectors @ vectors[0]).argmax(), (vectors @ vectors[0]).max())
    ]
