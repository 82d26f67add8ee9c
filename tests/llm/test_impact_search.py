"""Tests for impact-ordered search, using brute-force pairwise scoring as the reference."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barmill.llm import impact_search, queries
from barmill.llm.impact_search import build_index, quantize, search_top_k
from tests.compare import assert_matches_sql

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, query_rows, k):
    rows, query_rows = (
        {(i, tuple(v)) for i, v in dataset if None not in (i, v)}
        for dataset in (rows, query_rows)
    )
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_sharded_search_handles_ties_mixed_dimensions_and_duplicates(spark):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-300, 300, (300, 12)).tolist()))
    rows += [(300 + i, rows[0][1]) for i in range(150)] + [rows[7]] * 3 + [(7, [1, 2])]
    rows += [(-1, []), (-2, [0] * 12), (-3, [2**31, -(2**30) - 1]), (-4, [1] * 20_000)]
    rows += [(None, [9] * 12), (-5, None)]
    query_rows = rows[::7] + rows[-10:]
    vectors, query_vectors = (
        spark.createDataFrame(dataset, VECTORS_SCHEMA).withColumns(
            {"group": F.lit("x"), "id": F.lit("y")}
        )
        for dataset in (rows, query_rows)
    )
    actual = search_top_k(
        build_index(vectors, shard_vectors=100), query_vectors, 5, block_queries=16
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force_top_k(rows, query_rows, 5)
    )


def test_fewer_candidates_than_k(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [-2])], VECTORS_SCHEMA)
    actual = search_top_k(build_index(vectors), vectors, 5)
    assert sorted(actual.collect()) == [(0, 1, 1, -2), (1, 1, 0, -2)]


def test_score_bounds_prune_most_vectors_without_dropping_top_k():
    matrix = np.random.default_rng(1).laplace(0, 40, (2000, 32)).astype(int)
    shard = pa.table(
        {"group": [0] * 2000, "id": range(2000), "vector": matrix.tolist()}
    )
    segments = impact_search._index_shard(shard)["segments"][0].values
    allowed_mask = np.ones((2000, 20), bool)
    candidates = dict(
        impact_search._find_top_k_candidates(
            matrix, segments, matrix[:20], allowed_mask, 5
        )
    )
    for query_idx in range(20):
        assert set(np.argsort(matrix @ matrix[query_idx])[-5:]) <= set(
            candidates[query_idx]
        )
        assert len(candidates[query_idx]) <= 2000 / 16


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [0.5, None], [float("nan")], [float("-inf")], [1e30]]
    df = spark.createDataFrame(
        [(v,) for v in [[0.5, -0.001], [], *invalid_vectors]], "v array<float>"
    )
    actual = [row[0] for row in df.select(quantize("v", 256)).collect()]
    assert actual == [[128, -1], []] + [None] * 5


def test_query_matches_sql_on_sample_vectors(spark, sample_dir):
    actual = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(actual, queries.NEAREST_VECTORS_SQL, sample_dir)
