"""Find correlated securities using the vectors from ``series.change_series``.

The exact searches multiply only the blocks that can contain a result (see ``blocks``). If the
series do not cluster, nothing is pruned and computation is quadratic in the number of securities,
though the row count is not. ``find_correlated_pairs`` first buckets similar series with
locality-sensitive hashing (LSH) and multiplies only within each bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.blocks import (
    ClusteredBlocks,
    correlate,
    pair_all_blocks,
    map_block_pairs,
    compute_block_sizing,
)
from barmill.operators.graph import with_connected_component
from barmill.operators.series import as_lists, as_matrix
from barmill.operators.skew import join_groups, with_group_aggregates
from barmill.session import materialize

# Series per tile side; a full tile is an 8 MB correlation matrix.
TILE_SIZE = 1024


def find_correlated_peers(
    series: DataFrame, count: int = 5, block_size: int | None = None
) -> DataFrame:
    """Return each series' exact top ``count`` peers by correlation, breaking ties by ``isin``."""

    def find_peers_in_blocks(low: pa.Table, high: pa.Table) -> Iterator[pa.Table]:
        yield _find_top_k_peers(low, high, count)
        if low is not high:
            yield _find_top_k_peers(high, low, count)

    # The top-k correlations within a series' own block give a lower bound for pruning other blocks.
    blocks = ClusteredBlocks(series, block_size)
    min_correlations = blocks.measure_each(
        lambda block: _min_top_k_correlation(block, count)
    )
    rank_window = Window.partitionBy("isin").orderBy(F.desc("correlation"), "peer_isin")
    schema = {"isin": "string", "peer_isin": "string", "correlation": "double"}
    return (
        map_block_pairs(blocks.facing(min_correlations), find_peers_in_blocks, schema)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .select("isin", "position", "peer_isin", "correlation")
    )


def find_comovement_groups(
    series: DataFrame, threshold: float = 0.9, block_size: int | None = None
) -> DataFrame:
    """Group series into connected components, linking pairs with correlation >= ``threshold``.

    ``links`` is a series' degree in that graph. Each tile returns one row per linked series,
    regardless of degree, so a large group of near-duplicates does not explode into all its pairs.
    """

    def find_links_in_blocks(low: pa.Table, high: pa.Table) -> Iterator[pa.Table]:
        for left, right in _iter_tiles(low, high):
            adjacency = correlate(left, right) >= threshold
            if adjacency.any():
                yield _build_spanning_forest(
                    left, right, np.triu(adjacency, 1) if left is right else adjacency
                )

    schema = {"isin": "string", "anchor": "string", "links": "bigint"}
    candidates = ClusteredBlocks(series, block_size).facing(threshold)
    forest = materialize(map_block_pairs(candidates, find_links_in_blocks, schema))
    link_counts = (
        series.select("isin", F.lit(0).alias("links"))
        .unionByName(forest.select("isin", "links"))
        .groupBy("isin")
        .agg(F.sum("links").alias("links"))
    )
    members = with_connected_component(
        link_counts, "isin", forest.select("isin", "anchor"), "group_id"
    )
    members_with_size = with_group_aggregates(
        members, ["group_id"], "isin", group_size=(F.sum, F.lit(1))
    )
    return members_with_size.select("isin", "group_id", "group_size", "links")


def find_correlated_pairs(
    series: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    bucket_size: int = 512,
    block_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Find nearly all pairs with correlation >= ``threshold`` using LSH, verifying each exactly.

    In each band, random hyperplanes partition the series into buckets of about
    ``bucket_size`` (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
    The number of bands is chosen so that a pair exactly at the threshold is missed with probability
    ``miss_rate``. Oversized buckets are split into blocks rather than truncated. A pair is emitted
    only by the first band in which it collides, so no deduplication is needed.
    """
    num_series, block_size = compute_block_sizing(series, block_size)
    num_planes = max(2, math.ceil(math.log2(max(num_series, 1) / bucket_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_to_buckets(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        normals = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_bands * num_planes)
        )
        hash_bits = (matrix @ normals > 0).reshape(-1, num_bands, num_planes)
        return as_lists(hash_bits @ (1 << np.arange(num_planes)))

    def find_pairs_in_blocks(low: pa.Table, high: pa.Table) -> Iterator[pa.Table]:
        return (
            _find_new_pairs_in_band(left, right, threshold)
            for left, right in _iter_tiles(low, high)
        )

    bucket_keys = ["band", "bucket"]
    hashed = series.withColumn("buckets", hash_to_buckets("vector"))
    bucketed = hashed.select("*", F.posexplode("buckets").alias(*bucket_keys))
    bucket_counts = bucketed.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
    # Most pairs in an oversized bucket are matches, so keep its blocks small.
    num_blocks = F.ceil(F.col("count") / min(block_size, 4 * TILE_SIZE))
    return map_block_pairs(
        pair_all_blocks(
            join_groups(bucketed, bucket_counts, bucket_keys, size="count"), num_blocks
        ),
        find_pairs_in_blocks,
        {"one": "string", "other": "string", "correlation": "double"},
        within=bucket_keys,
    ).select(
        F.least("one", "other").alias("isin_a"),
        F.greatest("one", "other").alias("isin_b"),
        "correlation",
    )


def _find_top_k_peers(block: pa.Table, other: pa.Table, count: int) -> pa.Table:
    """For each series in ``block``, return the ``count`` most correlated series in ``other``."""
    peers = np.empty((block.num_rows, count), dtype=np.int64)
    correlations = np.empty((block.num_rows, count))
    rows_per_tile = max(TILE_SIZE**2 // other.num_rows, 1)
    for start in range(0, block.num_rows, rows_per_tile):
        remaining = correlate(block.slice(start, rows_per_tile), other)
        rows = np.arange(len(remaining))
        if block is other:
            remaining[rows, start + rows] = -np.inf
        for rank in range(count):
            best = remaining.argmax(axis=1)
            peers[start + rows, rank], correlations[start + rows, rank] = (
                best,
                remaining[rows, best],
            )
            remaining[rows, best] = -np.inf
    valid_indices = np.nonzero(correlations > -np.inf)
    isin_columns = {
        "isin": block["isin"].take(valid_indices[0]),
        "peer_isin": other["isin"].take(peers[valid_indices]),
    }
    return pa.table({**isin_columns, "correlation": correlations[valid_indices]})


def _min_top_k_correlation(block: pa.Table, count: int) -> float:
    """Return the lowest top-k peer correlation within a block, or -1 if it has too few series."""
    if block.num_rows <= count:
        return -1.0
    return _find_top_k_peers(block, block, count)["correlation"].to_numpy().min()


def _iter_tiles(low: pa.Table, high: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Return slice pairs covering two blocks; only the upper triangle if they are one block."""
    left_slices, right_slices = (
        [block.slice(start, TILE_SIZE) for start in range(0, block.num_rows, TILE_SIZE)]
        for block in (low, high)
    )
    return (
        combinations_with_replacement(left_slices, 2)
        if low is high
        else product(left_slices, right_slices)
    )


def _build_spanning_forest(
    left: pa.Table, right: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Return each linked series in a tile with its degree and component root (``anchor``)."""
    row_roots, column_roots = (
        np.zeros(size, dtype=np.int64) for size in adjacency.shape
    )
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    for root in np.flatnonzero(unvisited_rows):
        rows = np.array([root] if unvisited_rows[root] else [], dtype=np.int64)
        while rows.size:
            row_roots[rows], unvisited_rows[rows] = root, False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            column_roots[columns], unvisited_columns[columns] = root, False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    sides = (
        (left, row_roots, adjacency.sum(axis=1)),
        (right, column_roots, adjacency.sum(axis=0)),
    )
    forest = pa.concat_tables(
        pa.table(
            {"isin": side["isin"], "anchor": left["isin"].take(roots), "links": degrees}
        )
        for side, roots, degrees in sides
    )
    return forest.filter(forest["links"].to_numpy() > 0)


def _find_new_pairs_in_band(
    left: pa.Table, right: pa.Table, threshold: float
) -> pa.Table:
    """Return a tile's correlated pairs, excluding those that shared a bucket in an earlier band."""
    correlations = correlate(left, right)
    is_match = correlations >= threshold
    rows, columns = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
    left_buckets = as_matrix(left["buckets"])
    right_buckets = as_matrix(right["buckets"])
    for earlier_band in range(left["band"][0].as_py()):
        no_collision = (
            left_buckets[rows, earlier_band] != right_buckets[columns, earlier_band]
        )
        rows = rows[no_collision]
        columns = columns[no_collision]
    isin_columns = {
        "one": left["isin"].take(rows),
        "other": right["isin"].take(columns),
    }
    return pa.table({**isin_columns, "correlation": correlations[rows, columns]})
