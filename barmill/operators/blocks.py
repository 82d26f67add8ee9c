"""Blockwise all-pairs comparison of series, without materializing a row per pair.

Series are partitioned into blocks of bounded size, and each block pair is processed in one task.
The task multiplies the blocks as matrices, one small tile at a time, and returns only the results
the caller needs.

A correlation is the cosine of the angle between two series. ``ClusteredBlocks`` groups series
around centroids and tracks each block's angular radius, so the triangle inequality can prune blocks
that are too far from a series. The series is never shuffled to those blocks, and no result is lost.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.operators.series import as_matrix
from barmill.schemas import Schema, arrow_schema, ddl
from barmill.session import materialize

# A series is shuffled once per candidate block, so blocks are as large as easily fits in a task.
BLOCK_BYTES = 32 * 2**20

_SAMPLE_PER_CENTRE = 32
# Maximum angle error caused by rounding a cosine near 1.
_ANGLE_TOLERANCE = 1e-5


def compute_block_sizing(series: DataFrame, block_size: int | None) -> tuple[int, int]:
    """Return the series count and the block size, which defaults to what fits ``BLOCK_BYTES``."""
    num_series, num_days = series.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_series, block_size or BLOCK_BYTES // (8 * (num_days or 1))


class ClusteredBlocks:
    """Series partitioned into blocks by nearest centroid; large clusters span several blocks."""

    def __init__(self, series: DataFrame, block_size: int | None) -> None:
        num_series, block_size = compute_block_sizing(series, block_size)
        num_cores = series.sparkSession.sparkContext.defaultParallelism
        # Use enough blocks to respect the block size and give each core a few block pairs.
        centroids = _centres(
            series, max(math.ceil(num_series / block_size), math.isqrt(8 * num_cores))
        )

        @F.arrow_udf("cluster bigint, angle double")
        def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
            angles = _cosines_to_angles(as_matrix(vectors) @ centroids.T)
            return pa.StructArray.from_arrays(
                [angles.argmin(1), angles.min(1)], ["cluster", "angle"]
            )

        assigned = materialize(
            series.withColumn("nearest", find_nearest_centroid("vector"))
        )
        cluster_sizes = dict(assigned.groupBy("nearest.cluster").count().collect())
        block_counts = [
            math.ceil(cluster_sizes.get(cluster, 0) / block_size)
            for cluster in range(len(centroids))
        ]
        cluster = F.col("nearest.cluster").cast("int")
        first_block, num_blocks = (
            F.lit(lookup)[cluster]
            for lookup in ([0, *accumulate(block_counts)], [*block_counts, 1])
        )
        assigned = assigned.withColumn(
            "block", first_block + F.pmod(F.xxhash64("isin"), num_blocks)
        )
        self._series = assigned.drop("nearest")
        self._centres = np.repeat(centroids, block_counts, axis=0)
        self._radii = self._per_block(
            assigned.groupBy("block").agg(F.max("nearest.angle")), 0.0
        )

    def measure_each(self, metric_fn: Callable[[pa.Table], float]) -> np.ndarray:
        """Apply ``metric_fn`` to each block's series; empty blocks default to 1."""

        def compute_block_metric(members: pa.Table) -> pa.Table:
            value = metric_fn(members.combine_chunks())
            return pa.table({"block": members["block"][:1], "value": [value]})

        values = self._series.groupBy("block").applyInArrow(
            compute_block_metric, "block bigint, value double"
        )
        return self._per_block(values, 1.0)

    def facing(self, min_correlations: np.ndarray | float) -> DataFrame:
        """Return one row per series and candidate block (``facing``), including its own block.

        ``min_correlations`` is the lowest correlation of interest, either per block or for all.
        """
        centroids, radii = self._centres, self._radii
        max_angles = _cosines_to_angles(np.broadcast_to(min_correlations, len(radii)))

        @F.arrow_udf("array<bigint>")
        def find_candidate_blocks(vectors: pa.Array, block_ids: pa.Array) -> pa.Array:
            lower_bounds = (
                _cosines_to_angles(as_matrix(vectors) @ centroids.T)
                - radii
                - _ANGLE_TOLERANCE
            )
            is_candidate = lower_bounds <= np.maximum(
                max_angles[block_ids.to_numpy(), None], max_angles
            )
            return pa.ListArray.from_arrays(
                np.append(0, is_candidate.sum(1).cumsum()), np.nonzero(is_candidate)[1]
            )

        return self._series.withColumn(
            "facing", F.explode_outer(find_candidate_blocks("vector", "block"))
        )

    def _per_block(self, values: DataFrame, default: float) -> np.ndarray:
        value_by_block = dict(values.collect())
        return np.array(
            [value_by_block.get(block, default) for block in range(len(self._centres))]
        )


def pair_all_blocks(series: DataFrame, num_blocks: Column) -> DataFrame:
    """Hash series into ``num_blocks`` blocks and pair each series with every block (``facing``)."""
    assigned = series.withColumn("block", F.pmod(F.xxhash64("isin"), num_blocks))
    return assigned.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )


def map_block_pairs(
    candidates: DataFrame,
    func: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    schema: Schema,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each pair of mutual candidate blocks, grouped by the ``within`` columns.

    Blocks are sorted by ``isin``. Each block is also paired with itself, in which case the same
    object is passed as both arguments.
    """

    def process_block_pair(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        members = pa.Table.from_batches(batches).sort_by("isin").combine_chunks()
        low, high = (members.filter(pc.field("block") == block) for block in key[-2:])
        if low.num_rows and high.num_rows:
            for result in func(low, low if key[-2] == key[-1] else high):
                yield from result.cast(arrow_schema(schema)).to_batches()

    return (
        candidates.withColumns(
            {
                "low_block": F.least("block", "facing"),
                "high_block": F.greatest("block", "facing"),
            }
        )
        .groupBy(*within, "low_block", "high_block")
        .applyInArrow(process_block_pair, ddl(schema))
    )


def correlate(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the correlation matrix between two sets of series."""
    products = as_matrix(left["vector"]) @ as_matrix(right["vector"]).T
    # Floating-point error depends on a series' position in the matrix and must not break ties.
    return np.round(products, 12, out=products)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _centres(series: DataFrame, num_clusters: int) -> np.ndarray:
    """Run spherical k-means on a sample with farthest-first seeds. Centroids affect only speed."""
    sample = (
        series.orderBy(F.xxhash64("isin"))
        .limit(_SAMPLE_PER_CENTRE * num_clusters)
        .toArrow()
    )
    if not sample.num_rows:
        return np.zeros((1, 1))
    points = as_matrix(sample["vector"])
    seed_indices = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(num_clusters):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_indices[-1]])
    centroids = points[seed_indices]
    for _ in range(5):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), 3 * points)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids
