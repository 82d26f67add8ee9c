"""Exact top-k search by integer inner product, over an impact-ordered index.

A vector's *impact* in a dimension is that component rounded to four significant bits. The index
groups each shard's postings into *segments* by dimension and impact, largest magnitude first.
A search accumulates scores one segment at a time. The norm of a vector's unprocessed residual,
including rounding error, gives lower and upper bounds on its score (Cauchy-Schwarz). A query
terminates early once these bounds prune all but a few candidates, which are rescored exactly.

Every shard is joined with every query block, and both are bounded in size. Only each shard's top k
results per query are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.llm import arrays, frames

SHARD_VECTORS = 4096
BLOCK_QUERIES = 256

_MAX_GROUP_COMPONENTS = 2**20
_IMPACT_BITS = 4
# A query terminates once at most this fraction of a shard (or k vectors, if more) remains to score.
_RESCORE_FRACTION = 1 / 16
_INDEX_SCHEMA = (
    "shard bigint, ids array<bigint>, vectors array<array<bigint>>, "
    "segments array<struct<impact double, dimension bigint, postings array<bigint>>>"
)
_HITS_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize an embedding by applying ``floor(scale * x)`` to each component.

    Returns null if the vector is null, has a null or non-finite component, or has a norm large
    enough that an inner product could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(squared_norm < 9e18, F.transform(scaled, lambda x: F.floor(x)))


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Build an index of integer vectors, one row per shard, that can be saved and reloaded.

    Rows with a null id or vector are dropped, and identical rows are deduplicated.
    """
    sharded_df = _assign_vector_groups(vectors, vec_id, vector, shard_vectors)
    return frames.store(
        sharded_df.groupBy("group").applyInArrow(_index_shard, _INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to k top hits per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors with the query's own id are excluded, and ties go to the smaller id. When dimensions
    differ, the shorter vector is zero-padded. Queries are filtered and deduplicated as in
    ``build_index``; distinct queries that share an id are ranked separately. The result is empty
    if there are no queries or no vectors.
    """
    blocks = frames.store(
        _assign_vector_groups(queries, vec_id, vector, block_queries)
        .groupBy(F.col("group").alias("block"))
        .agg(F.collect_list(F.struct("id", "hash", "vector")).alias("queries"))
    )
    shard_count, block_count = (
        df.agg(F.coalesce(F.max(group_col) + 1, F.lit(1))).first()[0]
        for df, group_col in ((index, "shard"), (blocks, "block"))
    )

    def replicate_rows(df: DataFrame, group_col: str, count: int) -> DataFrame:
        group_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))
        return df.withColumn(group_col, F.explode(group_ids))

    # Broadcasting the blocks would put all the work for a shard in a single task.
    shard_block_pairs = replicate_rows(index, "block", block_count).join(
        replicate_rows(blocks, "shard", shard_count).hint("merge"), ["shard", "block"]
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        shard_block_pairs.mapInArrow(partial(_search_batches, k), _HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_vector_groups(
    df: DataFrame, vec_id: str, vector: str, group_size: int
) -> DataFrame:
    """Deduplicate ``id`` and ``vector``, add their ``hash`` and bucket them into numbered groups.

    Vector lengths within a group differ by less than a factor of two, which keeps padding cheap.
    """
    df = df.select(
        F.col(vec_id).cast("bigint").alias("id"),
        F.col(vector).cast("array<bigint>").alias("vector"),
    )
    df = df.dropna().withColumn(
        "width", F.ceil(F.log2(F.greatest(F.size("vector"), F.lit(1))))
    )
    group, offset = F.lit(None).cast("bigint"), 0
    for width, count in sorted(df.groupBy("width").count().collect()):
        group_count = -(
            -count // max(min(group_size, _MAX_GROUP_COMPONENTS >> width), 1)
        )
        group_id = offset + F.pmod("hash", F.lit(group_count))
        group = F.when(F.col("width") == width, group_id).otherwise(group)
        offset = offset + group_count
    df = df.distinct().withColumn("hash", F.xxhash64("id", "vector"))
    return df.select(group.alias("group"), "id", "hash", "vector")


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        0
    )
    return matrix


def _index_shard(members: pa.Table) -> pa.Table:
    members = members.sort_by("id")
    ids, vectors = (members[name].combine_chunks() for name in ("id", "vector"))
    matrix = _to_padded_matrix(vectors)
    rows, dimensions = np.nonzero(matrix)
    mantissa, exponent = np.frexp(matrix[rows, dimensions])
    impacts = np.ldexp(np.rint(mantissa * 2**_IMPACT_BITS), exponent - _IMPACT_BITS)
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    is_run_start = arrays.run_start_mask(impacts) | arrays.run_start_mask(dimensions)
    segments = arrays.build_struct_array(
        impact=impacts[is_run_start],
        dimension=dimensions[is_run_start],
        postings=arrays.build_list_array(
            np.cumsum(is_run_start) - 1, int(is_run_start.sum()), rows
        ),
    )
    columns = {"ids": ids, "vectors": vectors, "segments": segments}
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in columns.items()
    }
    return pa.table({"shard": members["group"][:1], **row})


def _search_batches(
    k: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        for row in zip(
            *batch.select(["ids", "vectors", "segments", "queries"]).columns
        ):
            yield _search_shard(*(items.values for items in row), k)


def _search_shard(
    vec_ids: pa.Array,
    vectors: pa.ListArray,
    segments: pa.StructArray,
    block: pa.StructArray,
    k: int,
) -> pa.RecordBatch:
    ids = vec_ids.to_numpy()
    matrix = _to_padded_matrix(vectors)
    query_ids, hashes, query_vectors = block.flatten()
    queries = _to_padded_matrix(query_vectors, matrix.shape[1])[:, : matrix.shape[1]]
    is_eligible = ids[:, None] != query_ids.to_numpy()
    hits = []
    for query_index, candidates in _find_top_k_candidates(
        matrix, segments, queries, is_eligible, k
    ):
        scores = matrix[candidates] @ queries[query_index]
        top_k = np.argsort(-scores, kind="stable")[:k]
        hits.append(
            [np.full(len(top_k), query_index), ids[candidates[top_k]], scores[top_k]]
        )
    query_indices, hit_ids, scores = np.concatenate(hits, axis=1)
    columns = [
        query_ids.take(query_indices),
        hashes.take(query_indices),
        hit_ids,
        scores,
    ]
    return pa.record_batch(columns, ["query_id", "query_hash", "vec_id", "score"])


def _find_top_k_candidates(
    matrix: np.ndarray,
    segments: pa.StructArray,
    queries: np.ndarray,
    is_eligible: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the rows that the score bounds cannot prune from its top k."""
    impacts, dimensions, postings = segments.flatten()
    impacts = impacts.to_numpy()
    dimensions = dimensions.to_numpy()
    rows = postings.flatten().to_numpy()
    offsets = arrays.lengths_to_offsets(postings.value_lengths().to_numpy())
    residuals, weights = matrix.astype(float), np.ascontiguousarray(queries.T, float)
    norms = np.linalg.norm(residuals, axis=1)
    query_norms = np.linalg.norm(weights, axis=0)
    active_queries, partial_scores = np.arange(len(queries)), np.zeros(
        is_eligible.shape
    )

    # Check for early termination each time the impacts halve, and after the last segment.
    boundaries = np.flatnonzero(arrays.run_start_mask(np.frexp(impacts)[1]))[
        1:
    ].tolist()
    for start, stop in zip([0, *boundaries], [*boundaries, len(impacts)]):
        for segment in range(start, stop):
            segment_rows = rows[offsets[segment] : offsets[segment + 1]]
            partial_scores[segment_rows] += (
                impacts[segment] * weights[dimensions[segment]]
            )
            residuals[segment_rows, dimensions[segment]] -= impacts[segment]
        # The second term covers floating-point error in the partial scores.
        max_error = np.outer(
            np.linalg.norm(residuals, axis=1) + 1e-9 * norms,
            query_norms[active_queries],
        )
        lower_bounds = np.where(is_eligible, partial_scores - max_error, -np.inf)
        threshold = (
            np.partition(lower_bounds, -k, axis=0)[-k] if len(matrix) >= k else -np.inf
        )
        is_candidate = is_eligible & (partial_scores + max_error >= threshold)
        is_active = (is_candidate.sum(0) > max(k, _RESCORE_FRACTION * len(matrix))) & (
            stop < len(impacts)
        )
        for column in np.flatnonzero(~is_active):
            yield active_queries[column], np.flatnonzero(is_candidate[:, column])
        if not is_active.any():
            return
        active_queries = active_queries[is_active]
        partial_scores, weights, is_eligible = (
            array.compress(is_active, axis=1)
            for array in (partial_scores, weights, is_eligible)
        )
