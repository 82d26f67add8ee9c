"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family of bit masks (Pagh, "Locality-sensitive Hashing without False Negatives", 2016)
excludes any ``radius`` bits from at least one mask, so any two fingerprints within that Hamming
distance share a bucket. Fingerprints are deduplicated first. Oversized buckets are split again on
the bits their mask does not use, which bounds the bucket size without missing any pairs.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import arrays, frames
from barmill.operators.graph import with_connected_component

MAX_BUCKET_SIZE = 256

_CHUNK_SHINGLES = 2**16
_ALL_BITS = -1


def with_fingerprint(
    documents: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words get zero.
    """
    temp_col = frames.temp_column_name()
    words = F.col(temp_col)

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(F.get(words, start + i) for i in range(shingle_words)))
        )

    lowercased = F.translate(
        frames.null_to_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    simhash_udf = frames.chunked_udf(_compute_fingerprints, "bigint", _CHUNK_SHINGLES)
    return (
        documents.withColumn(
            temp_col, F.regexp_extract_all(lowercased, F.lit(r"\S+"), 0)
        )
        .withColumn("fingerprint", simhash_udf(hashes))
        .drop(temp_col)
    )


def near_duplicate_components(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is
    the smallest id in the connected component. Texts are not truncated, and texts with no words are
    matched like any others. Duplicate rows are preserved. Rows with a null id still connect other
    rows but never supply the component id, which is null if all ids in the component are null.
    Empty input returns no rows.
    """
    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    fingerprints = frames.store(
        with_fingerprint(texts, shingle_words=shingle_words).drop("text")
    )
    nodes, components = _find_components(fingerprints, F.col("doc_id"), radius)
    component_ids = frames.store(
        nodes.join(components, "root").select("fingerprint", "first")
    )
    return frames.with_lookup(
        fingerprints, F.col("fingerprint"), component_ids, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the ``near_duplicate_components``.

    The row with the smallest id is kept. Null ids sort last, ties are broken by a hash of the whole
    row, and identical rows are deduplicated. Texts are shuffled at most once, and only if there are
    identical rows or the hashes of the dropped rows are too many to broadcast.
    """
    row_key = frames.content_hash(F.to_json(F.struct("*")))
    precedence = F.struct(
        F.isnull(id_col), F.col(id_col).alias("id"), row_key.alias("row_key")
    )
    texts = documents.select(
        precedence.alias("precedence"), F.col(text_col).alias("text")
    )
    fingerprints = frames.store(
        with_fingerprint(texts, shingle_words=shingle_words).drop("text")
    )
    key_col = frames.temp_column_name()
    _, components = _find_components(fingerprints, F.col("precedence"), radius)
    keys_to_keep = components.select(F.col("first.row_key").alias(key_col))
    key_counts = frames.store(
        fingerprints.groupBy(F.col("precedence.row_key").alias(key_col)).count()
    )
    keys_to_drop = frames.store(
        key_counts.select(key_col).join(keys_to_keep, key_col, "left_anti")
    )
    keyed_docs = documents.withColumn(key_col, row_key)
    if not key_counts.filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    return keyed_docs.join(
        frames.broadcast_if_small(keys_to_drop, F.lit(96)), key_col, "left_anti"
    ).drop(key_col)


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build signed masks over ``free_bits`` such that any ``radius`` bits are unset in some mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector v
    contains the bits whose vectors are not orthogonal to v. For any ``radius`` vectors, some v is
    orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if free_bits & bit
    ]
    return [
        sum(
            bit
            for i, bit in enumerate(bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return every pair of ``fingerprint`` values within Hamming distance ``radius``.

    The input values must be distinct. A pair may be returned more than once.
    """
    # A bucket with at most `radius` free bits cannot be split, but holds at most 2**radius values.
    max_bucket = max(max_bucket, 2**radius)
    masks = [0]
    oversized = fingerprints.select("fingerprint", _bigint_literal(0).alias("mask"))
    pair_dfs = []
    while masks:
        entries = _refine_buckets(oversized, masks, radius)
        bucket_sizes = frames.store(
            entries.groupBy("mask", "bucket").count().filter("count > 1")
        )
        entries = frames.store(entries.join(bucket_sizes, ["mask", "bucket"]))
        is_oversized = F.col("count") > max_bucket
        pair_dfs.append(
            _find_pairs_within_buckets(entries.filter(~is_oversized), radius)
        )
        oversized = entries.filter(is_oversized)
        masks = bucket_sizes.filter(is_oversized).agg(F.collect_set("mask")).first()[0]
    return reduce(DataFrame.union, pair_dfs)


def _find_components(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``root`` per distinct fingerprint and the minimum sort key (``first``) per root."""
    nodes = frames.store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    nodes = frames.store(
        with_connected_component(
            nodes, "fingerprint", find_hamming_pairs(nodes, radius), "root"
        )
    )
    components = frames.store(nodes.groupBy("root").agg(F.min("first").alias("first")))
    return nodes.drop("first"), components


def _refine_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    child_masks = (
        F.array(
            *(
                _bigint_literal(mask | extra_bits)
                for extra_bits in build_covering_masks(_ALL_BITS & ~mask, radius)
            )
        )
        for mask in masks
    )
    children_by_mask = F.map_from_arrays(
        F.array(*map(_bigint_literal, masks)), F.array(*child_masks)
    )
    entries = entries.select(
        "fingerprint", F.explode(children_by_mask[F.col("mask")]).alias("mask")
    )
    # Deduplicate, since different parent masks can produce the same child mask.
    entries = entries.distinct() if len(masks) > 1 else entries
    return entries.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_pairs_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def is_match(other: Column) -> Column:
        fingerprint = F.col("one")
        return (other < fingerprint) & (
            F.bit_count(fingerprint.bitwiseXOR(other)) <= radius
        )

    return (
        entries.groupBy("mask", "bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode("members").alias("one"), "members")
        .select("one", F.explode(F.filter("members", is_match)).alias("other"))
    )


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _compute_fingerprints(hash_lists: pa.ListArray) -> pa.Array:
    hashes = hash_lists.flatten().to_numpy()
    counts = hash_lists.value_lengths().to_numpy()
    non_empty = np.flatnonzero(counts)
    starts = arrays.lengths_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)
