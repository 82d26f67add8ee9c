"""Skew-resistant joins, group aggregates and running totals.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which rules out a just-aggregated side, and it never splits a window. Group keys must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_GROUPS = 500_000
SALTS = 1024
ROWS_PER_TASK = 500_000


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough partitions to use every core and keep tasks within ``ROWS_PER_TASK`` rows.

    AQE sizes tasks by compressed bytes, which is a poor predictor of the memory needed for a sort
    or an aggregation with nearly one group per row.
    """
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast_rows: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Inner-join ``rows`` to a flat table with one row per group and its row count in ``size``.

    ``groups`` is measured and broadcast if it fits within ``max_broadcast_rows`` and
    ``MAX_BROADCAST_BYTES``. Otherwise only the hot keys are broadcast. With capacity for n groups,
    a key is hot if it has more than 1/n of the rows, so there are fewer than n of them. Their rows
    are never shuffled, and the remaining rows use a sort-merge join with no hot keys.
    """
    keys = list(keys)
    groups = materialize(groups)
    row_bytes = _estimate_row_bytes(groups)
    group_count, total_bytes, max_row_bytes, row_count = groups.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes)), F.max(row_bytes), F.sum(size)
    ).first()
    if group_count <= max_broadcast_rows and total_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(groups), keys)
    capacity = max(min(max_broadcast_rows, MAX_BROADCAST_BYTES // max_row_bytes), 1)
    hot_groups = F.broadcast(groups.filter(F.col(size) > row_count // capacity))
    merge_joined = rows.join(hot_groups, keys, "left_anti").join(
        groups.hint("merge"), keys
    )
    return rows.join(hot_groups, keys).unionByName(merge_joined)


def max_broadcast_keys() -> int:
    """Return the maximum number of key hashes that fit in a broadcast."""
    return MAX_BROADCAST_BYTES // 32


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``lookup`` and non-matches, without a shuffle.

    The lookup's key hashes are broadcast. If there are too many, every row is a possible match.
    """
    if lookup.count() > max_broadcast_keys():
        return rows, rows.limit(0)
    hashes = F.broadcast(lookup.select(F.xxhash64(*keys).alias("_hash")))
    hash_matches = F.xxhash64(*keys) == F.col("_hash")
    return rows.join(hashes, hash_matches, "left_semi"), rows.join(
        hashes, hash_matches, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but salted to avoid skew.

    Each aggregate pairs a function that can merge its own results (min, max or sum) with its input.
    ``salt_by`` is a column that varies within a group; its hash determines the salt.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(F.col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add each amount's running total (``<amount>_so_far``) and group total (``<amount>_total``).

    Rows are evenly range-partitioned regardless of group boundaries and summed per partition. A
    group that spans partitions is offset by the sums from its other partitions. At most two groups
    per partition need offsets, which bounds the broadcast. ``order`` must be unique within a group.
    """
    ranged = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so both passes must read the same materialized copy.
    ranged = materialize(ranged)
    segment_keys = ["_range", *keys]

    window = Window.partitionBy(*keys)
    preceding_window = window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy(*segment_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *segment_keys,
            F.count("*").over(window).alias("_pieces"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                (F.sum(name).over(window) - F.col(name)).alias(f"_{name}_rest")
                for name in amounts
            ),
        )
        .filter(F.col("_pieces") > 1)
    )

    segment_window = Window.partitionBy(*segment_keys).orderBy(*order)
    running = segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = [
        (F.sum(name).over(frame) + F.zeroifnull(f"_{name}_{offset}")).alias(
            f"{name}_{suffix}"
        )
        for name in amounts
        for frame, offset, suffix in (
            (running, "before", "so_far"),
            (unbounded, "rest", "total"),
        )
    ]
    return ranged.join(F.broadcast(offsets), segment_keys, "left").select(
        *rows.columns, *sums
    )


def value_at_rank(value: str, count: str, rank: Column) -> Column:
    """Return an aggregate for the value at a 1-based rank in a histogram with running totals."""
    return F.min(F.when(F.col(f"{count}_so_far") >= rank, F.col(value)))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an upper bound on in-memory row size: 16 bytes per column plus string lengths."""
    sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return sum(sizes, F.lit(16 * len(rows.columns)))
