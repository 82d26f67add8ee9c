"""Deduplication state backed by a stream's own output table.

A watermark would evict old keys, and a state store without one would grow without bound. Instead,
each batch is checked against the stored output, reading only the date partitions it touches.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.calendar import is_in_dates
from barmill.operators import skew
from barmill.schemas import Schema
from barmill.session import materialize
from barmill.sources.partitioned import PartitionedTable


class SeenRecordLog:
    """An append-only table partitioned by date and ``batch``.

    Writes are idempotent: a replayed batch overwrites its own partitions. Files are sorted by the
    first key to enable data skipping on lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        day: str,
        keys: Sequence[str],
    ) -> None:
        self._day, self._keys = day, list(keys)
        self._table = PartitionedTable(
            spark, path, {**schema, "batch": "bigint"}, day, "batch"
        )

    def seen_before(self, df: DataFrame, batch: int) -> DataFrame:
        """Return a superset of the rows from earlier batches whose keys appear in ``df``.

        Stored rows are filtered at scan time, so a late row does not pull its entire date partition
        into a shuffle. This applies to the dates with the fewest new rows, as long as their keys
        fit within the broadcast limit; the other dates are filtered only by the first key's range.
        """
        sort_key = F.col(self._keys[0])
        date_counts, min_key, max_key = (
            df.groupBy(self._day)
            .agg(
                F.count("*").alias("rows"),
                F.min(sort_key).alias("low"),
                F.max(sort_key).alias("high"),
            )
            .agg(
                F.collect_list(F.struct("rows", self._day)), F.min("low"), F.max("high")
            )
            .first()
        )

        def read_prior_batches(days: set) -> DataFrame:
            return self._table.read(days).filter(
                (F.col("batch") < batch) & sort_key.between(min_key, max_key)
            )

        partition_names = self._table.partition_names()
        date_counts = {
            day: count
            for count, day in sorted(
                row for row in date_counts if str(row[1]) in partition_names
            )
        }
        cumulative_counts = zip(date_counts, accumulate(date_counts.values()))
        broadcast_dates = {
            day
            for day, total in cumulative_counts
            if total <= skew.max_broadcast_keys()
        }
        range_filtered_df = read_prior_batches(date_counts.keys() - broadcast_dates)
        if not broadcast_dates:
            return range_filtered_df
        broadcast_df = df.filter(is_in_dates(self._day, broadcast_dates))
        return materialize(
            skew.split_by_keys(
                read_prior_batches(broadcast_dates), broadcast_df, self._keys
            )[0]
        ).union(range_filtered_df)

    def append(
        self, df: DataFrame, batch: int, unless_in: DataFrame | None = None
    ) -> None:
        """Write a batch, excluding rows whose keys appear in ``unless_in``."""
        if unless_in is not None:
            df = df.join(unless_in, self._keys, "left_anti")
        self._table.replace(df.withColumn("batch", F.lit(batch)), sort_by=self._keys[0])

    def append_in_place(self, df: DataFrame, batch: int) -> None:
        """Write a batch without a shuffle. ``df`` should be evenly range-partitioned by date."""
        batch_df = df.withColumn("batch", F.lit(batch))
        self._table.replace(batch_df, sort_by=self._keys[0], rebalance=False)

    def read(self, days: set | None = None) -> DataFrame:
        """Read the given date partitions, or the whole table by default."""
        return self._table.read(days).drop("batch")
