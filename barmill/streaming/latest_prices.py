"""Streaming job that maintains the latest price of each security."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions.clock import moment
from barmill.operators.bars import filter_valid_time_bars
from barmill.session import materialize
from barmill.sources.partitioned import PartitionedTable
from barmill.streaming.job import StreamJob, for_each_update

LATEST_PRICE = {
    "isin": "string",
    "last_moment": "timestamp_ntz",
    "last_price": "double",
    "mnemonic": "string",
    "bars_seen": "bigint",
}

# Do not change these values: the partition layout of existing tables depends on them.
_BUCKETS = 16
BATCHES_PER_FOLD = 16


class LatestPriceStream(StreamJob):
    """Maintains one row per security, based on its latest bar.

    A correction of that bar replaces it; an older, late-arriving bar does not. Each batch writes
    only the updated securities to the next slot in a ring buffer of change partitions. When the
    buffer is full, it is compacted into the main table. Reads merge both tables, taking the row
    with the highest ``bars_seen`` for each security.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table, self._changes = (
            PartitionedTable(
                spark,
                f"{folder}/{name}",
                LATEST_PRICE | {partition_col: "int"},
                partition_col,
            )
            for name, partition_col in (("prices", "bucket"), ("changes", "slot"))
        )

    def writers(self, bars: DataFrame) -> dict[str, DataStreamWriter]:
        latest_bar = F.max(
            F.struct("trade_date", "second", "arrived_at", "start_price", "mnemonic")
        )
        prices = (
            filter_valid_time_bars(bars)
            .groupBy("isin")
            .agg(
                moment(latest_bar["trade_date"], latest_bar["second"]).alias(
                    "last_moment"
                ),
                latest_bar["start_price"].alias("last_price"),
                latest_bar["mnemonic"].alias("mnemonic"),
                F.count("*").alias("bars_seen"),
            )
        )
        return {"prices": for_each_update(prices, self._store)}

    def read(self) -> DataFrame:
        return _get_latest_prices(self._table.read(), self._changes.read())

    def _store(self, prices: DataFrame, batch: int) -> None:
        slot = batch % BATCHES_PER_FOLD
        if batch and not slot:
            bucket = F.pmod(F.hash("isin"), F.lit(_BUCKETS))
            self._table.merge(
                self._changes.read().withColumn("bucket", bucket),
                lambda existing, updates: _get_latest_prices(
                    existing, updates
                ).withColumn("bucket", bucket),
                f"batch-{batch}",
            )
        self._changes.replace(materialize(prices).withColumn("slot", F.lit(slot)))


def _get_latest_prices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    versions = existing.select(*LATEST_PRICE).union(updates.select(*LATEST_PRICE))
    latest_version = F.max_by(F.struct(*LATEST_PRICE), "bars_seen").alias("newest")
    return versions.groupBy("isin").agg(latest_version).select("newest.*")
