"""Streaming deduplication jobs that emit each key once, regardless of how late duplicates are."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill import workdays
from barmill.errors import StreamOrderError
from barmill.functions.calendar import is_in_dates, previous_workday
from barmill.functions.prices import pct_change
from barmill.operators.bars import filter_complete_bars
from barmill.operators.skew import join_groups, get_partition_count
from barmill.schemas import CORE_BAR, DELIVERED_BAR, SECURITY_DAY_KEYS
from barmill.session import materialize
from barmill.sources.partitioned import distinct_values
from barmill.streaming.job import StreamJob, for_each_update
from barmill.streaming.sightings import SeenRecordLog

MOVE_ALERT = {
    "isin": "string",
    "trade_date": "date",
    "bar_time": "string",
    "start_price": "double",
    "base_price": "double",
    "move_pct": "double",
    "arrived_at": "timestamp_ntz",
}

_ALERT_ORDER = ["arrived_at", "bar_time", "start_price"]


class DistinctBarStream(StreamJob):
    """Deduplicates complete bars, keeping the earliest arrival time of each.

    Corrections have different values, so they are retained. If a later batch contains a duplicate
    with an earlier arrival time, that time is stored separately and merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._log, self._earlier = (
            SeenRecordLog(
                spark, f"{folder}/{name}", DELIVERED_BAR, "trade_date", CORE_BAR
            )
            for name in ("bars", "earlier_arrivals")
        )

    def writers(self, bars: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "bars": for_each_update(
                filter_complete_bars(bars).select(*DELIVERED_BAR), self._store
            )
        }

    def read(self) -> DataFrame:
        earlier_arrivals = (
            self._earlier.read()
            .groupBy(*CORE_BAR)
            .agg(F.min("arrived_at").alias("earlier"))
        )
        bars = self._log.read().join(earlier_arrivals, list(CORE_BAR), "left")
        return bars.select(
            *CORE_BAR, F.least("arrived_at", "earlier").alias("arrived_at")
        )

    def _store(self, bars: DataFrame, batch: int) -> None:
        """Append new bars, using one range shuffle for both deduplication and the write."""
        min_arrived_at = F.min("arrived_at").alias("arrived_at")
        row_count, earliest_arrival = bars.agg(
            F.count("*"), min_arrived_at.cast("string")
        ).first()
        seen_bars = self._log.seen_before(bars, batch).drop("batch")

        later_seen_bars = seen_bars.filter(
            F.col("arrived_at") > F.lit(earliest_arrival).cast("timestamp_ntz")
        )
        if not later_seen_bars.isEmpty():
            first_arrivals = bars.groupBy(*CORE_BAR).agg(min_arrived_at)
            earlier_arrivals = _filter_earlier_than_seen(
                first_arrivals, later_seen_bars, list(CORE_BAR), ["arrived_at"]
            )
            self._earlier.append(earlier_arrivals, batch)

        num_partitions = get_partition_count(self.spark, row_count + seen_bars.count())
        new_bars = (
            bars.withColumn("stored", F.lit(False))
            .unionByName(seen_bars.withColumn("stored", F.lit(True)))
            .repartitionByRange(
                num_partitions, "trade_date", "isin", "bar_time", "traded_volume"
            )
            .groupBy(*CORE_BAR)
            .agg(min_arrived_at, F.bool_or("stored").alias("stored"))
            .filter("NOT stored")
        )
        self._log.append_in_place(new_bars, batch)


class MoveAlertStream(StreamJob):
    """Stores one alert per security-day, for the first-arriving bar to reach the move threshold.

    The base price is the previous workday's open; no alert is raised unless it is positive. It is
    read from the Parquet table at ``opens_path``, which has one row of ``isin``, ``date`` and
    ``opening_price`` per security-day. Every batch reloads the table, so rows can be added while
    the stream is running.

    Alerts are immutable. A batch raises ``StreamOrderError`` if it contains a bar that would
    supersede an alert already emitted. This cannot happen when batches are in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        opens_path: str,
        threshold_pct: float = 5.0,
    ) -> None:
        super().__init__(spark, folder)
        self._opens_path = opens_path
        self._threshold_pct = threshold_pct
        self._log = SeenRecordLog(
            spark, f"{folder}/alerts", MOVE_ALERT, "trade_date", SECURITY_DAY_KEYS
        )

    def writers(self, bars: DataFrame) -> dict[str, DataStreamWriter]:
        prices = filter_complete_bars(bars).select(
            *SECURITY_DAY_KEYS, "bar_time", "start_price", "arrived_at"
        )
        return {"alerts": for_each_update(prices, self._store)}

    def read(self) -> DataFrame:
        return self._log.read()

    def _store(self, prices: DataFrame, batch: int) -> None:
        def meets_threshold(price_col: str) -> Column:
            return (
                F.abs(pct_change(F.col(price_col), F.col("base_price")))
                >= self._threshold_pct
            )

        trade_dates = distinct_values(prices, "trade_date")
        base_prices = (
            self.spark.read.schema("isin string, opening_price double, date date")
            .parquet(self._opens_path)
            .filter(
                is_in_dates("date", workdays.with_previous_workdays(trade_dates))
                & (F.col("opening_price") > 0)
            )
            .withColumnsRenamed({"date": "base_date", "opening_price": "base_price"})
        )
        # Few security-days have a qualifying bar, so prefilter on their min and max prices.
        alert_days = (
            prices.groupBy(*SECURITY_DAY_KEYS)
            .agg(
                F.min("start_price").alias("low"),
                F.max("start_price").alias("high"),
                F.count("*").alias("bars"),
            )
            .withColumn("base_date", previous_workday(F.col("trade_date")))
            .join(base_prices, ["isin", "base_date"])
            .filter(meets_threshold("low") | meets_threshold("high"))
            .select(*SECURITY_DAY_KEYS, "base_price", "bars")
        )
        alerts = materialize(
            join_groups(prices, alert_days, SECURITY_DAY_KEYS, size="bars")
            .filter(meets_threshold("start_price"))
            .groupBy(*SECURITY_DAY_KEYS, "base_price")
            .agg(F.min(F.struct(*_ALERT_ORDER)).alias("first"))
            .select(*SECURITY_DAY_KEYS, "base_price", "first.*")
            .withColumn(
                "move_pct", pct_change(F.col("start_price"), F.col("base_price"))
            )
        )
        seen_alerts = self._log.seen_before(alerts, batch)
        if missed_alert := _filter_earlier_than_seen(
            alerts, seen_alerts, list(SECURITY_DAY_KEYS), _ALERT_ORDER
        ).first():
            raise StreamOrderError(
                f"the alert for {missed_alert.isin} on {missed_alert.trade_date} was sent before its bar that "
                f"arrived at {missed_alert.arrived_at} was read; cut the batches by arrival"
            )
        self._log.append(alerts, batch, unless_in=seen_alerts)


def _filter_earlier_than_seen(
    df: DataFrame, seen_df: DataFrame, join_keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the rows that sort before the previously seen row with the same keys."""
    seen_sort_keys = seen_df.select(*join_keys, F.struct(*order_cols).alias("rival"))
    return (
        df.join(seen_sort_keys, join_keys)
        .filter(F.struct(*order_cols) < F.col("rival"))
        .drop("rival")
    )
