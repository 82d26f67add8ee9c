"""Event-time streaming aggregations: hourly bars, sliding windows and sessions.

A bar that arrives more than 48 hours after its event time is late and is excluded. Lateness is
computed from the bar's own timestamps. No watermark is used, as it would drop on-time bars that a
backlog delivers out of order. Instead, each micro-batch is aggregated separately and merged into
the affected date partitions, so results are independent of micro-batch boundaries and order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions.clock import (
    epoch_seconds_from_parts,
    epoch_seconds,
    floor_to_bucket,
    from_instant,
    moment,
)
from barmill.operators.bars import has_turnover, filter_valid_time_bars, turnover
from barmill.operators.rollup import intraday_rollups, merge_rollups
from barmill.schemas import DELIVERED_BAR, OHLCV
from barmill.session import materialize
from barmill.sources.partitioned import PartitionedTable
from barmill.streaming.job import StreamJob, for_each_update

ALLOWED_DELAY_HOURS = 48
SESSION_GAP_MINUTES = 30

HOURLY_BAR = {
    "isin": "string",
    "hour_start": "timestamp_ntz",
    **OHLCV,
    "bar_count": "bigint",
}

MARKET_ACTIVITY = {
    "currency": "string",
    "window_start": "timestamp_ntz",
    "bar_count": "bigint",
    "traded_volume": "bigint",
    "turnover": "double",
}

TRADING_SESSION = {
    "isin": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "bar_count": "bigint",
    "traded_volume": "bigint",
}

_BY_DATE = {"date": "date"}


class HourlyBarStream(StreamJob):
    """Maintains an hourly rollup per security and routes late bars to a separate sink."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = HOURLY_BAR | {"first_time": "int", "last_time": "int"} | _BY_DATE
        self._table = PartitionedTable(spark, f"{output_dir}/hours", schema, "date")

    def writers(self, bars_df: DataFrame) -> dict[str, DataStreamWriter]:
        late_df = (
            filter_valid_time_bars(bars_df).filter(_is_late()).select(*DELIVERED_BAR)
        )
        return {
            "hours": for_each_update(
                _filter_on_time_bars(bars_df.select(*DELIVERED_BAR)), self._store
            ),
            "late_bars": self._file_sink(late_df, "late_bars"),
        }

    def read(self) -> DataFrame:
        return self._table.read().select(*HOURLY_BAR)

    def late_bars(self) -> DataFrame:
        """Return the bars with a valid event time that exceeded the allowed lateness."""
        return self._read_file_sink("late_bars", DELIVERED_BAR)

    def _store(self, bars_df: DataFrame, batch_id: int) -> None:
        trade_date = F.col("trade_date")
        hour_start = moment(trade_date, floor_to_bucket(F.col("second"), 3600)).alias(
            "hour_start"
        )
        hourly_df = intraday_rollups(
            bars_df, ["isin", trade_date.alias("date"), hour_start]
        )
        keys = ["isin", "date", "hour_start"]
        self._table.merge(
            materialize(hourly_df),
            lambda existing_df, new_df: merge_rollups(
                existing_df.unionByName(new_df), keys
            ),
            f"batch-{batch_id}",
        )


class MarketActivityStream(StreamJob):
    """Maintains volume and turnover per currency in one-hour windows sliding every 15 minutes."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = MARKET_ACTIVITY | _BY_DATE
        self._table = PartitionedTable(spark, f"{output_dir}/activity", schema, "date")

    def writers(self, bars_df: DataFrame) -> dict[str, DataStreamWriter]:
        trades_df = _filter_on_time_bars(bars_df.filter(has_turnover())).select(
            F.coalesce("currency", F.lit("unknown")).alias("currency"),
            F.timestamp_seconds(_event_time_seconds()).alias("traded_at"),
            F.lit(1).alias("bar_count"),
            "traded_volume",
            turnover().alias("turnover"),
        )
        return {"activity": for_each_update(trades_df, self._store)}

    def read(self) -> DataFrame:
        return self._table.read().select(*MARKET_ACTIVITY)

    def _store(self, trades_df: DataFrame, batch_id: int) -> None:
        sums = [
            F.sum(name).alias(name)
            for name in ("bar_count", "traded_volume", "turnover")
        ]
        window_start = from_instant(F.col("window.start"))
        windowed_df = (
            trades_df.groupBy("currency", F.window("traded_at", "1 hour", "15 minutes"))
            .agg(*sums)
            .withColumns(
                {"window_start": window_start, "date": window_start.cast("date")}
            )
        )
        keys = ["currency", "window_start", "date"]
        self._table.merge(
            materialize(windowed_df.drop("window")),
            lambda existing_df, new_df: existing_df.unionByName(new_df)
            .groupBy(*keys)
            .agg(*sums),
            f"batch-{batch_id}",
        )


class TradingSessionStream(StreamJob):
    """Maintains trading sessions per security: consecutive bars at most 30 minutes apart.

    Spark's session windows emit a session only after it closes, which would take two days here, so
    the output table holds the state instead. Each micro-batch is pre-aggregated into one partial
    session per 30-minute bucket and merged with the stored sessions for the same dates. Sessions
    are split at midnight in storage and merged on read.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = TRADING_SESSION | _BY_DATE
        self._table = PartitionedTable(spark, f"{output_dir}/sessions", schema, "date")

    def writers(self, bars_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = _filter_on_time_bars(bars_df).selectExpr(
            "isin", "trade_date AS date", "second", "traded_volume"
        )
        return {"sessions": for_each_update(on_time_df, self._store)}

    def read(self) -> DataFrame:
        return _merge_sessions(self._table.read(), "isin")

    def _store(self, bars_df: DataFrame, batch_id: int) -> None:
        trade_date = F.col("date")
        sessions_df = bars_df.groupBy(
            "isin",
            trade_date,
            floor_to_bucket(F.col("second"), SESSION_GAP_MINUTES * 60),
        ).agg(
            moment(trade_date, F.min("second")).alias("session_start"),
            moment(trade_date, F.max("second")).alias("session_end"),
            F.count("*").alias("bar_count"),
            F.sum("traded_volume").alias("traded_volume"),
        )
        self._table.merge(
            materialize(sessions_df.select(*self._table.schema)),
            lambda existing_df, new_df: _merge_sessions(
                existing_df.unionByName(new_df), "isin", "date"
            ),
            f"batch-{batch_id}",
        )


def _merge_sessions(sessions_df: DataFrame, *keys: str) -> DataFrame:
    """Merge sessions within each group that overlap or are at most the session gap apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_cutoff = F.timestamp_add("MINUTE", F.lit(SESSION_GAP_MINUTES), prev_max_end)
    return (
        sessions_df.withColumn("after_gap", F.col("session_start") > gap_cutoff)
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("bar_count").alias("bar_count"),
            F.sum("traded_volume").alias("traded_volume"),
        )
        .drop("session")
    )


def _event_time_seconds() -> Column:
    return epoch_seconds_from_parts(F.col("trade_date"), F.col("second"))


def _is_late() -> Column:
    return (
        epoch_seconds(F.col("arrived_at")) - _event_time_seconds()
        > ALLOWED_DELAY_HOURS * 3600
    )


def _filter_on_time_bars(bars_df: DataFrame) -> DataFrame:
    return filter_valid_time_bars(bars_df).filter(~_is_late())
