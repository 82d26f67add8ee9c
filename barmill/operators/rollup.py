"""OHLCV (open, high, low, close, volume) aggregation of bars.

Open and close are the start prices of the first and last bar, ordered by time and then by price so
that the result is independent of row order. Rollups retain those two times, which allows partial
rollups to be merged without rescanning the bars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.ticks import pack_tick, tick, unpack_tick
from barmill.operators.bars import filter_complete_bars
from barmill.operators.skew import join_groups
from barmill.schemas import SECURITY_DAY_KEYS


def daily_ohlcv(bars: DataFrame, **sums: Column) -> DataFrame:
    """Aggregate complete bars into unrounded OHLCV per security-day, comparing times as strings.

    ``sums`` are additional per-bar expressions to sum in the same pass.
    """
    partials = partial_rollups(bars, SECURITY_DAY_KEYS, **sums).withColumnRenamed(
        "trade_date", "date"
    )
    return merge_rollups(
        partials, ["isin", "date"], *(F.sum(name).alias(name) for name in sums)
    )


def partial_rollups(bars: DataFrame, keys: Sequence[str], **sums: Column) -> DataFrame:
    """Pre-aggregate each group's complete bars into partial rollups without sorting.

    Bars with a packable tick share one partial rollup. Each unpackable tick, such as one at
    ``9:05`` or with a negative price, gets its own, so the merged result is exact for any input.
    """
    packed = F.col("packed")
    unpackable_tick = F.when(packed.isNull(), tick("bar_time", "start_price"))
    return (
        filter_complete_bars(bars)
        .withColumn("packed", pack_tick(F.col("bar_time"), F.col("start_price")))
        .groupBy(*keys, unpackable_tick.alias("odd"))
        .agg(
            F.min(packed).alias("first"),
            F.max(packed).alias("last"),
            *_range_and_volume_aggregates(F.count("*")),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
        .withColumns(
            {
                col: F.coalesce("odd", unpack_tick(F.col(col)))
                for col in ("first", "last")
            }
        )
        .withColumns(
            {
                "opening_price": F.col("first.price"),
                "closing_price": F.col("last.price"),
                "first_time": F.col("first.time"),
                "last_time": F.col("last.time"),
            }
        )
        .drop("odd", "first", "last")
    )


def intraday_rollups(timed_bars: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate one day's bars into OHLCV per group, ordering by ``second``. Supports streaming."""
    bar_tick = tick("second", "start_price")
    return timed_bars.groupBy(*keys).agg(
        *_rollup_aggregates(bar_tick, bar_tick, F.count("*"))
    )


def merge_rollups(
    partials: DataFrame, keys: Sequence[Column | str], *extra: Column
) -> DataFrame:
    """Merge partial rollups into one per group; ``extra`` are additional aggregate expressions."""
    first = tick("first_time", "opening_price")
    last = tick("last_time", "closing_price")
    return partials.groupBy(*keys).agg(
        *_rollup_aggregates(first, last, F.sum("bar_count")), *extra
    )


def merge_ordered_rollups(
    partials: DataFrame, keys: Sequence[Column | str], order_col: str, *extra: Column
) -> DataFrame:
    """Merge consecutive rollups without sorting. ``order_col`` must be unique within a group."""
    return partials.groupBy(*keys).agg(
        F.min_by("opening_price", order_col).alias("opening_price"),
        F.max_by("closing_price", order_col).alias("closing_price"),
        *_range_and_volume_aggregates(F.sum("bar_count")),
        *extra,
    )


def daily_volumes(bars: DataFrame) -> DataFrame:
    """Return the total volume and count of complete bars per security-day."""
    return (
        filter_complete_bars(bars)
        .groupBy("isin", F.col("trade_date").alias("date"))
        .agg(
            F.sum("traded_volume").alias("traded_volume"),
            F.count("*").alias("bar_count"),
        )
    )


def with_open_close(bars: DataFrame) -> DataFrame:
    """Join each complete bar to the opening and closing price of its security-day."""
    prices = ["opening_price", "closing_price"]
    daily = daily_ohlcv(bars).select(
        "isin", F.col("date").alias("trade_date"), *prices, "bar_count"
    )
    joined = join_groups(
        filter_complete_bars(bars), daily, SECURITY_DAY_KEYS, size="bar_count"
    )
    return joined.select(*bars.columns, *prices)


def _rollup_aggregates(
    first_tick: Column, last_tick: Column, bar_count: Column
) -> list[Column]:
    opening = F.min(first_tick)
    closing = F.max(last_tick)
    return [
        opening["price"].alias("opening_price"),
        closing["price"].alias("closing_price"),
        *_range_and_volume_aggregates(bar_count),
        opening["time"].alias("first_time"),
        closing["time"].alias("last_time"),
    ]


def _range_and_volume_aggregates(bar_count: Column) -> list[Column]:
    return [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("traded_volume").alias("traded_volume"),
        bar_count.alias("bar_count"),
    ]
