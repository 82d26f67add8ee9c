"""Intraday metrics computed from bars with a valid time.

Each operator first aggregates the bars to at most one row per security and second. Window sizes
are therefore bounded by the time range, regardless of how many bars a security has.
"""

import math
from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds_from_parts,
    floor_to_bucket,
    moment,
)
from barmill.operators.bars import filter_valid_time_bars
from barmill.operators.rollup import merge_ordered_rollups, intraday_rollups
from barmill.operators.skew import get_partition_count
from barmill.schemas import OHLCV, SECURITY_DAY_KEYS


def resample(bars: DataFrame, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Resample bars into OHLCV buckets of each width in minutes, aligned to midnight.

    The bars are counted to choose a partition count, then shuffled once by security and by a time
    span equal to the least common multiple of the widths. Each partition aggregates them into the
    finest buckets and merges those into the wider ones.
    """
    finest_bucket = floor_to_bucket(F.col("second"), math.gcd(*widths) * 60).alias(
        "start"
    )
    span = floor_to_bucket(
        F.col("second"), min(math.lcm(*widths) * 60, SECONDS_PER_DAY)
    )
    bucket = floor_to_bucket(F.col("start"), F.col("width_minutes") * 60).alias(
        "bucket"
    )
    keys = [*SECURITY_DAY_KEYS, "span"]
    num_partitions = get_partition_count(bars.sparkSession, bars.count())
    repartitioned = (
        filter_valid_time_bars(bars)
        .withColumn("span", span)
        .repartition(num_partitions, *keys)
    )
    partials = intraday_rollups(repartitioned, [*keys, finest_bucket]).withColumn(
        "width_minutes", F.explode(F.lit(sorted(set(widths))))
    )
    return merge_ordered_rollups(
        partials, [*keys, "width_minutes", bucket], "start"
    ).select(
        "isin",
        "width_minutes",
        moment(F.col("trade_date"), F.col("bucket")).alias("bucket_start"),
        *OHLCV,
        "bar_count",
    )


def vwap_twap(bars: DataFrame) -> DataFrame:
    """Compute each security-day's VWAP and TWAP from positive start prices.

    For TWAP, each timestamp's highest price is weighted by the time until the next timestamp. The
    day's last price is weighted by one minute.
    """
    price = F.col("start_price")
    volume = F.when(F.col("traded_volume") > 0, F.col("traded_volume"))
    next_second = F.lead("second").over(
        Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("second")
    )
    return (
        filter_valid_time_bars(bars)
        .filter(price > 0)
        .groupBy(*SECURITY_DAY_KEYS, "second")
        .agg(
            F.max(price).alias("price"),
            F.sum(price * volume).alias("turnover"),
            F.sum(volume).alias("volume"),
        )
        .withColumn("held", F.coalesce(next_second - F.col("second"), F.lit(60)))
        .groupBy("isin", F.col("trade_date").alias("date"))
        .agg(
            (F.sum("turnover") / F.sum("volume")).alias("vwap"),
            (F.sum(F.col("price") * F.col("held")) / F.sum("held")).alias("twap"),
        )
    )


def price_grid(
    bars: DataFrame,
    start_time: time = time(7),
    end_time: time = time(15, 30),
    step_minutes: int = 15,
) -> DataFrame:
    """Return the as-of price and its age at every grid time, for each day a security traded.

    Prices are forward-filled, including across days. Only the last bar at or before each grid point
    is kept. It is exploded over the points up to the next such bar, avoiding a join with the grid.
    """
    start, end = (
        t.hour * 3600 + t.minute * 60 + t.second for t in (start_time, end_time)
    )
    step = step_minutes * 60
    num_points = (end - start) // step + 1
    day, point = F.col("trade_date"), F.col("point")

    # Index of the first grid point at or after the bar, or num_points for a bar after the grid.
    steps_from_start = F.ceil((F.col("second") - start) / step)
    effective_from = F.least(F.greatest(steps_from_start, F.lit(0)), F.lit(num_points))
    tick = F.struct(
        epoch_seconds_from_parts(day, F.col("second")).alias("at"), "start_price"
    )
    ticks = (
        filter_valid_time_bars(bars)
        .groupBy(*SECURITY_DAY_KEYS, effective_from.alias("known_from"))
        .agg(F.max(tick).alias("tick"))
    )

    security_window = Window.partitionBy("isin").orderBy(day, "known_from")
    is_day_start, is_day_end = (
        ~day.eqNullSafe(shift(day).over(security_window)) for shift in (F.lag, F.lead)
    )
    intervals = ticks.withColumns(
        {
            "earlier_tick": F.lag("tick").over(security_window),
            "first_point": F.when(is_day_start, 0).otherwise(F.col("known_from")),
            "end_point": F.when(is_day_end, num_points).otherwise(
                F.lead("known_from").over(security_window)
            ),
        }
    )

    as_of_tick = F.when(point >= F.col("known_from"), F.col("tick")).otherwise(
        F.col("earlier_tick")
    )
    grid_second = point * step + start
    return (
        intervals.filter(F.col("first_point") < F.col("end_point"))
        .withColumn(
            "point", F.explode(F.sequence("first_point", F.col("end_point") - 1))
        )
        .select(
            "isin",
            moment(day, grid_second).alias("grid_time"),
            as_of_tick["start_price"].alias("price"),
            (epoch_seconds_from_parts(day, grid_second) - as_of_tick["at"]).alias(
                "age_seconds"
            ),
        )
    )


def running_day_totals(bars: DataFrame) -> DataFrame:
    """Compute each security-day's running low, high and volume at every traded timestamp.

    ``volume_30m`` is the portion of that volume that is less than 30 minutes old.
    """
    day_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("second")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums is linear.
    lagged_window = day_window.rangeBetween(Window.unboundedPreceding, -30 * 60)
    volume = F.sum("volume")
    return (
        filter_valid_time_bars(bars)
        .groupBy(*SECURITY_DAY_KEYS, "second")
        .agg(
            F.min("min_price").alias("low"),
            F.max("max_price").alias("high"),
            F.sum("traded_volume").alias("volume"),
        )
        .select(
            "isin",
            moment(F.col("trade_date"), F.col("second")).alias("moment"),
            F.min("low").over(running_window).alias("low_so_far"),
            F.max("high").over(running_window).alias("high_so_far"),
            volume.over(running_window).alias("volume_so_far"),
            (
                volume.over(running_window) - F.zeroifnull(volume.over(lagged_window))
            ).alias("volume_30m"),
        )
    )


def volume_profile(bars: DataFrame) -> DataFrame:
    """Compute each security's distribution of positive volume by half-hour slot, over all dates."""
    start = F.col("start")
    volume = F.col("traded_volume")
    slot_window = Window.partitionBy("isin").orderBy(start)
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_volume = F.sum(volume).over(full_window)
    label = F.format_string(
        "%02d:%02d", F.floor(start / 3600), F.floor(start % 3600 / 60)
    )
    return (
        filter_valid_time_bars(bars)
        .filter(volume > 0)
        .groupBy("isin", floor_to_bucket(F.col("second"), 30 * 60).alias("start"))
        .agg(
            F.sum(volume).alias("traded_volume"),
            F.count_distinct("trade_date").alias("days"),
        )
        .select(
            "isin",
            label.alias("slot"),
            volume,
            "days",
            (volume / total_volume).alias("share"),
            (F.sum(volume).over(slot_window) / total_volume).alias("cumulative_share"),
        )
    )


def realized_volatility(bars: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Compute each security-day's root sum of squared log returns between non-empty buckets."""
    bucket = floor_to_bucket(F.col("second"), bucket_minutes * 60).alias("bucket")
    valid_bars = filter_valid_time_bars(bars).filter(F.col("start_price") > 0)
    previous_close = F.lag("closing_price").over(
        Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("bucket")
    )
    log_return = F.col("move")
    return (
        intraday_rollups(valid_bars, [*SECURITY_DAY_KEYS, bucket])
        .withColumn("move", F.log(F.col("closing_price") / previous_close))
        .filter(log_return.isNotNull())
        .groupBy("isin", F.col("trade_date").alias("date"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )
