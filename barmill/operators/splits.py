"""Stock split adjustment. The feed does not report splits, so they are inferred from prices."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.prices import pct_change, round_cents
from barmill.operators.reports import previous_workday_open
from barmill.operators.rollup import daily_ohlcv
from barmill.schemas import REPORT

# Common split ratios (new shares per old share). Their reciprocals are the reverse splits.
SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0, 15.0, 20.0, 25.0, 50.0, 100.0)

# Maximum log difference between a price jump and its ratio, to allow for same-day market moves.
SPLIT_RATIO_TOLERANCE = 0.15

# With fewer prices than this, a day's typical price can itself be an outlier.
_MIN_PRICE_COUNT = 3


def split_adjusted_history(bars: DataFrame) -> DataFrame:
    """Build the daily report back-adjusted for splits, so they cause no jump in ``pct``.

    A split is a persistent shift in the typical daily price by a common ratio. ``split_ratio`` is
    that ratio on the first day after the split, otherwise null. Earlier prices are divided by
    ``adjustment_factor``, the product of all later ratios, and volumes are multiplied by it.
    Prices are not rounded. A real 50% day-over-day drop is indistinguishable from a split.
    """
    price = F.col("start_price")
    daily = daily_ohlcv(bars, prices=(price > 0).cast("int"), log_prices=F.log(price))
    window = Window.partitionBy("isin").orderBy("date")
    smoothed_price = F.col("level")
    factor = F.col("adjustment_factor")
    cum_ratio = F.product(F.coalesce("split_ratio", F.lit(1.0)))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjusted_cols = {
        name: F.col(name) / factor
        for name in ("opening_price", "closing_price", "min_price", "max_price")
    }
    volume = F.col("traded_volume")
    adjusted_cols["traded_volume"] = F.when(factor == 1, volume).otherwise(
        F.rint(volume * factor).try_cast("bigint")
    )
    return (
        # Repartition by security so that all windows share a single shuffle.
        daily.repartition("isin")
        .withColumn("typical", _typical_price())
        .withColumn("level", _rolling_median_price())
        .withColumn("step", _adjacent_day_value(F.lag, "level") / smoothed_price)
        .withColumn("split_ratio", _match_split_ratio(F.col("step")))
        .withColumn(
            "adjustment_factor", cum_ratio.over(full_window) / cum_ratio.over(window)
        )
        .withColumns(adjusted_cols)
        .withColumn(
            "pct",
            round_cents(pct_change(F.col("opening_price"), previous_workday_open())),
        )
        .select(*REPORT, "split_ratio", "adjustment_factor")
    )


def _typical_price() -> Column:
    """Return the median of a day's open, close and geometric mean; null if no price is positive."""
    geometric_mean = F.exp(F.try_divide("log_prices", "prices"))
    opening, closing = (
        F.when(F.col(name) > 0, F.col(name)).otherwise(geometric_mean)
        for name in ("opening_price", "closing_price")
    )
    return _median_of_three(opening, closing, geometric_mean)


def _rolling_median_price() -> Column:
    """Return the centred 3-day median of typical prices, removing spikes but keeping level shifts.

    The first and last day use their own typical price, or null below ``_MIN_PRICE_COUNT`` prices.
    """
    current = F.col("typical")
    lag = _adjacent_day_value(F.lag, "typical")
    lead = _adjacent_day_value(F.lead, "typical")
    is_interior = lag.isNotNull() & lead.isNotNull()
    is_valid = F.col("prices") >= _MIN_PRICE_COUNT
    return F.when(is_interior, _median_of_three(lag, current, lead)).when(
        is_valid, current
    )


def _adjacent_day_value(shift_fn: Callable[[str], Column], column: str) -> Column:
    """Return ``column`` from the security's previous or next day that has a positive price."""
    return shift_fn(column).over(
        Window.partitionBy("isin", F.isnull("typical")).orderBy("date")
    )


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    return F.greatest(F.least(first, second), F.least(F.greatest(first, second), third))


def _match_split_ratio(step: Column) -> Column:
    """Return the split ratio matching ``step`` (previous price / current price), or null."""
    jump = F.abs(F.log(step))
    nearest = F.least(
        *(
            F.struct(
                F.abs(jump - F.log(F.lit(ratio))).alias("miss"),
                F.lit(ratio).alias("ratio"),
            )
            for ratio in SPLIT_RATIOS
        )
    )
    # Small ratios resemble ordinary market moves, so they need a tighter tolerance.
    is_match = nearest["miss"] <= F.least(jump, F.lit(1.0)) * SPLIT_RATIO_TOLERANCE
    return F.when(
        is_match, F.when(step > 1, nearest["ratio"]).otherwise(1 / nearest["ratio"])
    )
