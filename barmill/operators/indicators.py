"""Technical indicators over each security's daily history. Gaps between dates are ignored."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.prices import pct_change
from barmill.operators.histories import map_security_histories
from barmill.operators.rollup import daily_ohlcv, daily_volumes

_KEY_SCHEMA = {"isin": "string", "date": "date"}


def positive_close_days(bars: DataFrame) -> DataFrame:
    """Return the daily rollups with a positive closing price."""
    return daily_ohlcv(bars).where(F.col("closing_price") > 0)


def moving_average_bands(bars: DataFrame) -> DataFrame:
    """Compute 5- and 20-day SMAs, Bollinger Bands and the 20-day high and low of the close.

    The bands are two standard deviations either side of the 20-day SMA. Each value is null until
    its window is full.
    """
    close = F.col("closing_price")
    security_window = Window.partitionBy("isin").orderBy("date")

    def rolling(days: int, agg_expr: Column) -> Column:
        is_full = F.row_number().over(security_window) >= days
        return F.when(
            is_full,
            agg_expr.over(security_window.rowsBetween(1 - days, Window.currentRow)),
        )

    sma_20 = rolling(20, F.avg(close))
    band_offset = 2 * rolling(20, F.stddev_pop(close))
    return positive_close_days(bars).select(
        *_KEY_SCHEMA,
        close,
        rolling(5, F.avg(close)).alias("sma_5"),
        sma_20.alias("sma_20"),
        (sma_20 + band_offset).alias("upper_band"),
        (sma_20 - band_offset).alias("lower_band"),
        rolling(20, F.max(close)).alias("high_20"),
        rolling(20, F.min(close)).alias("low_20"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown on closes, with peak, trough and recovery dates.

    Ties resolve to the earliest date. A security with no drawdown gets 0 and null dates.
    """
    close = F.col("closing_price")
    day = F.col("date")
    worst = F.col("worst")
    security_window = Window.partitionBy("isin").orderBy(day)
    full_window = security_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = F.struct(
        pct_change(close, F.col("peak")).alias("pct"), day, "peak", "peak_date"
    )
    has_drawdown = worst["pct"] < 0
    is_recovered = has_drawdown & (day > worst["date"]) & (close >= worst["peak"])
    return (
        positive_close_days(bars)
        .withColumns(
            {
                "peak": F.max(close).over(security_window),
                "peak_date": F.min(F.struct(-close, day)).over(security_window)["date"],
            }
        )
        .withColumn("worst", F.min(drawdown).over(full_window))
        .groupBy("isin")
        .agg(
            F.min(worst["pct"]).alias("drawdown_pct"),
            F.min(F.when(has_drawdown, worst["peak_date"])).alias("peak_date"),
            F.min(F.when(has_drawdown, worst["date"])).alias("trough_date"),
            F.min(F.when(is_recovered, day)).alias("recovery_date"),
        )
    )


def volume_spikes(
    bars: DataFrame, multiplier: int = 3, lookback: int = 20, min_history: int = 5
) -> DataFrame:
    """Return the security-days whose volume exceeds ``multiplier`` times the trailing mean."""
    lookback_window = (
        Window.partitionBy("isin").orderBy("date").rowsBetween(-lookback, -1)
    )
    # Use zero-scale decimals to avoid rounding and overflow in the comparison.
    exact_volume = F.col("traded_volume").cast("decimal(20,0)")
    days = F.col("history_days")
    total = F.col("history_volume")
    mean_volume = total.cast("double") / days
    return (
        daily_volumes(bars)
        .withColumns(
            {
                "history_days": F.count("*").over(lookback_window),
                "history_volume": F.sum(exact_volume).over(lookback_window),
            }
        )
        .where(
            (days >= min_history)
            & (total > 0)
            & (exact_volume * days > total * multiplier)
        )
        .select(
            *_KEY_SCHEMA,
            "traded_volume",
            days,
            mean_volume.alias("mean_volume"),
            (F.col("traded_volume") / mean_volume).alias("ratio"),
        )
    )


def ema_macd(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close, the MACD and its signal line."""

    def compute_macd(pdf: pd.DataFrame) -> pd.DataFrame:
        for span in (12, 26):
            pdf[f"ema_{span}"] = _exponential_average(
                pdf, "closing_price", 2 / (span + 1)
            )
        pdf["macd"] = pdf["ema_12"] - pdf["ema_26"]
        pdf["signal"] = _exponential_average(pdf, "macd", 2 / (9 + 1))
        return pdf

    schema = _KEY_SCHEMA | dict.fromkeys(
        ["ema_12", "ema_26", "macd", "signal"], "double"
    )
    return map_security_histories(
        positive_close_days(bars).select(*_KEY_SCHEMA, "closing_price"),
        compute_macd,
        schema,
    )


def rsi_atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR).

    Output starts once ``period`` changes are available. Each average is seeded with the simple
    mean of the first ``period`` values.
    """
    security_window = Window.partitionBy("isin").orderBy("date")
    close = F.col("closing_price")
    low = F.col("min_price")
    high = F.col("max_price")
    previous_close = F.col("previous")
    row_num = F.row_number().over(security_window)
    change_exprs = {
        "gain": F.greatest(close - previous_close, F.lit(0.0)),
        "loss": F.greatest(previous_close - close, F.lit(0.0)),
        "range": F.greatest(
            high - low, F.abs(high - previous_close), F.abs(low - previous_close)
        ),
    }
    seeded_exprs = {
        name: F.when(row_num == period, F.avg(expr).over(security_window)).when(
            row_num > period, expr
        )
        for name, expr in change_exprs.items()
    }
    changes = (
        positive_close_days(bars)
        .withColumn("previous", F.lag(close).over(security_window))
        .where(previous_close.isNotNull())
        .withColumns(seeded_exprs)
        .select(*_KEY_SCHEMA, *change_exprs)
        .dropna()
    )

    def compute_rsi_atr(pdf: pd.DataFrame) -> pd.DataFrame:
        avg_gain, avg_loss, avg_true_range = (
            _exponential_average(pdf, name, 1 / period)
            for name in ("gain", "loss", "range")
        )
        return pdf.assign(
            rsi=100 * avg_gain / (avg_gain + avg_loss), atr=avg_true_range
        )

    return map_security_histories(
        changes, compute_rsi_atr, _KEY_SCHEMA | {"rsi": "double", "atr": "double"}
    )


def _exponential_average(pdf: pd.DataFrame, column: str, alpha: float) -> pd.Series:
    """Compute each security's EMA with smoothing factor ``alpha``, seeded with its first value."""
    by_security = pdf.groupby("security", sort=False)[column]
    return by_security.ewm(alpha=alpha, adjust=False).mean().droplevel("security")
