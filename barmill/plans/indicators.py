"""Technical indicators computed from each security's daily OHLCV data."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import indicators
from barmill.plans.reports import DAILY_OHLCV_SQL
from barmill.sources.tables import minute_bars

PRICED_DAYS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY isin ORDER BY date) AS n
    FROM ({DAILY_OHLCV_SQL}) WHERE closing_price > 0)"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger Bands and rolling highs and lows of the daily close."""
    return indicators.moving_average_bands(minute_bars(spark, data_dir))


MOVING_AVERAGE_BANDS_SQL = f"""
WITH windows AS (
    SELECT isin, date, closing_price,
        if(n >= 5, list(closing_price) OVER (history ROWS 4 PRECEDING), NULL) AS last_5,
        if(n >= 20, list(closing_price) OVER (history ROWS 19 PRECEDING), NULL) AS last_20
    FROM {PRICED_DAYS_SQL} WINDOW history AS (PARTITION BY isin ORDER BY date)
)
SELECT isin, date, closing_price, list_avg(last_5) AS sma_5, list_avg(last_20) AS sma_20,
    sma_20 + 2 * list_stddev_pop(last_20) AS upper_band,
    sma_20 - 2 * list_stddev_pop(last_20) AS lower_band,
    list_max(last_20) AS high_20, list_min(last_20) AS low_20
FROM windows"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown and recovery date from closing prices."""
    return indicators.max_drawdown(minute_bars(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH closes AS {PRICED_DAYS_SQL},
peaks AS (SELECT *, max(closing_price) OVER (PARTITION BY isin ORDER BY date) AS peak FROM closes),
troughs AS (
    SELECT isin, date, peak, (closing_price - peak) / peak * 100 AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY fall, date) = 1
)
SELECT isin, fall AS drawdown_pct, if(fall < 0, troughs.date, NULL) AS trough_date,
    min(closes.date) FILTER (fall < 0 AND closing_price = peak) AS peak_date,
    min(closes.date) FILTER (fall < 0 AND closing_price >= peak AND closes.date > troughs.date)
        AS recovery_date
FROM troughs JOIN closes USING (isin) GROUP BY isin, fall, troughs.date"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a security's volume exceeded three times its trailing average."""
    return indicators.volume_spikes(minute_bars(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
SELECT isin, date, traded_volume, count(*) OVER recent AS history_days,
    avg(traded_volume) OVER recent AS mean_volume, traded_volume / mean_volume AS ratio
FROM ({DAILY_OHLCV_SQL})
WINDOW recent AS (PARTITION BY isin ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY history_days >= 5 AND mean_volume > 0
    AND traded_volume::HUGEINT * history_days > 3 * sum(traded_volume) OVER recent"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the daily close, the MACD and its signal line."""
    return indicators.ema_macd(minute_bars(spark, data_dir))


EMA_MACD_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED {PRICED_DAYS_SQL},
steps(isin, date, n, ema_12, ema_26, signal) AS (
    SELECT isin, date, n, closing_price, closing_price, 0::DOUBLE FROM closes WHERE n = 1
    UNION ALL
    SELECT closes.isin, closes.date, closes.n,
        ema_12 + (closing_price - ema_12) * 2 / 13 AS fast,
        ema_26 + (closing_price - ema_26) * 2 / 27 AS slow,
        signal + (fast - slow - signal) * 2 / 10
    FROM steps JOIN closes ON closes.isin = steps.isin AND closes.n = steps.n + 1
)
SELECT isin, date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM steps"""


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's 14-day relative strength index and average true range."""
    return indicators.rsi_atr(minute_bars(spark, data_dir))


RSI_ATR_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT isin, date, n, lag(closing_price) OVER (PARTITION BY isin ORDER BY date) AS earlier,
        greatest(closing_price - earlier, 0) AS up, greatest(earlier - closing_price, 0) AS down,
        greatest(max_price - min_price, abs(max_price - earlier), abs(min_price - earlier)) AS span
    FROM {PRICED_DAYS_SQL}
), steps(isin, date, n, gain, loss, atr) AS (
    SELECT isin, max(date), max(n), avg(up), avg(down), avg(span)
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY isin HAVING max(n) = 15
    UNION ALL
    SELECT moves.isin, moves.date, moves.n,
        (13 * gain + up) / 14, (13 * loss + down) / 14, (13 * atr + span) / 14
    FROM steps JOIN moves ON moves.isin = steps.isin AND moves.n = steps.n + 1
)
SELECT isin, date, 100 * gain / nullif(gain + loss, 0) AS rsi, atr FROM steps"""
