"""Intraday price and volume metrics."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import intraday
from barmill.plans.definitions import TIMED_BARS_SQL, ohlcv_sql
from barmill.sources.tables import minute_bars


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-, 15- and 60-minute intervals."""
    return intraday.resample(minute_bars(spark, data_dir))


RESAMPLE_BARS_SQL = f"""
SELECT isin, width_minutes, time_bucket(to_minutes(width_minutes), moment) AS bucket_start,
    {ohlcv_sql("moment")}, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM {TIMED_BARS_SQL}) GROUP BY ALL"""


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted and time-weighted average price per security and day."""
    return intraday.vwap_twap(minute_bars(spark, data_dir))


DAILY_VWAP_TWAP_SQL = f"""
WITH priced AS (SELECT * FROM {TIMED_BARS_SQL} WHERE start_price > 0),
by_volume AS (
    SELECT isin, trade_date, sum(start_price * traded_volume) / sum(traded_volume) AS vwap
    FROM priced WHERE traded_volume > 0 GROUP BY ALL
), moments AS (
    SELECT isin, trade_date, max(start_price) AS price, coalesce(date_diff('second', moment,
        lead(moment) OVER (PARTITION BY isin, trade_date ORDER BY moment)), 60) AS held
    FROM priced GROUP BY isin, trade_date, moment
)
SELECT isin, trade_date AS date, vwap, sum(price * held) / sum(held) AS twap
FROM moments LEFT JOIN by_volume USING (isin, trade_date) GROUP BY ALL"""


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's price onto a 15-minute grid from 07:00 to 15:30."""
    return intraday.price_grid(minute_bars(spark, data_dir))


PRICE_GRID_SQL = f"""
WITH ticks AS (SELECT isin, moment, max(start_price) AS price FROM {TIMED_BARS_SQL} GROUP BY ALL),
grid AS (
    SELECT isin, unnest(generate_series(
        trade_date + TIME '07:00:00', trade_date + TIME '15:30:00', INTERVAL 15 MINUTE
    )) AS grid_time
    FROM (SELECT DISTINCT isin, trade_date FROM {TIMED_BARS_SQL})
)
SELECT grid.isin, grid_time, price, date_diff('second', moment, grid_time) AS age_seconds
FROM grid ASOF LEFT JOIN ticks ON ticks.isin = grid.isin AND grid_time >= moment"""


def running_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's running low, high and volume within each day."""
    return intraday.running_day_totals(minute_bars(spark, data_dir))


RUNNING_DAY_TOTALS_SQL = f"""
SELECT DISTINCT isin, moment, min(min_price) OVER so_far AS low_so_far,
    max(max_price) OVER so_far AS high_so_far,
    (sum(traded_volume) OVER so_far)::BIGINT AS volume_so_far,
    (sum(traded_volume) OVER (so_far RANGE INTERVAL 1799 SECOND PRECEDING))::BIGINT AS volume_30m
FROM {TIMED_BARS_SQL} WINDOW so_far AS (PARTITION BY isin, trade_date ORDER BY moment)"""


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's volume distribution across 30-minute time-of-day buckets."""
    return intraday.volume_profile(minute_bars(spark, data_dir))


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH slots AS (
    SELECT isin, strftime(time_bucket(INTERVAL 30 MINUTE, moment), '%H:%M') AS slot,
        sum(traded_volume)::BIGINT AS traded_volume, count(DISTINCT trade_date) AS days
    FROM {TIMED_BARS_SQL} WHERE traded_volume > 0 GROUP BY ALL
)
SELECT *, traded_volume / sum(traded_volume) OVER security AS share,
    sum(traded_volume) OVER (security ORDER BY slot) / sum(traded_volume) OVER security
        AS cumulative_share
FROM slots WINDOW security AS (PARTITION BY isin)"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per security and day from five-minute log returns."""
    return intraday.realized_volatility(minute_bars(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH buckets AS (
    SELECT isin, trade_date, time_bucket(INTERVAL 5 MINUTE, moment) AS bucket,
        last(start_price ORDER BY moment, start_price) AS price
    FROM {TIMED_BARS_SQL} WHERE start_price > 0 GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY isin, trade_date ORDER BY bucket)) AS step
    FROM buckets
)
SELECT isin, trade_date AS date, count(*) AS return_count, sqrt(sum(step * step)) AS volatility,
    max(abs(step)) AS largest_move
FROM moves WHERE step IS NOT NULL GROUP BY ALL"""
