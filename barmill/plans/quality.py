"""Data quality audits of the bar history."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import quality
from barmill.plans.definitions import (
    COMPLETE_BARS_SQL,
    CORE_COLUMNS_SQL,
    IS_COMPLETE_SQL,
    IS_VALID_TIME_SQL,
    TIMED_BARS_SQL,
)
from barmill.sources.tables import minute_bars


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that violate each data quality rule, per date."""
    return quality.quality_audit(minute_bars(spark, data_dir))


BAR_QUALITY_AUDIT_SQL = f"""
SELECT trade_date AS date, count(*) AS bars, count(*) FILTER (NOT ok) AS incomplete,
    count(*) FILTER (ok AND NOT {IS_VALID_TIME_SQL}) AS bad_time,
    count(*) FILTER (ok AND least(start_price, end_price, min_price, max_price) <= 0)
        AS nonpositive_price,
    count(*) FILTER (ok AND NOT (start_price BETWEEN min_price AND max_price
        AND end_price BETWEEN min_price AND max_price)) AS outside_range,
    count(*) FILTER (ok AND traded_volume < 0) AS negative_volume,
    count(*) FILTER (ok) - count(DISTINCT ({CORE_COLUMNS_SQL})) FILTER (ok) AS surplus_copies
FROM (SELECT *, {IS_COMPLETE_SQL} AS ok FROM minute_bars) GROUP BY trade_date"""


def repeated_bar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and corrected bars inflate each security's daily volume."""
    return quality.repeated_bar_impact(minute_bars(spark, data_dir))


REPEATED_BAR_IMPACT_SQL = f"""
WITH times AS (
    SELECT isin, trade_date, count(*) AS copies, sum(traded_volume) AS reported,
        count(DISTINCT (start_price, end_price, min_price, max_price, traded_volume)) AS versions,
        last(traded_volume ORDER BY arrived_at, traded_volume) AS corrected
    FROM {COMPLETE_BARS_SQL} GROUP BY isin, trade_date, bar_time
)
SELECT isin, trade_date AS date, count(*) FILTER (copies > 1) AS repeated_times,
    count(*) FILTER (versions > 1) AS conflicting_times,
    sum(reported)::BIGINT AS reported_volume, sum(corrected)::BIGINT AS corrected_volume
FROM times GROUP BY isin, trade_date HAVING max(copies) > 1"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bar arrival latency per date, to choose a safe run time for the daily job."""
    return quality.delivery_lag(minute_bars(spark, data_dir))


DELIVERY_LAG_SQL = f"""
WITH days AS (
    SELECT trade_date AS date, count(*) AS bars,
        list_sort(list(floor((epoch_us(arrived_at) - epoch_us(moment)) / 1e6)::BIGINT)) AS lags,
        count(*) FILTER (arrived_at::DATE > trade_date) AS after_midnight
    FROM {TIMED_BARS_SQL} GROUP BY trade_date
)
SELECT date, bars, lags[(bars + 1) // 2] AS median_lag, lags[(99 * bars + 99) // 100] AS p99_lag,
    lags[bars] AS max_lag, after_midnight
FROM days"""


def run_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how complete each date's report would be at each candidate run hour."""
    return quality.run_time_coverage(minute_bars(spark, data_dir))


RUN_TIME_COVERAGE_SQL = f"""
WITH runs AS (SELECT *, unnest({list(quality.RUN_HOURS)}) AS run_hour FROM {COMPLETE_BARS_SQL}),
judged AS (SELECT *, arrived_at > trade_date + to_hours(run_hour) AS late FROM runs)
SELECT trade_date AS date, run_hour, count(*) AS bars, count(*) FILTER (NOT late) AS arrived_bars,
    count(DISTINCT isin) AS securities,
    securities - count(DISTINCT isin) FILTER (late) AS settled_securities
FROM judged GROUP BY trade_date, run_hour"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars priced at more than twice or less than half the security's daily median."""
    return quality.price_outliers(minute_bars(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH medians AS (
    SELECT isin, trade_date, list_sort(list(start_price))[(count(*) + 1) // 2] AS median_price
    FROM {COMPLETE_BARS_SQL} GROUP BY isin, trade_date HAVING count(*) >= 3
)
SELECT isin, trade_date, bar_time, start_price, median_price
FROM {COMPLETE_BARS_SQL} JOIN medians USING (isin, trade_date)
WHERE median_price > 0 AND (start_price > 2 * median_price OR start_price < median_price / 2)"""


def isin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ISIN, since a typo splits a security's daily aggregate across multiple rows."""
    return quality.isin_validation(minute_bars(spark, data_dir))


ISIN_VALIDATION_SQL = """
WITH isins AS (
    SELECT isin, count(*) AS bars, translate(trim(isin, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM minute_bars WHERE isin IS NOT NULL GROUP BY isin
), checked AS (
    SELECT *, regexp_full_match(tidied, '[A-Z]{2}[A-Z0-9]{9}[0-9]') AS shaped,
        reverse(array_to_string(
            [if(c >= 'A', (ascii(c) - 55)::VARCHAR, c) FOR c IN string_split(tidied, '')], ''
        )) AS digits
    FROM isins
), summed AS (
    SELECT *, shaped AND 0 = list_sum([v // 10 + v % 10 FOR v IN
        [try_cast(digits[i] AS INT) * (2 - i % 2) FOR i IN range(1, len(digits) + 1)]]) % 10 AS good
    FROM checked
)
SELECT isin, bars, if(good AND tidied <> isin, tidied, NULL) AS repaired,
    CASE WHEN tidied <> isin OR NOT shaped THEN 'bad_format'
        WHEN good THEN 'valid' ELSE 'bad_check_digit' END AS status
FROM summed"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a security did not trade while the market was open."""
    return quality.missing_trading_days(minute_bars(spark, data_dir))


MISSING_TRADING_DAYS_SQL = f"""
WITH traded AS (
    SELECT DISTINCT isin, trade_date FROM {COMPLETE_BARS_SQL} WHERE isodow(trade_date) <= 5
), steps AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY isin ORDER BY trade_date) AS next_date FROM traded
)
SELECT isin, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS missed_days
FROM steps JOIN (SELECT DISTINCT trade_date AS market_day FROM traded)
    ON market_day > trade_date AND market_day < next_date
GROUP BY isin, trade_date"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 bars per security for spot checks."""
    return quality.audit_sample(minute_bars(spark, data_dir))


DISTINCT_BARS_SQL = f"SELECT DISTINCT {CORE_COLUMNS_SQL} FROM {COMPLETE_BARS_SQL}"
