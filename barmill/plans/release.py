"""Checks to run before publishing the daily report."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import release
from barmill.plans.definitions import (
    CORE_COLUMNS_SQL,
    IS_COMPLETE_SQL,
    IS_VALID_TIME_SQL,
    previous_workday_sql,
)
from barmill.plans.reports import DAILY_REPORT_SQL
from barmill.sources.tables import incoming_bars, market_holidays, minute_bars


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check historical and pending workdays for missing, incomplete or duplicated trading hours."""
    bars = minute_bars(spark, data_dir).union(incoming_bars(spark, data_dir))
    return release.release_checks(bars, market_holidays(spark, data_dir))


RELEASE_CHECKS_SQL = f"""
WITH hours AS (
    SELECT trade_date AS date, if({IS_VALID_TIME_SQL}, bar_time[:2], NULL) AS hour,
        count(*) AS delivered, count(*) FILTER ({IS_COMPLETE_SQL}) AS n,
        n - count(DISTINCT ({CORE_COLUMNS_SQL})) FILTER ({IS_COMPLETE_SQL}) AS again
    FROM (FROM minute_bars UNION ALL FROM incoming_bars) WHERE isodow(trade_date) <= 5 GROUP BY 1, 2
), span AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM hours
), trading AS (
    SELECT date, printf('%02d', number) AS hour
    FROM span, range({release.OPENING_HOUR}, {release.CLOSING_HOUR}) clock(number)
    WHERE NOT EXISTS (
        FROM market_holidays WHERE holiday_date = date AND coalesce(closed_from, 0) <= number)
), judged AS (
    SELECT date, count(hour)::INT AS trading_hours,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM hours h WHERE h.date = span.date) AS bars,
        (SELECT coalesce(sum(again), 0)::BIGINT FROM hours h WHERE h.date = span.date) AS copies,
        coalesce(string_agg(hour ORDER BY hour) FILTER (n IS NULL), '') AS missing_hours,
        coalesce(string_agg(hour ORDER BY hour) FILTER (2 * n < delivered), '') AS incomplete_hours,
        coalesce(string_agg(hour ORDER BY hour)
            FILTER (again >= greatest({release.DUPLICATE_SHARE_THRESHOLD}::DOUBLE * n, 2)), '') AS doubled_hours
    FROM span LEFT JOIN trading USING (date) LEFT JOIN hours USING (date, hour)
    WHERE isodow(date) <= 5 GROUP BY date
)
SELECT *, CASE WHEN trading_hours = 0 THEN 'closed' WHEN bars = 0 THEN 'no_bars'
    WHEN missing_hours <> '' THEN 'missing_hours'
    WHEN incomplete_hours <> '' THEN 'incomplete_hours'
    WHEN doubled_hours <> '' THEN 'doubled_hours' ELSE 'ok' END AS status
FROM judged"""


def missing_pct_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reason to each report row with a null percent change."""
    return release.missing_pct_reasons(minute_bars(spark, data_dir))


MISSING_PCT_REASONS_SQL = f"""
WITH report AS MATERIALIZED ({DAILY_REPORT_SQL}),
blanks AS (
    SELECT isin, date, {previous_workday_sql("date")} AS base_date,
        (SELECT max(date) FROM report WHERE isin = blank.isin AND date < blank.date) AS last_traded
    FROM report blank WHERE pct IS NULL
)
SELECT *, CASE
    WHEN EXISTS (FROM report WHERE isin = blanks.isin AND date = base_date) THEN 'zero_base'
    WHEN EXISTS (FROM minute_bars WHERE isin = blanks.isin AND trade_date = base_date)
        THEN 'incomplete_bars'
    WHEN last_traded IS NULL THEN 'first_day'
    WHEN base_date NOT IN (SELECT date FROM report) THEN 'market_closed'
    ELSE 'not_traded' END AS reason
FROM blanks"""
