"""The daily report, its underlying aggregates and its exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs.from_bars import store_all_reports
from barmill.operators import reports, rollup
from barmill.operators.bars import deduplicate_bars
from barmill.plans.definitions import (
    COMPLETE_BARS_SQL,
    DEFAULT_REPORT_DATE,
    LATEST_VERSIONS_SQL,
    daily_report_sql,
    ohlcv_sql,
    pct_sql,
    previous_workday_sql,
    rounded_values_sql,
)
from barmill.schemas import CORE_BAR
from barmill.session import scratch_folder
from barmill.settings import InputColumns, OutputColumns, TargetSettings
from barmill.sources.json_export import JsonExport
from barmill.sources.report_store import ReportStore
from barmill.sources.tables import minute_bars, run_ledger


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into one unrounded OHLCV row per security and day for downstream analysis."""
    return rollup.daily_ohlcv(minute_bars(spark, data_dir))


DAILY_OHLCV_SQL = f"""
SELECT isin, trade_date AS date, {ohlcv_sql()},
    count(*) AS bar_count, min(bar_time) AS first_time, max(bar_time) AS last_time
FROM {COMPLETE_BARS_SQL} GROUP BY isin, trade_date"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's daily OHLCV and percent change over the full history."""
    return reports.daily_report(minute_bars(spark, data_dir))


DAILY_REPORT_SQL = daily_report_sql(COMPLETE_BARS_SQL)


def corrected_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report from each bar's latest version to avoid double-counting duplicates."""
    return reports.daily_report(deduplicate_bars(minute_bars(spark, data_dir)))


CORRECTED_DAILY_REPORT_SQL = daily_report_sql(LATEST_VERSIONS_SQL)


def close_to_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unrounded report over the full history, with close-to-close percent changes."""
    return reports.close_to_close_report(minute_bars(spark, data_dir))


CLOSE_TO_CLOSE_REPORT_SQL = f"""
WITH days AS ({DAILY_OHLCV_SQL})
SELECT today.* EXCLUDE (bar_count, first_time, last_time),
    {pct_sql("today.closing_price", "earlier.closing_price")} AS pct
FROM days today
ASOF LEFT JOIN days earlier ON earlier.isin = today.isin AND today.date > earlier.date"""


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the security's daily opening and closing prices to each complete bar."""
    bars = minute_bars(spark, data_dir).select(*CORE_BAR)
    return rollup.with_open_close(bars).drop(
        "mnemonic", "end_price", "min_price", "max_price"
    )


BARS_WITH_OPEN_CLOSE_SQL = f"""
SELECT isin, trade_date, bar_time, start_price, traded_volume,
    first_value(start_price) OVER whole_day AS opening_price,
    last_value(start_price) OVER whole_day AS closing_price
FROM {COMPLETE_BARS_SQL}
WINDOW whole_day AS (PARTITION BY isin, trade_date ORDER BY bar_time, start_price
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def pct_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns from the previous workday's open and the last traded open and close."""
    return reports.pct_baselines(minute_bars(spark, data_dir))


PCT_BASELINES_SQL = f"""
WITH days AS ({DAILY_OHLCV_SQL})
SELECT today.isin, today.date, workday.opening_price AS workday_open, traded.date AS previous_date,
    traded.opening_price AS previous_open, traded.closing_price AS previous_close,
    {pct_sql("today.opening_price", "workday.opening_price")} AS workday_pct,
    {pct_sql("today.opening_price", "traded.opening_price")} AS open_pct,
    {pct_sql("today.closing_price", "traded.closing_price")} AS close_pct
FROM days today
ASOF LEFT JOIN days traded ON traded.isin = today.isin AND today.date > traded.date
LEFT JOIN days workday
    ON workday.isin = today.isin AND workday.date = {previous_workday_sql("today.date")}"""


def overnight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily return into the overnight gap and the intraday return."""
    return reports.overnight_gaps(minute_bars(spark, data_dir))


OVERNIGHT_GAPS_SQL = f"""
WITH days AS ({DAILY_OHLCV_SQL})
SELECT today.isin, today.date, earlier.date AS previous_date,
    {pct_sql("today.opening_price", "earlier.closing_price")} AS gap_pct,
    {pct_sql("today.closing_price", "today.opening_price")} AS session_pct,
    earlier.closing_price BETWEEN today.min_price AND today.max_price AS filled
FROM days today ASOF JOIN days earlier ON earlier.isin = today.isin AND today.date > earlier.date"""


def report_preview(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the first five rows of one date's report. Only two dates of bars are read."""
    return reports.preview(
        reports.report_for_dates(minute_bars(spark, data_dir), [report_date])
    )


REPORT_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY isin))::INT AS position, *
FROM ({DAILY_REPORT_SQL}) WHERE date = '{DEFAULT_REPORT_DATE}' ORDER BY isin LIMIT 5"""


def period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for calendar weeks and months."""
    return reports.period_reports(minute_bars(spark, data_dir))


PERIOD_REPORTS_SQL = f"""
WITH labelled AS (
    SELECT *, 'week' AS period, INTERVAL 7 DAY AS span FROM {COMPLETE_BARS_SQL}
    UNION ALL SELECT *, 'month', INTERVAL 1 MONTH FROM {COMPLETE_BARS_SQL}
), periods AS (
    SELECT isin, period, span, date_trunc(period, trade_date)::DATE AS period_start,
        {ohlcv_sql("trade_date, bar_time")}, count(DISTINCT trade_date) AS trading_days
    FROM labelled GROUP BY ALL
)
SELECT this.isin, this.period, this.period_start, this.trading_days,
    {rounded_values_sql("this", "base.opening_price")}
FROM periods this LEFT JOIN periods base ON base.isin = this.isin AND base.period = this.period
    AND base.period_start = this.period_start - this.span"""


def reports_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each date's report as of its latest recorded run, for audits and backtests."""
    return reports.report_as_published(
        minute_bars(spark, data_dir), run_ledger(spark, data_dir)
    )


REPORTS_AS_PUBLISHED_SQL = f"""
WITH runs AS (SELECT report_date, max(processing_time) AS ran_at FROM run_ledger GROUP BY ALL),
today AS (
    SELECT isin, report_date AS date, {ohlcv_sql()}
    FROM {COMPLETE_BARS_SQL} JOIN runs ON trade_date = report_date
    WHERE arrived_at <= ran_at GROUP BY ALL
), base AS (
    SELECT isin, report_date AS date, {ohlcv_sql()}
    FROM {COMPLETE_BARS_SQL} JOIN runs ON trade_date = {previous_workday_sql("report_date")}
    WHERE arrived_at <= ran_at GROUP BY ALL
)
SELECT isin, date, {rounded_values_sql("today", "base.opening_price")}
FROM today LEFT JOIN base USING (isin, date)"""


def report_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all daily reports as JSON Lines by date, then read back and return the records."""
    export = JsonExport(spark, output or scratch_folder(spark, "json"))
    export.write(daily_report(spark, data_dir))
    return export.read()


def configured_csv_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all daily reports as CSV, using a custom path prefix and column names."""
    input_columns = InputColumns(
        isin="isin",
        trade_date="trade_date",
        bar_time="bar_time",
        start_price="start_price",
        min_price="min_price",
        max_price="max_price",
        traded_volume="traded_volume",
        selected=tuple(CORE_BAR),
    )
    output_columns = OutputColumns(
        isin="security",
        date="trading_day",
        opening_price="first_price",
        closing_price="last_price",
        min_price="low_price",
        max_price="high_price",
        traded_volume="daily_traded_volume",
        pct="change_pct",
    )
    root = output or scratch_folder(spark, "target")
    target = TargetSettings(
        root, prefix="reports/", file_format="csv", columns=output_columns
    )
    return store_all_reports(
        minute_bars(spark, data_dir), input_columns, ReportStore(spark, target)
    )


CONFIGURED_CSV_REPORT_SQL = f"""
SELECT isin AS security, date AS trading_day, opening_price AS first_price,
    closing_price AS last_price, min_price AS low_price, max_price AS high_price,
    traded_volume AS daily_traded_volume, pct AS change_pct
FROM ({DAILY_REPORT_SQL})"""
