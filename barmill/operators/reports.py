"""The daily report and its variants.

A report row holds a security-day's open, close, low, high and volume, and ``pct``: the percent
change of the open from the previous calendar workday's open. After a holiday or a gap in trading
that baseline does not exist, and ``pct`` is null. Rounding to two decimals is applied last.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill import workdays
from barmill.functions.calendar import (
    is_workday,
    is_in_dates,
    previous_workday,
    workday_number,
)
from barmill.functions.prices import pct_change, round_cents
from barmill.functions.ticks import tick
from barmill.operators.rollup import merge_ordered_rollups, daily_ohlcv, partial_rollups
from barmill.schemas import OHLCV, REPORT, SECURITY_DAY_KEYS

_ROUNDED_COLUMNS = [name for name, sql_type in REPORT.items() if sql_type == "double"]


def previous_workday_open() -> Column:
    """Return the security's open on the previous workday, or null. Applies to daily rollups.

    A plain ``lag`` would pick up a weekend session, or an older date after a gap in trading.
    """
    day = F.col("date")
    previous_workday_window = (
        Window.partitionBy("isin").orderBy(workday_number(day)).rangeBetween(-1, -1)
    )
    return F.max(F.when(is_workday(day), F.col("opening_price"))).over(
        previous_workday_window
    )


def with_rounded_pct(rollups: DataFrame, baseline: Column) -> DataFrame:
    """Add ``pct``, the open's percent change from the baseline, then round it and the prices."""
    with_pct = rollups.withColumn("pct", pct_change(F.col("opening_price"), baseline))
    return with_pct.withColumns(
        {name: round_cents(F.col(name)) for name in _ROUNDED_COLUMNS}
    )


def daily_report(bars: DataFrame) -> DataFrame:
    """Build the report for every date that has complete bars, including weekends."""
    return report_from_rollups(partial_rollups(bars, SECURITY_DAY_KEYS))


def report_from_rollups(partials: DataFrame) -> DataFrame:
    """Build the daily report from one or more partial rollups per ``isin`` and ``trade_date``."""
    return _report_from_partial_rollups(_explode_report_dates(partials))


def report_for_dates(bars: DataFrame, dates: Collection[date]) -> DataFrame:
    """Build the report for ``dates``, reading only those dates and their previous workdays."""
    required_bars = bars.filter(
        is_in_dates("trade_date", workdays.with_previous_workdays(dates))
    )
    return daily_report(required_bars).filter(is_in_dates("date", dates))


def report_excluding_dates(bars: DataFrame, dates: Collection[date]) -> DataFrame:
    """Build the report excluding ``dates``, whose bars are read only if needed as a baseline."""
    dates = set(dates)
    unused_dates = [
        day for day in dates if workdays.with_dependent_days([day]) <= dates
    ]
    return daily_report(bars.filter(~is_in_dates("trade_date", unused_dates))).filter(
        ~is_in_dates("date", dates)
    )


def report_from_files(bars: DataFrame, dates: Collection[date]) -> DataFrame:
    """Build reports for many dates at once, each as if from its own two days of files.

    Each bar carries the ``file_date`` of its source file. A date's report uses only the files of
    that date and of its previous workday. A bar that arrived a day late is therefore missing
    from its own date's report, but counts toward the next day's baseline.
    """
    required_bars = bars.filter(
        is_in_dates("trade_date", workdays.with_previous_workdays(dates))
    )
    partials = _explode_report_dates(
        partial_rollups(required_bars, [*SECURITY_DAY_KEYS, "file_date"])
    )
    in_source_files = F.col("file_date").isin(
        F.col("date"), previous_workday(F.col("date"))
    )
    return _report_from_partial_rollups(
        partials.filter(is_in_dates("date", dates) & in_source_files)
    )


def report_as_published(bars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rebuild each ledger date's report from the bars that had arrived as of its latest run."""
    day = F.col("date")
    # Two rows per ledger date, so this is small enough to broadcast.
    latest_runs = (
        ledger.groupBy("date")
        .agg(F.max("processing_time").alias("processing_time"))
        .withColumn("trade_date", F.explode(F.array(day, previous_workday(day))))
    )
    arrived_bars = bars.join(F.broadcast(latest_runs), "trade_date").filter(
        "arrived_at <= processing_time"
    )
    return _report_from_partial_rollups(
        partial_rollups(arrived_bars, [*SECURITY_DAY_KEYS, "date"])
    )


def close_to_close_report(bars: DataFrame, start: date | None = None) -> DataFrame:
    """Build an unrounded report from ``start`` on, with ``pct`` relative to the previous close."""
    previous_close = F.lag("closing_price").over(
        Window.partitionBy("isin").orderBy("date")
    )
    return (
        daily_ohlcv(bars)
        .withColumn("pct", pct_change(F.col("closing_price"), previous_close))
        .filter(F.lit(True) if start is None else F.col("date") >= start)
        .select(*REPORT)
    )


def pct_baselines(bars: DataFrame) -> DataFrame:
    """Compute each security-day's unrounded percent change against three different baselines."""
    security_window = Window.partitionBy("isin").orderBy("date")
    baseline_exprs = {
        "workday_open": previous_workday_open(),
        "previous_date": F.lag("date").over(security_window),
        "previous_open": F.lag("opening_price").over(security_window),
        "previous_close": F.lag("closing_price").over(security_window),
    }
    return (
        daily_ohlcv(bars)
        .withColumns(baseline_exprs)
        .select(
            "isin",
            "date",
            *baseline_exprs,
            pct_change(F.col("opening_price"), F.col("workday_open")).alias(
                "workday_pct"
            ),
            pct_change(F.col("opening_price"), F.col("previous_open")).alias(
                "open_pct"
            ),
            pct_change(F.col("closing_price"), F.col("previous_close")).alias(
                "close_pct"
            ),
        )
    )


def overnight_gaps(bars: DataFrame) -> DataFrame:
    """Each day's close-to-close change, split into the gap at the open and the session after it.

    The gap runs from the security's last earlier close, so its first day has no row. It is
    ``filled`` if the day's range reaches back to that close.
    """
    security_window = Window.partitionBy("isin").orderBy("date")
    opening_price = F.col("opening_price")
    previous_close = F.lag("closing_price").over(security_window)
    return (
        daily_ohlcv(bars)
        .select(
            "isin",
            "date",
            F.lag("date").over(security_window).alias("previous_date"),
            pct_change(opening_price, previous_close).alias("gap_pct"),
            pct_change(F.col("closing_price"), opening_price).alias("session_pct"),
            previous_close.between(F.col("min_price"), F.col("max_price")).alias(
                "filled"
            ),
        )
        .dropna(subset="previous_date")
    )


def period_reports(bars: DataFrame) -> DataFrame:
    """Build weekly (Monday-start) and monthly reports; ``pct`` is relative to the prior period."""
    periods = F.create_map(
        F.lit("week"), F.trunc("date", "week"), F.lit("month"), F.trunc("date", "month")
    )
    keys = ["isin", "period", "period_start"]
    # Repartition by security so the merge and the window share a single shuffle.
    daily_rollups = daily_ohlcv(bars).repartition("isin")
    period_rollups = merge_ordered_rollups(
        daily_rollups.select("*", F.explode(periods).alias("period", "period_start")),
        keys,
        "date",
        F.count("*").alias("trading_days"),
    )
    period_window = Window.partitionBy("isin", "period").orderBy("period_start")
    previous_start = F.when(
        F.col("period") == "week", F.date_sub("period_start", 7)
    ).otherwise(F.add_months("period_start", -1))
    baseline = F.when(
        F.lag("period_start").over(period_window) == previous_start,
        F.lag("opening_price").over(period_window),
    )
    return with_rounded_pct(period_rollups, baseline).select(
        *keys, *OHLCV, "trading_days", "pct"
    )


def preview(report: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by security and date, numbered from 1."""
    head = report.orderBy("isin", "date").limit(num_rows)
    return head.select(
        F.row_number().over(Window.orderBy("isin", "date")).alias("position"), "*"
    )


def report_changes(current: DataFrame, published: DataFrame) -> DataFrame:
    """Return the current rows that were ``added`` or ``changed`` since the published report."""
    values = F.struct(*OHLCV, "pct")
    join_keys, old = ["isin", "date"], F.col("old")
    return (
        current.join(
            published.select(*join_keys, values.alias("old")), join_keys, "left"
        )
        .filter(~values.eqNullSafe(old))
        .select(
            *REPORT,
            F.when(old.isNull(), "added").otherwise("changed").alias("change"),
            *(
                old[name].alias(f"old_{name}")
                for name in ("closing_price", "traded_volume", "pct")
            ),
        )
    )


def _explode_report_dates(partials: DataFrame) -> DataFrame:
    """Explode each rollup to one row per report ``date`` that uses it for values or a baseline."""
    trade_date = F.col("trade_date")
    report_date = F.col("date")
    candidate_dates = F.array(*(F.date_add(trade_date, offset) for offset in range(4)))
    exploded = partials.withColumn("date", F.explode(candidate_dates))
    return exploded.filter(trade_date.isin(report_date, previous_workday(report_date)))


def _report_from_partial_rollups(partials: DataFrame) -> DataFrame:
    """Build reports from partial rollups tagged with their report ``date``.

    Rollups whose ``trade_date`` equals that date supply the row's values; the rest supply its
    baseline.
    """
    is_report_date = F.col("trade_date") == F.col("date")
    first_tick = tick("first_time", "opening_price")
    last_tick = tick("last_time", "closing_price")
    daily_rollups = partials.groupBy("isin", "date").agg(
        F.min(F.when(is_report_date, first_tick))["price"].alias("opening_price"),
        F.max(F.when(is_report_date, last_tick))["price"].alias("closing_price"),
        F.min(F.when(is_report_date, F.col("min_price"))).alias("min_price"),
        F.max(F.when(is_report_date, F.col("max_price"))).alias("max_price"),
        F.sum(F.when(is_report_date, F.col("traded_volume"))).alias("traded_volume"),
        F.min(F.when(~is_report_date, first_tick))["price"].alias("base"),
    )
    return with_rounded_pct(
        daily_rollups.dropna(subset="traded_volume"), F.col("base")
    ).select(*REPORT)
