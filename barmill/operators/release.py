"""Pre-publication checks for the daily report, and diagnostics for rows with a null ``pct``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.calendar import is_workday, previous_workday, workdays_between
from barmill.functions.clock import is_valid_time
from barmill.operators.bars import missing_columns
from barmill.operators.reports import previous_workday_open
from barmill.operators.rollup import daily_ohlcv
from barmill.schemas import CORE_BAR
from barmill.session import materialize

OPENING_HOUR, CLOSING_HOUR = 7, 16

# An hour delivered twice has 50% duplicates; routine resends account for about 1%.
DUPLICATE_SHARE_THRESHOLD = 0.4


def release_checks(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Check that each workday in the bars' date range was delivered completely and exactly once.

    Each trading hour not closed by ``holidays`` is checked independently, so high or low activity
    alone does not fail a day. ``missing_hours`` have no bars, in ``incomplete_hours`` most bars are
    incomplete, and ``doubled_hours`` have two or more duplicates making up at least
    ``DUPLICATE_SHARE_THRESHOLD`` of the complete bars. ``status`` is ``closed``, ``no_bars``, the
    name of the first non-empty list above, or ``ok``.
    """
    day = F.col("trade_date")
    time = F.col("bar_time")
    hour = F.col("hour")
    hourly_stats = materialize(
        bars.filter(is_workday(day))
        .groupBy(*CORE_BAR)
        .count()
        .withColumn("complete", F.when(missing_columns().isNull(), F.col("count")))
        .groupBy(
            day.alias("date"),
            F.when(is_valid_time(time), time.substr(1, 2)).alias("hour"),
        )
        .agg(
            F.sum("count").alias("delivered"),
            F.zeroifnull(F.sum("complete")).alias("bars"),
            F.zeroifnull(F.sum(F.col("complete") - 1)).alias("copies"),
        )
    )
    is_duplicated = F.col("copies") >= F.greatest(
        DUPLICATE_SHARE_THRESHOLD * F.col("bars"), F.lit(2)
    )
    daily_stats = hourly_stats.groupBy("date").agg(
        F.sum("bars").alias("bars"),
        F.sum("copies").alias("copies"),
        F.collect_list(hour).alias("present"),
        F.collect_list(F.when(2 * F.col("bars") < F.col("delivered"), hour)).alias(
            "incomplete"
        ),
        F.collect_list(F.when(is_duplicated, hour)).alias("doubled"),
    )
    closures = holidays.groupBy(F.col("holiday_date").alias("date")).agg(
        F.min(F.zeroifnull("closed_from")).alias("closed_from")
    )
    trading_hours = F.filter(
        F.lit([f"{h:02}" for h in range(OPENING_HOUR, CLOSING_HOUR)]),
        lambda hour_str: hour_str.cast("int")
        < F.coalesce("closed_from", F.lit(CLOSING_HOUR)),
    )
    failed_hours = {
        "missing_hours": F.array_except(
            trading_hours, F.coalesce("present", F.array())
        ),
        "incomplete_hours": F.array_intersect(trading_hours, "incomplete"),
        "doubled_hours": F.array_intersect(trading_hours, "doubled"),
    }
    status = F.coalesce(
        F.when(F.col("trading_hours") == 0, "closed").when(
            F.col("bars") == 0, "no_bars"
        ),
        *(F.when(F.col(name) != "", name) for name in failed_hours),
        F.lit("ok"),
    )
    return (
        hourly_stats.select(
            F.explode(workdays_between(F.min("date"), F.max("date"))).alias("date")
        )
        .join(daily_stats, "date", "left")
        .join(closures, "date", "left")
        .select(
            "date",
            F.size(trading_hours).alias("trading_hours"),
            *(F.zeroifnull(name).alias(name) for name in ("bars", "copies")),
            *(
                F.concat_ws(",", hours).alias(name)
                for name, hours in failed_hours.items()
            ),
        )
        .withColumn("status", status)
    )


def missing_pct_reasons(bars: DataFrame) -> DataFrame:
    """Explain each report row with a null ``pct``, with its ``base_date`` and ``last_traded`` date.

    ``reason`` is the first match among ``zero_base``, ``incomplete_bars`` (the security had
    bars on the base date, but all were dropped), ``first_day``, ``market_closed`` (no security
    traded on the base date) and ``not_traded``.
    """
    daily_opens = materialize(daily_ohlcv(bars).select("isin", "date", "opening_price"))
    null_pct_rows = daily_opens.withColumns(
        {
            "base": previous_workday_open(),
            "base_date": previous_workday(F.col("date")),
            "last_traded": F.lag("date").over(
                Window.partitionBy("isin").orderBy("date")
            ),
        }
    ).filter(F.zeroifnull("base") == 0)
    # One row per date, so this is small enough to broadcast.
    market_days = F.broadcast(
        daily_opens.selectExpr("date AS base_date", "true AS was_open").distinct()
    )
    incomplete_days = (
        bars.filter(missing_columns().isNotNull())
        .selectExpr("isin", "trade_date AS base_date", "true AS was_dropped")
        .distinct()
    )
    reason = (
        F.when(F.isnotnull("base"), "zero_base")
        .when(F.col("was_dropped"), "incomplete_bars")
        .when(F.isnull("last_traded"), "first_day")
        .when(F.isnull("was_open"), "market_closed")
        .otherwise("not_traded")
    )
    return (
        null_pct_rows.join(market_days, "base_date", "left")
        .join(incomplete_days, ["isin", "base_date"], "left")
        .select("isin", "date", "base_date", "last_traded", reason.alias("reason"))
    )
