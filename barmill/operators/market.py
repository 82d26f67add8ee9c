"""Market-wide metrics: turnover, liquidity, top movers, breadth and an equal-weight index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.calendar import is_workday
from barmill.operators.bars import filter_complete_bars, has_turnover, turnover
from barmill.operators.risk import market_changes, filter_valid_changes
from barmill.operators.skew import value_at_rank, with_running_totals
from barmill.session import materialize


def turnover_rollup(bars: DataFrame) -> DataFrame:
    """Aggregate each currency's turnover by security type and date, with subtotals and a total."""
    security_days = (
        filter_complete_bars(bars)
        .filter(has_turnover())
        .fillna("unknown", subset=["currency", "security_type"])
        .groupBy("currency", "security_type", F.col("trade_date").alias("date"), "isin")
        .agg(
            F.sum(turnover()).alias("turnover"),
            F.sum("traded_volume").alias("traded_volume"),
        )
    )
    grouping_sets = [["security_type", "date"], ["security_type"], ["date"], []]
    by_type = F.isnotnull("security_type")
    by_date = F.isnotnull("date")
    level = (
        F.when(by_type & by_date, "type_date")
        .when(by_type, "type")
        .when(by_date, "date")
        .otherwise("total")
    )
    return (
        security_days.groupingSets(
            [["currency", *keys] for keys in grouping_sets],
            "currency",
            "security_type",
            "date",
        )
        .agg(
            F.sum("turnover").alias("turnover"),
            F.sum("traded_volume").alias("traded_volume"),
            F.count_distinct("isin").alias("securities"),
        )
        .select(level.alias("level"), "*")
    )


def liquidity_ranking(bars: DataFrame) -> DataFrame:
    """Rank securities by turnover within each month and currency, with the cumulative share."""
    partition_keys = ["month_start", "currency"]
    monthly_turnover = (
        filter_complete_bars(bars)
        .filter(has_turnover() & F.isnotnull("currency"))
        .groupBy("currency", "isin", "trade_date")
        .agg(F.sum(turnover()).alias("turnover"))
        .groupBy(
            F.trunc("trade_date", "month").alias("month_start"), "currency", "isin"
        )
        .agg(F.sum("turnover").alias("turnover"), F.count("*").alias("trading_days"))
    )
    # Materialize first: a floating-point sum recomputed after executor loss could differ in its
    # last digit and land in a different range partition.
    ranked = with_running_totals(
        materialize(monthly_turnover).withColumn("securities", F.lit(1)),
        partition_keys,
        [F.desc("turnover"), "isin"],
        ["securities", "turnover"],
    )
    return ranked.select(
        *monthly_turnover.columns,
        F.col("securities_so_far").alias("position"),
        (F.col("turnover_so_far") / F.col("turnover_total")).alias("cumulative_share"),
    )


def top_movers(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers and losers. Each task shuffles only its local top N."""
    pct = F.col("pct")
    rank_window = Window.partitionBy("date", "side").orderBy(F.abs(pct).desc(), "isin")
    return (
        report.filter(pct != 0)
        .withColumn("side", F.when(pct > 0, "gainer").otherwise("loser"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "date", "side", "position", "isin", "opening_price", "traded_volume", "pct"
        )
    )


def market_breadth(report: DataFrame) -> DataFrame:
    """Compute each date's advancers, decliners, exact median change and advance-decline line."""
    pct = F.col("pct")
    pct_count = F.col("priced_total")
    histogram = report.groupBy("date", "pct").agg(
        F.count("*").alias("securities"), F.count("pct").alias("priced")
    )

    def count_securities(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("securities")).otherwise(0))

    lower, upper = (
        value_at_rank("pct", "priced", rank)
        for rank in (pct_count / 2, (pct_count + 1) / 2)
    )
    net_advances = F.col("advancers") - F.col("decliners")
    return (
        with_running_totals(histogram, ["date"], ["pct"], ["priced"])
        .groupBy("date")
        .agg(
            count_securities(pct > 0).alias("advancers"),
            count_securities(pct < 0).alias("decliners"),
            count_securities(pct == 0).alias("unchanged"),
            count_securities(pct.isNull()).alias("no_baseline"),
            ((lower + upper) / 2).alias("median_pct"),
        )
        .withColumn("advance_decline_line", _cumulative_by_date(F.sum(net_advances)))
    )


def equal_weight_index(report: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Build an equal-weight index by compounding the mean of each workday's valid changes."""
    daily_changes = market_changes(
        filter_valid_changes(report).filter(is_workday(F.col("date")))
    )
    growth = _cumulative_by_date(F.product(1 + F.col("mean_pct") / 100))
    return daily_changes.withColumn("index_level", growth * base_level)


def _cumulative_by_date(agg_expr: Column) -> Column:
    """Apply an aggregate cumulatively in date order.

    The window is unpartitioned, so use it only on tables with one row per date, which are small
    enough for a single task.
    """
    return agg_expr.over(Window.orderBy("date"))
