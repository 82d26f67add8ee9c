"""Risk metrics computed from the percentage returns in the daily report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.session import materialize

# A larger absolute daily return is treated as a bad price or a stock split.
MAX_VALID_PCT = 30

# Minimum number of daily observations required to estimate a security's statistics.
MIN_DAYS = 20


def filter_valid_changes(report: DataFrame) -> DataFrame:
    """Return ``isin``, ``date`` and ``pct`` for rows where ``abs(pct) <= MAX_VALID_PCT``."""
    return report.filter(F.abs("pct") <= MAX_VALID_PCT).select("isin", "date", "pct")


def market_changes(returns: DataFrame) -> DataFrame:
    """Compute the count and mean of returns per date.

    Returns are summed as integer basis points, so the sum is exact and independent of row order.
    """
    total_bps = F.sum(F.rint(F.col("pct") * 100).cast("bigint"))
    return returns.groupBy("date").agg(
        F.count("*").alias("members"),
        (total_bps / F.count("*") / 100).alias("mean_pct"),
    )


def return_risk_summary(report: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute mean return, volatility, value at risk and expected shortfall per security."""
    rank_window = Window.partitionBy("isin").orderBy("pct")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_days = F.ceil(F.count("*").over(full_window) * tail_percent / 100)
    return (
        filter_valid_changes(report)
        .withColumn(
            "tail", F.when(F.row_number().over(rank_window) <= tail_days, F.col("pct"))
        )
        .groupBy("isin")
        .agg(
            F.count("*").alias("days"),
            F.avg("pct").alias("mean_pct"),
            F.stddev_samp("pct").alias("volatility"),
            F.max("tail").alias("value_at_risk"),
            F.avg("tail").alias("expected_shortfall"),
        )
        .filter(F.col("days") >= MIN_DAYS)
    )


def market_beta(report: DataFrame) -> DataFrame:
    """Compute each security's OLS beta, alpha and correlation against the market return."""
    returns = materialize(filter_valid_changes(report))
    # Safe to broadcast: there is only one row per date.
    market = F.broadcast(
        market_changes(returns).select("date", F.col("mean_pct").alias("market"))
    )
    market_varies, security_varies = (
        F.min(name) < F.max(name) for name in ("market", "pct")
    )
    covariance = F.covar_pop("pct", "market")
    beta = F.when(market_varies, F.try_divide(covariance, F.var_pop("market")))
    correlation = F.try_divide(covariance, F.stddev_pop("pct") * F.stddev_pop("market"))
    return (
        returns.join(market, "date")
        .groupBy("isin")
        .agg(
            F.count("*").alias("days"),
            beta.alias("beta"),
            (F.avg("pct") - beta * F.avg("market")).alias("alpha"),
            F.when(market_varies & security_varies, correlation).alias("correlation"),
        )
        .filter(F.col("days") >= MIN_DAYS)
    )
