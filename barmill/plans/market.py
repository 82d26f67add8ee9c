"""Market-wide aggregates and per-security risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import market, risk
from barmill.plans.definitions import COMPLETE_BARS_SQL
from barmill.plans.reports import DAILY_REPORT_SQL, daily_report
from barmill.sources.tables import minute_bars

USABLE_CHANGES_SQL = f"""(
    SELECT isin, date, pct FROM ({DAILY_REPORT_SQL}) WHERE pct BETWEEN -30 AND 30)"""


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover in each currency by security type and date, with subtotals."""
    return market.turnover_rollup(minute_bars(spark, data_dir))


TURNOVER_ROLLUP_SQL = f"""
WITH traded AS (
    SELECT coalesce(currency, 'unknown') AS currency, trade_date AS date,
        coalesce(security_type, 'unknown') AS security_type, isin, start_price, traded_volume
    FROM {COMPLETE_BARS_SQL} WHERE start_price > 0 AND traded_volume > 0
)
SELECT ['type_date', 'type', 'date', 'total'][grouping(security_type, date) + 1] AS level,
    currency, security_type, date, sum(start_price * traded_volume) AS turnover,
    sum(traded_volume)::BIGINT AS traded_volume, count(DISTINCT isin) AS securities
FROM traded GROUP BY currency, CUBE (security_type, date)"""


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank securities by monthly turnover, with cumulative shares to show trading concentration."""
    return market.liquidity_ranking(minute_bars(spark, data_dir))


LIQUIDITY_RANKING_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, currency, isin,
        sum(start_price * traded_volume) AS turnover, count(DISTINCT trade_date) AS trading_days
    FROM {COMPLETE_BARS_SQL}
    WHERE currency IS NOT NULL AND start_price > 0 AND traded_volume > 0 GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS position,
    sum(turnover) OVER ranked / sum(turnover) OVER (PARTITION BY month_start, currency)
        AS cumulative_share
FROM totals WINDOW ranked AS (PARTITION BY month_start, currency ORDER BY turnover DESC, isin)"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return market.top_movers(daily_report(spark, data_dir))


TOP_MOVERS_SQL = f"""
SELECT date, if(pct > 0, 'gainer', 'loser') AS side, isin, opening_price, traded_volume, pct,
    (row_number() OVER (PARTITION BY date, pct > 0 ORDER BY abs(pct) DESC, isin))::INT AS position
FROM ({DAILY_REPORT_SQL}) WHERE pct <> 0 QUALIFY position <= 10"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, median return and the advance-decline line."""
    return market.market_breadth(daily_report(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH dates AS (
    SELECT date, count(*) FILTER (pct > 0) AS advancers, count(*) FILTER (pct < 0) AS decliners,
        count(*) FILTER (pct = 0) AS unchanged, count(*) FILTER (pct IS NULL) AS no_baseline,
        median(pct) AS median_pct
    FROM ({DAILY_REPORT_SQL}) GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM dates"""


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index with a base value of 100."""
    return market.equal_weight_index(daily_report(spark, data_dir))


EQUAL_WEIGHT_INDEX_SQL = f"""
SELECT date, count(*) AS members, avg(pct) AS mean_pct,
    100 * product(1 + avg(pct) / 100) OVER (ORDER BY date) AS index_level
FROM {USABLE_CHANGES_SQL} WHERE isodow(date) <= 5 GROUP BY date"""


def return_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily return, volatility, value at risk and expected shortfall per security."""
    return risk.return_risk_summary(daily_report(spark, data_dir))


RETURN_RISK_SUMMARY_SQL = f"""
WITH securities AS (
    SELECT isin, count(*) AS days, avg(pct) AS mean_pct, stddev_samp(pct) AS volatility,
        list_sort(list(pct))[:(count(*) + 19) // 20] AS worst
    FROM {USABLE_CHANGES_SQL} GROUP BY isin HAVING count(*) >= 20
)
SELECT * EXCLUDE (worst), worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall
FROM securities"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's beta, alpha and correlation against the market return."""
    return risk.market_beta(daily_report(spark, data_dir))


MARKET_BETA_SQL = f"""
SELECT isin, count(*) AS days,
    if(count(DISTINCT market) > 1, regr_slope(pct, market), NULL) AS beta,
    if(count(DISTINCT market) > 1, regr_intercept(pct, market), NULL) AS alpha,
    if(count(DISTINCT market) > 1 AND count(DISTINCT pct) > 1, corr(pct, market), NULL)
        AS correlation
FROM (SELECT *, avg(pct) OVER (PARTITION BY date) AS market FROM {USABLE_CHANGES_SQL})
GROUP BY isin HAVING count(*) >= 20"""
