"""Return correlation analysis across securities."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import correlation, series
from barmill.plans.market import USABLE_CHANGES_SQL
from barmill.plans.reports import daily_report

CORRELATIONS_SQL = f"""(
WITH usable AS {USABLE_CHANGES_SQL},
grid AS (
    SELECT isin, unnest((SELECT list(DISTINCT date) FROM usable)) AS date
    FROM (SELECT isin FROM usable GROUP BY isin HAVING count(*) >= 20)
), filled AS (
    SELECT isin, date, coalesce(pct, 0) AS change FROM grid LEFT JOIN usable USING (isin, date)
    QUALIFY count(DISTINCT change) OVER (PARTITION BY isin) > 1
)
SELECT own.isin, peer.isin AS peer_isin, corr(own.change, peer.change) AS correlation
FROM filled own JOIN filled peer USING (date) GROUP BY ALL)"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's top five peers by daily return correlation."""
    return correlation.find_correlated_peers(_series(spark, data_dir))


CORRELATED_PEERS_SQL = f"""
SELECT *, (row_number() OVER (
    PARTITION BY isin ORDER BY round(correlation, 12) DESC, peer_isin))::INT AS position
FROM {CORRELATIONS_SQL} WHERE isin <> peer_isin QUALIFY position <= 5"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated securities, such as funds that track the same index."""
    return correlation.find_comovement_groups(_series(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE linked AS MATERIALIZED (SELECT * FROM {CORRELATIONS_SQL} WHERE correlation >= 0.9),
reach(isin, member) AS (
    SELECT isin, peer_isin FROM linked
    UNION
    SELECT reach.isin, peer_isin FROM reach JOIN linked ON linked.isin = reach.member
)
SELECT isin, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) - 1 FROM linked WHERE linked.isin = reach.isin) AS links
FROM reach GROUP BY isin"""


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs with a correlation of at least 0.9, without an all-pairs comparison."""
    return correlation.find_correlated_pairs(_series(spark, data_dir))


ALL_CORRELATED_PAIRS_SQL = f"""
SELECT isin AS isin_a, peer_isin AS isin_b, correlation
FROM {CORRELATIONS_SQL} WHERE isin < peer_isin AND correlation >= 0.9"""


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's loading on the dominant common factor of daily returns."""
    return series.market_factor_loadings(_series(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.change_series(daily_report(spark, data_dir))
