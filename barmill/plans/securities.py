"""Security master data derived from minute bars: names, identifiers and stock splits."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import securities, splits
from barmill.sources.tables import minute_bars


def security_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each security's ticker and name."""
    return securities.security_history(minute_bars(spark, data_dir))


SECURITY_HISTORY_SQL = """
WITH labels AS (
    SELECT isin, trade_date, mnemonic, security_desc FROM minute_bars
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL
        AND mnemonic IS NOT NULL AND security_desc IS NOT NULL
    GROUP BY isin, trade_date, mnemonic, security_desc
    QUALIFY 1 = row_number() OVER (
        PARTITION BY isin, trade_date ORDER BY count(*) DESC, mnemonic, security_desc)
), starts AS (
    SELECT * FROM labels QUALIFY [mnemonic, security_desc] IS DISTINCT FROM
        lag([mnemonic, security_desc]) OVER (PARTITION BY isin ORDER BY trade_date)
)
SELECT isin, (row_number() OVER history)::INT AS version, mnemonic, security_desc,
    trade_date AS valid_from, lead(trade_date) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY isin ORDER BY trade_date)"""


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each security's historical ISINs through shared tickers."""
    return securities.security_lineage(minute_bars(spark, data_dir))


SECURITY_LINEAGE_SQL = """
WITH RECURSIVE dated AS (
    SELECT * FROM minute_bars WHERE isin IS NOT NULL AND trade_date IS NOT NULL
), tickers AS MATERIALIZED (SELECT DISTINCT isin, mnemonic FROM dated WHERE mnemonic <> ''),
members AS (SELECT isin AS kin, max(trade_date) AS latest, count(*) AS bars FROM dated GROUP BY 1),
reach(isin, kin) AS (
    SELECT kin, kin FROM members
    UNION
    SELECT reach.isin, theirs.isin
    FROM reach JOIN tickers ours ON ours.isin = reach.kin JOIN tickers theirs USING (mnemonic)
)
SELECT isin, min(kin) AS lineage_id, count(*) AS lineage_size,
    first(kin ORDER BY latest DESC, bars DESC, kin) AS current_isin
FROM reach JOIN members USING (kin) GROUP BY isin"""


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report with each security's history consolidated under its current ISIN."""
    return securities.lineage_report(minute_bars(spark, data_dir))


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices and volumes adjusted for detected stock splits."""
    return splits.split_adjusted_history(minute_bars(spark, data_dir))
