"""Sketch-based approximations for histories too large to aggregate exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import sketches
from barmill.plans.definitions import COMPLETE_BARS_SQL
from barmill.session import scratch_folder
from barmill.sources.partitioned import PartitionedTable
from barmill.sources.tables import minute_bars


def approx_active_securities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per date and estimate active securities over the last 1, 7 and 30 days."""
    path = output or scratch_folder(spark, "sketches")
    table = PartitionedTable(spark, path, sketches.SECURITY_SKETCHES, "date")
    table.replace(sketches.security_sketches(minute_bars(spark, data_dir)))
    return sketches.active_securities(table.read())


EXACT_ACTIVE_SECURITIES_SQL = f"""
WITH traded AS (SELECT DISTINCT isin, trade_date FROM {COMPLETE_BARS_SQL})
SELECT date, count(DISTINCT isin) FILTER (trade_date = date) AS active_1d,
    count(DISTINCT isin) FILTER (trade_date > date - 7) AS active_7d,
    count(DISTINCT isin) AS active_30d
FROM (SELECT DISTINCT trade_date AS date FROM traded)
JOIN traded ON trade_date BETWEEN date - 29 AND date GROUP BY date"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's bar volume quantiles over the full history."""
    return sketches.volume_quantiles(minute_bars(spark, data_dir))


SORTED_VOLUMES_SQL = f"""
SELECT isin, list_sort(list(traded_volume)) AS volumes FROM {COMPLETE_BARS_SQL} GROUP BY isin"""


def approx_busiest_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: securities that account for at least 0.5% of a date's bars."""
    return sketches.busiest_securities(minute_bars(spark, data_dir))


BAR_OWNERS_SQL = f"SELECT trade_date, isin FROM {COMPLETE_BARS_SQL}"
