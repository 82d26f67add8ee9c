"""Queries that load the bar history into validated or incrementally updated tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.jobs.bar_tables import (
    LatestBarsTable,
    DailyRollupTable,
    validate_and_store_bars,
)
from barmill.plans.definitions import (
    COMPLETE_BARS_SQL,
    CORE_COLUMNS_SQL,
    IS_COMPLETE_SQL,
    LATEST_VERSIONS_SQL,
    ohlcv_sql,
)
from barmill.schemas import DELIVERED_BAR
from barmill.session import scratch_folder
from barmill.sources.tables import minute_bars


def quarantine_incomplete_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store complete bars and return the quarantined bars with their missing columns.

    The quarantined bars are those that reports exclude.
    """
    table = validate_and_store_bars(
        minute_bars(spark, data_dir), output or scratch_folder(spark, "bars")
    )
    return table.quarantined().select(*DELIVERED_BAR, "missing_columns")


QUARANTINE_INCOMPLETE_BARS_SQL = f"""
SELECT {CORE_COLUMNS_SQL}, arrived_at, concat_ws(',',
    if(isin IS NULL, 'isin', NULL),
    if(mnemonic IS NULL, 'mnemonic', NULL),
    if(trade_date IS NULL, 'trade_date', NULL),
    if(bar_time IS NULL, 'bar_time', NULL),
    if(NOT isnan(start_price), NULL, 'start_price'),
    if(NOT isnan(end_price), NULL, 'end_price'),
    if(NOT isnan(min_price), NULL, 'min_price'),
    if(NOT isnan(max_price), NULL, 'max_price'),
    if(traded_volume IS NULL, 'traded_volume', NULL)) AS missing_columns
FROM minute_bars WHERE NOT {IS_COMPLETE_SQL}"""


def upsert_corrected_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_load_cutoff: date = date(2021, 9, 1),
) -> DataFrame:
    """Load arrivals before the cutoff, upsert the rest, and return each bar's latest version."""
    bars = minute_bars(spark, data_dir)
    is_initial_load = F.col("arrived_at") < F.lit(initial_load_cutoff).cast(
        "timestamp_ntz"
    )
    table = LatestBarsTable(spark, output or scratch_folder(spark, "bars"))
    table.merge(bars.filter(is_initial_load))
    table.merge(bars.filter(~is_initial_load))
    return table.read()


UPSERT_CORRECTED_BARS_SQL = (
    f"SELECT {CORE_COLUMNS_SQL}, arrived_at FROM {LATEST_VERSIONS_SQL}"
)


def merge_daily_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily rollup by arrival month, merging late-arriving bars into existing days."""
    table = DailyRollupTable(spark, output or scratch_folder(spark, "rollup"))
    arrival_month = F.trunc(F.col("arrived_at").cast("date"), "month")
    table.merge_all(minute_bars(spark, data_dir), arrival_month)
    return table.read().drop("first_time", "last_time")


MERGE_DAILY_DELIVERIES_SQL = f"""
SELECT isin, trade_date AS date, {ohlcv_sql()}, count(*) AS bar_count,
    count(DISTINCT date_trunc('month', arrived_at)) AS deliveries
FROM {COMPLETE_BARS_SQL} GROUP BY isin, trade_date"""
