"""Forecasting, classification, clustering and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.models import (
    large_moves,
    security_types,
    trading_profiles,
    unusual_days,
    volatility,
)
from barmill.models import volume_forecast as volumes
from barmill.plans.reports import DAILY_OHLCV_SQL, DAILY_REPORT_SQL, daily_report
from barmill.session import scratch_folder
from barmill.sources.tables import minute_bars

TRAINING_CUTOFF = date(2021, 9, 1)


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a daily volume model, then forecast each day from the cutoff onward."""
    model_path = output or scratch_folder(spark, "volume-model")
    return volumes.backtest(minute_bars(spark, data_dir), cutoff, model_path)


FORECAST_DAYS_SQL = f"""
SELECT isin, date, ln(traded_volume) AS actual, lag(actual) OVER history AS naive
FROM ({DAILY_OHLCV_SQL}) WHERE traded_volume > 0 AND isodow(date) <= 5
WINDOW history AS (PARTITION BY isin ORDER BY date)
QUALIFY row_number() OVER history > 5 AND date >= '{TRAINING_CUTOFF}'"""


def large_move_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a classifier for price moves over 2%, then score from the cutoff onward."""
    model_path = output or scratch_folder(spark, "move-model")
    return large_moves.backtest(minute_bars(spark, data_dir), cutoff, model_path)


LARGE_MOVES_SQL = f"""
SELECT isin, date, abs(pct) > 2 AS large_move
FROM ({DAILY_REPORT_SQL}) WHERE pct IS NOT NULL AND date >= '{TRAINING_CUTOFF}'"""


def trading_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities into four clusters by hourly trading profile."""
    profiles = trading_profiles.build_hourly_profiles(minute_bars(spark, data_dir))
    return trading_profiles.cluster_profiles(profiles)


def security_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing security types, also predicting a holdout set of ISINs ending in 0 or 1."""
    is_holdout = F.substring("isin", -1, 1).isin("0", "1")
    return security_types.impute_types(minute_bars(spark, data_dir), is_holdout)


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model for each security and forecast next-day risk."""
    return volatility.fit_volatility_models(daily_report(spark, data_dir))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per security and day, to select rows for review before publishing."""
    return unusual_days.compute_anomaly_scores(minute_bars(spark, data_dir))


SECURITY_DAYS_SQL = f"SELECT isin, date FROM ({DAILY_OHLCV_SQL})"
