"""Anomaly scores per security-day, combining price change, range, volume and timing.

Each metric is first standardized against the security's own history using the median and IQR, which
are robust to bad prints. The score is the Mahalanobis distance of the four z-scores: a wide range
on heavy volume is common and scores lower than a wide range on no volume.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.clock import is_valid_time, second_of_day
from barmill.functions.prices import pct_change
from barmill.operators.reports import previous_workday_open
from barmill.operators.rollup import daily_ohlcv
from barmill.session import materialize

METRICS = ("change", "range", "volume", "timing")

# Securities with fewer observations than this fall back to the market-wide baseline.
MIN_HISTORY = 10

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the standard deviation, so that a flat history does not make every tick an outlier.
_MIN_DEVIATION = 0.1
_QUARTILES = [0.25, 0.5, 0.75]


def compute_daily_metrics(bars: DataFrame) -> DataFrame:
    """Compute metrics per security-day: the report's percent ``change``, log-scaled ``range``
    (relative to price) and ``volume``, and ``timing`` (the mean hour of the day's bars).
    """
    time = F.col("bar_time")
    has_valid_time = is_valid_time(time)
    daily = daily_ohlcv(
        bars,
        timed=has_valid_time.cast("int"),
        seconds=F.when(has_valid_time, second_of_day(time)),
    )
    low, high = F.col("min_price"), F.col("max_price")
    range_pct = F.try_divide(high - low, F.greatest(F.abs(high), F.abs(low))) * 100
    return daily.select(
        "isin",
        "date",
        pct_change(F.col("opening_price"), previous_workday_open()).alias("change"),
        F.asinh(range_pct).alias("range"),
        (F.signum("traded_volume") * F.log1p(F.abs("traded_volume"))).alias("volume"),
        (F.try_divide("seconds", "timed") / 3600).alias("timing"),
    )


def compute_anomaly_scores(bars: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Return the four z-scores, anomaly ``score`` and most extreme metric for each security-day.

    A typical day scores about 2. A missing metric gets a z-score of 0.
    ``market_baselines`` lists the metrics that used the market baseline due to too little history.
    """
    metrics = materialize(compute_daily_metrics(bars))
    market_quartiles = metrics.agg(
        *(F.percentile_approx(name, _QUARTILES) for name in METRICS)
    ).first()
    z_columns = [f"{name}_z" for name in METRICS]
    market_fallbacks = (F.when(~_has_history(name), name) for name in METRICS)
    z_scores = materialize(
        metrics.select(
            "isin",
            "date",
            *(
                _robust_z_score(*pair).alias(name)
                for name, pair in zip(z_columns, zip(METRICS, market_quartiles))
            ),
            F.concat_ws(",", *market_fallbacks).alias("market_baselines"),
        )
    )
    precision_matrix = np.linalg.inv(_estimate_correlation_matrix(z_scores, z_columns))
    squared_distance = sum(
        F.col(left) * F.col(right) * float(weight)
        for (left, right), weight in zip(
            product(z_columns, z_columns), precision_matrix.flat
        )
    )
    causes = (
        F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("name"))
        for name in METRICS
    )
    return z_scores.withColumn("score", F.sqrt(squared_distance)).withColumns(
        {
            "main_cause": F.greatest(*causes)["name"],
            "needs_review": F.col("score") >= review_threshold,
        }
    )


def _has_history(metric: str) -> Column:
    return F.count(metric).over(Window.partitionBy("isin")) >= MIN_HISTORY


def _robust_z_score(metric: str, market_quartiles: list[float] | None) -> Column:
    security_quartiles = F.percentile(metric, _QUARTILES).over(
        Window.partitionBy("isin")
    )
    quartiles = F.when(_has_history(metric), security_quartiles).otherwise(
        F.lit(market_quartiles)
    )
    robust_std = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_DEVIATION)
    )
    return F.zeroifnull((F.col(metric) - quartiles[1]) / robust_std)


def _estimate_correlation_matrix(z_scores: DataFrame, columns: list[str]) -> np.ndarray:
    """Estimate the z-score correlation matrix for typical days, clipping outliers first."""
    clipped = [F.greatest(F.least(name, F.lit(3.0)), F.lit(-3.0)) for name in columns]
    products = (
        F.zeroifnull(F.avg(left * right)) for left, right in product(clipped, clipped)
    )
    means = np.reshape(z_scores.agg(*products).first(), (len(columns), -1))
    # Regularize the diagonal to keep the matrix invertible.
    moments = means + np.eye(len(columns)) / 20
    scale = np.sqrt(np.diag(moments))
    return moments / np.outer(scale, scale)
