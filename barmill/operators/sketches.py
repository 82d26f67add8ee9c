"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.bars import filter_complete_bars

SECURITY_SKETCHES = {"date": "date", "securities": "binary"}

# A theta sketch keeps the 2**14 smallest hashes: 128 kB, exact up to that many securities, and with
# a standard error of 0.8 percent beyond. Its union does not depend on the order of its inputs.
_LOG_SKETCH_SIZE = 14


def security_sketches(bars: DataFrame) -> DataFrame:
    """Build one theta sketch per date of the securities that have a complete bar."""
    # Hash the ISIN first, because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("isin"), _LOG_SKETCH_SIZE)
    by_date = filter_complete_bars(bars).groupBy(F.col("trade_date").alias("date"))
    return by_date.agg(sketch.alias("securities"))


def active_securities(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct securities traded in trailing windows ending on each sketch's date."""
    age = F.col("age")
    estimates = (
        F.theta_sketch_estimate(
            F.theta_union_agg(F.when(age < days, F.col("securities")), _LOG_SKETCH_SIZE)
        ).alias(f"active_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )


def volume_quantiles(bars: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 bar volume per security, within a relative ``rank_error``."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "traded_volume", list(levels.values()), round(1 / rank_error)
    )
    return (
        filter_complete_bars(bars)
        .groupBy("isin")
        .agg(
            F.count("*").alias("bars"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
    )


def busiest_securities(bars: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: securities with at least ``min_share`` of a date's complete bars.

    A fixed-size frequent-items sketch estimates counts to within 10% of that threshold. Every
    security at or above the threshold is returned, and none below 80% of it.
    """
    # The sketch's error is below 3.5 / max_tracked of the total bar count.
    max_tracked = round(40 / min_share)
    k = round(1.25 / min_share) + 1
    top_k = F.call_function("approx_top_k", F.col("isin"), F.lit(k), F.lit(max_tracked))
    return (
        filter_complete_bars(bars)
        .groupBy(F.col("trade_date").alias("date"))
        .agg(top_k.alias("top"), F.count("*").alias("day_bars"))
        .select("date", F.inline("top").alias("isin", "bar_estimate"), "day_bars")
        .filter(F.col("bar_estimate") >= F.col("day_bars") * (0.9 * min_share))
    )
