"""Data quality checks that find and quantify bar history issues that would distort a report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.calendar import is_workday
from barmill.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds_from_parts,
    epoch_seconds,
    is_valid_time,
)
from barmill.functions.isin import has_isin_format, is_valid_isin, tidy_isin
from barmill.operators.bars import (
    filter_complete_bars,
    missing_columns,
    filter_valid_time_bars,
)
from barmill.operators.skew import join_groups, value_at_rank, with_running_totals
from barmill.schemas import CORE_BAR, SECURITY_DAY_KEYS
from barmill.session import materialize

# Candidate times for the daily run: that evening, at midnight, next morning, and days later.
RUN_HOURS = (18, 24, 30, 72, 168)

_PRICE_COLUMNS = ["start_price", "end_price", "min_price", "max_price"]


def quality_audit(bars: DataFrame) -> DataFrame:
    """Count incomplete bars, and complete bars that violate each rule, per date (including null).

    The rules require a valid time, positive prices, start and end prices within the bar's range,
    a non-negative volume, and no duplicates. A bar can violate several rules.
    """
    row_count = F.col("count")

    def count_violations(condition: Column, weight: Column = row_count) -> Column:
        return F.sum(F.when(F.col("complete") & condition, weight).otherwise(0))

    outside_range = (F.least("start_price", "end_price") < F.col("min_price")) | (
        F.greatest("start_price", "end_price") > F.col("max_price")
    )
    return (
        bars.groupBy(*CORE_BAR)
        .count()
        .withColumn("complete", missing_columns().isNull())
        .groupBy(F.col("trade_date").alias("date"))
        .agg(
            F.sum(row_count).alias("bars"),
            F.sum(F.when(F.col("complete"), 0).otherwise(row_count)).alias(
                "incomplete"
            ),
            count_violations(~is_valid_time(F.col("bar_time"))).alias("bad_time"),
            count_violations(F.least(*_PRICE_COLUMNS) <= 0).alias("nonpositive_price"),
            count_violations(outside_range).alias("outside_range"),
            count_violations(F.col("traded_volume") < 0).alias("negative_volume"),
            count_violations(row_count > 1, row_count - 1).alias("surplus_copies"),
        )
    )


def repeated_bar_impact(bars: DataFrame) -> DataFrame:
    """Find security-days with duplicate bar times and measure the impact on volume.

    ``reported_volume`` sums every row, as the report does. ``corrected_volume`` sums only the
    latest-arriving row per bar time. A time is conflicting if its rows differ in price or volume.
    """
    has_conflict = F.greatest(
        *(F.min(name) != F.max(name) for name in [*_PRICE_COLUMNS, "traded_volume"])
    )
    return (
        filter_complete_bars(bars)
        .groupBy(*SECURITY_DAY_KEYS, "bar_time")
        .agg(
            (F.count("*") > 1).alias("repeated"),
            has_conflict.alias("conflicting"),
            F.sum("traded_volume").alias("reported"),
            F.max(F.struct("arrived_at", "traded_volume"))["traded_volume"].alias(
                "corrected"
            ),
        )
        .groupBy("isin", F.col("trade_date").alias("date"))
        .agg(
            F.count_if("repeated").alias("repeated_times"),
            F.count_if("conflicting").alias("conflicting_times"),
            F.sum("reported").alias("reported_volume"),
            F.sum("corrected").alias("corrected_volume"),
        )
        .filter(F.col("repeated_times") > 0)
    )


def delivery_lag(bars: DataFrame) -> DataFrame:
    """Compute each date's exact median, 99th percentile and maximum delivery lag in seconds."""
    midnight = epoch_seconds_from_parts(F.col("trade_date"), F.lit(0))
    arrival_second = (
        F.floor(epoch_seconds(F.col("arrived_at"))).cast("bigint") - midnight
    )
    histogram = (
        filter_valid_time_bars(bars)
        .withColumn("arrival", arrival_second)
        .withColumn("lag", F.col("arrival") - F.col("second"))
        .groupBy(F.col("trade_date").alias("date"), "lag")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("arrival") >= SECONDS_PER_DAY).alias("after_midnight"),
        )
    )
    return (
        with_running_totals(histogram, ["date"], ["lag"], ["bars"])
        .groupBy("date")
        .agg(
            F.sum("bars").alias("bars"),
            value_at_rank("lag", "bars", F.col("bars_total") / 2).alias("median_lag"),
            value_at_rank("lag", "bars", F.col("bars_total") * 99 / 100).alias(
                "p99_lag"
            ),
            F.max("lag").alias("max_lag"),
            F.sum("after_midnight").alias("after_midnight"),
        )
    )


def run_time_coverage(bars: DataFrame, hours: Sequence[int] = RUN_HOURS) -> DataFrame:
    """Measure each date's completeness at each run time, in hours from the start of that date.

    ``arrived_bars`` counts the bars received by then. ``settled_securities`` counts the securities
    whose bars for that date had all arrived.
    """
    midnight = F.col("trade_date").cast("timestamp_ntz")
    on_time_flags = (
        F.col("arrived_at") <= F.timestamp_add("HOUR", F.lit(hour), midnight)
        for hour in hours
    )
    arrived_count = F.col("arrived")
    return (
        filter_complete_bars(bars)
        .groupBy(*SECURITY_DAY_KEYS, "arrived_at")
        .count()
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.sum("count").alias("bars"),
            F.array(
                *(F.sum(flag.cast("int") * F.col("count")) for flag in on_time_flags)
            ).alias("by_hour"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(hours)), "by_hour")).alias(
                "hour", "arrived"
            ),
        )
        .groupBy(F.col("trade_date").alias("date"), F.col("hour").alias("run_hour"))
        .agg(
            F.sum("bars").alias("bars"),
            F.sum(arrived_count).alias("arrived_bars"),
            F.count("*").alias("securities"),
            F.count_if(arrived_count == F.col("bars")).alias("settled_securities"),
        )
    )


def price_outliers(
    bars: DataFrame, factor: float = 2.0, min_bars: int = 3
) -> DataFrame:
    """Return bars whose start price is more than ``factor`` times above or below the day's median.

    Uses the exact lower median. Only security-days with at least ``min_bars`` bars and a positive
    median are checked. A day whose prices are all within the factor of each other cannot contain
    an outlier, so a cheap pre-filter avoids the sort for nearly all days.
    """
    price = F.col("start_price")
    median = F.col("median_price")
    bar_prices = filter_complete_bars(bars).select(
        *SECURITY_DAY_KEYS, "bar_time", "start_price"
    )
    candidate_days = (
        bar_prices.groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.count("*").alias("bars"),
            (F.max(price) > F.min(price) * factor).alias("spread"),
        )
        .filter(F.col("spread") & (F.col("bars") >= min_bars))
    )
    candidate_bars = join_groups(
        bar_prices, candidate_days, SECURITY_DAY_KEYS, size="bars"
    )
    candidate_bars = materialize(candidate_bars.select(*bar_prices.columns))
    histogram = candidate_bars.groupBy(*SECURITY_DAY_KEYS, price).agg(
        F.count("*").alias("bars")
    )
    medians = (
        with_running_totals(histogram, SECURITY_DAY_KEYS, [price], ["bars"])
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.sum("bars").alias("bars"),
            value_at_rank("start_price", "bars", F.col("bars_total") / 2).alias(
                "median_price"
            ),
        )
        .filter(median > 0)
    )
    return (
        join_groups(candidate_bars, medians, SECURITY_DAY_KEYS, size="bars")
        .filter(~price.between(median / factor, median * factor))
        .drop("bars")
    )


def isin_validation(bars: DataFrame) -> DataFrame:
    """Classify each ISIN as ``valid``, ``bad_check_digit`` or ``bad_format``, with its row count.

    ``repaired`` is the trimmed, uppercased form of a malformed ISIN, if that form is valid.
    """
    isin = F.col("isin")
    normalized = tidy_isin(F.col("isin"))
    status = (
        F.when(~has_isin_format(isin), "bad_format")
        .when(is_valid_isin(isin), "valid")
        .otherwise("bad_check_digit")
    )
    return (
        bars.filter(isin.isNotNull())
        .groupBy(isin)
        .agg(F.count("*").alias("bars"))
        .select(
            isin,
            status.alias("status"),
            "bars",
            F.when(
                ~has_isin_format(isin) & is_valid_isin(normalized), normalized
            ).alias("repaired"),
        )
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Find each gap of consecutive market days between two on which a security traded.

    A market day is a workday on which any security traded.
    """
    security_days = (
        filter_complete_bars(bars)
        .filter(is_workday(F.col("trade_date")))
        .select(*SECURITY_DAY_KEYS)
    )
    security_days = materialize(security_days.distinct())
    # One row per date, so this is small enough for an unpartitioned window and a broadcast.
    date_window = Window.orderBy("trade_date")
    market_days = (
        security_days.select("trade_date")
        .distinct()
        .select(
            "trade_date",
            F.row_number().over(date_window).cast("bigint").alias("day_number"),
            F.lag("trade_date").over(date_window).alias("day_before"),
            F.lead("trade_date").over(date_window).alias("day_after"),
        )
    )
    security_window = Window.partitionBy("isin").orderBy("trade_date")
    return (
        security_days.join(F.broadcast(market_days), "trade_date")
        .select(
            "isin",
            F.lag("day_after").over(security_window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_number") - F.lag("day_number").over(security_window) - 1).alias(
                "missed_days"
            ),
        )
        .filter(F.col("missed_days") > 0)
    )


def audit_sample(bars: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample each security's distinct complete bars, with their ``population`` count.

    Uses bottom-k sampling on a seeded hash, so the sample does not depend on row order. A histogram
    of hash bit lengths per security gives the maximum length a sampled hash can have. Only the few
    rows within that threshold need to be sorted.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *CORE_BAR), 1)
    complete_bars = filter_complete_bars(bars).select(*CORE_BAR)
    hash_bits = F.floor(F.log2(row_hash + 1.0))
    security_window = Window.partitionBy("isin")
    preceding_window = security_window.orderBy("digits").rowsBetween(
        Window.unboundedPreceding, -1
    )
    thresholds = (
        complete_bars.groupBy(*CORE_BAR)
        .count()
        .groupBy("isin", hash_bits.alias("digits"))
        .agg(F.count("*").alias("tickets"), F.sum("count").alias("bars"))
        .withColumn(
            "can_win",
            F.zeroifnull(F.sum("tickets").over(preceding_window)) < sample_size,
        )
        .groupBy("isin")
        .agg(
            F.sum("bars").alias("bars"),
            F.sum("tickets").alias("population"),
            F.max(F.when(F.col("can_win"), F.col("digits"))).alias("most_digits"),
        )
    )
    return (
        join_groups(complete_bars, thresholds, ["isin"], size="bars")
        .filter(hash_bits <= F.col("most_digits"))
        .distinct()
        .withColumn(
            "draw", F.row_number().over(security_window.orderBy(row_hash, *CORE_BAR))
        )
        .filter(F.col("draw") <= sample_size)
        .select(*CORE_BAR, "population")
    )
