"""Tests that injected stock splits are adjusted for exactly and all other data is unchanged."""

from datetime import date

from pyspark.sql import functions as F

from barmill import workdays
from barmill.operators.splits import split_adjusted_history
from barmill.plans import securities
from barmill.plans.reports import daily_report
from barmill.schemas import REPORT
from barmill.sources.tables import minute_bars
from tests.builders import make_bar, make_dataframe
from tests.compare import assert_same_rows

DAYS = workdays.workdays_between(date(2021, 8, 2), date(2021, 8, 27))
PRICES = [100.0 + (7 * i) % 5 for i in range(len(DAYS))]


def history(
    isin: str, prices: list[float], volumes: list[int], bars_a_day: int = 3
) -> list[dict]:
    return [
        make_bar(isin, day, f"09:0{minute}", price, traded_volume=volume)
        for day, price, volume in zip(DAYS, prices, volumes)
        for minute in range(bars_a_day)
    ]


def test_injected_splits_are_detected_and_adjusted(spark):
    splits = {
        "TWICE": {5: 2.0, 12: 10.0},
        "REVERSE": {1: 0.2},
        "LAST_DAY": {19: 1.5},
        "NONE": {},
    }
    unadjusted_bars, expected_bars = [], []
    for isin, ratios in splits.items():
        factors = [1.0] * len(DAYS)
        for split_index, ratio in ratios.items():
            factors[:split_index] = [factor * ratio for factor in factors[:split_index]]
        prices = [price * factor for price, factor in zip(PRICES, factors)]
        unadjusted_bars += history(
            isin, prices, [round(600 / factor) for factor in factors]
        )
        expected_bars += history(isin, PRICES, [600] * len(DAYS))

    adjusted = split_adjusted_history(make_dataframe(spark, unadjusted_bars))
    expected = split_adjusted_history(make_dataframe(spark, expected_bars))
    assert_same_rows(adjusted.select(*REPORT), expected.select(*REPORT))
    assert_same_rows(
        adjusted.select("isin", "date", "split_ratio").dropna(),
        [
            (isin, DAYS[day], ratio)
            for isin in splits
            for day, ratio in splits[isin].items()
        ],
    )


def test_bad_ticks_and_price_crash_are_not_detected_as_splits(spark):
    bad_tick_factors = {0: 10.0, 4: 0.1, 8: 0.0, 9: -1.0, 13: 2.0, 19: 10.0}
    illiquid_prices = [
        price * bad_tick_factors.get(day, 1.0) for day, price in enumerate(PRICES)
    ]
    crash_prices = PRICES[:10] + [price * 0.78 for price in PRICES[10:]]
    volumes = [1] * len(DAYS)
    bars = history("THIN", illiquid_prices, volumes, bars_a_day=1) + history(
        "CRASH", crash_prices, volumes
    )
    bars += history("TWO_PRINTS", [10.0, 100.0], volumes, bars_a_day=1)
    adjusted = split_adjusted_history(make_dataframe(spark, bars))
    assert_same_rows(
        adjusted.select("split_ratio", "adjustment_factor").distinct(), [(None, 1.0)]
    )


def test_adjusted_returns_differ_from_daily_report_only_across_splits(
    spark, sample_dir
):
    adjusted = securities.split_adjusted_history(spark, sample_dir).collect()
    reported_pct = {
        row[:2]: row.pct for row in daily_report(spark, sample_dir).collect()
    }
    assert len(adjusted) == len(reported_pct)
    split_rows = [row for row in adjusted if row.split_ratio]
    assert split_rows and all(
        abs(row.pct) < 10 < abs(reported_pct[row[:2]]) for row in split_rows
    )
    split_isins = {row.isin for row in split_rows}
    assert all(
        row.pct == reported_pct[row[:2]]
        for row in adjusted
        if row.isin not in split_isins
    )


def test_split_detection_has_high_recall_on_noisy_bars(spark, sample_dir):
    split_date = date(2021, 8, 11)
    ratios = F.lit([1.5, 2.0, 3.0, 10.0, 0.25])
    ratio = ratios[F.pmod(F.hash("isin"), F.size(ratios))]
    price_factor = F.when(F.col("trade_date") < split_date, ratio).otherwise(1.0)
    bars = minute_bars(spark, sample_dir)
    prices = {
        name: F.col(name) * price_factor
        for name in bars.columns
        if name.endswith("_price")
    }
    adjusted = split_adjusted_history(bars.withColumns(prices)).filter(
        F.col("date") == split_date
    )
    ratio_matches = (
        adjusted.dropna(subset="pct")
        .select(F.col("split_ratio").eqNullSafe(ratio))
        .collect()
    )
    assert len(ratio_matches) >= 40 and sum(
        row[0] for row in ratio_matches
    ) >= 0.9 * len(ratio_matches)
