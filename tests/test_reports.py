"""Tests for the daily report: hand-computed edge cases and invariants that jobs rely on."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from barmill.functions.calendar import is_in_dates
from barmill.operators import reports, rollup
from barmill.sources.tables import minute_bars
from tests.builders import (
    FRIDAY,
    MONDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    make_bar,
    make_dataframe,
)
from tests.compare import assert_same_rows

EDGE_CASE_BARS = [
    make_bar("WKND", FRIDAY, price=100.0),
    make_bar("WKND", SUNDAY, price=50.0),
    make_bar(
        "WKND",
        MONDAY,
        "10:00",
        112.0,
        end_price=113.0,
        max_price=114.0,
        traded_volume=20,
    ),
    make_bar("WKND", MONDAY, "09:00", 110.0, min_price=109.0, traded_volume=30),
    make_bar("NEW", MONDAY, price=7.0),
    make_bar("STALE", THURSDAY, price=8.0),
    make_bar("STALE", MONDAY, price=9.0),
    make_bar("GONE", FRIDAY),
    make_bar("HOLE", FRIDAY, price=20.0),
    make_bar("HOLE", MONDAY, "08:00", 99.0, mnemonic=None),
    make_bar("HOLE", MONDAY, "08:30", 98.0, end_price=float("nan")),
    make_bar("HOLE", MONDAY, price=21.0),
    make_bar("ZERO", FRIDAY, price=0.0),
    make_bar("ZERO", MONDAY, price=5.0),
    make_bar("HALF", FRIDAY, price=1.0),
    make_bar("HALF", MONDAY, price=1.015, min_price=0.545, max_price=1.125),
    make_bar("DUP", MONDAY, price=4.0),
    make_bar("DUP", MONDAY, price=4.0),
    make_bar("TIE", MONDAY, price=6.0),
    make_bar("TIE", MONDAY, price=5.0),
    make_bar("TEXT", MONDAY, "9:05", 2.0),
    make_bar("TEXT", MONDAY, "10:00", 3.0),
]


@pytest.fixture
def odd_bars(spark, odd_dir):
    return minute_bars(spark, odd_dir)


def test_monday_report_handles_edge_cases(spark):
    assert_same_rows(
        reports.report_for_dates(make_dataframe(spark, EDGE_CASE_BARS), [MONDAY]).drop(
            "date"
        ),
        [
            ("WKND", 110.0, 112.0, 109.0, 114.0, 50, 10.0),
            ("NEW", 7.0, 7.0, 7.0, 7.0, 1, None),
            ("STALE", 9.0, 9.0, 9.0, 9.0, 1, None),
            ("HOLE", 21.0, 21.0, 21.0, 21.0, 1, 5.0),
            ("ZERO", 5.0, 5.0, 5.0, 5.0, 1, None),
            ("HALF", 1.01, 1.01, 0.55, 1.12, 1, 1.5),
            ("DUP", 4.0, 4.0, 4.0, 4.0, 2, None),
            ("TIE", 5.0, 6.0, 5.0, 6.0, 2, None),
            ("TEXT", 3.0, 2.0, 2.0, 3.0, 2, None),
        ],
    )


def test_close_to_close_uses_last_available_close_without_rounding(spark):
    report = reports.close_to_close_report(
        make_dataframe(spark, EDGE_CASE_BARS), MONDAY
    )
    changes = dict(report.select("isin", "pct").dropna().collect())
    assert changes == {
        "WKND": 124.0,
        "STALE": 12.5,
        "HOLE": 5.0,
        "HALF": 1.4999999999999902,
    }


def test_daily_report_is_independent_of_row_order_and_partitioning(odd_bars):
    shuffled = odd_bars.repartition(5).sortWithinPartitions(F.desc("start_price"))
    assert_same_rows(reports.daily_report(shuffled), reports.daily_report(odd_bars))


def test_date_subset_reports_match_filtered_full_report(odd_bars):
    days = [date(2021, 8, 15), date(2021, 8, 17), THURSDAY, FRIDAY, TUESDAY]
    full_report = reports.daily_report(odd_bars)
    assert_same_rows(
        reports.report_for_dates(odd_bars, days),
        full_report.filter(is_in_dates("date", days)),
    )
    assert_same_rows(
        reports.report_excluding_dates(odd_bars, days),
        full_report.filter(~is_in_dates("date", days)),
    )


def test_merged_partial_rollups_match_full_rollup(odd_bars):
    in_first_split = F.hash("arrived_at", "traded_volume") % 2 == 0
    partial_rollups = rollup.daily_ohlcv(odd_bars.filter(in_first_split))
    partial_rollups = partial_rollups.union(
        rollup.daily_ohlcv(odd_bars.filter(~in_first_split))
    )
    assert_same_rows(
        rollup.merge_rollups(partial_rollups, ["isin", "date"]),
        rollup.daily_ohlcv(odd_bars),
    )


def test_open_and_close_are_exact_for_packable_and_non_packable_ticks(spark):
    rng = random.Random(4)
    times = [
        "00:00",
        "09:00",
        "09:00:00",
        "09:00:01",
        "09:01",
        "23:59:59",
        "9:00",
        "09:00 ",
        "",
    ]
    prices = [
        1e-7,
        1e-6,
        0.1 + 0.2,
        0.3,
        1 / 3,
        5.0,
        5.000001,
        9_999_999.999999,
        1e7,
        1e300,
    ]
    prices += [0.0, -0.3, -1e300]
    ticks_by_isin = {
        f"S{i}": [
            (rng.choice(times), rng.choice(prices)) for _ in range(rng.randint(1, 12))
        ]
        for i in range(1000)
    }
    bars = [
        make_bar(isin, MONDAY, *tick)
        for isin, ticks in ticks_by_isin.items()
        for tick in ticks
    ]
    result = rollup.daily_ohlcv(make_dataframe(spark, bars)).select(
        "isin", "first_time", "opening_price", "last_time", "closing_price", "bar_count"
    )
    expected = {
        (isin, *min(ticks), *max(ticks), len(ticks))
        for isin, ticks in ticks_by_isin.items()
    }
    assert set(map(tuple, result.collect())) == expected
