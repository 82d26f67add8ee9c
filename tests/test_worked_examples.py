"""Query tests on small inputs with hand-calculated results, covering ties and boundary cases."""

from datetime import timedelta

from barmill import schemas, workdays
from barmill.operators import (
    deliveries,
    indicators,
    intraday,
    quality,
    release,
    reports,
    requests,
    rollup,
    securities,
)
from barmill.operators.bars import deduplicate_bars
from barmill.plans import release as release_plans
from tests.builders import (
    FRIDAY,
    HEADER,
    MONDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    make_bar,
    make_dataframe,
    line,
)
from tests.compare import assert_same_rows
from tests.odd_tables import SCHEMAS


def test_open_and_close_break_ties_by_price_and_compare_times_as_strings(spark):
    ticks = [
        ("09:00", 11.0),
        ("09:00", 10.0),
        ("09:00", 10.0),
        ("17:00", 12.0),
        ("9:05", 7.0),
    ]
    bars = [make_bar("A", MONDAY, *tick) for tick in ticks]
    bars += [
        make_bar("A", MONDAY, "08:00", mnemonic=None),
        make_bar("a", MONDAY, price=3.0),
    ]
    result_df = rollup.with_open_close(make_dataframe(spark, bars))
    assert_same_rows(
        result_df.select("isin", "start_price", "opening_price", "closing_price"),
        [*(("A", price, 10.0, 7.0) for _, price in ticks), ("a", 3.0, 3.0, 3.0)],
    )


def test_pct_baselines_handle_weekends_zero_prices_and_missing_days(spark):
    prices_by_day = {
        FRIDAY: (10.0, 20.0),
        SUNDAY: (0.0, 8.0),
        MONDAY: (12.0, 16.0),
        WEDNESDAY: (6.0, 8.0),
    }
    # Each day's two bars share a timestamp, so the lower price is the open and the higher the close.
    bars = [
        make_bar("A", day, price=price)
        for day, prices in prices_by_day.items()
        for price in prices
    ]
    assert_same_rows(
        reports.pct_baselines(make_dataframe(spark, bars)),
        [
            ("A", FRIDAY, None, None, None, None, None, None, None),
            ("A", SUNDAY, 10.0, FRIDAY, 10.0, 20.0, -100.0, -100.0, -60.0),
            ("A", MONDAY, 10.0, SUNDAY, 0.0, 8.0, 20.0, None, 100.0),
            ("A", WEDNESDAY, None, MONDAY, 12.0, 16.0, None, -50.0, -50.0),
        ],
    )


def test_rsi_and_atr_start_on_fifteenth_day_with_positive_close(spark):
    days = workdays.days_between(MONDAY, MONDAY + timedelta(days=16))
    closes = [10.0, 12.0] * 7 + [0.0, 10.0, 25.0]
    bars = [make_bar("A", day, price=close) for day, close in zip(days, closes)]
    bars += [make_bar("FLAT", day) for day in days[:15]] + [
        make_bar("SHORT", day) for day in days[:14]
    ]
    # Seven gains and seven losses of 2 average 1 each. A gain of 15 updates these to 28/14 and 13/14.
    assert_same_rows(
        indicators.rsi_atr(make_dataframe(spark, bars)),
        [
            ("A", days[15], 50.0, 2.0),
            ("A", days[16], 2800 / 41, 41 / 14),
            ("FLAT", days[14], None, 0.0),
        ],
    )


def test_price_grid_includes_bars_at_grid_time_and_forward_fills_overnight(spark):
    ticks = [("07:15", 10.0), ("07:15:00", 11.0), ("07:30:01", 12.0), ("16:00", 13.0)]
    bars = [
        *(make_bar("A", MONDAY, *tick) for tick in ticks),
        make_bar("A", TUESDAY, "15:30", 14.0),
    ]
    grid = {
        row.grid_time: row[2:]
        for row in intraday.price_grid(make_dataframe(spark, bars)).collect()
    }
    expected = {
        at(MONDAY, "07:00"): (None, None),
        at(MONDAY, "07:15"): (11.0, 0),
        at(MONDAY, "07:30"): (11.0, 900),
        at(MONDAY, "07:45"): (12.0, 899),
        at(TUESDAY, "07:00"): (13.0, 15 * 3600),
        at(TUESDAY, "15:30"): (14.0, 0),
    }
    assert len(grid) == 70 and expected.items() <= grid.items()


def test_vwap_and_twap_weight_prices_by_volume_and_time(spark):
    ticks = [
        ("09:00", 10.0, 1),
        ("09:00:00", 20.0, 3),
        ("09:03", 40.0, 0),
        ("09:04", 0.0, 9),
    ]
    bars = [
        make_bar("A", MONDAY, time, price, traded_volume=volume)
        for time, price, volume in ticks
    ]
    bars.append(make_bar("IDLE", MONDAY, price=5.0, traded_volume=0))
    # VWAP is (10 + 3 * 20) / 4. TWAP weights 20 by three minutes and 40 by one minute.
    expected = [("A", MONDAY, 17.5, 25.0), ("IDLE", MONDAY, None, 5.0)]
    assert_same_rows(intraday.vwap_twap(make_dataframe(spark, bars)), expected)


def test_overnight_gap_is_filled_when_range_touches_previous_close(spark):
    bars = [make_bar("A", FRIDAY), make_bar("A", MONDAY, price=20.0, min_price=10.0)]
    bars += [make_bar("A", MONDAY, price=25.0), make_bar("A", WEDNESDAY, price=20.0)]
    assert_same_rows(
        reports.overnight_gaps(make_dataframe(spark, bars)),
        [
            ("A", MONDAY, FRIDAY, 100.0, 25.0, True),
            ("A", WEDNESDAY, MONDAY, -20.0, 0.0, False),
        ],
    )


def test_corrected_report_counts_only_latest_version_of_each_bar(spark):
    late_arrival = at(TUESDAY, "08:00")
    bars = [make_bar("A", MONDAY, traded_volume=9)] * 2 + [
        make_bar("A", MONDAY, "10:00", 12.0)
    ]
    for price, volume in ((7.0, 3), (8.0, 2)):
        bars.append(
            make_bar(
                "A", MONDAY, price=price, traded_volume=volume, arrived_at=late_arrival
            )
        )
    report_df = reports.daily_report(deduplicate_bars(make_dataframe(spark, bars)))
    assert_same_rows(report_df, [("A", MONDAY, 7.0, 12.0, 7.0, 12.0, 4, None)])


def test_published_report_includes_only_bars_received_by_latest_run(spark):
    bars = [
        make_bar("A", FRIDAY),
        make_bar("A", MONDAY, price=11.0),
        make_bar("A", TUESDAY),
    ]
    bars.append(make_bar("A", MONDAY, "08:00", 5.0, arrived_at=at(MONDAY, "20:00:01")))
    ledger_df = make_dataframe(
        spark,
        [(MONDAY, at(MONDAY, time)) for time in ("19:00", "20:00")],
        schemas.LEDGER,
    )
    report_df = reports.report_as_published(make_dataframe(spark, bars), ledger_df)
    assert_same_rows(report_df, [("A", MONDAY, 11.0, 11.0, 11.0, 11.0, 1, 10.0)])


def test_coverage_includes_bars_arriving_exactly_at_run_time(spark):
    bars = [
        make_bar("A", MONDAY),
        make_bar("B", MONDAY),
        make_bar("B", MONDAY, arrived_at=at(MONDAY, "20:00:01")),
    ]
    assert_same_rows(
        quality.run_time_coverage(make_dataframe(spark, bars), [19, 20, 21]),
        [(MONDAY, 19, 3, 0, 2, 0), (MONDAY, 20, 3, 2, 2, 1), (MONDAY, 21, 3, 3, 2, 2)],
    )


def test_classifies_each_reason_for_missing_pct_change(spark):
    bars = [
        make_bar(isin, day)
        for isin in ("DROPPED", "PAUSED")
        for day in (THURSDAY, MONDAY)
    ]
    bars += [
        make_bar("DROPPED", FRIDAY, mnemonic=None),
        make_bar("ZERO", FRIDAY, price=0.0),
    ]
    bars += [
        make_bar("ZERO", MONDAY),
        make_bar("NEW", MONDAY),
        make_bar("NEW", WEDNESDAY),
    ]
    result_df = release.missing_pct_reasons(make_dataframe(spark, bars)).filter(
        f"date >= '{MONDAY}'"
    )
    assert_same_rows(
        result_df.select("isin", "reason"),
        [
            ("DROPPED", "incomplete_bars"),
            ("PAUSED", "not_traded"),
            ("ZERO", "zero_base"),
            ("NEW", "first_day"),
            ("NEW", "market_closed"),
        ],
    )


def test_caller_usage_and_date_patterns_deduplicate_requests(spark):
    raw_requests = [
        ("09:00", "13/09/21"),
        ("09:00:59", "14/09/21"),
        ("09:01", "20210913"),
        ("09:02", "now"),
    ]
    rows = [
        (request_id, at(MONDAY, time), 7, raw_date)
        for request_id, (time, raw_date) in enumerate(raw_requests)
    ]
    requests_df = make_dataframe(
        spark,
        [*rows, rows[0], (9, at(MONDAY, "09:00"), None, None)],
        schemas.REPORT_REQUESTS,
    )
    usage_df = requests.caller_usage(requests.resolve_requests(requests_df, TUESDAY))
    assert_same_rows(usage_df, [(7, MONDAY, 4, 3, 2)])
    assert_same_rows(
        requests.unparsed_date_patterns(requests_df),
        [("99/99/99", 2, "13/09/21"), ("a", 1, "now")],
    )


def test_bar_is_misfiled_unless_file_date_is_trade_date_or_previous_workday(spark):
    schema = {"trade_date": "date", "file_date": "date", "traded_volume": "bigint"}
    volume_by_file_date = {FRIDAY: 1, SUNDAY: 2, MONDAY: 4, TUESDAY: 8}
    bars_df = make_dataframe(
        spark, [(MONDAY, *entry) for entry in volume_by_file_date.items()], schema
    )
    assert_same_rows(
        deliveries.count_misfiled_bars(bars_df), [(MONDAY, 4, 2, 15, 10, TUESDAY)]
    )


def test_detects_resent_files_regardless_of_layout_and_ignores_error_pages(spark):
    original_lines = [HEADER, line("A", MONDAY), line("B", MONDAY)]
    contents = {
        "first": original_lines,
        "reordered": [
            ",".join(reversed(text.replace("10", "10.0").split(",")))
            for text in original_lines
        ],
        "half": [*original_lines[:2], line("C", MONDAY), line("NA", MONDAY)],
        "third": [*original_lines[:2], line("D", MONDAY), line("E", MONDAY)],
        "page": ["<html>", "timed out"],
        "page again": ["<html>", "timed out"],
    }
    # All files have the same arrival time, so the smallest key is treated as the original.
    files = [
        (f"{MONDAY}/{key}", at(MONDAY, "10:00"), file_lines[0])
        for key, file_lines in contents.items()
    ]
    lines = [
        (0, f"{MONDAY}/{key}", text)
        for key, file_lines in contents.items()
        for text in file_lines[1:]
    ]
    assert_same_rows(
        deliveries.resent_files(
            make_dataframe(spark, files, SCHEMAS["source_files"]),
            make_dataframe(spark, lines, SCHEMAS["source_lines"]),
        ),
        [
            (f"{MONDAY}/reordered", f"{MONDAY}/first", 2, 2, 1.0),
            (f"{MONDAY}/half", f"{MONDAY}/first", 2, 1, 0.5),
        ],
    )


def test_release_checks_block_failed_deliveries_but_pass_high_volume_and_early_close_days(
    spark,
):
    def make_session(hours=range(7, 16), isins="ABC", **overrides):
        return [(isin, f"{hour:02}:30", overrides) for hour in hours for isin in isins]

    deliveries_by_status = [
        ("ok", make_session()),
        ("ok", make_session(isins="ABCDEFGHI")),
        ("ok", make_session(range(7, 12), "A")),
        ("closed", []),
        ("no_bars", []),
        ("missing_hours", make_session(range(7, 15))),
        (
            "incomplete_hours",
            make_session(range(7, 15)) + make_session([15], start_price=None),
        ),
        ("ok", make_session() + make_session([9], "A")),
        ("doubled_hours", make_session() + make_session([9], "AB")),
    ]
    days = workdays.workdays_between(MONDAY, MONDAY + timedelta(days=10))
    bars = [
        make_bar(isin, day, time, **overrides)
        for day, (_, bar_specs) in zip(days, deliveries_by_status)
        for isin, time, overrides in bar_specs
    ]
    closures = [
        (days[2], None, 12),
        (days[2], None, 14),
        (days[3], "x", 13),
        (days[3], "y", None),
    ]
    holidays_df = make_dataframe(spark, closures, schemas.MARKET_HOLIDAYS)
    results = sorted(
        release.release_checks(make_dataframe(spark, bars), holidays_df).collect()
    )
    assert [row.status for row in results] == [
        status for status, _ in deliveries_by_status
    ]
    assert (results[5].missing_hours, results[8].doubled_hours) == ("15", "09")


def test_release_checks_pass_for_all_previously_released_dates(spark, data_root):
    results = release_plans.release_checks(spark, str(data_root / "sf0.1")).collect()
    assert {row.status for row in results if row.date.month < 10} == {"ok", "closed"}
    assert len({row.status for row in results}) == 6


def test_lineage_links_successor_and_mistyped_isins_but_not_unrelated_securities(spark):
    valid_isin = "QM0076LLZR43"
    history_by_ticker = {
        "renamed": [
            ("OLD", THURSDAY, 10.0),
            ("MID", FRIDAY, 11.0),
            ("NEW", MONDAY, 22.0),
        ],
        "passed on": [("CHEAP", FRIDAY, 10.0), ("DEAR", MONDAY, 500.0)],
        "shared": [("ONE", FRIDAY, 10.0), ("ONE", MONDAY, 10.0), ("TWO", MONDAY, 12.0)],
        "typed": [
            (isin, MONDAY, 5.0)
            for isin in (
                valid_isin,
                valid_isin.lower(),
                valid_isin[:11],
                f" {valid_isin}",
            )
        ],
    }
    bars = [
        make_bar(isin, day, price=price, mnemonic=ticker)
        for ticker, history in history_by_ticker.items()
        for isin, day, price in history
    ]
    report_df = securities.lineage_report(make_dataframe(spark, bars))
    assert_same_rows(
        report_df.select("isin", "date", "traded_volume", "pct"),
        [
            *[
                ("NEW", THURSDAY, 1, None),
                ("NEW", FRIDAY, 1, 10.0),
                ("NEW", MONDAY, 1, 100.0),
            ],
            *[("CHEAP", FRIDAY, 1, None), ("DEAR", MONDAY, 1, None)],
            *[
                ("ONE", FRIDAY, 1, None),
                ("ONE", MONDAY, 1, 0.0),
                ("TWO", MONDAY, 1, None),
            ],
            (valid_isin, MONDAY, 4, None),
        ],
    )
