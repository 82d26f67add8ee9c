"""Test column expressions against plain Python. Identifiers and malformed inputs are synthetic."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmill import workdays
from barmill.functions import calendar, clock, isin, keys, parsing, prices
from tests.builders import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    make_dataframe,
)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, sql_type: str = "string") -> None:
        input_df = make_dataframe(
            spark, [(value,) for value in cases], {"value": sql_type}
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_cases


def test_workday_helpers_handle_weekends():
    assert {workdays.previous_workday(day) for day in (SATURDAY, SUNDAY, MONDAY)} == {
        FRIDAY
    }
    assert workdays.with_previous_workdays([FRIDAY, TUESDAY]) == {
        THURSDAY,
        FRIDAY,
        MONDAY,
        TUESDAY,
    }
    assert workdays.with_dependent_days([FRIDAY]) == {FRIDAY, SATURDAY, SUNDAY, MONDAY}
    assert workdays.with_dependent_days([SUNDAY]) == {SUNDAY}
    assert workdays.workdays_between(FRIDAY, MONDAY) == [FRIDAY, MONDAY]
    assert workdays.workdays_between(MONDAY, FRIDAY) == []


def test_min_and_max_dates_do_not_overflow():
    assert workdays.with_previous_workdays([date.min]) == {date.min}
    assert workdays.with_dependent_days([date.max]) == {date.max}


def test_calendar_expressions_match_python_around_unix_epoch(check):
    days = workdays.days_between(date(1969, 12, 10), date(1970, 1, 20))
    check(calendar.is_workday, {day: workdays.is_workday(day) for day in days}, "date")
    check(
        calendar.previous_workday,
        {day: workdays.previous_workday(day) for day in days},
        "date",
    )

    def workday_number_diff(day):
        previous = calendar.previous_workday(day)
        return calendar.workday_number(day) - calendar.workday_number(previous)

    check(workday_number_diff, dict.fromkeys(days, 1), "date")


def test_round_cents_matches_numpy_including_ties(check):
    values = np.arange(-5000, 5001) / 1000
    check(
        prices.round_cents,
        dict(zip(values.tolist(), values.round(2).tolist())),
        "double",
    )


def test_pct_change_is_null_for_zero_or_null_base(check):
    cases = {4.0: 25.0, -5.0: -200.0, 0.0: None, None: None}
    check(lambda base: prices.pct_change(F.lit(5.0), base), cases, "double")


def test_validates_and_parses_time_strings(check):
    valid = {"00:00": 0, "09:05": 32_700, "09:05:00": 32_700, "23:59:59": 86_399}
    invalid = ["9:05", "24:00", "10:60", "10:15 ", "10:15\n", "10:15:", "１０:15", ""]
    check(
        clock.is_valid_time, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )
    check(clock.second_of_day, valid)


def test_timestamps_round_trip_even_in_dst_gap(check):
    times = [
        datetime(2021, 9, 5, 0, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    cases = {time: time for time in times}
    check(
        lambda time: clock.from_instant(clock.to_instant(time)), cases, "timestamp_ntz"
    )


def test_parses_csv_values(check):
    bad_prices = ["1,5", "1d", "inf", "1e999", "0x10", "\t1", ".", " "]
    check(
        parsing.parse_price,
        {" 1.5 ": 1.5, "-.5": -0.5, "1e2": 100} | dict.fromkeys(bad_prices),
    )
    bad_volumes = ["1.0", "12k", str(2**63)]
    check(
        parsing.parse_volume,
        {" -3": -3, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(bad_volumes),
    )
    bad_dates = [
        "2021-9-13",
        "2021-02-30",
        " 2021-09-13",
        "2021-09-13T00",
        "0000-01-01",
    ]
    check(parsing.parse_date, {"2021-09-13": MONDAY} | dict.fromkeys(bad_dates))


def test_parses_requested_dates(check):
    valid = [
        "2021-09-09",
        " 20210909  ",
        "2021.09.09",
        "09-09-2021",
        "9 sEP 2021",
        "09 Sep 2021",
    ]
    invalid = [
        "2021-09-09T24:00:00",
        "2021-09-09t08:00:00",
        "29 Feb 2021",
        "9 Sept 2021",
        "2021-9-9",
    ]
    invalid += [
        "00000101",
        "01-01-0000",
        "2021-09-09\n",
        "２０２１0909",
        "today",
        "",
        None,
    ]
    cases = dict.fromkeys([*valid, "2021-09-09T23:59:59"], THURSDAY) | dict.fromkeys(
        invalid
    )
    check(
        parsing.parse_requested_date,
        cases | {"00010101": date.min, "99991231": date.max},
    )


def test_parses_requested_dates_with_custom_patterns(check):
    patterns = ["MM/dd/yyyy", "MMMM d, yyyy"]
    cases = dict.fromkeys([" 09/13/2021", "September 13, 2021", "20210913"], MONDAY)
    cases |= dict.fromkeys(["13/09/2021", "09/13/2021 or so"])
    check(lambda text: parsing.parse_requested_date(text, patterns), cases)


def test_extracts_date_and_hour_from_source_keys(check):
    dated = dict.fromkeys(["2021-09-13/a.csv", "2021-09-13.csv", "2021-09-130"], MONDAY)
    check(
        keys.source_key_date,
        dated | dict.fromkeys(["archive/2021-09-13/a.csv", "2021-13-01"]),
    )
    hourly = {"2021-09-13/2021-09-13_bars_07.csv": "07", "2021-09-13_bars_23.csv": "23"}
    invalid = ["2021-09-13/2021-09-14_bars_07.csv", "2021-09-13_bars_24.csv"]
    check(keys.source_key_hour, hourly | dict.fromkeys(invalid))


def test_relative_keys_are_percent_decoded_for_any_uri_scheme(check):
    cases = {
        "file:/r%20t/a%20b+%2520": "a b+%20",
        "file:///r%20t/ü": "ü",
        "s3a://b/r%20t/x/y": "x/y",
    }
    check(lambda uri: keys.extract_relative_key(uri, "/r t"), cases)
    check(lambda uri: keys.extract_relative_key(uri, "/"), {"s3a://bucket/x/y": "x/y"})


def test_builds_and_parses_report_keys(check):
    check(keys.report_key, {MONDAY: "daily/20210913.parquet"}, "date")
    valid = dict.fromkeys(["daily/20210913.parquet", "daily//2021-09-13.csv"], MONDAY)
    invalid = dict.fromkeys(
        ["daily/20210230.csv", "daily/20210913.txt", "x/daily/20210913.csv"]
    )
    check(keys.day_file_date, valid | invalid)


def test_validates_and_normalizes_isins(check):
    invalid = dict.fromkeys(
        ["QM0076LLZR44", "qm0076llzr43", "QM0076LLZR4", "", None], False
    )
    check(isin.is_valid_isin, {"QM0076LLZR43": True, "QX00NL5TE693": True} | invalid)
    check(isin.tidy_isin, {" qm0076llzr43 ": "QM0076LLZR43", "ßı\t": "ßı\t"})
