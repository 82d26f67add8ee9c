"""Tests for jobs that build reports from CSV files. The malformed files are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from barmill.errors import LedgerFormatError, SourceFormatError
from barmill.jobs.bar_tables import ingest_files
from barmill.jobs.from_files import (
    process_report_requests,
    backfill,
    run_close_to_close,
    run_daily_report,
)
from barmill.jobs.target import PublishTarget
from barmill.schemas import REPORT
from barmill.settings import (
    InputColumns,
    JobSettings,
    OutputColumns,
    SourceSettings,
    TargetSettings,
)
from barmill.sources.json_export import JsonExport
from barmill.sources.source_folder import SourceFolder
from tests.builders import (
    FRIDAY,
    HEADER,
    MONDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    make_dataframe,
    line,
    snapshot_mtimes,
    write_file,
)
from tests.compare import assert_same_rows


@pytest.fixture
def source(tmp_path):
    """Source files for four days. Tuesday's folder includes Monday's late-arriving opening bar."""
    root = tmp_path / "source"
    for day, price in {FRIDAY: 10, SUNDAY: 50, MONDAY: 11, TUESDAY: 24}.items():
        write_file(root, f"{day}/bars.csv", HEADER, line("A", day, price=price))
    write_file(
        root, f"{TUESDAY}/late.csv", HEADER, line("A", MONDAY, "08:00", price=12)
    )
    return root


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def settings(source, target):
    return JobSettings(MONDAY, SourceSettings(str(source)), TargetSettings(str(target)))


def read_ledger_dates(spark, settings) -> list[date]:
    return sorted(
        row.date
        for row in PublishTarget(spark, settings.target).ledger.read().collect()
    )


def changes(report) -> dict:
    return dict(report.select("date", "pct").collect())


def test_saturday_report_with_custom_volume_column_name(spark, source, target):
    for day, time, values in [
        ("2021-04-16", "15:00", "18.27,21.19,18.27,21.34,987"),
        ("2021-04-17", "13:00", "20.21,18.27,18.21,20.42,633"),
        ("2021-04-17", "14:00", "18.27,21.19,18.27,21.34,455"),
    ]:
        write_file(
            source, f"{day}/{time[:2]}.csv", HEADER, f"A,M,{day},{time},{values}"
        )
    saturday = date(2021, 4, 17)
    columns = OutputColumns(traded_volume="daily_traded_volume")
    report = run_daily_report(
        spark,
        JobSettings(
            saturday,
            SourceSettings(str(source)),
            TargetSettings(str(target), columns=columns),
        ),
    )
    assert report.collect() == [
        ("A", saturday, 20.21, 18.27, 18.21, 21.34, 1088, 10.62)
    ]
    assert report.columns == list(columns.stored_names().values())


def test_rerun_does_not_read_source_or_write_target(spark, settings, source, target):
    write_file(source, f"{SUNDAY}/unread.csv", "not a header")
    assert changes(run_daily_report(spark, settings)) == {MONDAY: 10.0}
    assert read_ledger_dates(spark, settings) == [MONDAY]
    before = snapshot_mtimes(target)
    write_file(source, f"{MONDAY}/unread.csv", "not a header")
    assert changes(run_daily_report(spark, settings)) == {MONDAY: 10.0}
    assert snapshot_mtimes(target) == before


def test_missing_report_is_regenerated_for_recorded_date(spark, settings):
    PublishTarget(spark, settings.target).ledger.record([MONDAY])
    assert changes(run_daily_report(spark, settings)) == {MONDAY: 10.0}


@pytest.mark.parametrize("day", [THURSDAY, WEDNESDAY])
def test_empty_report_is_not_written_or_recorded(spark, settings, target, day):
    report = run_daily_report(spark, replace(settings, report_date=day))
    assert (
        report.collect() == [] and dict(report.dtypes) == REPORT and not target.exists()
    )


@pytest.mark.parametrize(
    "lines",
    [
        (HEADER.replace(",EndPrice", ""), line("B", MONDAY)),
        (HEADER, line("B", MONDAY, price="#VALUE!")),
        (HEADER, line("NA", THURSDAY, volume="12k")),
        (HEADER, HEADER),
    ],
)
def test_malformed_input_raises_only_in_strict_mode(
    spark, settings, source, target, lines
):
    write_file(source, f"{FRIDAY}/bad.csv", *lines)
    with pytest.raises(SourceFormatError, match="bad.csv"):
        run_daily_report(spark, settings)
    assert not target.exists()
    permissive_settings = replace(
        settings, source=replace(settings.source, strict=False)
    )
    assert run_daily_report(spark, permissive_settings).count() == 1


def test_strict_mode_allows_missing_values_and_zero_byte_files(spark, settings, source):
    write_file(source, f"{MONDAY}/empty.csv")
    write_file(
        source, f"{MONDAY}/gaps.csv", HEADER, line("B", MONDAY, price="NA"), "C,M", " "
    )
    assert run_daily_report(spark, settings).count() == 1


def test_malformed_ledger_raises_before_any_write(spark, settings, target):
    write_file(target, "meta.csv", "day,processing_time")
    with pytest.raises(LedgerFormatError):
        run_daily_report(spark, settings)
    assert list(snapshot_mtimes(target)) == ["meta.csv"]


def test_input_column_names_are_configurable(spark, tmp_path):
    rows = (f"A,{MONDAY},09:00,2,1,3,5,here", f"A,{MONDAY},08:00,9,9,9,9,")
    write_file(
        tmp_path, f"in/{MONDAY}.csv", "id,day,at,open,low,high,size,venue", *rows
    )
    columns = InputColumns(
        "id", "day", "at", "open", "low", "high", "size", selected=("venue",)
    )
    source = SourceSettings(f"{tmp_path}/in", columns=columns)
    report = run_daily_report(
        spark, JobSettings(MONDAY, source, TargetSettings(f"{tmp_path}/out"))
    )
    assert report.collect() == [("A", MONDAY, 2.0, 2.0, 1.0, 3.0, 5, None)]


def test_backfill_matches_daily_runs_and_skips_recorded_dates(
    spark, settings, target, tmp_path
):
    PublishTarget(spark, settings.target).ledger.record([FRIDAY])
    backfilled_df = backfill(spark, settings, THURSDAY, WEDNESDAY)
    assert changes(backfilled_df) == {MONDAY: 10.0, TUESDAY: 100.0}
    assert read_ledger_dates(spark, settings) == [FRIDAY, MONDAY, TUESDAY]

    daily_target = TargetSettings(f"{tmp_path}/single")
    runs = (
        JobSettings(day, settings.source, daily_target) for day in (MONDAY, TUESDAY)
    )
    expected = [row for run in runs for row in run_daily_report(spark, run).collect()]
    assert_same_rows(backfilled_df, expected)

    before = snapshot_mtimes(target)
    assert (
        backfill(spark, settings, THURSDAY, WEDNESDAY).isEmpty()
        and snapshot_mtimes(target) == before
    )


def test_requests_publish_and_export_each_report_once(spark, settings, source, target):
    rows = [
        (1, "20210914"),
        (1, "20210914"),
        (2, "14 Sep 2021"),
        (3, "soon"),
        (4, "2030-01-01"),
    ]
    requests = make_dataframe(
        spark, rows, {"request_id": "bigint", "date_text": "string"}
    )
    expected = [
        (1, TUESDAY, False, 1, 1, 1),
        (2, TUESDAY, False, 1, 1, 1),
        (3, MONDAY, True, 1, 1, 1),
        (4, date(2030, 1, 1), False, 0, 0, 0),
    ]
    run_daily_report(spark, settings)
    assert_same_rows(
        process_report_requests(requests, settings, f"{target}/json"), expected
    )
    assert read_ledger_dates(spark, settings) == [MONDAY, TUESDAY]
    assert changes(JsonExport(spark, f"{target}/json").read()) == {
        MONDAY: 10.0,
        TUESDAY: 100.0,
    }

    before = snapshot_mtimes(target)
    write_file(source, f"{MONDAY}/unread.csv", "not a header")
    assert_same_rows(
        process_report_requests(requests, settings, f"{target}/json"), expected
    )
    assert snapshot_mtimes(target) == before


def test_close_to_close_is_permissive_needs_no_ticker_and_writes_no_ledger(
    spark, settings, source, target
):
    write_file(source, f"{MONDAY}/error.csv", "<error>timed out</error>")
    without_ticker = (
        HEADER.replace("Mnemonic,", ""),
        f"A,{TUESDAY},17:00,22,22,22,22,1",
    )
    write_file(source, f"{TUESDAY}/plain.csv", *without_ticker)
    report = run_close_to_close(spark, settings, MONDAY, WEDNESDAY)
    assert changes(report) == {MONDAY: 10.0, TUESDAY: 100.0}
    assert [path.name for path in target.iterdir()] == ["close_to_close"]


def test_ingest_accepts_or_quarantines_every_record_and_is_idempotent(
    spark, settings, source, target
):
    bad_records = {
        line("B", MONDAY, volume="1k"): "malformed TradedVolume",
        line("B", "13.09.2021"): "malformed Date",
        line("NULL", MONDAY): "missing ISIN",
    }
    write_file(source, f"{MONDAY}/faulty.csv", HEADER, *bad_records, "")
    write_file(
        source, f"{MONDAY}/narrow.csv", HEADER.removesuffix(",TradedVolume"), "x;y"
    )
    folder = SourceFolder(spark, settings.source)
    for days in ([FRIDAY, SUNDAY, MONDAY], [TUESDAY], None):
        table = ingest_files(folder, str(target), days)
        assert table.accepted().count() == (3 if days and FRIDAY in days else 5)
    assert_same_rows(
        table.quarantined().select("line", "reason"),
        [*bad_records.items(), ("x;y", "header lacks TradedVolume")],
    )


def test_reingesting_corrected_file_matches_fresh_ingest(
    spark, settings, source, target
):
    folder = SourceFolder(spark, settings.source)
    write_file(
        source,
        f"{MONDAY}/b.csv",
        HEADER,
        line("B", MONDAY, volume="1k"),
        line("C", FRIDAY),
    )
    ingest_files(folder, f"{target}/again")
    write_file(source, f"{MONDAY}/b.csv", HEADER, line("B", MONDAY), line("C", MONDAY))
    reingested = ingest_files(folder, f"{target}/again", [MONDAY])
    assert_same_rows(
        reingested.accepted(), ingest_files(folder, f"{target}/fresh").accepted()
    )
    assert reingested.accepted().count() == 7 and reingested.quarantined().isEmpty()


def test_selecting_all_columns_drops_rows_with_any_missing_value(spark, tmp_path):
    extended_header = f"{HEADER},Venue"
    write_file(
        tmp_path,
        f"in/{MONDAY}/a.csv",
        extended_header,
        line("A", MONDAY) + ",x",
        line("B", MONDAY),
    )
    write_file(tmp_path, f"in/{MONDAY}/b.csv", HEADER, line("C", MONDAY))
    write_file(tmp_path, f"in/{MONDAY}/junk.csv", "Some,Other,Names")
    source = SourceSettings(
        f"{tmp_path}/in", strict=False, columns=InputColumns(selected="all")
    )
    settings = JobSettings(MONDAY, source, TargetSettings(f"{tmp_path}/out"))
    assert [row.isin for row in run_daily_report(spark, settings).collect()] == ["A"]
    assert run_close_to_close(spark, settings, MONDAY, MONDAY).count() == 3
    write_file(tmp_path, f"in/{FRIDAY}.csv", f"{extended_header},Note")
    assert SourceFolder(spark, source).bars([FRIDAY, MONDAY]).isEmpty()
