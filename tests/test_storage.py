"""Tests for partitioned tables, the report store, the JSON export and the ledger."""

import json
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest

from barmill.errors import LedgerFormatError, ReportFormatError
from barmill.jobs.target import PublishTarget
from barmill.schemas import LEDGER, REPORT
from barmill.settings import OutputColumns, TargetSettings
from barmill.sources.json_export import JsonExport
from barmill.sources.ledger import Ledger
from barmill.sources.partitioned import PartitionedTable
from barmill.sources.report_store import ReportStore
from tests.builders import (
    FRIDAY,
    MONDAY,
    THURSDAY,
    TUESDAY,
    at,
    make_dataframe,
    snapshot_mtimes,
    write_file,
)
from tests.compare import assert_same_rows

EDGE_CASE_NAMES = [
    " A ",
    'a,"b"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#",
    "NA",
    "指数",
    "",
]


def make_report_row(isin, day, pct=None):
    return (isin, day, 0.1 + 0.2, 1e21, -0.01, 2.0, 2**40, pct)


def add_counts(stored, new):
    return stored.unionByName(new).groupBy("date").sum("n").toDF("date", "n")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_round_trip_preserves_rows_and_schema(spark, tmp_path, file_format):
    columns = OutputColumns(isin="security id", date="trading day", pct="change.pct")
    settings = TargetSettings(f"{tmp_path}/a [1]", "x/y/", file_format, columns=columns)
    store = ReportStore(spark, settings)
    rows = [make_report_row(isin, MONDAY) for isin in EDGE_CASE_NAMES] + [
        make_report_row("B", FRIDAY, 1.5)
    ]
    store.write(make_dataframe(spark, rows, REPORT))
    assert sorted(map(tuple, store.read().collect())) == sorted(rows)
    assert dict(store.read().dtypes) == REPORT
    assert store.stored() == {FRIDAY, MONDAY} and store.stored([MONDAY, TUESDAY]) == {
        MONDAY
    }


def test_stored_report_is_sorted_by_isin(spark, tmp_path):
    rows = [make_report_row(isin, day) for isin in "DBCA" for day in (MONDAY, FRIDAY)]
    ReportStore(spark, TargetSettings(str(tmp_path))).write(
        make_dataframe(spark, rows, REPORT)
    )
    (file,) = tmp_path.glob(f"daily/date={MONDAY}/part-*")
    assert list(pd.read_parquet(file)["isin"]) == list("ABCD")


def test_write_overwrites_only_matching_date_partitions(spark, tmp_path):
    store = ReportStore(spark, TargetSettings(str(tmp_path)))
    store.write(
        make_dataframe(
            spark, [make_report_row("A", FRIDAY), make_report_row("A", MONDAY)], REPORT
        )
    )
    friday_mtimes = snapshot_mtimes(tmp_path / f"daily/date={FRIDAY}")
    store.write(make_dataframe(spark, [make_report_row("B", MONDAY)], REPORT))
    assert_same_rows(
        store.read(), [make_report_row("A", FRIDAY), make_report_row("B", MONDAY)]
    )
    assert (
        friday_mtimes
        and snapshot_mtimes(tmp_path / f"daily/date={FRIDAY}") == friday_mtimes
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_empty_report_writes_no_files(spark, tmp_path, file_format):
    store = ReportStore(spark, TargetSettings(str(tmp_path), file_format=file_format))
    store.write(make_dataframe(spark, [], REPORT))
    assert not any(path.is_file() for path in tmp_path.rglob("*"))
    assert store.read().collect() == [] and dict(store.read().dtypes) == REPORT


def test_single_file_reports_are_read_unless_date_partition_exists(spark, tmp_path):
    write_file(
        tmp_path,
        f"daily/{THURSDAY}.csv",
        ",".join(REPORT),
        f"CSV,{THURSDAY},1,1,1,1,7.0,",
    )
    for day, volume in ((FRIDAY, 8), (MONDAY, 9), (TUESDAY, 10.0)):
        row = ("OLD", str(day), 1.0, 1.0, 1.0, 1.0, volume, 0.5)
        legacy_report = pd.DataFrame([row], columns=list(REPORT))
        legacy_report.to_parquet(tmp_path / f"daily/{day:%Y%m%d}.parquet")
    store = ReportStore(spark, TargetSettings(str(tmp_path)))
    store.write(make_dataframe(spark, [make_report_row("NEW", MONDAY)], REPORT))
    assert_same_rows(
        store.read().select("isin", "date", "traded_volume"),
        [
            ("CSV", THURSDAY, 7),
            ("OLD", FRIDAY, 8),
            ("NEW", MONDAY, 2**40),
            ("OLD", TUESDAY, 10),
        ],
    )
    assert store.read([FRIDAY]).count() == 1 and store.read([]).count() == 0


def test_single_file_reports_support_custom_filename_pattern(spark, tmp_path):
    for day in (FRIDAY, MONDAY):
        write_file(
            tmp_path,
            f"daily/{day:%Y/%d.%m}.csv",
            ",".join(REPORT),
            f"A,{day},1,1,1,1,7,",
        )
    store = ReportStore(
        spark, TargetSettings(str(tmp_path), day_file_pattern="yyyy/dd.MM")
    )
    store.write(make_dataframe(spark, [make_report_row("NEW", TUESDAY)], REPORT))
    assert store.stored() == {FRIDAY, MONDAY, TUESDAY} and store.stored([MONDAY]) == {
        MONDAY
    }
    result = store.read([MONDAY, TUESDAY]).select("isin", "date")
    assert_same_rows(result, [("A", MONDAY), ("NEW", TUESDAY)])


@pytest.mark.parametrize(("written", "asked"), [("parquet", "csv"), ("csv", "parquet")])
def test_read_tolerates_format_change_but_rejects_renamed_columns(
    spark, tmp_path, written, asked
):
    settings = TargetSettings(str(tmp_path), file_format=asked)
    rows = [make_report_row("A", MONDAY)]
    ReportStore(spark, replace(settings, file_format=written)).write(
        make_dataframe(spark, rows, REPORT)
    )
    assert_same_rows(ReportStore(spark, settings).read([MONDAY]), rows)
    mismatched_store = ReportStore(
        spark, replace(settings, columns=OutputColumns(pct="change"))
    )
    with pytest.raises(ReportFormatError, match="date=2021-09-13 lacks change"):
        mismatched_store.read([MONDAY])


@pytest.mark.parametrize("written", ["UTF-8", "latin-1", "UTF-16LE"])
def test_read_raises_on_encoding_mismatch(spark, tmp_path, written):
    settings = TargetSettings(str(tmp_path), file_format="csv", encoding=written)
    rows = [make_report_row("Ärø", MONDAY)]
    PublishTarget(spark, settings).publish(make_dataframe(spark, rows, REPORT))
    assert_same_rows(PublishTarget(spark, settings).read_recorded(), rows)
    for wrong_encoding in {"UTF-8", "latin-1", "UTF-16LE", "UTF-16BE"} - {written}:
        with pytest.raises(ReportFormatError, match="encoding"):
            ReportStore(spark, replace(settings, encoding=wrong_encoding)).read()


def test_read_as_stored_preserves_file_columns(spark, tmp_path):
    write_file(tmp_path, f"daily/{FRIDAY}.csv", "note,units,isin", '" a,""b""",3,A')
    pd.DataFrame({"isin": ["B"], "units": [4]}).to_parquet(
        tmp_path / f"daily/{MONDAY}.parquet"
    )
    result = ReportStore(spark, TargetSettings(str(tmp_path))).read_as_stored()
    assert_same_rows(
        result.select("isin", "date", "pct", "note", "units"),
        [("A", FRIDAY, None, ' a,"b"', 3), ("B", MONDAY, None, None, 4)],
    )


def test_json_export_writes_all_fields_in_schema_order(spark, tmp_path):
    export = JsonExport(spark, str(tmp_path))
    rows = [make_report_row(isin, MONDAY) for isin in EDGE_CASE_NAMES]
    export.write(make_dataframe(spark, rows, REPORT))
    (file,) = tmp_path.glob(f"date={MONDAY}/part-*")
    records = [json.loads(line) for line in file.read_text().splitlines()]
    assert all(list(record) == list(REPORT) for record in records)
    assert {(record["date"], record["pct"]) for record in records} == {
        ("2021-09-13", None)
    }
    assert sorted(row[:-1] for row in export.read().collect()) == sorted(rows)


def test_merge_is_idempotent_and_removes_staging_files(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"date": "date", "n": "bigint"}, "date"
    )
    for merge_id in ("a/1", "a.2", "a/1"):
        table.merge(
            make_dataframe(spark, [(MONDAY, 1)], table.schema), add_counts, merge_id
        )
    assert_same_rows(table.read(), [(MONDAY, 2)])
    assert not list(tmp_path.glob("_staged/*"))


@pytest.mark.parametrize("next_id", ["second", "third"])
def test_interrupted_merge_is_recovered_by_next_merge(
    spark, tmp_path, monkeypatch, next_id
):
    table = PartitionedTable(
        spark, str(tmp_path), {"date": "date", "n": "bigint"}, "date"
    )
    batch = make_dataframe(
        spark, [(THURSDAY, 1), (FRIDAY, 1), (MONDAY, 1)], table.schema
    )
    table.merge(batch, add_counts, "first")

    def simulate_partial_overwrite(df):
        PartitionedTable.replace(table, df.where(df["date"] == THURSDAY))
        for file in tmp_path.glob(f"date={FRIDAY}/part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace", simulate_partial_overwrite)
        table.merge(batch, add_counts, "second")
    table.merge(batch, add_counts, next_id)
    merge_count = len({"first", "second", next_id})
    assert_same_rows(
        table.read(), [(day, merge_count) for day in (THURSDAY, FRIDAY, MONDAY)]
    )


def test_missing_ledger_reads_as_empty_and_is_created_on_first_append(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/new/meta.csv")
    assert ledger.read().collect() == [] and dict(ledger.read().dtypes) == LEDGER
    for _ in range(2):
        ledger.record([MONDAY], datetime(2021, 9, 5, 0, 30, 1, 999_999))
    row = "2021-09-13,2021-09-05 00:30:01\n"
    assert (tmp_path / "new/meta.csv").read_text() == "date,processing_time\n" + row * 2
    assert ledger.recorded([MONDAY, TUESDAY]) == {MONDAY}
    assert not list(tmp_path.glob("new/_*"))


def test_ledger_supports_manual_edits_and_reordered_columns(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/meta.csv")
    ledger.record([THURSDAY])
    write_file(
        tmp_path, "meta.csv", "processing_time,date", f"{FRIDAY} 18:00:00,{FRIDAY}"
    )
    ledger.record([MONDAY], at(MONDAY, "19:00"))
    assert_same_rows(
        ledger.read(), [(FRIDAY, at(FRIDAY, "18:00")), (MONDAY, at(MONDAY, "19:00"))]
    )


@pytest.mark.parametrize(
    "header", ["day,processing_time", "date", "date,processing_time,note"]
)
def test_ledger_schema_mismatch_raises_without_modifying_file(spark, tmp_path, header):
    write_file(tmp_path, "meta.csv", header)
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(LedgerFormatError):
        Ledger(spark, f"{tmp_path}/meta.csv").record([MONDAY])
    assert snapshot_mtimes(tmp_path) == mtimes_before
