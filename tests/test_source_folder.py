"""Tests for CSV file discovery and reading. The corrupt files are synthetic test data."""

import csv
import gzip
import io
import os
import random
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from barmill.errors import SettingsError, SourceFormatError
from barmill.jobs.from_files import run_daily_report
from barmill.schemas import BAR_WITH_METADATA
from barmill.settings import JobSettings, SourceSettings, TargetSettings
from barmill.sources import headed_csv
from barmill.sources.source_folder import SourceFolder
from barmill.sources.storage import Folder
from tests.builders import FRIDAY, HEADER, MONDAY, TUESDAY, line, write_file
from tests.compare import assert_same_rows


@pytest.fixture
def root(tmp_path):
    return tmp_path / "in [1] {a,b} 100%+"


@pytest.fixture
def folder(spark, root):
    return SourceFolder(spark, SourceSettings(str(root), strict=False))


def test_files_are_matched_by_date_prefix_of_object_key(folder, root):
    dated_keys = [
        f"{MONDAY}/a.csv",
        f"{MONDAY}/x=1/ü (1)+%20.csv",
        f"{MONDAY}.csv",
        f"{MONDAY}_b.csv",
    ]
    for key in [
        *dated_keys,
        f"archive/{MONDAY}/a.csv",
        f"{TUESDAY}/a.csv",
        "2021-02-30/a.csv",
    ]:
        write_file(root, key, HEADER, line("A", MONDAY))
    assert folder.dates() == {MONDAY, TUESDAY}
    bars = folder.bars([FRIDAY, MONDAY])
    assert sorted(row.object_key for row in bars.collect()) == sorted(dated_keys)
    assert sorted(
        row.object_key for row in folder.manifest(str(MONDAY)).collect()
    ) == sorted(dated_keys)
    assert folder.manifest().count() == 5 and folder.manifest("1999").count() == 0
    assert sorted(
        row.object_key for row in folder.audit(str(MONDAY)).collect()
    ) == sorted(dated_keys)


def test_zero_byte_files_are_listed_with_modification_time(folder, root):
    for key, lines in {
        "2021-09-13_bars_07.csv": [HEADER],
        "2021-09-13_bars_08.csv": [],
    }.items():
        os.utime(write_file(root, key, *lines), (0, 60 if lines else 120))
    (completeness,) = folder.completeness().collect()
    assert (completeness.hours_present, completeness.last_landed) == (
        1,
        datetime(1970, 1, 1, 0, 2),
    )
    assert sorted(row.size_bytes for row in folder.manifest().collect()) == [
        0,
        len(HEADER) + 1,
    ]


def test_missing_folder_returns_empty_results_with_schema(folder):
    result = folder.all_columns([MONDAY])
    assert (
        result.collect()
        == folder.bars([MONDAY]).collect()
        == folder.audit().collect()
        == []
    )
    assert dict(result.dtypes) == {"object_key": "string", **BAR_WITH_METADATA}


def test_columns_are_matched_by_name_across_schemas(folder, root):
    write_file(
        root,
        f"{MONDAY}/a.csv",
        "\ufeffone,two",
        "1,2",
        "",
        "  ",
        "short",
        "3,4,surplus",
    )
    write_file(
        root,
        f"{MONDAY}/b.csv",
        '"th,ree",one,MinPrice',
        '"x, ""y""", 5 , 1.5',
        "NA,,1k",
    )
    result = folder.scan([MONDAY])
    assert result.columns == ["MinPrice", "one", "th,ree", "two"]
    assert_same_rows(
        result,
        [
            (None, "1", None, "2"),
            (None, "short", None, None),
            (None, "3", None, "4"),
            (1.5, " 5 ", 'x, "y"', None),
            (None, None, None, None),
        ],
    )
    assert folder.scan([MONDAY], ["two"]).dropna().count() == 2


def test_single_file_is_read_with_inferred_types(folder, root):
    rows = (f"1,1,{MONDAY},1,", "NA,2.5,,x,NULL")
    write_file(root, "any [1].csv", "count,size.mean,day,label,nothing", *rows)
    result = headed_csv.with_inferred_types(folder.scan_file("any [1].csv"))
    assert dict(result.dtypes) == {
        "count": "bigint",
        "day": "date",
        "label": "string",
        "nothing": "string",
        "size.mean": "double",
    }
    assert_same_rows(
        result, [(1, MONDAY, "1", None, 1.0), (None, None, "x", None, 2.5)]
    )
    assert folder.scan_file("gone.csv", ["count"]).collect() == []


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_special_characters(folder, root, quoting):
    rng = random.Random(6)
    values = [
        "".join(rng.choices('""",,\\ \t#;\'a指', k=rng.randrange(6)))
        for _ in range(6000)
    ]
    values[0] = '",' * 15_000
    rows = list(zip(values[::3], values[1::3], values[2::3]))
    with write_file(root, "texts.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=quoting).writerows([("a", "b", "c"), *rows])
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(folder.scan_file("texts.csv"), expected)


@pytest.mark.parametrize("padding", [0, 30_000])
def test_line_length_does_not_affect_parsing(folder, root, padding):
    name = '"Big" Co' + " " * padding
    write_file(root, "a.csv", "one,two,three", f'{name},"x,y",7')
    assert_same_rows(
        folder.scan_file("a.csv", ["one", "two", "three"]), [(name, "x,y", "7")]
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16-le", "utf-16"])
def test_header_applies_to_every_file_split(spark, root, monkeypatch, encoding):
    monkeypatch.setattr(headed_csv, "MAX_RANGE_BYTES", 61)
    # In UTF-16, the bytes spanning these two characters match an encoded line feed.
    reordered_lines = [
        ",".join(reversed(text.split(","))) for text in (HEADER, line("ਅĀ", MONDAY))
    ]
    write_file(root, f"{MONDAY}/big.csv", *reordered_lines * 400, encoding=encoding)
    write_file(
        root, f"{MONDAY}/small.csv", HEADER, line("B", MONDAY), encoding=encoding
    )
    records = SourceFolder(
        spark, SourceSettings(str(root), encoding=encoding)
    ).records()
    counts = records.groupBy("isin", "trade_date").count()
    assert_same_rows(
        counts, [("ਅĀ", MONDAY, 400), ("ISIN", None, 399), ("B", MONDAY, 1)]
    )


def test_object_keys_with_underscores_dots_and_colons_are_supported(spark, root):
    names = [
        "a.csv",
        "_late.csv",
        "_resend/b.csv",
        ".c.csv",
        "08:00.csv",
        "plain.csv.gz",
    ]
    dated_keys = [f"{MONDAY}/{name}" for name in names]
    undated_keys = ["_notes.csv", "export 08:00.txt"]
    for key in dated_keys + undated_keys:
        write_file(root, key, HEADER, line("A", MONDAY))
    write_file(root, f"{MONDAY}/.a.csv.crc", "crc")
    folder = SourceFolder(spark, SourceSettings(str(root)))
    for df in (folder.bars([MONDAY]), folder.manifest()):
        assert sorted(row.object_key for row in df.collect()) == sorted(dated_keys)
    assert_same_rows(
        folder.audit().select("object_key", "status"),
        [(k, "ok") for k in dated_keys + undated_keys],
    )
    assert [row.object_key for row in folder.files(f"{MONDAY}/_re").collect()] == [
        dated_keys[2]
    ]


def test_initial_job_run_reads_source_files_once(spark, root, tmp_path, monkeypatch):
    lines = [line(f"S{i % 50}", MONDAY) for i in range(150_000)]
    total_bytes = sum(
        write_file(root, f"{day}.csv", HEADER, *lines).stat().st_size
        for day in (FRIDAY, MONDAY)
    )
    log_path = tmp_path / "reads.txt"

    class LoggedFile(io.FileIO):
        def read(self, count=-1):
            data = io.FileIO.read(self, count)
            with log_path.open("a") as log_file:
                print(len(data), file=log_file)
            return data

    class LoggedFolder(Folder):
        def open(self, key):
            return pa.PythonFile(LoggedFile(f"{self.path}/{key}"), mode="r")

    logged_folder = LoggedFolder(fs.LocalFileSystem(), str(root))
    monkeypatch.setattr(
        "barmill.sources.source_folder.Folder",
        SimpleNamespace(at=lambda *_: logged_folder),
    )
    settings = JobSettings(
        MONDAY, SourceSettings(str(root)), TargetSettings(f"{tmp_path}/out")
    )
    assert (
        sum(row.traded_volume for row in run_daily_report(spark, settings).collect())
        == 300_000
    )
    assert (
        total_bytes <= sum(map(int, log_path.read_text().split())) <= 1.1 * total_bytes
    )


def test_column_types_are_inferred_per_file(folder, root):
    write_file(
        root,
        "a.csv",
        '\ufeff"ISIN",Date,mixed,none',
        f" 7 ,{MONDAY},1",
        "-2,,2.5e1,NA,x",
    )
    write_file(root, "b.csv", "ISIN")
    write_file(root, "empty.csv")
    assert_same_rows(
        folder.column_profiles(),
        [
            ("a.csv", 1, "ISIN", "bigint", 2, 0, -2.0, 7.0, None, None),
            ("a.csv", 2, "Date", "string", 1, 1, None, None, str(MONDAY), str(MONDAY)),
            ("a.csv", 3, "mixed", "double", 2, 0, 1.0, 25.0, None, None),
            ("a.csv", 4, "none", None, 0, 2, None, None, None, None),
            ("b.csv", 1, "ISIN", None, 0, 0, None, None, None, None),
        ],
    )
    result = folder.scan_inferred("a.csv", ["mixed", "ISIN", "Date"])
    assert [sql_type for _, sql_type in result.dtypes] == ["double", "bigint", "string"]
    assert_same_rows(result, [(1.0, 7, str(MONDAY)), (25.0, -2, None)])


def test_profiling_splits_large_file_across_tasks(folder, root, monkeypatch):
    write_file(root, "a.csv", "number", *(f"{number:09}" for number in range(10_000)))
    partition_sizes = []
    original_read_lines = headed_csv.HeadedCsv._lines

    def read_lines_spy(*args, **kwargs):
        lines = original_read_lines(*args, **kwargs)
        partition_sizes.extend(
            size for _, size in lines.groupBy(F.spark_partition_id()).count().collect()
        )
        return lines

    monkeypatch.setattr(headed_csv, "MAX_PROFILED_RANGE_BYTES", 1000, raising=False)
    monkeypatch.setattr(headed_csv.HeadedCsv, "_lines", read_lines_spy)
    profile = ("a.csv", 1, "number", "bigint", 10_000, 0, 0.0, 9999.0, None, None)
    assert_same_rows(folder.column_profiles(), [profile])
    assert max(partition_sizes) <= 1500


@pytest.mark.parametrize("encoding", ["latin-1", "utf-8-sig", "UTF-16LE", "UTF-16BE"])
def test_reads_non_default_encodings_with_crlf_line_endings(spark, root, encoding):
    lines = (f"{HEADER}\r", line("Ärø", MONDAY, volume=7) + "\r")
    write_file(root, f"{MONDAY}.csv", *lines, encoding=encoding)
    bars = SourceFolder(spark, SourceSettings(str(root), encoding=encoding)).bars(
        [MONDAY]
    )
    assert_same_rows(bars.select("isin", "traded_volume"), [("Ärø", 7)])


def test_unknown_encoding_raises_settings_error(spark, root):
    with pytest.raises(SettingsError, match="UTF-8"):
        SourceFolder(spark, SourceSettings(str(root), encoding="morse"))


def test_file_deleted_after_listing_is_skipped(folder, root):
    write_file(root, f"{MONDAY}/a.csv", HEADER, line("A", MONDAY))
    file_to_delete = write_file(root, f"{MONDAY}/b.csv", HEADER, line("B", MONDAY))
    bars = folder.bars([MONDAY])
    file_to_delete.unlink()
    assert [row.isin for row in bars.collect()] == ["A"]


def test_corrupt_file_raises_unless_skip_unreadable_is_set(spark, folder, root):
    write_file(root, f"{MONDAY}/a.csv", HEADER, line("A", MONDAY))
    lines = [HEADER, *(line("B", MONDAY, volume=i) for i in range(50_000))]
    compressed = gzip.compress("\n".join(lines).encode())
    (root / f"{MONDAY}/broken.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    (root / f"{TUESDAY}.csv.gz").write_bytes(compressed)
    assert folder.bars([TUESDAY]).count() == 50_000
    with pytest.raises(SourceFormatError, match="broken.csv.gz"):
        folder.bars([MONDAY]).collect()
    lenient_folder = SourceFolder(
        spark, SourceSettings(str(root), skip_unreadable=True)
    )
    assert [row.isin for row in lenient_folder.bars([MONDAY]).collect()] == ["A"]
    assert sorted(row.status for row in folder.audit().collect()) == [
        "ok",
        "ok",
        "unreadable",
    ]


def test_strict_mode_rejects_invalid_header_even_without_records(spark, root):
    write_file(root, f"{MONDAY}/a.csv", HEADER.replace("Mnemonic", "mnemonic"))
    with pytest.raises(
        SourceFormatError, match="2021-09-13/a.csv lacks the columns Mnemonic"
    ):
        SourceFolder(spark, SourceSettings(str(root))).bars([MONDAY])


def test_audit_reports_invalid_files_without_raising(folder, root):
    write_file(root, "empty.csv")
    write_file(root, "header.csv", HEADER, "  ")
    write_file(root, "ok.csv", HEADER, line("A", MONDAY), line("NA", MONDAY))
    write_file(root, "bad.csv", HEADER, line("NA", MONDAY, volume="12k"))
    write_file(root, "wide.csv", HEADER, line("A", MONDAY) + "," * 30_000)
    write_file(root, "page.html", '"<p>' * 20_000, "," * 30_000)
    (root / "noise.bin").write_bytes(b"\xff\xfe\x00\x80\n\xc3\x28,\x00\n")
    assert_same_rows(
        folder.audit().drop("size_bytes", "last_modified"),
        [
            ("empty.csv", "zero_bytes", 0, 0, 0),
            ("header.csv", "header_only", 0, 0, 0),
            ("ok.csv", "ok", 2, 0, 1),
            ("bad.csv", "malformed", 1, 1, 0),
            ("wide.csv", "ok", 1, 0, 0),
            ("page.html", "bad_header", 1, 0, 0),
            ("noise.bin", "bad_header", 1, 0, 0),
        ],
    )
