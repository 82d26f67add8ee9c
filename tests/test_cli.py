"""Tests for settings files, session configuration and the command-line interface."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from barmill.cli import main
from barmill.errors import SettingsError, UnsupportedFormatError
from barmill.schemas import LEDGER, MINUTE_BARS, REPORT, REPORT_REQUESTS
from barmill.session import shared_folder, sql_defaults
from barmill.settings import JobSettings, SourceSettings, TargetSettings, load_settings
from tests.builders import (
    FRIDAY,
    HEADER,
    MONDAY,
    TUESDAY,
    make_arrow_table,
    at,
    make_bar,
    line,
    write_file,
)


def write_settings_file(folder: Path, *extra_lines: str) -> Path:
    roots = [f'source.root = "{folder}/source"', f'target.root = "{folder}/target"']
    return write_file(folder, "settings.toml", *roots, *extra_lines)


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parent.parent / "examples" / "settings.toml")
    defaults = JobSettings(
        TUESDAY, SourceSettings("data/source"), TargetSettings("data/target")
    )
    assert example == defaults


def test_all_columns_can_be_selected(tmp_path):
    path = write_settings_file(
        tmp_path, f"report_date = {MONDAY}", 'source.columns.selected = "all"'
    )
    assert load_settings(path).source.columns.selected == "all"


def test_report_date_is_parsed_with_custom_format(tmp_path):
    path = write_settings_file(
        tmp_path, 'report_date = "13.09.2021"', 'date_format = "%d.%m.%Y"'
    )
    assert load_settings(path).report_date == MONDAY


@pytest.mark.parametrize(
    ("setting", "error"),
    [
        ('target.file_format = "xlsx"', UnsupportedFormatError),
        ('target.prefix = "/"', SettingsError),
        ('target.columns.pct = "Date"', SettingsError),
        ("source.stricct = false", SettingsError),
        ('source.columns.selected = "Mnemonic"', SettingsError),
        ('target.encoding = "morse"', SettingsError),
        ("not toml", SettingsError),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, setting, error):
    with pytest.raises(error):
        load_settings(write_settings_file(tmp_path, f"report_date = {MONDAY}", setting))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_sql_defaults_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with sql_defaults(spark, {configured_key: 3, unset_key: 1000}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1000",
        )
    assert spark.conf.get(unset_key, None) is None


def test_missing_setting_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["daily", "--settings", str(write_settings_file(tmp_path))]) == 1
    assert "lacks the setting 'report_date'" in capsys.readouterr().err


def test_invalid_data_path_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["query", "daily_report", "--data", str(tmp_path)]) == 1
    assert "minute_bars.parquet" in capsys.readouterr().err


def test_all_commands_run_end_to_end(spark, tmp_path, capsys):
    for day in (FRIDAY, MONDAY):
        write_file(
            tmp_path,
            f"source/{day}_bars_09.csv",
            HEADER,
            line("FILED", day),
            line("", day),
        )
    write_file(
        tmp_path,
        "target/daily/20210901.csv",
        ",".join(REPORT),
        "OLD,2021-09-01,1,1,1,1,1,",
    )
    tables = {
        "minute_bars": make_arrow_table(
            [make_bar("TABLED", MONDAY), make_bar("TABLED", TUESDAY, price=12.0)],
            MINUTE_BARS,
        ),
        "requests": make_arrow_table(
            [(41, at(MONDAY, "12:00"), 1, None)], REPORT_REQUESTS
        ),
        "runs": make_arrow_table([(MONDAY, at(MONDAY, "13:00"))], LEDGER),
    }
    for name, table in tables.items():
        pq.write_to_dataset(table, tmp_path / f"{name}.parquet")
    settings = f"--settings {write_settings_file(tmp_path, f'report_date = {MONDAY}')}"
    bars = "--bars ~/minute_bars.parquet"
    requests = "--requests ~/requests.parquet"
    expected_outputs = {
        f"migrate {settings} --to ~/migrated": "OLD",
        f"manifest {settings}": "2021-09-10_bars_09.csv",
        f"audit {settings}": "ok",
        f"profile {settings}": "bigint",
        f"completeness {settings}": "00,01,02",
        f"ingest {settings} --end {MONDAY} --to ~/ingested": "missing ISIN",
        f"close-to-close {settings} --end {MONDAY}": "FILED",
        f"daily {settings} --save ~/saved": "FILED",
        f"backfill {settings} --date {FRIDAY} --end {MONDAY}": "2021-09-10",
        f"answer {settings} {requests} --to ~/json": "41",
        f"resume {settings} {bars}": "never_run",
        f"serve {settings} {bars} --end {MONDAY}": "FILED",
        f"restate {settings} {bars}": "added",
        f"rebuild-ledger {settings}": "2021-09-01",
        f"upsert-bars {bars} --to ~/current": "TABLED",
        "compact --bars ~/current": "rewritten_dates",
        f"stored {settings} --end {MONDAY}": "TABLED",
        f"merge-delivery {bars} --delivery first --to ~/rollup": "TABLED",
        "query top_movers --data ~": "gainer",
        "query report_json_export --data ~ --output ~/exported": "TABLED",
        f"stream latest-prices {bars} --to ~/prices": "12.0",
        f"stream-files {settings} --to ~/watched": "FILED",
        f"stream-alerts {bars} --opens ~/rollup --to ~/alerts": "20.0",
        f"stream-notices {settings} {requests} --runs ~/runs.parquet --to ~/notices": "3600",
    }
    for command, expected in expected_outputs.items():
        assert main(command.replace("~", str(tmp_path)).split()) == 0
        assert expected in capsys.readouterr().out, command
