"""Tests for jobs that publish reports from a bar table, repair a target or maintain bar tables."""

import pytest
from pyspark.sql import functions as F

from barmill.errors import MigrationError
from barmill.jobs import from_bars
from barmill.jobs.bar_tables import (
    LatestBarsTable,
    DailyRollupTable,
    validate_and_store_bars,
)
from barmill.jobs.migration import migrate_store
from barmill.jobs.target import PublishTarget
from barmill.operators.reports import daily_report, report_for_dates
from barmill.schemas import REPORT
from barmill.settings import TargetSettings
from barmill.sources.partitioned import PartitionedTable
from barmill.sources.tables import minute_bars
from tests.builders import (
    FRIDAY,
    MONDAY,
    THURSDAY,
    TUESDAY,
    at,
    make_bar,
    make_dataframe,
    snapshot_mtimes,
    write_file,
)
from tests.compare import assert_same_rows

DAYS = [THURSDAY, FRIDAY, MONDAY, TUESDAY]
BARS = [make_bar("A", day) for day in DAYS]
LATE_OPEN = make_bar("A", FRIDAY, "08:00", 8.0)


@pytest.fixture
def target(spark, tmp_path):
    return PublishTarget(spark, TargetSettings(str(tmp_path)))


def read_ledger_dates(target):
    return sorted(row.date for row in target.ledger.read().collect())


def rewritten_dates(before: dict, after: dict) -> set:
    changed_paths = {path for path, _ in before.items() ^ after.items()}
    return {day for day in DAYS if any(str(day) in path for path in changed_paths)}


def stop(*_):
    raise InterruptedError


def test_cached_reports_ignore_late_arriving_bars(spark, target, tmp_path):
    from_bars.serve_reports(make_dataframe(spark, BARS), target, [FRIDAY])
    before = snapshot_mtimes(tmp_path)
    reports = from_bars.serve_reports(
        make_dataframe(spark, [*BARS, LATE_OPEN]), target, [FRIDAY, MONDAY]
    )
    expected = [(FRIDAY, 0.0, True), (MONDAY, 25.0, False)]
    assert_same_rows(reports.select("date", "pct", "from_cache"), expected)
    assert rewritten_dates(before, snapshot_mtimes(tmp_path)) == {MONDAY}
    assert read_ledger_dates(target) == [FRIDAY, MONDAY]


def test_resume_reprocesses_only_incomplete_dates(spark, target, tmp_path):
    bars = make_dataframe(spark, BARS)
    target.store.write(
        report_for_dates(
            make_dataframe(spark, [*BARS, make_bar("STALE", FRIDAY)]),
            [THURSDAY, FRIDAY],
        )
    )
    target.ledger.record([THURSDAY, MONDAY])
    before = snapshot_mtimes(tmp_path)
    reasons = from_bars.resume_publishing(bars, target).select("date", "reason")
    assert_same_rows(
        reasons, [(FRIDAY, "unrecorded"), (MONDAY, "lost"), (TUESDAY, "never_run")]
    )
    assert rewritten_dates(before, snapshot_mtimes(tmp_path)) == {
        FRIDAY,
        MONDAY,
        TUESDAY,
    }
    assert read_ledger_dates(target) == DAYS
    assert_same_rows(target.store.read(), daily_report(bars))
    assert from_bars.resume_publishing(bars, target).isEmpty()


def test_resume_after_failed_ledger_write_creates_no_duplicates(
    spark, target, monkeypatch
):
    bars = make_dataframe(spark, BARS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target.ledger, "record", stop)
        from_bars.resume_publishing(bars, target)
    reprocessed_df = from_bars.resume_publishing(bars, target)
    assert {row.reason for row in reprocessed_df.collect()} == {"unrecorded"}
    assert_same_rows(target.store.read(), daily_report(bars))
    assert read_ledger_dates(target) == DAYS


def test_late_opening_bar_restates_its_date_and_next_workday(spark, target, tmp_path):
    target.publish(daily_report(make_dataframe(spark, BARS)))
    before = snapshot_mtimes(tmp_path)
    bars = make_dataframe(spark, [*BARS, LATE_OPEN, make_bar("B", FRIDAY)])
    assert_same_rows(
        from_bars.restate_reports(bars, target).select(
            "isin", "date", "change", "old_pct", "pct"
        ),
        [
            ("A", FRIDAY, "changed", 0.0, -20.0),
            ("A", MONDAY, "changed", 0.0, 25.0),
            ("B", FRIDAY, "added", None, None),
        ],
    )
    assert rewritten_dates(before, snapshot_mtimes(tmp_path)) == {FRIDAY, MONDAY}
    assert read_ledger_dates(target) == sorted([*DAYS, FRIDAY, MONDAY])
    assert from_bars.restate_reports(bars, target).isEmpty()


def test_corrupt_ledger_is_rebuilt_from_store(spark, target, tmp_path):
    assert target.rebuild_ledger().isEmpty()
    assert (tmp_path / "meta.csv").read_text() == "date,processing_time\n"
    target.store.write(report_for_dates(make_dataframe(spark, BARS), [MONDAY]))
    write_file(tmp_path, "daily/20210910.csv", ",".join(REPORT))
    write_file(tmp_path, "daily/20210909.csv")
    # Simulate a corrupt ledger with synthetic content.
    write_file(tmp_path, "meta.csv", "<garbled>")
    now = at(TUESDAY, "06:00")
    assert_same_rows(
        target.rebuild_ledger(processing_time=now), [(FRIDAY, now), (MONDAY, now)]
    )


def test_migration_skips_undated_files_and_validates_row_counts(
    target, tmp_path, monkeypatch
):
    legacy_files = {
        "20210910.csv": FRIDAY,
        "2021-09-13.csv": MONDAY,
        "latest.csv": MONDAY,
    }
    for key, day in legacy_files.items():
        write_file(tmp_path, f"daily/{key}", ",".join(REPORT), f" a ,{day},1,1,1,1,7,")
    before = snapshot_mtimes(tmp_path / "daily")
    assert_same_rows(
        migrate_store(target.store, f"{tmp_path}/new").select(
            "isin", "date", "source_key"
        ),
        [
            (" a ", FRIDAY, "daily/20210910.csv"),
            (" a ", MONDAY, "daily/2021-09-13.csv"),
        ],
    )
    assert snapshot_mtimes(tmp_path / "daily") == before
    monkeypatch.setattr(PartitionedTable, "replace", lambda table, df: None)
    with pytest.raises(MigrationError, match="2021-09-10, 2021-09-13"):
        migrate_store(target.store, f"{tmp_path}/lossy")


def test_union_of_accepted_and_quarantined_bars_matches_input(spark, odd_dir, tmp_path):
    bars = minute_bars(spark, odd_dir)
    table = validate_and_store_bars(bars, str(tmp_path))
    assert_same_rows(
        table.accepted().union(table.quarantined().drop("missing_columns")), bars
    )


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    table = LatestBarsTable(spark, str(tmp_path))
    table.merge(make_dataframe(spark, BARS))
    before = snapshot_mtimes(tmp_path)
    later_arrival = at(TUESDAY, "23:00")
    updates = [
        make_bar("A", THURSDAY, price=1.0, arrived_at=at(THURSDAY, "10:00")),
        make_bar("A", FRIDAY, price=2.0, arrived_at=later_arrival),
        make_bar("A", MONDAY, price=3.0, arrived_at=later_arrival, mnemonic=None),
        make_bar("A", TUESDAY),
    ]
    table.merge(make_dataframe(spark, updates))
    after = snapshot_mtimes(tmp_path)
    assert rewritten_dates(before, after) == {FRIDAY}
    assert [row.start_price for row in sorted(table.read().collect())] == [
        10.0,
        2.0,
        10.0,
        10.0,
    ]
    table.merge(make_dataframe(spark, updates))
    assert snapshot_mtimes(tmp_path) == after


def test_delivery_merge_is_idempotent(spark, tmp_path):
    table = DailyRollupTable(spark, str(tmp_path))
    table.merge(make_dataframe(spark, BARS), "september")
    before = snapshot_mtimes(tmp_path)
    for _ in range(2):
        table.merge(make_dataframe(spark, [LATE_OPEN]), "october")
    friday_row = sorted(table.read().collect())[1]
    assert (friday_row.opening_price, friday_row.closing_price) == (8.0, 10.0)
    assert (friday_row.bar_count, friday_row.deliveries) == (2, 2)
    assert rewritten_dates(before, snapshot_mtimes(tmp_path)) == {FRIDAY}


def test_merge_all_skips_already_merged_deliveries(spark, tmp_path):
    table = DailyRollupTable(spark, str(tmp_path))
    table.merge(make_dataframe(spark, BARS), "at 09:00")
    table.merge_all(
        make_dataframe(spark, [*BARS, LATE_OPEN]), F.concat(F.lit("at "), "bar_time")
    )
    assert [row.deliveries for row in sorted(table.read().collect())] == [1, 2, 1, 1]
