"""Migrate a store with one file per day to a date-partitioned table."""

from datetime import date

from pyspark.sql import DataFrame

from barmill.errors import MigrationError
from barmill.sources.partitioned import PartitionedTable
from barmill.sources.report_store import DAY_FILE_ROWS, ReportStore


def migrate_store(old_store: ReportStore, table_path: str) -> DataFrame:
    """Copy single-file Parquet or CSV reports to a date-partitioned Parquet table and return it.

    Other files are skipped, and source files are not modified. ``source_key`` identifies each row's
    source file. Raises ``MigrationError`` if any date's row count differs from its source file's.
    """
    files = old_store.day_files()
    source_df = old_store.read_day_files(files)
    table = PartitionedTable(old_store.spark, table_path, DAY_FILE_ROWS, "date")
    table.replace(source_df)
    migrated_df = table.read(files)
    expected = _count_rows_by_date(source_df)
    actual = _count_rows_by_date(migrated_df)
    if mismatched_dates := sorted(
        day for day in files if expected.get(day) != actual.get(day)
    ):
        dates = ", ".join(map(str, mismatched_dates))
        raise MigrationError(f"row counts differ from the old files on {dates}")
    return migrated_df


def _count_rows_by_date(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("date").count().collect())
