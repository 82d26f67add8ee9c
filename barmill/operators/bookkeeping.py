"""Reconcile the ledger with the report store listing by date, and plan backfills."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions import keys
from barmill.functions.calendar import previous_workday, workdays_between
from barmill.operators.bars import filter_complete_bars


def filter_report_objects(
    listing: DataFrame,
    prefix: str = "daily/",
    date_column: str = "date",
    day_file_pattern: str | None = None,
) -> DataFrame:
    """Filter a store listing to report objects and add each object's ``date``.

    Markers, checksums, temporary and zero-byte files are skipped, as they do not indicate a report.
    """
    key = F.col("object_key")
    report_date = F.coalesce(
        keys.day_file_date(key, prefix, day_file_pattern),
        keys.partition_file_date(key, prefix, date_column),
    )
    return (
        listing.filter(F.col("size_bytes") > 0)
        .withColumn("date", report_date)
        .dropna(subset="date")
    )


def reconcile(
    ledger: DataFrame,
    listing: DataFrame,
    bars: DataFrame,
    prefix: str = "daily/",
    date_column: str = "date",
) -> DataFrame:
    """Reconcile the ledger, report store and bar history by date.

    ``status`` is ``ok`` if a date is recorded and stored, ``lost`` if it is only recorded,
    ``unrecorded`` if it is only stored, and ``pending`` if it only has bars.
    """
    report_objects = filter_report_objects(listing, prefix, date_column)
    security_days = (
        filter_complete_bars(bars)
        .select(F.col("trade_date").alias("date"), "isin")
        .distinct()
    )
    combined = (
        ledger.select("date", F.lit(True).alias("recorded"))
        .unionByName(
            report_objects.select("date", "size_bytes"), allowMissingColumns=True
        )
        .unionByName(security_days, allowMissingColumns=True)
    )
    is_recorded = F.col("ledger_rows") > 0
    is_stored = F.col("objects") > 0
    status = (
        F.when(is_recorded & is_stored, "ok")
        .when(is_recorded, "lost")
        .when(is_stored, "unrecorded")
        .otherwise("pending")
    )
    return (
        combined.groupBy("date")
        .agg(
            F.count("recorded").alias("ledger_rows"),
            F.count("size_bytes").alias("objects"),
            F.zeroifnull(F.sum("size_bytes")).alias("stored_bytes"),
            F.count("isin").alias("securities"),
        )
        .withColumn("status", status)
    )


def build_backfill_calendar(ledger: DataFrame, end_date: date) -> DataFrame:
    """List backfill workdays, from the one before the first recorded date through ``end_date``."""
    date_range = ledger.agg(previous_workday(F.min("date")).alias("start"))
    # Safe to broadcast: there is only one row per recorded date.
    recorded_dates = F.broadcast(
        ledger.select("date", F.lit(True).alias("recorded")).distinct()
    )
    report_date = F.col("date")
    return (
        date_range.select(
            F.explode(workdays_between(F.col("start"), F.lit(end_date))).alias("date")
        )
        .join(recorded_dates, "date", "left")
        .select(
            report_date,
            previous_workday(report_date).alias("previous_workday"),
            report_date.cast("string").alias("source_prefix"),
            keys.report_key(report_date).alias("report_key"),
            F.isnotnull("recorded").alias("recorded"),
        )
    )
