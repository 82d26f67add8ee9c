"""Readers for the Parquet tables stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bar history, including duplicates, corrections and invalid rows."""
    return _read(spark, data_dir, "minute_bars", schemas.MINUTE_BARS)


def incoming_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged bars that are pending release."""
    return _read(spark, data_dir, "incoming_bars", schemas.MINUTE_BARS)


def market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange closures. ``closed_from`` is the closing hour, or null for a full day."""
    return _read(spark, data_dir, "market_holidays", schemas.MARKET_HOLIDAYS)


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of daily report requests."""
    return _read(spark, data_dir, "report_requests", schemas.REPORT_REQUESTS)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed dates, renaming the columns to match the CSV ledger."""
    schema = {"report_date": "date", "processing_time": "timestamp_ntz"}
    return _read(spark, data_dir, "run_ledger", schema).toDF(*schemas.LEDGER)


def stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object inventory of the target store."""
    return _read(spark, data_dir, "stored_objects", schemas.OBJECT_LISTING)


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source file inventory. A null ``header_line`` marks a zero-byte file."""
    schema = {
        "object_key": "string",
        "last_modified": "timestamp_ntz",
        "header_line": "string",
    }
    return _read(spark, data_dir, "source_files", schema)


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the source files, excluding headers."""
    schema = {"line_id": "bigint", "object_key": "string", "line_text": "string"}
    return _read(spark, data_dir, "source_lines", schema)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: schemas.Schema
) -> DataFrame:
    return spark.read.schema(schemas.ddl(schema)).parquet(f"{data_dir}/{name}.parquet")
