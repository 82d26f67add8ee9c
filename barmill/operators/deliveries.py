"""Source file delivery checks: missing files, schema drift, duplicates and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions import keys
from barmill.functions.calendar import previous_workday, workdays_between
from barmill.functions.parsing import parse_csv_header
from barmill.operators.records import lacking, parse_lines, places
from barmill.operators.skew import join_groups, with_group_aggregates
from barmill.schemas import CORE_BAR, FEED_HEADERS
from barmill.session import materialize


def file_record_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """From an inventory of files and their raw lines: the input of ``day_completeness``."""
    counts = (
        lines.filter(F.trim("line_text") != "")
        .groupBy("object_key")
        .agg(F.count("*").alias("records"))
    )
    return files.join(counts, "object_key", "left").select(
        "object_key",
        "last_modified",
        "header_line",
        F.isnull("header_line").alias("zero_bytes"),
        F.zeroifnull("records").alias("records"),
    )


def day_completeness(files: DataFrame) -> DataFrame:
    """Report which of the 24 hourly files have landed for each workday in the files' date range.

    ``files`` has ``object_key``, ``last_modified``, ``zero_bytes`` and ``records``. Zero-byte
    files do not count towards the hours present.
    """
    key = F.col("object_key")
    daily_stats = (
        files.withColumns(
            {"date": keys.source_key_date(key), "hour": keys.source_key_hour(key)}
        )
        .dropna(subset=["date", "hour"])
        .groupBy("date")
        .agg(
            F.collect_set(F.when(~F.col("zero_bytes"), F.col("hour"))).alias("hours"),
            F.sum("records").alias("records"),
            F.max("last_modified").alias("last_landed"),
        )
    )
    date_range = daily_stats.agg(
        F.min("date").alias("start"), F.max("date").alias("end")
    )
    present_hours = F.coalesce("hours", F.array())
    missing_hours = F.array_except(
        F.lit([f"{hour:02}" for hour in range(24)]), present_hours
    )
    return (
        date_range.select(
            F.explode(workdays_between(F.col("start"), F.col("end"))).alias("date")
        )
        .join(daily_stats, "date", "left")
        .select(
            "date",
            F.size(present_hours).alias("hours_present"),
            F.array_join(missing_hours, ",").alias("missing_hours"),
            F.zeroifnull("records").alias("records"),
            "last_landed",
        )
    )


def layout_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each distinct header in dated files: date range, counts and missing columns.

    ``lacking`` is a comma-separated list of missing core columns. If it is non-empty, a tolerant
    report silently skips all records with that header.
    """
    file_date = F.col("file_date")
    core_headers = F.lit([FEED_HEADERS[name] for name in CORE_BAR])
    missing_headers = F.array_except(
        core_headers, parse_csv_header(F.col("header_line"))
    )
    return (
        file_record_counts(files, lines)
        .withColumn("file_date", keys.source_key_date(F.col("object_key")))
        .dropna(subset=["header_line", "file_date"])
        .groupBy("header_line")
        .agg(
            F.min(file_date).alias("first_date"),
            F.max(file_date).alias("last_date"),
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
        )
        .withColumn("lacking", F.array_join(missing_headers, ","))
    )


def resent_files(
    files: DataFrame, lines: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Find dated files that mostly duplicate bars from earlier files, which reports double-count.

    Only complete records are compared, by their nine parsed values and regardless of file layout.
    A file is listed if at least ``min_share`` of its ``records`` are duplicates, with one row per
    ``original_key``: the first file to contain the ``repeated_records``. ``share`` is
    ``repeated_records`` as a fraction of ``records``.
    """
    core_headers = {name: FEED_HEADERS[name] for name in CORE_BAR}
    valid_files = (
        file_record_counts(files, lines)
        .withColumn("header_names", parse_csv_header(F.col("header_line")))
        .filter(keys.source_key_date(F.col("object_key")).isNotNull())
        .filter(F.size(lacking(core_headers)) == 0)
        .select(
            "object_key",
            "last_modified",
            "records",
            places(core_headers).alias("places"),
        )
    )
    raw_lines = lines.select("object_key", F.col("line_text").alias("line"))
    bars = materialize(
        parse_lines(
            join_groups(raw_lines, valid_files, ["object_key"], size="records"),
            core_headers,
        )
        .dropna(subset=list(core_headers))
        .groupBy(*core_headers, "object_key", "last_modified")
        .count()
    )
    earliest_file_agg = (F.min, F.struct("last_modified", "object_key"))
    total_duplicates = F.sum("repeated_records").over(Window.partitionBy("object_key"))
    return (
        with_group_aggregates(
            bars, list(core_headers), "object_key", original=earliest_file_agg
        )
        .withColumn("original_key", F.col("original.object_key"))
        .filter(F.col("original_key") != F.col("object_key"))
        .groupBy("object_key", "original_key")
        .agg(F.sum("count").alias("repeated_records"))
        .join(
            bars.groupBy("object_key").agg(F.sum("count").alias("records")),
            "object_key",
        )
        .withColumn("is_resend", total_duplicates >= min_share * F.col("records"))
        .filter("is_resend")
        .select("object_key", "original_key", "records", "repeated_records")
        .withColumn("share", F.col("repeated_records") / F.col("records"))
    )


def count_misfiled_bars(bars: DataFrame) -> DataFrame:
    """Count, per trade date, the bars delivered in files that the date's report does not read.

    ``bars`` must include ``file_date``. A report reads only the files for its date and the previous
    workday, so ``missed_bars`` and ``missed_volume`` are permanently missing from it.
    """
    trade_date = F.col("trade_date")
    is_misfiled = ~F.col("file_date").isin(trade_date, previous_workday(trade_date))
    return bars.groupBy(trade_date.alias("date")).agg(
        F.count("*").alias("bars"),
        F.count_if(is_misfiled).alias("missed_bars"),
        F.sum("traded_volume").alias("traded_volume"),
        F.sum(F.when(is_misfiled, F.col("traded_volume")).otherwise(0)).alias(
            "missed_volume"
        ),
        F.max("file_date").alias("last_file_date"),
    )
