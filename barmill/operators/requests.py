"""Transformations and metrics for daily report requests.

Requests are heavily skewed toward a few dates, so per-date tables are broadcast to avoid shuffling
a hot date into a single task. Their size is bounded by the number of calendar dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.parsing import parse_requested_date


def with_report_date(
    requests: DataFrame, default: date, extra_patterns: Sequence[str] = ()
) -> DataFrame:
    """Replace ``date_text`` with ``date`` and ``used_default`` (true if null or unparseable)."""
    parsed = F.col("parsed")
    return (
        requests.withColumn(
            "parsed", parse_requested_date(F.col("date_text"), extra_patterns)
        )
        .withColumns(
            {
                "date": F.coalesce(parsed, F.lit(default)),
                "used_default": parsed.isNull(),
            }
        )
        .drop("parsed", "date_text")
    )


def resolve_requests(
    requests: DataFrame, default: date, extra_patterns: Sequence[str] = ()
) -> DataFrame:
    """Resolve each request's report date and deduplicate repeated log entries."""
    return with_report_date(requests, default, extra_patterns).distinct()


def date_status(resolved_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return request counts and status (``processed`` or ``pending``) per requested date."""
    request_stats = resolved_requests.groupBy("date").agg(
        F.count("*").alias("requests"),
        F.count_if("used_default").alias("defaulted"),
        F.min("requested_at").alias("first_requested_at"),
    )
    status = F.when(F.isnull("first_run"), "pending").otherwise("processed")
    return _with_first_run(request_stats, ledger).select(
        "date", status.alias("status"), "requests", "defaulted", "first_requested_at"
    )


def cache_hits(resolved_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute daily cache hit metrics. A hit is a request for a date already in the ledger."""
    is_hit = F.coalesce(F.col("first_run") <= F.col("requested_at"), F.lit(False))
    return (
        _with_first_run(resolved_requests, ledger)
        .groupBy(F.col("requested_at").cast("date").alias("request_day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_hit).alias("hits"),
            (F.count_if(is_hit) / F.count("*")).alias("hit_rate"),
            F.count_distinct("caller_id").alias("callers"),
            F.count_distinct(F.when(~is_hit, F.col("date"))).alias("missed_dates"),
        )
    )


def caller_usage(resolved_requests: DataFrame) -> DataFrame:
    """Return total, defaulted and peak per-minute request counts per non-null caller and day."""
    requested_at = F.col("requested_at")
    return (
        resolved_requests.dropna(subset="caller_id")
        .withColumn("request_day", requested_at.cast("date"))
        .groupBy(
            "caller_id", "request_day", F.hour(requested_at), F.minute(requested_at)
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if("used_default").alias("defaulted"),
        )
        .groupBy("caller_id", "request_day")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("defaulted").alias("defaulted"),
            F.max("requests").alias("peak_per_minute"),
        )
    )


def unparsed_date_patterns(requests: DataFrame) -> DataFrame:
    """Count requests with unparseable dates by ``shape``: 9 for a digit and ``a`` for a word.

    These silently fall back to the default date, so a common shape warrants a new parsing pattern.
    """
    date_text = F.col("date_text")
    shape = F.regexp_replace(
        F.regexp_replace(date_text, "[A-Za-z]+", "a"), "[0-9]", "9"
    )
    return (
        requests.filter(
            date_text.isNotNull() & parse_requested_date(date_text).isNull()
        )
        .select("request_id", date_text)
        .distinct()
        .groupBy(shape.alias("shape"))
        .agg(F.count("*").alias("requests"), F.min(date_text).alias("example"))
    )


def with_report_summary(resolved_requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each request to its report's row count, volume and gainer count (0 if no report)."""
    metrics = {
        "row_count": F.count("*"),
        "total_volume": F.sum("traded_volume"),
        "risers": F.count_if(F.col("pct") > 0),
    }
    summaries = reports.groupBy("date").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return (
        resolved_requests.join(F.broadcast(summaries), "date", "left")
        .select("request_id", "date", "used_default", *metrics)
        .fillna(0, subset=list(metrics))
    )


def _with_first_run(df: DataFrame, ledger: DataFrame) -> DataFrame:
    first_runs = ledger.groupBy("date").agg(F.min("processing_time").alias("first_run"))
    return df.join(F.broadcast(first_runs), "date", "left")
