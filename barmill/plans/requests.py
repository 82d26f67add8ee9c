"""Report request analytics: requested dates, cache hit rates and usage per caller."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import requests
from barmill.plans.definitions import DEFAULT_REPORT_DATE
from barmill.sources.tables import report_requests, run_ledger


def normalize_request_dates(
    spark: SparkSession, data_dir: str, default_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Parse each request's date, falling back to ``default_date`` if it cannot be parsed."""
    raw_requests = report_requests(spark, data_dir).select("request_id", "date_text")
    return requests.resolve_requests(raw_requests, default_date)


RESOLVED_REQUESTS_SQL = rf"""(
WITH trimmed AS (SELECT DISTINCT *, trim(date_text, ' ') AS typed FROM report_requests),
parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(typed, '\d\d\d\d-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(typed[:10], '%Y-%m-%d')
        WHEN regexp_full_match(typed, '\d\d\d\d\d\d\d\d') THEN try_strptime(typed, '%Y%m%d')
        WHEN regexp_full_match(typed, '\d\d\d\d\.\d\d\.\d\d') THEN try_strptime(typed, '%Y.%m.%d')
        WHEN regexp_full_match(typed, '\d\d-\d\d-\d\d\d\d') THEN try_strptime(typed, '%m-%d-%Y')
        WHEN regexp_full_match(typed, '\d\d? [A-Za-z][A-Za-z][A-Za-z] \d\d\d\d')
            THEN try_strptime(typed, '%d %b %Y')
    END::DATE AS reading
    FROM trimmed
)
SELECT request_id, requested_at, caller_id, coalesce(year(reading) < 1, true) AS used_default,
    if(used_default, DATE '{DEFAULT_REPORT_DATE}', reading) AS date
FROM parsed)"""

NORMALIZE_REQUEST_DATES_SQL = (
    f"SELECT request_id, date, used_default FROM {RESOLVED_REQUESTS_SQL}"
)


def requested_date_status(
    spark: SparkSession, data_dir: str, default_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the status (processed or pending) and request count for each requested date."""
    resolved = requests.resolve_requests(report_requests(spark, data_dir), default_date)
    return requests.date_status(resolved, run_ledger(spark, data_dir))


REQUESTED_DATE_STATUS_SQL = f"""
SELECT date, if(date IN (SELECT report_date FROM run_ledger), 'processed', 'pending') AS status,
    count(*) AS requests, count(*) FILTER (used_default) AS defaulted,
    min(requested_at) AS first_requested_at
FROM {RESOLVED_REQUESTS_SQL} GROUP BY date"""


def request_cache_hits(
    spark: SparkSession, data_dir: str, default_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count daily cache hits: requests whose date was already in the run ledger."""
    resolved = requests.resolve_requests(report_requests(spark, data_dir), default_date)
    return requests.cache_hits(resolved, run_ledger(spark, data_dir))


REQUEST_CACHE_HITS_SQL = f"""
WITH judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM run_ledger WHERE report_date = date AND processing_time <= requested_at
    ) AS hit
    FROM {RESOLVED_REQUESTS_SQL}
)
SELECT requested_at::DATE AS request_day, count(*) AS requests, count(*) FILTER (hit) AS hits,
    hits / requests AS hit_rate, count(DISTINCT caller_id) AS callers,
    count(DISTINCT date) FILTER (NOT hit) AS missed_dates
FROM judged GROUP BY 1"""


def caller_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily usage per caller, to set rate limits and identify misbehaving clients."""
    resolved = requests.resolve_requests(
        report_requests(spark, data_dir), DEFAULT_REPORT_DATE
    )
    return requests.caller_usage(resolved)


CALLER_USAGE_SQL = f"""
WITH paced AS (
    SELECT *, count(*) OVER (PARTITION BY caller_id, date_trunc('minute', requested_at)) AS pace
    FROM {RESOLVED_REQUESTS_SQL} WHERE caller_id IS NOT NULL
)
SELECT caller_id, requested_at::DATE AS request_day, count(*) AS requests,
    count(*) FILTER (used_default) AS defaulted, max(pace) AS peak_per_minute
FROM paced GROUP BY 1, 2"""


def unparsed_request_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable date strings by pattern, to decide which formats to support next."""
    return requests.unparsed_date_patterns(report_requests(spark, data_dir))


UNPARSED_REQUEST_SHAPES_SQL = f"""
SELECT regexp_replace(translate(date_text, '012345678', '999999999'), '[A-Za-z]+', 'a', 'g')
        AS shape,
    count(DISTINCT request_id) AS requests, min(date_text) AS example
FROM report_requests JOIN {RESOLVED_REQUESTS_SQL} USING (request_id)
WHERE used_default AND date_text IS NOT NULL GROUP BY 1"""
