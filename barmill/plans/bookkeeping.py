"""Audit and maintenance queries for the ledger, the report store and the source files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs.target import PublishTarget
from barmill.operators import bookkeeping, deliveries
from barmill.plans.definitions import (
    COMPLETE_BARS_SQL,
    CORE_COLUMNS_SQL,
    RECORDS_SQL,
    previous_workday_sql,
)
from barmill.schemas import CORE_BAR, FEED_HEADERS
from barmill.session import scratch_folder
from barmill.settings import TargetSettings
from barmill.sources import tables

CALENDAR_END = date(2021, 9, 30)


def ledger_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ledger from the inventory of stored reports and return the persisted result."""
    target = PublishTarget(
        spark, TargetSettings(output or scratch_folder(spark, "target"))
    )
    return target.rebuild_ledger(tables.stored_objects(spark, data_dir))


REPORT_OBJECTS_SQL = r"""(
WITH paths AS (
    SELECT size_bytes, string_split(regexp_replace(object_key, '/+', '/', 'g'), '/') AS parts
    FROM stored_objects WHERE size_bytes > 0 AND regexp_matches(object_key, '\.(parquet|csv)$')
), named AS (
    SELECT size_bytes, CASE
        WHEN len(parts) = 2 THEN regexp_replace(parts[2], '\.[a-z]+$', '')
        WHEN len(parts) = 3 AND parts[2] LIKE 'date=%' AND parts[3][1] NOT IN ('_', '.')
            THEN parts[2][6:]
    END AS stem
    FROM paths WHERE parts[1] = 'daily'
)
SELECT size_bytes, try_strptime(replace(stem, '-', ''), '%Y%m%d')::DATE AS date
FROM named WHERE regexp_full_match(stem, '\d{8}|\d{4}-\d\d-\d\d') AND year(date) >= 1)"""

STORED_DATES_SQL = f"SELECT DISTINCT date FROM {REPORT_OBJECTS_SQL}"


def reconcile_ledger_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger, stored reports and bars to find lost, unrecorded and pending dates."""
    return bookkeeping.reconcile(
        tables.run_ledger(spark, data_dir),
        tables.stored_objects(spark, data_dir),
        tables.minute_bars(spark, data_dir),
    )


RECONCILE_LEDGER_STORE_SQL = f"""
WITH recorded AS (SELECT report_date AS date, count(*) AS n FROM run_ledger GROUP BY 1),
stored AS (
    SELECT date, count(*) AS n, sum(size_bytes) AS bytes FROM {REPORT_OBJECTS_SQL} GROUP BY 1
),
traded AS (SELECT trade_date AS date, count(DISTINCT isin) AS n FROM {COMPLETE_BARS_SQL} GROUP BY 1)
SELECT date, coalesce(recorded.n, 0) AS ledger_rows, coalesce(stored.n, 0) AS objects,
    coalesce(bytes, 0)::BIGINT AS stored_bytes, coalesce(traded.n, 0) AS securities,
    if(ledger_rows > 0, if(objects > 0, 'ok', 'lost'), if(objects > 0, 'unrecorded', 'pending'))
        AS status
FROM recorded FULL JOIN stored USING (date) FULL JOIN traded USING (date)"""


def workday_calendar(
    spark: SparkSession, data_dir: str, end_date: date = CALENDAR_END
) -> DataFrame:
    """Build a backfill calendar of workdays since the ledger began, with object keys and status."""
    return bookkeeping.build_backfill_calendar(
        tables.run_ledger(spark, data_dir), end_date
    )


WORKDAY_CALENDAR_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(
        {previous_workday_sql("min(report_date)")}, DATE '{CALENDAR_END}', INTERVAL 1 DAY
    ))::DATE AS date
    FROM run_ledger
)
SELECT date, {previous_workday_sql("date")} AS previous_workday,
    strftime(date, '%Y-%m-%d') AS source_prefix,
    strftime(date, 'daily/%Y%m%d.parquet') AS report_key,
    date IN (SELECT report_date FROM run_ledger) AS recorded
FROM days WHERE isodow(date) <= 5"""


def source_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workday has all 24 hourly files, as a pre-run completeness check."""
    files = tables.source_files(spark, data_dir)
    lines = tables.source_lines(spark, data_dir)
    return deliveries.day_completeness(deliveries.file_record_counts(files, lines))


SOURCE_DAY_COMPLETENESS_SQL = r"""
WITH files AS (
    SELECT *, object_key[:10] AS prefix, object_key[-6:-5] AS hh, try_cast(prefix AS DATE) AS date,
        (SELECT count(*) FROM source_lines line
         WHERE line.object_key = file.object_key AND trim(line_text, ' ') <> '') AS records
    FROM source_files file
), hourly AS (
    SELECT * FROM files
    WHERE date::VARCHAR = prefix AND regexp_full_match(hh, '[01]\d|2[0-3]') AND object_key IN (
        format('{0}_bars_{1}.csv', prefix, hh), format('{0}/{0}_bars_{1}.csv', prefix, hh))
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM hourly
), hours AS (
    SELECT date, lpad(unnest(range(24))::VARCHAR, 2, '0') AS hh FROM days WHERE isodow(date) <= 5
), landed AS (
    SELECT date, hh, count(header_line) > 0 AS present, sum(records) AS records,
        max(last_modified) AS last_landed
    FROM hours LEFT JOIN hourly USING (date, hh) GROUP BY date, hh
)
SELECT date, (count(*) FILTER (present))::INT AS hours_present,
    coalesce(string_agg(hh, ',' ORDER BY hh) FILTER (NOT present), '') AS missing_hours,
    coalesce(sum(records), 0)::BIGINT AS records, max(last_landed) AS last_landed
FROM landed GROUP BY date"""


def source_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source file headers to detect schema drift before reports start losing rows."""
    files = tables.source_files(spark, data_dir)
    lines = tables.source_lines(spark, data_dir)
    return deliveries.layout_drift(files, lines)


SOURCE_LAYOUT_DRIFT_SQL = rf"""
WITH dated AS (
    SELECT *, try_cast(regexp_extract(object_key, '^\d\d\d\d-\d\d-\d\d') AS DATE) AS date
    FROM source_files WHERE header_line IS NOT NULL AND date IS NOT NULL
)
SELECT header_line, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT object_key) AS files, count(*) FILTER (trim(line_text, ' ') <> '') AS records,
    array_to_string([name FOR name IN {[FEED_HEADERS[name] for name in CORE_BAR]}
        IF NOT regexp_matches(ltrim(header_line, chr(65279)), '(^|,)"?' || name || '"?(,|$)')], ',')
        AS lacking
FROM dated LEFT JOIN source_lines USING (object_key) GROUP BY header_line"""


def resent_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that duplicate an earlier file's records and inflate reported volumes."""
    files = tables.source_files(spark, data_dir)
    lines = tables.source_lines(spark, data_dir)
    return deliveries.resent_files(files, lines)


RESENT_SOURCE_FILES_SQL = f"""
WITH held AS (
    SELECT object_key, count(*) OVER (PARTITION BY object_key) AS records,
        first_value(object_key) OVER (
            PARTITION BY {CORE_COLUMNS_SQL} ORDER BY last_modified, object_key) AS original_key
    FROM {RECORDS_SQL} JOIN source_files USING (object_key)
    WHERE complete AND file_date IS NOT NULL
)
SELECT object_key, original_key, records, count(*) AS repeated_records, count(*) / records AS share
FROM held WHERE original_key <> object_key GROUP BY object_key, original_key, records
QUALIFY 2 * sum(count(*)) OVER (PARTITION BY object_key) >= records"""
