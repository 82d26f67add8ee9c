"""Report jobs that read the source folder's CSV files."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from barmill import workdays
from barmill.errors import SourceFormatError
from barmill.functions.calendar import is_in_dates
from barmill.jobs.target import PublishTarget
from barmill.operators.reports import close_to_close_report, report_from_files
from barmill.operators.requests import resolve_requests, with_report_summary
from barmill.session import materialize
from barmill.settings import JobSettings
from barmill.sources.json_export import JsonExport
from barmill.sources.partitioned import distinct_values
from barmill.sources.source_folder import SourceFolder

_log = logging.getLogger(__name__)


def run_daily_report(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Return the report for ``settings.report_date``, computing and publishing it if needed.

    If the date is in both the ledger and the store, the source is not read. An empty report is
    neither written nor recorded, so a later run retries the date once its files have arrived.
    """
    target = PublishTarget(spark, settings.target)
    dates = {settings.report_date}
    _publish(
        SourceFolder(spark, settings.source), target, dates - target.finished(dates)
    )
    return target.store.with_stored_names(target.store.read(dates))


def backfill(
    spark: SparkSession, settings: JobSettings, start: date, end: date
) -> DataFrame:
    """Publish the workdays in ``[start, end]`` missing from the ledger and return the new rows.

    The whole range takes a single scan and a single write. Each date gets the same rows that
    ``run_daily_report`` would produce.
    """
    target = PublishTarget(spark, settings.target)
    dates = set(workdays.workdays_between(start, end))
    pending_dates = dates - target.ledger.recorded(dates)
    written_dates = _publish(
        SourceFolder(spark, settings.source), target, pending_dates
    )
    return target.store.with_stored_names(target.store.read(written_dates))


def process_report_requests(
    requests: DataFrame, settings: JobSettings, export_path: str
) -> DataFrame:
    """Publish the requested reports and export them as JSON.

    Returns each request with a summary of its report. Unparseable dates fall back to
    ``settings.report_date``. Requested dates are deduplicated and stored reports are reused.
    """
    spark = requests.sparkSession
    source = SourceFolder(spark, settings.source)
    target = PublishTarget(spark, settings.target)
    export = JsonExport(spark, export_path, settings.target.columns)
    raw_df = requests.select("request_id", "date_text")
    resolved_df = materialize(
        resolve_requests(raw_df, settings.report_date, settings.request_patterns)
    )
    # Requests can contain arbitrary dates, so only collect those that can have a report.
    recorded = target.ledger.recorded()
    computable = workdays.with_dependent_days(source.dates())
    requested = distinct_values(
        resolved_df.filter(is_in_dates("date", recorded | computable)), "date"
    )
    cached_dates = target.store.stored(requested & recorded)
    written_dates = _publish(source, target, (requested & computable) - cached_dates)
    if dates_to_export := written_dates | (cached_dates - export.exported()):
        export.write(target.store.read(dates_to_export))
    return with_report_summary(
        resolved_df, target.store.read(cached_dates | written_dates)
    )


def run_close_to_close(
    spark: SparkSession,
    settings: JobSettings,
    start: date,
    end: date,
    prefix: str = "close_to_close/",
) -> DataFrame:
    """Store and return the close-to-close report from ``start`` on.

    It reads the workdays' files through ``end``, always tolerantly, and has no use for tickers, so
    a bar without one counts. The dates are replaced on every run and no ledger is kept. They go
    under their own ``prefix`` in the target, so that they are never served as daily reports.
    """
    columns = settings.source.columns
    selected = tuple(
        name for role, name in columns.input_names().items() if role != "mnemonic"
    )
    columns = replace(columns, selected=selected)
    lenient_settings = replace(
        settings.source, strict=False, skip_unreadable=True, columns=columns
    )
    dates = workdays.workdays_between(workdays.previous_workday(start), end)
    target = PublishTarget(spark, replace(settings.target, prefix=prefix))
    written_dates = target.write(
        close_to_close_report(SourceFolder(spark, lenient_settings).bars(dates), start)
    )
    return target.store.with_stored_names(target.store.read(written_dates))


def _publish(
    source: SourceFolder, target: PublishTarget, dates: Collection[date]
) -> set[date]:
    if not dates:
        return set()
    bars_df = source.bars(workdays.with_previous_workdays(dates))
    try:
        written_dates = target.publish(report_from_files(bars_df, dates))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SourceFormatError(error.getMessageParameters()["errorMessage"]) from error
    if empty_dates := sorted(set(dates) - written_dates):
        _log.warning(
            "no complete bars in %s for %s",
            source.settings.root,
            list(map(str, empty_dates)),
        )
    return written_dates
