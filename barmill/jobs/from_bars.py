"""Report jobs that read a typed table of bars."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.calendar import is_in_dates
from barmill.jobs.target import PublishTarget
from barmill.operators import reports
from barmill.operators.bars import normalize_bars
from barmill.session import materialize
from barmill.settings import InputColumns
from barmill.sources.partitioned import distinct_values
from barmill.sources.report_store import ReportStore


def store_all_reports(
    raw_bars: DataFrame, columns: InputColumns, store: ReportStore
) -> DataFrame:
    """Normalize the input columns, write a report for every date and read the reports back."""
    store.write(reports.daily_report(normalize_bars(raw_bars, columns)))
    return store.with_stored_names(store.read())


def serve_reports(
    bars: DataFrame, target: PublishTarget, days: Collection[date]
) -> DataFrame:
    """Return the reports for the given dates, publishing any that are missing.

    ``from_cache`` marks previously published reports, which are not refreshed with newer bars.
    """
    cached = target.finished(days)
    pending = set(days) - cached
    written = (
        target.publish(reports.report_for_dates(bars, pending)) if pending else set()
    )
    return target.store.read(cached | written).withColumn(
        "from_cache", is_in_dates("date", cached)
    )


def resume_publishing(
    bars: DataFrame, target: PublishTarget, inventory: DataFrame | None = None
) -> DataFrame:
    """Reprocess dates in ``bars`` missing a report or a ledger entry; return the rows written.

    ``reason`` gives the state left by earlier runs: a report only (``unrecorded``), a ledger entry
    only (``lost``) or neither (``never_run``). ``inventory`` lists objects that count as stored but
    do not appear in the store listing, such as those moved to an archive tier.
    """
    recorded = target.ledger.recorded()
    stored = target.store.stored()
    if inventory is not None:
        stored |= distinct_values(target.store.dates_in(inventory), "date")
    written = target.write(reports.report_excluding_dates(bars, recorded & stored))
    target.ledger.record(written - recorded)
    reason = (
        F.when(is_in_dates("date", written & stored), "unrecorded")
        .when(is_in_dates("date", written & recorded), "lost")
        .otherwise("never_run")
    )
    return target.store.read(written).withColumn("reason", reason)


def restate_reports(bars: DataFrame, target: PublishTarget) -> DataFrame:
    """Republish recorded dates changed by late-arriving bars and return the changed rows."""
    recorded = target.ledger.recorded()
    recomputed = materialize(reports.report_for_dates(bars, recorded))
    published = target.store.read(distinct_values(recomputed, "date"))
    # Materialize the diff before overwriting the files it reads from.
    changes = materialize(reports.report_changes(recomputed, published))
    if stale_dates := distinct_values(changes, "date"):
        target.store.write(recomputed.filter(is_in_dates("date", stale_dates)))
        target.ledger.record(stale_dates)
    return changes
