"""The publish target for reports: a report store and its ledger."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import Schema
from barmill.session import materialize
from barmill.settings import TargetSettings
from barmill.sources.ledger import Ledger, build_ledger_entries
from barmill.sources.partitioned import distinct_values
from barmill.sources.report_store import ReportStore

_log = logging.getLogger(__name__)


class PublishTarget:
    """A report store and the ledger that tracks its processed dates."""

    def __init__(self, spark: SparkSession, settings: TargetSettings) -> None:
        self.store = ReportStore(spark, settings)
        self.ledger = Ledger(
            spark, f"{settings.root}/{settings.ledger_key}", settings.charset
        )

    def read_recorded(
        self, dates: Collection[date] | None = None, columns: Schema | None = None
    ) -> DataFrame:
        """Read the reports for dates in the ledger, as stored. See ``read_as_stored``."""
        return self.store.read_as_stored(self.ledger.recorded(dates), columns)

    def finished(self, dates: Collection[date]) -> set[date]:
        """Return the given dates that are both recorded and stored, and so need no processing."""
        finished_dates = self.store.stored(self.ledger.recorded(dates))
        _log.info(
            "%d of %d dates are recorded and stored", len(finished_dates), len(dates)
        )
        return finished_dates

    def write(self, report_df: DataFrame) -> set[date]:
        """Write the reports without updating the ledger and return the dates written.

        The report is materialized first, so invalid input or an empty report writes nothing.
        """
        report_df = materialize(report_df)
        dates = distinct_values(report_df, "date")
        if dates:
            self.store.write(report_df)
        _log.info(
            "stored the reports of %d dates under %s",
            len(dates),
            self.store.settings.root,
        )
        return dates

    def publish(
        self, report_df: DataFrame, processing_time: datetime | None = None
    ) -> set[date]:
        """Write the reports, record their dates in the ledger and return those dates.

        The ledger is updated last, so a failure between the two writes only causes the next run to
        reprocess the dates.
        """
        dates = self.write(report_df)
        self.ledger.record(dates, processing_time)
        return dates

    def rebuild_ledger(
        self, listing: DataFrame | None = None, processing_time: datetime | None = None
    ) -> DataFrame:
        """Rebuild a missing or corrupt ledger with one row per stored date and return it.

        ``listing`` is an optional inventory of the store. If omitted, the store is listed.
        """
        listing = self.store.objects() if listing is None else listing
        self.ledger.replace(
            build_ledger_entries(self.store.dates_in(listing), processing_time)
        )
        return self.ledger.read()
