"""Streaming job that creates notices for callers when their requested report is published."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions.clock import to_instant
from barmill.operators.requests import with_report_date
from barmill.schemas import LEDGER
from barmill.session import materialize
from barmill.sources.partitioned import PartitionedTable, distinct_values
from barmill.streaming.job import StreamJob, for_each_update
from barmill.streaming.sightings import SeenRecordLog

REPORT_NOTICE = {
    "request_id": "bigint",
    "processing_time": "timestamp_ntz",
    "caller_id": "bigint",
    "date": "date",
    "wait_seconds": "bigint",
}

MAX_WAIT = timedelta(days=1)

_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "caller_id": "bigint",
    "date": "date",
    "asked_on": "date",
}


class ReportNoticeStream(StreamJob):
    """Stores a notice for each request and each run for its report date in the next 24 hours.

    The two streams are joined through their persisted history, so either may lag or arrive out of
    order. New requests are joined to all runs. Stored requests are loaded only for the processing
    date of each new run and the day before.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        default_date: date,
        request_patterns: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self._default_date = default_date
        self._request_patterns = request_patterns
        self._requests = SeenRecordLog(
            spark, f"{folder}/requests", _REQUEST_SCHEMA, "asked_on", ["date"]
        )
        self._runs = PartitionedTable(
            spark, f"{folder}/runs", LEDGER | {"batch": "bigint"}, "batch"
        )
        self._notices = SeenRecordLog(
            spark,
            f"{folder}/notices",
            REPORT_NOTICE,
            "date",
            ["request_id", "processing_time"],
        )

    def writers(
        self, requests: DataFrame, ledger: DataFrame
    ) -> dict[str, DataStreamWriter]:
        dated_requests = with_report_date(
            requests, self._default_date, self._request_patterns
        )
        dated_requests = dated_requests.withColumn(
            "asked_on", F.col("requested_at").cast("date")
        ).select(*_REQUEST_SCHEMA)
        events = dated_requests.unionByName(
            ledger.select(*LEDGER), allowMissingColumns=True
        )
        return {"notices": for_each_update(events, self._store)}

    def read(self) -> DataFrame:
        return self._notices.read()

    def _store(self, events: DataFrame, batch: int) -> None:
        events = materialize(events.distinct())
        requests = events.filter(F.isnotnull("requested_at")).select(*_REQUEST_SCHEMA)
        runs = events.filter(F.isnotnull("processing_time")).withColumn(
            "batch", F.lit(batch)
        )
        self._requests.append(requests, batch)
        self._runs.replace(runs)

        run_dates = distinct_values(
            runs.selectExpr("date(processing_time) AS day"), "day"
        )
        stored_requests = self._requests.read(
            run_dates | {day - MAX_WAIT for day in run_dates}
        )
        published_micros, requested_micros = (
            F.unix_micros(to_instant(F.col(c)))
            for c in ("processing_time", "requested_at")
        )
        wait_seconds = (published_micros - requested_micros) / 1_000_000
        # Broadcast the ledger: it only grows with the number of runs, and the join key is skewed
        # because most requests are for the same date.
        notices = materialize(
            requests.union(stored_requests)
            .join(F.broadcast(self._runs.read()), "date")
            .filter((wait_seconds > 0) & (wait_seconds <= MAX_WAIT.total_seconds()))
            .withColumn("wait_seconds", F.floor(wait_seconds))
            .select(*REPORT_NOTICE)
            .distinct()
        )
        self._notices.append(
            notices, batch, unless_in=self._notices.seen_before(notices, batch)
        )
