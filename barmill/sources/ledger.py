"""The processing ledger: a single CSV file with one row for each time a date was processed."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.errors import LedgerFormatError
from barmill.functions.calendar import date_array, is_in_dates
from barmill.schemas import LEDGER, ddl
from barmill.sources import filesystem
from barmill.sources.partitioned import distinct_values

_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def build_ledger_entries(
    dates_df: DataFrame, processing_time: datetime | None = None
) -> DataFrame:
    """Build one ledger entry per distinct ``date``. ``processing_time`` defaults to now in UTC."""
    timestamp = (processing_time or datetime.now(UTC)).replace(
        microsecond=0, tzinfo=None
    )
    timestamp_col = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    return (
        dates_df.select("date").distinct().withColumn("processing_time", timestamp_col)
    )


class Ledger:
    """A CSV ledger of processed dates. Concurrent writers are not supported.

    Its size depends on the number of runs, not bars, so it is kept as a single human-readable file.
    Each new version is staged and then renamed, so a failed write leaves the previous one intact.
    """

    def __init__(self, spark: SparkSession, path: str, charset: str = "UTF-8") -> None:
        self.spark = spark
        self.path = path
        self._options = _OPTIONS | {"encoding": charset}

    def read(self) -> DataFrame:
        """Read all entries, accepting either column order. A missing ledger is read as empty."""
        if not filesystem.exists(self.spark, self.path):
            return filesystem.empty_frame(self.spark, LEDGER)
        header = filesystem.first_line(self.spark, self.path, self._options["encoding"])
        names = [name.strip('"') for name in header.removeprefix("\ufeff").split(",")]
        if sorted(names) != sorted(LEDGER):
            raise LedgerFormatError(
                f"{self.path} has the columns {names}, not {list(LEDGER)}"
            )
        reader = self.spark.read.schema(ddl({name: LEDGER[name] for name in names}))
        reader = reader.options(mode="FAILFAST", multiLine="true", **self._options)
        return reader.csv(filesystem.escape_glob(self.path)).select(*LEDGER)

    def recorded(self, dates: Collection[date] | None = None) -> set[date]:
        """Return the recorded dates, optionally restricted to ``dates``."""
        df = self.read()
        df = df if dates is None else df.filter(is_in_dates("date", dates))
        return distinct_values(df, "date") - {None}

    def record(
        self, dates: Collection[date], processing_time: datetime | None = None
    ) -> None:
        """Append one entry per date. This is a no-op if ``dates`` is empty."""
        if dates:
            df = self.spark.range(0, 1, 1, 1).select(
                F.explode(date_array(dates)).alias("date")
            )
            self.append(build_ledger_entries(df, processing_time))

    def append(self, df: DataFrame) -> None:
        """Append entries without deduplicating, creating the ledger if needed."""
        self.replace(self.read().unionByName(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the ledger. An empty DataFrame produces a header-only file."""
        parent_dir = self.path.rpartition("/")[0] or "."
        staging = filesystem.StagingFolder(self.spark, parent_dir, "_ledger")
        try:
            single_partition_df = df.select(*LEDGER).repartition(1)
            sorted_df = single_partition_df.sortWithinPartitions(
                "processing_time", "date"
            )
            sorted_df.write.options(**self._options).csv(staging.path)
            part_glob = f"{filesystem.escape_glob(staging.path)}/part-*"
            (part_file,) = filesystem.matching_names(self.spark, part_glob)
            staging.publish_file(part_file, self.path)
        finally:
            staging.discard()
