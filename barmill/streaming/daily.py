"""Streaming jobs that maintain the daily rollup and report, accepting arbitrarily late bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill import workdays
from barmill.jobs.bar_tables import DailyRollupTable
from barmill.operators.reports import previous_workday_open, with_rounded_pct
from barmill.operators.rollup import daily_ohlcv, merge_rollups
from barmill.schemas import DAILY_ROLLUP, REPORT
from barmill.session import materialize
from barmill.sources.headed_csv import INSPECTED_FILES
from barmill.sources.partitioned import CHANGED_COLUMN, PartitionedTable
from barmill.sources.source_folder import SourceFolder
from barmill.streaming.job import StreamJob, for_each_update


class SourceRollupStream(StreamJob):
    """Merges each new CSV file in the source folder into the daily rollup table.

    The input is ``SourceFolder.listing_stream()``. New files in a listing, optionally limited to
    the oldest ``max_files`` at a time, are recorded under a delivery ID and then merged under that
    ID, so each is applied exactly once. Reads are permissive so that a bad file cannot block later
    ones. Files that are still empty or unreadable are retried on the next listing.
    """

    def __init__(
        self, source: SourceFolder, output_dir: str, max_files: int | None = None
    ) -> None:
        super().__init__(source.spark, output_dir)
        self._source = source
        self._max_files = max_files
        self._table = DailyRollupTable(source.spark, f"{output_dir}/daily_rollup")
        schema = INSPECTED_FILES | {"delivery": "int"}
        self._files = PartitionedTable(
            source.spark, f"{output_dir}/files", schema, "delivery"
        )

    def writers(self, listings_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"daily_rollup": for_each_update(listings_df, self._store)}

    def read(self) -> DataFrame:
        return self._table.read().drop("first_time", "last_time", "deliveries")

    def _store(self, listing_df: DataFrame, batch_id: int) -> None:
        delivery_id = max(map(int, self._files.partition_names()), default=0)
        if delivery_id and not self._table.was_merged(f"files-{delivery_id}"):
            self._merge(delivery_id)
        reader = self._source.open(
            listing_df.join(self._files.read(), "object_key", "left_anti")
        )
        pending_df = reader.files.filter(F.isnotnull("header_names"))
        while not pending_df.isEmpty():
            sorted_df = pending_df.orderBy("last_modified", "object_key")
            delivery_df = (
                sorted_df.limit(self._max_files) if self._max_files else pending_df
            )
            delivery_id = delivery_id + 1
            self._files.replace(delivery_df.withColumn("delivery", F.lit(delivery_id)))
            self._merge(delivery_id)
            pending_df = materialize(
                pending_df.join(
                    self._files.read([delivery_id]), "object_key", "left_anti"
                )
            )

    def _merge(self, delivery_id: int) -> None:
        bars_df = self._source.bars_of(self._files.read([delivery_id]))
        self._table.merge(bars_df, f"files-{delivery_id}")


class DailyReportStream(StreamJob):
    """Maintains the daily report in ``<output_dir>/daily`` over all bars received so far.

    In addition to the report columns, the files store the state needed to merge late bars: the open
    and close times and the unrounded opening price. The other prices can be merged after rounding,
    because rounding is monotonic. The table is readable by ``ReportStore``.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = REPORT | DAILY_ROLLUP | {"exact_open": "double"}
        self._table = PartitionedTable(spark, f"{output_dir}/daily", schema, "date")

    def writers(self, bars_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"daily": for_each_update(bars_df, self._store)}

    def read(self) -> DataFrame:
        return self._table.read().select(*REPORT)

    def _store(self, bars_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            materialize(daily_ohlcv(bars_df)),
            _merge_report_updates,
            f"batch-{batch_id}",
            widen=lambda days: workdays.with_previous_workdays(days)
            | workdays.with_dependent_days(days),
        )


def _merge_report_updates(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge new rollups with stored rows for the same and adjacent dates, and flag changed rows."""
    combined_df = stored.withColumn("opening_price", F.col("exact_open")).unionByName(
        arrived, allowMissingColumns=True
    )
    daily_df = merge_rollups(
        combined_df.repartition("isin"),
        ["isin", "date"],
        F.bool_or(F.isnull("exact_open")).alias("has_new_bars"),
        F.max("pct").alias("old_pct"),
    ).withColumns(
        {"exact_open": F.col("opening_price"), "base": previous_workday_open()}
    )
    # A date read only as a baseline keeps its stored pct, because its own baseline is not loaded.
    pct = F.when(F.isnull("base"), F.col("old_pct")).otherwise(F.col("pct"))
    return with_rounded_pct(daily_df, F.col("base")).withColumns(
        {
            "pct": pct,
            CHANGED_COLUMN: F.col("has_new_bars") | ~pct.eqNullSafe(F.col("old_pct")),
        }
    )
