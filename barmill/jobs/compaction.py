"""Small-file compaction for bar tables, with the output sorted by security."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.errors import CompactionError
from barmill.operators.skew import join_groups, get_partition_count, with_running_totals
from barmill.schemas import MINUTE_BARS, Schema
from barmill.session import materialize
from barmill.sources.partitioned import (
    NULL_PARTITION,
    PartitionedTable,
    distinct_values,
)

MIN_FILE_ROWS = 250_000


class CompactableBarTable(PartitionedTable):
    """A compactable Parquet table partitioned by ``trade_date``; nulls form their own partition.

    A partition of n rows is compact if it has at most ``ceil(n / min_file_rows)`` files, none
    exceeds ``4 * min_file_rows`` rows, and the files are range-ordered by ``isin``, nulls first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = MINUTE_BARS,
        min_file_rows: int = MIN_FILE_ROWS,
    ) -> None:
        super().__init__(spark, path, schema, "trade_date")
        self._min_file_rows = min_file_rows

    def compact(self) -> int:
        """Rewrite the partitions that need compaction and return how many were rewritten.

        Rows are staged and their counts validated before any old file is deleted, so an
        interruption cannot lose or duplicate data: the next run completes the rewrite first.
        """
        self.complete_interrupted_rewrite()
        row_count = F.col("rows")
        window = Window.partitionBy("folder")
        needs_compaction = (
            (
                F.col("file_number")
                > F.ceil(F.sum(row_count).over(window) / self._min_file_rows)
            )
            | (row_count > 4 * self._min_file_rows)
            | (F.lag("last").over(window.orderBy("file_number")) > F.col("first"))
        )
        file_stats = self._files().withColumn("breaks_rules", needs_compaction)
        partitions = distinct_values(file_stats.filter("breaks_rules"), "folder")
        if not partitions:
            return 0
        file_stats = file_stats.filter(F.col("folder").isin(partitions))
        expected_counts = file_stats.groupBy("folder").sum("rows").collect()

        def validate_row_counts(staged: DataFrame) -> None:
            if sorted(staged.groupBy("folder").count().collect()) != sorted(
                expected_counts
            ):
                raise CompactionError(
                    f"the row counts of {self.path} changed while it was read"
                )

        self.rewrite(self._in_parts(partitions), check=validate_row_counts)
        return len(partitions)

    def read_with_file_numbers(self) -> DataFrame:
        """Read all rows with ``file_number``, their file's 1-based position in its partition."""
        file_numbers = self._files().select("file", "file_number", "rows")
        numbered_bars = join_groups(
            self._located(), file_numbers, ["file"], size="rows"
        )
        return numbered_bars.select(*self.schema, "file_number")

    @property
    def _rows_per_file(self) -> int:
        return 2 * self._min_file_rows

    def _in_parts(self, partitions: set[str]) -> DataFrame:
        """Assign each row an output file index, ``part``, from its ``isin`` rank in its partition.

        Row counts per security yield at most two ``isin`` ranges per part, which are broadcast to
        avoid a shuffle. Only securities that cross a file boundary need row-level ranking.
        """

        def get_part_index(row_offset: Column) -> Column:
            return F.floor(row_offset / self._rows_per_file)

        bars = self._located(partitions)
        isin = F.struct("isin")
        start_offset = F.col("before")
        end_offset = F.col("rows_so_far") - 1
        counts = bars.groupBy("folder", "isin").agg(F.count("*").alias("rows"))
        isin_ranges = materialize(
            with_running_totals(counts, ["folder"], ["isin"], ["rows"])
            .withColumn("before", F.col("rows_so_far") - F.col("rows"))
            .groupBy(
                "folder",
                get_part_index(start_offset).alias("part"),
                (get_part_index(end_offset) > get_part_index(start_offset)).alias(
                    "crosses"
                ),
            )
            .agg(
                F.min(isin).alias("first"),
                F.max(isin).alias("last"),
                F.min(start_offset).alias("before"),
            )
        )

        def join_ranges(ranges: DataFrame) -> DataFrame:
            in_range = isin.between(F.col("first"), F.col("last"))
            return bars.join(F.broadcast(ranges), "folder").filter(in_range)

        columns = [*self.schema, "folder", "part"]
        unsplit_bars = join_ranges(isin_ranges.filter("NOT crosses")).select(columns)
        if isin_ranges.filter("crosses").isEmpty():
            return unsplit_bars
        # Ranking uses evenly sized ranges, so a heavily skewed security is split across tasks.
        split_bars = join_ranges(isin_ranges.filter("crosses")).withColumn(
            "rows", F.lit(1)
        )
        ranked = with_running_totals(
            split_bars, ["folder", "part"], ["file", "row"], ["rows"]
        )
        return unsplit_bars.union(
            ranked.withColumn("part", get_part_index(start_offset + end_offset)).select(
                columns
            )
        )

    def _publish(self, staged: DataFrame) -> None:
        """Write one file per part. All but a date's last part are full, so file splits align."""
        num_partitions = get_partition_count(self.spark, staged.count())
        sorted_bars = staged.repartitionByRange(
            num_partitions, "folder", "part"
        ).sortWithinPartitions("trade_date", "part", "isin")
        writer = sorted_bars.select(*self.schema).write.partitionBy("trade_date")
        writer = writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=self._rows_per_file
        )
        writer.parquet(self.path, mode="overwrite")

    def _located(self, partitions: set[str] | None = None) -> DataFrame:
        partition_name = F.coalesce(
            F.col("trade_date").cast("string"), F.lit(NULL_PARTITION)
        )
        return self.read_with_places(partitions).withColumn("folder", partition_name)

    def _files(self) -> DataFrame:
        window = Window.partitionBy("folder").orderBy("first", "last", "file")
        # Wrap in a struct so that nulls sort first instead of being ignored by min and max.
        isin = F.struct("isin")
        isin_bounds = F.min(isin).alias("first"), F.max(isin).alias("last")
        # Min and max over strings require a sort, so pre-aggregate by file and security.
        return materialize(
            self._located()
            .groupBy("folder", "file", "isin")
            .count()
            .groupBy("folder", "file")
            .agg(F.sum("count").alias("rows"), *isin_bounds)
            .withColumn("file_number", F.row_number().over(window))
        )
