"""Base class and helpers for the storage layout and startup of streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barmill.schemas import Schema, ddl
from barmill.session import FILE_SPLIT_CONF, sql_defaults
from barmill.sources import filesystem

_STREAM_DEFAULTS = {
    **FILE_SPLIT_CONF,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    return (
        filesystem.file_stream_reader(spark, max_files_per_batch)
        .schema(ddl(schema))
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints together in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with sql_defaults(self.spark, _STREAM_DEFAULTS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _file_sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet sink writer; the sink's metadata log ensures exactly-once appends."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _read_file_sink(self, name: str, schema: Schema) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not filesystem.exists(self.spark, path):
            return filesystem.empty_frame(self.spark, schema)
        return self.spark.read.schema(ddl(schema)).parquet(path).select(*schema)


def for_each_update(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new and updated rows to ``write_batch``, along with the batch ID."""
    return df.writeStream.outputMode("update").foreachBatch(write_batch)
