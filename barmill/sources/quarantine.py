"""A bar table with a quarantine for rows that fail validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.schemas import Schema
from barmill.session import materialize
from barmill.sources import filesystem
from barmill.sources.partitioned import PartitionedTable

# Reason value of the tombstone row that overwrites a partition with no remaining rows.
VACATED = "vacated"


class ValidatedTable:
    """Date-partitioned Parquet tables of accepted and quarantined rows.

    A single write populates ``<path>/outcome=accepted`` and ``<path>/outcome=quarantined``, so the
    input is read once and each row goes to exactly one table. A row is quarantined if its
    ``reason`` column is not null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *partition_by: str,
        reason: str
    ) -> None:
        self._reason = reason
        self._partition = ["outcome", *partition_by]
        table_schema = {**schema, reason: "string", "outcome": "string"}
        self._table = PartitionedTable(spark, path, table_schema, *self._partition)

    def replace(self, df: DataFrame, superseded: Column | None = None) -> None:
        """Overwrite the partitions in ``df`` and clear any others that match ``superseded``.

        ``superseded`` is a predicate on the partition columns. If interrupted, retrying the same
        call completes both steps.
        """
        outcome = F.when(F.isnull(self._reason), "accepted").otherwise("quarantined")
        df = df.withColumn("outcome", outcome)
        if superseded is None or not self._table.partition_names():
            self._table.replace(df)
            return
        old_files_df = materialize(self._files(superseded))
        self._table.replace(df)
        stale_df = materialize(
            old_files_df.intersect(self._files(superseded)).drop("file").distinct()
        )
        empty_df = filesystem.empty_frame(df.sparkSession, self._table.schema)
        tombstones_df = stale_df.withColumn(self._reason, F.lit(VACATED))
        self._table.replace(
            empty_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._read("accepted").drop("outcome", self._reason)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reason."""
        return self._read("quarantined").drop("outcome")

    def _read(self, *outcomes: str) -> DataFrame:
        return self._table.read(outcomes).filter(
            ~F.col(self._reason).eqNullSafe(VACATED)
        )

    def _files(self, condition: Column) -> DataFrame:
        df = self._read("accepted", "quarantined").filter(condition)
        return df.select(*self._partition, F.input_file_name().alias("file")).distinct()
