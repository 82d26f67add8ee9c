"""Export reports as JSON Lines for downstream systems."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.schemas import REPORT, ddl
from barmill.settings import OutputColumns
from barmill.sources.partitioned import PartitionedTable


class JsonExport:
    """A JSON Lines report export, partitioned by date.

    Each object has all eight report columns in schema order, including the date, with a missing
    ``pct`` written as ``null``. Spark's JSON writer would omit the partition column, so rows are
    serialized first and written as text.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: OutputColumns = OutputColumns()
    ) -> None:
        self._names = columns.stored_names()
        self._table = PartitionedTable(
            spark, path, {"value": "string", "date": "date"}, "date", file_format="text"
        )

    def write(self, report_df: DataFrame) -> None:
        """Overwrite the partition for each date in the report."""
        fields = F.struct(
            *(F.col(name).alias(alias) for name, alias in self._names.items())
        )
        record = F.to_json(fields, {"ignoreNullFields": "false"})
        self._table.replace(
            report_df.select(record.alias("value"), "date"), sort_by="value"
        )

    def exported(self) -> set[date]:
        """Return the dates that have been exported."""
        return set(map(date.fromisoformat, self._table.partition_names()))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the parsed report columns, with the raw JSON in ``record``."""
        json_schema = ddl(
            {self._names[name]: sql_type for name, sql_type in REPORT.items()}
        )
        parsed_df = self._table.read(dates).select(
            F.from_json("value", json_schema, {"mode": "FAILFAST"}).alias("members"),
            "value",
        )
        return parsed_df.select("members.*", "value").toDF(*REPORT, "record")
