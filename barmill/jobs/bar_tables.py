"""Jobs that load and maintain typed bar tables and their daily roll-up."""

from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.calendar import is_in_dates
from barmill.operators.bars import (
    BAR_KEY_COLUMNS,
    filter_complete_bars,
    deduplicate_bars,
    missing_columns,
)
from barmill.operators.rollup import daily_ohlcv, merge_rollups, partial_rollups
from barmill.operators.skew import split_by_keys
from barmill.schemas import CORE_BAR, DAILY_ROLLUP, DELIVERED_BAR
from barmill.session import materialize, shared_folder
from barmill.sources.filesystem import StagingFolder
from barmill.sources.partitioned import CHANGED_COLUMN, PartitionedTable
from barmill.sources.quarantine import ValidatedTable
from barmill.sources.source_folder import SourceFolder

_DELIVERY_ROLLUP_KEYS = ("delivery", "isin", "date")


def ingest_files(
    source: SourceFolder, path: str, days: Collection[date] | None = None
) -> ValidatedTable:
    """Ingest the CSV files for ``days`` (default: all) into a table partitioned by ``trade_date``.

    Invalid records are quarantined with their object key, raw ``line`` and a ``reason``.
    Each trade date is subpartitioned by ``file_date``, so reloading a date's files replaces all
    rows previously loaded from them, and late-arriving bars in later files overwrite nothing.
    """
    days = source.dates() if days is None else days
    records = source.records(days)
    bar_schema = {
        name: sql_type for name, sql_type in CORE_BAR.items() if name in records.columns
    }
    input_names = source.settings.columns.input_names()
    null_fields = F.concat_ws(
        ",",
        *(
            F.when(F.isnull(name), input_name)
            for name, input_name in input_names.items()
        )
    )
    missing_headers = F.array_join("lacking", ",")
    reason = (
        F.when(missing_headers != "", F.concat(F.lit("header lacks "), missing_headers))
        .when(F.col("malformed") != "", F.concat(F.lit("malformed "), "malformed"))
        .when(null_fields != "", F.concat(F.lit("missing "), null_fields))
    )
    schema = {
        **bar_schema,
        "object_key": "string",
        "file_date": "date",
        "line": "string",
    }
    table = ValidatedTable(
        source.spark, path, schema, "trade_date", "file_date", reason="reason"
    )
    validated = records.withColumn("reason", reason)
    validated = validated.withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )
    table.replace(validated, superseded=is_in_dates("file_date", days))
    return table


def validate_and_store_bars(bars: DataFrame, path: str) -> ValidatedTable:
    """Write complete bars partitioned by date and quarantine the rest with ``missing_columns``."""
    schema = dict(bars.dtypes)
    table = ValidatedTable(
        bars.sparkSession, path, schema, "trade_date", reason="missing_columns"
    )
    table.replace(bars.withColumn("missing_columns", missing_columns()))
    return table


class LatestBarsTable:
    """A table partitioned by ``trade_date`` with the latest bar per (security, date, time).

    The result does not depend on how the bars are batched or the order in which they are merged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, DELIVERED_BAR, "trade_date")

    def merge(self, bars: DataFrame) -> None:
        """Upsert complete bars, rewriting only the partitions that change."""
        self._table.merge(
            filter_complete_bars(bars).select(*DELIVERED_BAR), _upsert_latest_bars
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of each bar for the given dates (default: all)."""
        return self._table.read(days)


class DailyRollupTable:
    """The daily roll-up partitioned by ``date``, updated without rereading earlier deliveries.

    ``deliveries`` counts the deliveries that contributed bars to each security and date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, DAILY_ROLLUP | {"deliveries": "bigint"}, "date"
        )

    def merge(self, bars: DataFrame, delivery_id: str) -> None:
        """Merge a delivery into the affected partitions, unless its ID was already merged."""
        self._merge_days(materialize(daily_ohlcv(bars)), delivery_id)

    def merge_all(self, bars: DataFrame, delivery_id: Column) -> None:
        """Merge the deliveries identified by the ``delivery_id`` column in lexicographic order.

        Roll-ups are staged by delivery in a single scan, so each merge reads only one partition.
        """
        partials = partial_rollups(
            bars.withColumns({"date": F.col("trade_date"), "delivery": delivery_id}),
            _DELIVERY_ROLLUP_KEYS,
        )
        staging = StagingFolder(
            bars.sparkSession, shared_folder(bars.sparkSession), "deliveries"
        )
        schema = DAILY_ROLLUP | {"delivery": "string"}
        staging_table = PartitionedTable(
            bars.sparkSession, staging.path, schema, "delivery"
        )
        staging_table.replace(merge_rollups(partials, _DELIVERY_ROLLUP_KEYS))
        for partition in sorted(staging_table.partition_names(), key=unquote):
            self._merge_days(
                staging_table.read([partition]).drop("delivery"), unquote(partition)
            )
        staging.discard()

    def was_merged(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been merged."""
        return self._table.was_merged(delivery_id)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the roll-up of all merged deliveries for the given dates (default: all)."""
        return self._table.read(days)

    def _merge_days(self, rollups: DataFrame, delivery_id: str) -> None:
        counted_rollups = rollups.withColumn("deliveries", F.lit(1).cast("bigint"))
        self._table.merge(counted_rollups, _merge_delivery, delivery_id)


def _upsert_latest_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    matched, unmatched = split_by_keys(stored, incoming, BAR_KEY_COLUMNS)
    # is_stored is the final tiebreaker, so it only favors a stored row over an exact duplicate.
    versions = matched.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    latest_bars = deduplicate_bars(versions, "is_stored")
    latest_bars = latest_bars.select(
        *DELIVERED_BAR, (~F.col("is_stored")).alias(CHANGED_COLUMN)
    )
    return latest_bars.unionByName(unmatched.withColumn(CHANGED_COLUMN, F.lit(False)))


def _merge_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    delivery_count = F.sum("deliveries").alias("deliveries")
    return merge_rollups(
        stored.unionByName(delivered), ["isin", "date"], delivery_count
    )
