"""Hive-style partitioned tables, updated by overwriting whole partitions."""

import logging
import uuid
from collections.abc import Callable, Collection
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.schemas import Schema, ddl, quoted
from barmill.session import FILE_SPLIT_CONF, sql_defaults
from barmill.sources import filesystem

# RFC 4180 quoting. Strings are preserved exactly, including newlines and surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Dictionary encoding takes a third of the write time, which is not worth it for files read once.
TEMP_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

CHANGED_COLUMN = "changed"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_DEFAULTS = {
    **FILE_SPLIT_CONF,
    # File open cost dominates for small partitions, so limit AQE coalescing to keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Concurrent writers let a task skip the sort when it writes only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_log = logging.getLogger(__name__)


def distinct_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality column, such as a date or bucket number."""
    return {row[0] for row in df.select(quoted(column)).distinct().collect()}


class PartitionedTable:
    """Parquet or CSV files in ``column=value`` directories. Concurrent writers are not supported.

    Partitions are identified by the value of the first ``partition_by`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *partition_by: str,
        file_format: str = "parquet",
        encoding: str = "UTF-8",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._format = file_format
        self._options = (
            CSV_OPTIONS | {"encoding": encoding} if file_format == "csv" else {}
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Others are pruned before file listing."""
        df = self._scan(partitions)
        if df is None:
            return filesystem.empty_frame(self.spark, self.schema)
        return df.select(*map(quoted, self.schema))

    def read_with_places(self, partitions: Collection | None = None) -> DataFrame:
        """Like ``read``, but add each row's Parquet file path (``file``) and row index (``row``)."""
        df = self._scan(partitions)
        if df is None:
            return filesystem.empty_frame(
                self.spark, {**self.schema, "file": "string", "row": "bigint"}
            )
        metadata_cols = "_metadata.file_path AS file", "_metadata.row_index AS row"
        return df.selectExpr(*map(quoted, self.schema), *metadata_cols)

    def partition_names(self) -> set[str]:
        """Return the existing partition values as strings."""
        dir_names = filesystem.matching_names(self.spark, self._partition_glob("*"))
        return {dir_name.partition("=")[2] for dir_name in dir_names}

    def replace(
        self, df: DataFrame, sort_by: str | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df``. An empty DataFrame writes no files.

        Rebalancing writes one file per small partition and splits large ones across tasks; disable
        it if the data is already distributed that way. ``sort_by`` sorts the rows within each file.
        """
        partition_cols = [F.col(quoted(name)) for name in self._partition_by]
        output_df = df.select(*map(quoted, self.schema))
        if rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, quoted(sort_by))
        writer = output_df.write.format(self._format).partitionBy(*self._partition_by)
        writer = writer.options(partitionOverwriteMode="dynamic", **self._options)
        with sql_defaults(df.sparkSession, _WRITE_DEFAULTS):
            writer.save(self.path, mode="overwrite")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        merge_id: str | None = None,
        widen: Callable[[set], set] = set,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``widen`` can add partitions that ``merge_fn`` needs to read. If the merged result has a
        boolean ``changed`` column, partitions with no changed rows are not rewritten.

        Each ``merge_id`` is applied only once; without one, ``merge_fn`` must be idempotent.
        Changes are staged through ``rewrite``, so an interrupted run loses no data.
        """
        merge_name = _merge_name(merge_id)
        self.complete_interrupted_rewrite()
        if filesystem.exists(self.spark, self._applied_marker(merge_name)):
            _log.info("%s of %s was applied before", merge_name, self.path)
            return
        if merge_id is None and not self.partition_names():
            self.replace(merge_fn(self.read([]), changes_df))
            return
        if affected_partitions := distinct_values(changes_df, self._partition_by[0]):
            self.rewrite(
                merge_fn(self.read(widen(affected_partitions)), changes_df), merge_name
            )

    def was_merged(self, merge_id: str) -> bool:
        """Return whether the merge with this ID has been applied."""
        return filesystem.exists(
            self.spark, self._applied_marker(_merge_name(merge_id))
        )

    def rewrite(
        self,
        df: DataFrame,
        merge_name: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like ``replace``, but safe when ``df`` reads from the partitions that it overwrites.

        The output is fully staged and validated with ``check`` before existing data is modified.
        """
        merge_name = merge_name or _merge_name(None)
        staging = filesystem.StagingFolder(
            self.spark, f"{self.path}/_staged", merge_name
        )
        try:
            df.write.options(**TEMP_PARQUET_OPTIONS).parquet(staging.path)
            staged_df = self.spark.read.schema(df.schema).parquet(staging.path)
            if check:
                check(staged_df)
        except Exception:
            staging.discard()
            raise
        filesystem.create_marker(self.spark, f"{staging.path}/_READY")
        self._apply(staged_df, merge_name)
        staging.discard()

    def complete_interrupted_rewrite(self) -> None:
        """Publish any rewrites that an interrupted run fully staged but did not apply."""
        staging_root = f"{self.path}/_staged"
        for dir_name in filesystem.matching_names(
            self.spark, f"{filesystem.escape_glob(staging_root)}/*"
        ):
            merge_name = dir_name.rpartition(".")[0]
            is_ready = filesystem.exists(
                self.spark, f"{staging_root}/{dir_name}/_READY"
            )
            if is_ready and not filesystem.exists(
                self.spark, self._applied_marker(merge_name)
            ):
                _log.warning(
                    "completing the interrupted %s of %s", merge_name, self.path
                )
                self._apply(
                    self.spark.read.parquet(f"{staging_root}/{dir_name}"), merge_name
                )

    def _scan(self, partitions: Collection | None) -> DataFrame | None:
        if partitions is not None and not partitions:
            return None
        reader = self.spark.read.format(self._format).schema(ddl(self.schema))
        reader = reader.options(basePath=self.path, **self._options)
        value_glob = "*" if partitions is None else filesystem.glob_any_of(partitions)
        return filesystem.load_if_present(
            self.spark, reader, self._partition_glob(value_glob)
        )

    def _apply(self, staged_df: DataFrame, merge_name: str) -> None:
        self._publish(staged_df)
        filesystem.create_marker(self.spark, self._applied_marker(merge_name))

    def _publish(self, staged_df: DataFrame) -> None:
        if CHANGED_COLUMN in staged_df.columns:
            partition_col = self._partition_by[0]
            # Safe to broadcast: at most one row per partition directory.
            changed_df = F.broadcast(
                staged_df.filter(CHANGED_COLUMN).select(partition_col).distinct()
            )
            staged_df = staged_df.join(changed_df, partition_col, "left_semi")
        self.replace(staged_df)

    def _applied_marker(self, merge_name: str) -> str:
        return f"{self.path}/_applied/{merge_name}"

    def _partition_glob(self, value_glob: str) -> str:
        return (
            filesystem.escape_glob(f"{self.path}/{self._partition_by[0]}=") + value_glob
        )


def _merge_name(merge_id: str | None) -> str:
    return "merge-" + quote(merge_id or uuid.uuid4().hex, safe="")
