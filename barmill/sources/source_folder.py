"""Read the exchange's CSV files from the source folder, selected by the date prefix of their key.

The date is a plain string prefix, so ``2021-09-14/bars_07.csv``, ``2021-09-14/_resend/08:00.csv``
and ``2021-09-14.csv`` all match that date, while ``archive/2021-09-14/bars.csv`` matches none. A
date without files, or a file deleted after listing, yields no rows and raises no error.
"""

import string
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.keys import source_key_date
from barmill.operators.deliveries import day_completeness
from barmill.operators.records import lacking
from barmill.schemas import BAR_WITH_METADATA, FEED_HEADERS
from barmill.session import materialize
from barmill.settings import ALL_COLUMNS, SourceSettings
from barmill.sources.headed_csv import HeadedCsv, with_inferred_types
from barmill.sources.listing import list_files_by_prefix
from barmill.sources.partitioned import distinct_values
from barmill.sources.storage import Folder, codec_name


class SourceFolder:
    """Reads the configured source folder. Passing None for ``days`` selects all dates."""

    def __init__(self, spark: SparkSession, settings: SourceSettings) -> None:
        self.spark = spark
        self.settings = settings
        self._encoding = codec_name(settings.encoding)
        self._folder = Folder.at(spark, settings.root)
        self._names = settings.columns.input_names()

    def dates(self) -> set[date]:
        """Return the dates that have source files."""
        return distinct_values(_filter_dated_files(self._list(string.digits)), "date")

    def files(self, prefix: str = "") -> DataFrame:
        """List the key, size and modification time of each file matching the key prefix."""
        return self._list([prefix])

    def manifest(self, prefix: str = "") -> DataFrame:
        """List the key, date and size of each dated file matching the key prefix."""
        listing_df = self._list([prefix] if prefix else string.digits)
        return _filter_dated_files(listing_df).select(
            "object_key", "date", "size_bytes"
        )

    def listing_stream(self) -> DataFrame:
        """Return a stream in which each micro-batch is a fresh listing of the dated files."""
        ticks = self.spark.readStream.format("rate-micro-batch")
        ticks = ticks.options(rowsPerBatch=1, numPartitions=1).load()
        return _filter_dated_files(
            list_files_by_prefix(ticks, self._folder, string.digits)
        ).drop("date")

    def open(self, listing_df: DataFrame) -> HeadedCsv:
        """Inspect the headers of the listed files in this folder and return a reader for them."""
        return HeadedCsv.inspect(listing_df, self._folder, self._encoding)

    def bars(self, days: Collection[date]) -> DataFrame:
        """Read the complete bars for the given dates, in strict mode if configured.

        Selecting all columns returns the union of all headers that include the nine core columns.
        """
        strict = self.settings.strict
        return self._bars(
            self._open_days(days, required=self._names if strict else {}), strict
        )

    def bars_of(self, files_df: DataFrame) -> DataFrame:
        """Read the complete bars from files already inspected by ``open``, in permissive mode."""
        return self._bars(
            HeadedCsv(files_df, self._folder, self._encoding), strict=False
        )

    def records(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all records for the given dates, valid or not; see ``HeadedCsv.records``."""
        return self._open_days(days).records(self._names)

    def all_columns(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all twelve bar columns for the given dates from files that have an ISIN column.

        No records are dropped: absent columns and missing or malformed values become null.
        """
        reader = self._open_days(days).having({"isin": self._names["isin"]})
        return reader.records(FEED_HEADERS | self._names).select(
            "object_key", *BAR_WITH_METADATA
        )

    def scan(
        self, days: Collection[date], columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read columns by header name for the given dates, defaulting to all columns found.

        Known feed columns are typed. Others are strings, which ``with_inferred_types`` can cast.
        """
        return _select_by_header_name(self._open_days(days), columns)

    def scan_file(self, key: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Like ``scan``, but read a single file by key. A missing file yields no rows."""
        return _select_by_header_name(self._open_file(key), columns)

    def scan_inferred(
        self, key: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``scan_file``, but infer all types from the values, as ``column_profiles`` does."""
        raw_df = _select_by_header_name(
            self._open_file(key), columns, untyped=BAR_WITH_METADATA
        )
        return with_inferred_types(raw_df, ("bigint", "double"))

    def column_profiles(self, prefix: str = "") -> DataFrame:
        """Profile each column of every readable file matching the key prefix."""
        return self.open(self.files(prefix)).column_profiles()

    def audit(self, prefix: str = "") -> DataFrame:
        """Return the strict-mode validation status and record counts of files matching the prefix.

        ``status`` is the first match among ``zero_bytes``, ``unreadable``, ``bad_header``,
        ``header_only``, ``malformed`` and ``ok``. Malformed and incomplete records are counted only
        for files with a valid header.
        """
        reader = self.open(self.files(prefix))
        has_valid_header = F.size("lacking") == 0
        is_malformed = F.col("malformed") != ""
        is_incomplete = ~is_malformed & F.greatest(
            *(F.isnull(name) for name in self._names)
        )
        count_exprs = {
            "records": F.count("*"),
            "malformed_records": F.count_if(has_valid_header & is_malformed),
            "incomplete_records": F.count_if(has_valid_header & is_incomplete),
        }
        counts_df = materialize(
            reader.records(self._names)
            .groupBy("object_key")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        status = (
            F.when(F.col("size_bytes") == 0, "zero_bytes")
            .when(F.isnotnull("error"), "unreadable")
            .when(F.size(lacking(self._names)) > 0, "bad_header")
            .when(F.col("records") == 0, "header_only")
            .when(F.col("malformed_records") > 0, "malformed")
            .otherwise("ok")
        )
        return (
            reader.files.join(counts_df, "object_key", "left")
            .fillna(0, subset=list(count_exprs))
            .select(
                "object_key",
                status.alias("status"),
                *count_exprs,
                "size_bytes",
                "last_modified",
            )
        )

    def completeness(self, prefix: str = "") -> DataFrame:
        """Which of each workday's 24 hourly files have landed; see ``day_completeness``."""
        return day_completeness(
            self.audit(prefix).withColumn("zero_bytes", F.col("size_bytes") == 0)
        )

    def _bars(self, reader: HeadedCsv, strict: bool) -> DataFrame:
        column_map = self._names
        if self.settings.columns.selected == ALL_COLUMNS:
            extra_headers = sorted(
                _header_names(reader.having(column_map)) - set(column_map.values())
            )
            column_map = column_map | _column_names(extra_headers, taken=column_map)
        return reader.complete_records(column_map, strict)

    def _list(self, prefixes: Iterable[str]) -> DataFrame:
        return list_files_by_prefix(
            self.spark.range(0, 1, 1, 1), self._folder, prefixes
        )

    def _open_days(
        self, days: Collection[date] | None, required: Mapping[str, str] | None = None
    ) -> HeadedCsv:
        reader = self.open(
            _filter_dated_files(
                self._list(string.digits if days is None else map(str, days))
            )
        )
        reader.require(not self.settings.skip_unreadable, required or {})
        return reader

    def _open_file(self, key: str) -> HeadedCsv:
        reader = self.open(self.files(key).filter(F.col("object_key") == key))
        reader.require(not self.settings.skip_unreadable, {})
        return reader


def _filter_dated_files(listing_df: DataFrame) -> DataFrame:
    return listing_df.withColumn("date", source_key_date(F.col("object_key"))).dropna(
        subset="date"
    )


def _header_names(reader: HeadedCsv) -> set[str]:
    return distinct_values(
        reader.files.select(F.explode("header_names").alias("name")), "name"
    )


def _column_names(headers: Sequence[str], taken: Collection[str]) -> dict[str, str]:
    """Map column names to headers, using a generated string column for unknown or taken names."""
    feed_columns = {
        header: name for name, header in FEED_HEADERS.items() if name not in taken
    }
    return {
        feed_columns.get(header, f"column_{i}"): header
        for i, header in enumerate(headers)
    }


def _select_by_header_name(
    reader: HeadedCsv, columns: Sequence[str] | None, untyped: Collection[str] = ()
) -> DataFrame:
    if columns is None:
        columns = sorted(_header_names(reader) - {""}) or list(FEED_HEADERS.values())
    column_map = _column_names(columns, untyped)
    return reader.records(column_map).select(*column_map).toDF(*column_map.values())
