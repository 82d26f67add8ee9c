"""Read and write daily reports as Parquet or CSV."""

import codecs
import csv
from collections import defaultdict
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from functools import partial, reduce

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barmill.errors import ReportFormatError
from barmill.functions.keys import (
    day_file_date,
    extract_relative_key,
    partition_file_date,
)
from barmill.operators.bookkeeping import filter_report_objects
from barmill.schemas import OBJECT_LISTING, REPORT, Schema, ddl, quoted
from barmill.settings import REPORT_FORMATS, TargetSettings
from barmill.sources import filesystem
from barmill.sources.listing import list_files
from barmill.sources.partitioned import CSV_OPTIONS, PartitionedTable
from barmill.sources.storage import Folder

DAY_FILE_ROWS = {**REPORT, "source_key": "string"}

_SAMPLE_BYTES = 2**16
_LOOKUP_THREADS = 16

# A report's file format and its schema as (column name, type) pairs.
_Layout = tuple[str, tuple[tuple[str, str], ...]]


class ReportStore:
    """Stores reports under a target's prefix, partitioned by date: ``daily/date=D/``.

    Single-file reports such as ``daily/20210914.parquet`` or ``daily/2021-09-14.csv`` are also
    read, but a partition for the same date takes precedence. Input and output DataFrames use the
    column names in ``schemas.REPORT``; the files use the configured names.

    The configured format applies only to writes. On read, the format and schema are detected by
    sampling one file per date.
    """

    def __init__(self, spark: SparkSession, settings: TargetSettings) -> None:
        self.spark = spark
        self.settings = settings
        self._names = settings.columns.stored_names()
        self._prefix = settings.prefix.strip("/")
        self._root = Folder.at(spark, settings.root)
        self._table = PartitionedTable(
            spark,
            f"{settings.root}/{self._prefix}",
            {self._names[name]: sql_type for name, sql_type in REPORT.items()},
            self._names["date"],
            file_format=settings.file_format,
            encoding=settings.charset,
        )

    def with_stored_names(self, report_df: DataFrame) -> DataFrame:
        """Rename the report columns to their configured names."""
        return report_df.toDF(
            *(self._names.get(name, name) for name in report_df.columns)
        )

    def write(self, report_df: DataFrame) -> None:
        """Overwrite only the date partitions in ``report_df``. Empty input writes no files."""
        output_df = self.with_stored_names(report_df.select(*REPORT))
        self._table.replace(output_df, sort_by=self._names["isin"])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the reports for the given dates, or for all dates by default.

        Raises ``ReportFormatError`` on a missing configured column or an encoding mismatch.
        """
        return self._as_reports(self._places(days)).select(*REPORT)

    def read_as_stored(
        self, days: Collection[date] | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read the reports with all their stored columns, filling missing columns with null.

        The columns in ``schema`` (by default the configured ones) always come first, cast to the
        given types. Any other column found only in CSV reports is read as a string.
        """
        schema = dict(schema or self._table.schema)
        layouts = self._by_layout(self._places(days))
        types = {
            name: dtype
            for fmt, fields in layouts
            if fmt == "parquet"
            for name, dtype in fields
        }
        scans = (self._scan(*group, types | schema) for group in layouts.items())
        empty_df = filesystem.empty_frame(self.spark, schema)
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, scans, empty_df).drop("source_key")

    def objects(self, days: Collection[date] | None = None) -> DataFrame:
        """List the files under the prefix, optionally pruned to those that may contain ``days``."""
        if days is None or self.settings.day_file_pattern:
            name_glob = "[!_.]*"
        elif days:
            partition_dirs = [f"{self._names['date']}={day}" for day in days]
            name_glob = filesystem.glob_any_of(partition_dirs + _day_file_names(days))
        else:
            return filesystem.empty_frame(self.spark, OBJECT_LISTING)
        glob = f"{filesystem.escape_glob(self._prefix)}/{name_glob}"
        return list_files(self.spark, self.settings.root, glob)

    def dates_in(self, listing_df: DataFrame) -> DataFrame:
        """Return the ``date`` of each report object in a listing of this store."""
        pattern = self.settings.day_file_pattern
        return filter_report_objects(
            listing_df, self._prefix, self._names["date"], pattern
        ).select("date")

    def stored(self, days: Collection[date] | None = None) -> set[date]:
        """Return the dates that have a stored report, optionally restricted to ``days``."""
        return set(self._places(days))

    def day_files(self, days: Collection[date] | None = None) -> dict[date, str]:
        """Return the key of the most recently modified single-file report for each date."""
        if days is not None and not days:
            return {}
        name_glob = (
            "[0-9]*" if days is None else filesystem.glob_any_of(_day_file_names(days))
        )
        glob = f"{filesystem.escape_glob(self._table.path)}/{name_glob}"
        if not self.settings.day_file_pattern and not filesystem.matching_names(
            self.spark, glob
        ):
            return {}
        latest_df = (
            self.objects(days)
            .groupBy(self._day_file_date(F.col("object_key")).alias("date"))
            .agg(F.max_by("object_key", F.struct("last_modified", "object_key")))
            .dropna()
        )
        return {
            day: key for day, key in latest_df.collect() if days is None or day in days
        }

    def read_day_files(self, keys_by_date: Mapping[date, str]) -> DataFrame:
        """Read single-file reports, adding each key as ``source_key`` and parsing its date."""
        return self._as_reports({day: (key, key) for day, key in keys_by_date.items()})

    def _places(self, days: Collection[date] | None) -> dict[date, tuple[str, str]]:
        """Map each stored date to (partition or single-file key, sample data file key)."""
        partitions = {}
        for key, entry in sorted(
            self._root.entries(self._prefix).items(), reverse=True
        ):
            column, _, value = entry.base_name.rpartition("=")
            if column == self._names["date"] and not entry.is_file:
                with suppress(ValueError):
                    partitions[date.fromisoformat(value)] = key
        partitions = {
            day: key for day, key in partitions.items() if days is None or day in days
        }
        with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
            samples = pool.map(self._first_data_file, partitions.values())
        locations = {
            day: (key, sample)
            for (day, key), sample in zip(partitions.items(), samples)
            if sample
        }
        file_keys = self.day_files(None if days is None else set(days) - set(locations))
        return {day: (key, key) for day, key in file_keys.items()} | locations

    def _first_data_file(self, partition_dir: str) -> str | None:
        data_files = (
            key
            for key, entry in self._root.entries(partition_dir).items()
            if entry.size
            and entry.extension in REPORT_FORMATS
            and entry.base_name[0] not in "_."
        )
        return min(data_files, default=None)

    def _by_layout(
        self, locations: Mapping[date, tuple[str, str]]
    ) -> dict[_Layout, list[str]]:
        sorted_locations = [locations[day] for day in sorted(locations)]
        keys_by_layout = defaultdict(list)
        with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
            for (key, _), layout in zip(
                sorted_locations,
                pool.map(self._layout, (loc[1] for loc in sorted_locations)),
            ):
                keys_by_layout[layout].append(key)
        return keys_by_layout

    def _layout(self, key: str) -> _Layout:
        with self._root.open(key) as file:
            if key.endswith(".parquet"):
                fields = pq.read_schema(file)
                return "parquet", tuple(
                    (f.name, from_arrow_type(f.type).simpleString()) for f in fields
                )
            sample = file.read(_SAMPLE_BYTES)
        header = _decode_sample(sample, self.settings.charset, key).removeprefix(
            "\ufeff"
        )
        column_names = next(csv.reader([header.partition("\n")[0]]))
        return "csv", tuple((name, "string") for name in column_names)

    def _as_reports(self, locations: Mapping[date, tuple[str, str]]) -> DataFrame:
        reports_df = filesystem.empty_frame(self.spark, DAY_FILE_ROWS)
        for layout, keys in self._by_layout(locations).items():
            scan_df = self._scan(layout, keys, self._table.schema)
            if missing := [
                name for name in self._table.schema if name not in scan_df.columns
            ]:
                actual = ", ".join(name for name, _ in layout[1])
                raise ReportFormatError(
                    f"{keys[0]} lacks {', '.join(missing)}; it has {actual}"
                )
            reports_df = reports_df.union(
                scan_df.select(*map(quoted, self._table.schema), "source_key")
            )
        return reports_df

    def _scan(
        self, layout: _Layout, keys: list[str], target_schema: Schema
    ) -> DataFrame:
        """Read reports that share a layout, casting columns and parsing dates from their keys."""
        file_format = layout[0]
        file_schema = dict(layout[1])
        reader = self.spark.read.format(file_format).schema(ddl(file_schema))
        reader = reader.options(
            recursiveFileLookup="true", pathGlobFilter=f"*.{file_format}"
        )
        if file_format == "csv":
            reader = reader.options(
                mode="FAILFAST", enforceSchema="false", **CSV_OPTIONS
            )
            reader = reader.option("encoding", self.settings.charset)
        paths = [filesystem.escape_glob(f"{self.settings.root}/{key}") for key in keys]

        def cast_column(name: str) -> Column:
            column = F.col(quoted(name))
            target_type = target_schema.get(name, file_schema[name])
            # DataFrame libraries write a volume as 1088.0 once its column has contained a null.
            if (file_schema[name], target_type) == ("string", "bigint"):
                column = column.cast("decimal(20, 0)")
            # The CSV reader parses empty strings as null, but a report's ISIN is never null.
            fill_value = "" if name == self._names["isin"] else None
            return F.coalesce(column.cast(target_type), F.lit(fill_value)).alias(name)

        date_col = self._names["date"]
        root = filesystem.absolute_path(self.spark, self.settings.root)
        key = extract_relative_key(F.col("_metadata.file_path"), root)
        report_date = F.coalesce(
            partition_file_date(key, self._prefix, date_col), self._day_file_date(key)
        )
        return filesystem.load_all(self.spark, reader, paths).select(
            *(
                cast_column(name)
                for name in file_schema
                if name not in (date_col, "source_key")
            ),
            report_date.alias(date_col),
            key.alias("source_key"),
        )

    def _day_file_date(self, key: Column) -> Column:
        return day_file_date(key, self._prefix, self.settings.day_file_pattern)


def _decode_sample(sample: bytes, charset: str, key: str) -> str:
    """Decode a file's leading bytes; raise ``ReportFormatError`` if not CSV in ``charset``."""

    def try_decode(encoding: str) -> str:
        try:
            return codecs.getincrementaldecoder(encoding)().decode(sample)
        except UnicodeDecodeError:
            return ""

    text = try_decode(charset)
    is_utf8 = not sample.isascii() and "\0" not in (try_decode("UTF-8") or "\0")
    if (
        not text
        or "\0" in text[:2]
        or "," not in text
        or (is_utf8 and charset != "UTF-8")
    ):
        raise ReportFormatError(
            f"{key} is no CSV report in {charset}; set the target's encoding"
        )
    return text


def _day_file_names(days: Collection[date]) -> list[str]:
    return [
        f"{stem}.{file_format}"
        for day in days
        for stem in (day.isoformat(), day.isoformat().replace("-", ""))
        for file_format in REPORT_FORMATS
    ]
