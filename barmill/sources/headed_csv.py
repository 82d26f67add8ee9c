"""Read CSV files with differing layouts by resolving columns by header name.

Spark's CSV reader binds columns by position, so a file with reordered columns would silently yield
wrong values. Here, tasks first read only each file's header. The files are then split into byte
ranges, each tagged with its file's column layout. Tasks emit the ranges as large text blocks, which
Spark splits into lines and parses. An uncompressed file is therefore read once, and no records are
joined or shuffled.

Compressed files get an extra validation pass up front so that a truncated file yields no rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.errors import SourceFormatError
from barmill.functions.keys import source_key_date
from barmill.functions.parsing import (
    parse_csv_header,
    parse_as,
    split_csv_line,
    unless_missing,
    unquoted,
)
from barmill.operators.records import lacking, parse_lines, places
from barmill.schemas import OBJECT_LISTING, arrow_schema, ddl, quoted
from barmill.session import materialize
from barmill.sources.storage import COMPRESSIONS, Folder, can_split

INSPECTED_FILES = {
    **OBJECT_LISTING,
    "file_date": "date",
    "header_names": "array<string>",
    "error": "string",
}

MAX_RANGE_BYTES = 32 * 2**20
# String min/max makes each task sort its exploded fields, which are over 10x the size of the lines.
MAX_PROFILED_RANGE_BYTES = 2 * 2**20

_MIN_RANGE_BYTES = 2**16
_RANGES_PER_TASK = 4
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**14
_BLOCK_CHARACTERS = 2**20
_HEADED_FILES = OBJECT_LISTING | {"header": "string", "error": "string"}


def infer_narrowest_type(text: Column, types: Sequence[str]) -> Column:
    """Build an aggregate that returns the first of ``types`` that all non-null values parse as.

    It falls back to ``string``, and is null if there are no non-null values.
    """
    matches = (
        F.when(F.count(parse_as(text, dtype)) == F.count(text), dtype)
        for dtype in types
    )
    return F.when(F.count(text) > 0, F.coalesce(*matches, F.lit("string")))


def with_inferred_types(
    df: DataFrame, types: Sequence[str] = ("bigint", "double", "date")
) -> DataFrame:
    """Cast each string column to the first of ``types`` that all its values parse as.

    Inference costs one extra pass over the data. All-null columns remain strings.
    """
    cols = {
        name: F.col(quoted(name))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    }
    inferred = (
        df.agg(*(infer_narrowest_type(c, types) for c in cols.values())).first()
        if cols
        else []
    )
    return df.withColumns(
        {
            name: parse_as(cols[name], sql_type)
            for name, sql_type in zip(cols, inferred)
            if sql_type
        }
    )


@dataclass(frozen=True)
class HeadedCsv:
    """A header-aware reader for a set of CSV files in a directory.

    ``files`` is the file listing plus ``file_date``, ``header_names`` and, for unreadable files,
    ``error``. Unreadable and zero-byte files have null ``header_names``. Files deleted since they
    were listed are omitted.
    """

    files: DataFrame
    folder: Folder
    encoding: str

    @staticmethod
    def inspect(listing: DataFrame, folder: Folder, encoding: str) -> "HeadedCsv":
        """Read the header of each listed file."""
        num_partitions = listing.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = listing.repartition(num_partitions, "object_key")
        files_df = repartitioned_df.mapInArrow(
            partial(_read_file_headers, folder, encoding), ddl(_HEADED_FILES)
        ).select(
            *OBJECT_LISTING,
            source_key_date(F.col("object_key")).alias("file_date"),
            parse_csv_header(F.col("header")).alias("header_names"),
            "error",
        )
        return HeadedCsv(materialize(files_df), folder, encoding)

    def having(self, column_map: Mapping[str, str]) -> "HeadedCsv":
        """Filter to the files whose header contains all the mapped columns."""
        return replace(self, files=self.files.filter(F.size(lacking(column_map)) == 0))

    def require(self, check_readable: bool, column_map: Mapping[str, str]) -> None:
        """Raise ``SourceFormatError`` for missing columns or, optionally, an unreadable file."""
        missing = F.nullif(
            F.array_join(lacking(column_map).cast("array<string>"), ", "), F.lit("")
        )
        error = F.coalesce(
            F.when(
                F.lit(check_readable),
                F.concat("object_key", F.lit(" cannot be read: "), "error"),
            ),
            F.concat("object_key", F.lit(" lacks the columns "), missing),
        )
        if (check_readable or column_map) and (
            message := self.files.agg(F.min(error)).first()[0]
        ):
            raise SourceFormatError(message)

    def records(self, column_map: Mapping[str, str], strict: bool = False) -> DataFrame:
        """Parse all records in the readable files; see ``operators.records``.

        Each row has the parsed values plus ``object_key``, ``file_date``, ``lacking`` (columns
        missing from the header), the raw ``line`` and ``malformed`` (columns that failed to parse).
        """
        layout_cols = lacking(column_map).alias("lacking"), places(column_map).alias(
            "places"
        )
        return parse_lines(self._lines("file_date", *layout_cols), column_map, strict)

    def complete_records(
        self, column_map: Mapping[str, str], strict: bool = False
    ) -> DataFrame:
        """Return records with all mapped columns populated, plus ``object_key`` and ``file_date``."""
        complete_df = (
            self.having(column_map)
            .records(column_map, strict)
            .dropna(subset=list(column_map))
        )
        return complete_df.select(*column_map, "object_key", "file_date")

    def column_profiles(self) -> DataFrame:
        """Profile each column of each file: inferred type, non-null and null counts, min and max."""
        text = F.col("text")
        is_string = F.col("data_type") == "string"
        fields = F.slice(split_csv_line(F.col("line")), 1, F.col("width"))
        padded = F.concat(
            fields, F.array_repeat(F.lit(""), F.col("width") - F.size(fields))
        )
        profiles_df = (
            self._lines(
                F.size("header_names").alias("width"),
                max_range=MAX_PROFILED_RANGE_BYTES,
            )
            .select("object_key", F.posexplode(padded).alias("place", "text"))
            .withColumn("text", unless_missing(unquoted(text)))
            .groupBy("object_key", "place")
            .agg(
                infer_narrowest_type(text, ("bigint", "double")).alias("data_type"),
                F.count(text).alias("filled"),
                F.count_if(text.isNull()).alias("missing"),
                F.min(parse_as(text, "double")).alias("min_number"),
                F.max(parse_as(text, "double")).alias("max_number"),
                F.min(text).alias("min_text"),
                F.max(text).alias("max_text"),
            )
        )
        return (
            self.files.select(
                "object_key", F.posexplode("header_names").alias("place", "column_name")
            )
            .join(profiles_df, ["object_key", "place"], "left")
            .select(
                "object_key",
                (F.col("place") + 1).alias("position"),
                "column_name",
                "data_type",
                *(F.zeroifnull(name).alias(name) for name in ("filled", "missing")),
                *(
                    F.when(~is_string, F.col(n)).alias(n)
                    for n in ("min_number", "max_number")
                ),
                *(
                    F.when(is_string, F.col(n)).alias(n)
                    for n in ("min_text", "max_text")
                ),
            )
        )

    def _lines(
        self, *metadata_cols: Column | str, max_range: int = MAX_RANGE_BYTES
    ) -> DataFrame:
        """Return each non-blank data ``line`` with its file's key and the given metadata columns."""
        files_df = self.files.filter(F.isnotnull("header_names"))
        size = F.col("size_bytes")
        total_bytes = files_df.agg(
            F.zeroifnull(F.sum(size + _OPEN_COST_BYTES))
        ).first()[0]
        target_bytes = total_bytes // (
            _RANGES_PER_TASK * files_df.sparkSession.sparkContext.defaultParallelism
        )
        range_bytes = min(
            max(target_bytes + 1, _MIN_RANGE_BYTES), max_range, MAX_RANGE_BYTES
        )
        is_uncompressed = F.least(
            *(~F.col("object_key").endswith(ext) for ext in COMPRESSIONS)
        )
        length = F.when(
            is_uncompressed & F.lit(can_split(self.encoding)), range_bytes
        ).otherwise(size)
        offsets = F.explode(
            F.sequence(F.lit(0).cast("bigint"), size - 1, length)
        ).alias("start")
        ranges_df = files_df.select(
            "object_key", *metadata_cols, length.alias("length"), offsets
        )
        schema = ranges_df.drop("start", "length").withColumn("text", F.lit("")).schema
        return (
            ranges_df.repartition(
                total_bytes // (_RANGES_PER_TASK * range_bytes) + 1,
                "object_key",
                "start",
            )
            .mapInArrow(partial(_read_blocks, self.folder, self.encoding), schema)
            .withColumn("line", F.explode(F.split("text", "\n")))
            .drop("text")
            .filter(F.trim("line") != "")
        )


def _read_file_headers(
    folder: Folder, encoding: str, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in listing:
        files = []
        for file in batch.to_pylist():
            key, size = file["object_key"], file["size_bytes"]
            try:
                files.append(
                    file
                    | {"header": _read_header(folder, key, encoding) if size else None}
                )
            except FileNotFoundError:
                continue
            except (OSError, UnicodeError) as error:
                files.append(file | {"error": str(error)})
        yield pa.RecordBatch.from_pylist(files, arrow_schema(_HEADED_FILES))


def _read_header(folder: Folder, key: str, encoding: str) -> str:
    with folder.open_lines(key, encoding) as stream:
        header = stream.readline().removesuffix("\n")
        while key.endswith(tuple(COMPRESSIONS)) and stream.buffer.read(
            _BLOCK_CHARACTERS
        ):
            pass
    return header


def _read_blocks(
    folder: Folder, encoding: str, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in ranges:
        metadata = batch.drop_columns(["start", "length"])
        range_cols = (
            batch[name].to_pylist() for name in ("object_key", "start", "length")
        )
        for i, (key, start, length) in enumerate(zip(*range_cols)):
            try:
                with folder.open_lines(key, encoding, start, start + length) as stream:
                    if start == 0:
                        stream.readline()
                    while block := stream.read(_BLOCK_CHARACTERS) + stream.readline():
                        yield metadata.slice(i, 1).append_column(
                            "text", pa.array([block])
                        )
            except FileNotFoundError:
                continue
