"""Filesystem operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work wherever Spark can read and write.
"""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barmill.schemas import Schema
from barmill.session import sql_defaults


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_any_of(names: Iterable[object]) -> str:
    """Build a glob that matches any of the given names."""
    return "{" + ",".join(sorted(escape_glob(str(name)) for name in names)) + "}"


def load_all(
    spark: SparkSession, reader: DataFrameReader, globs: list[str]
) -> DataFrame:
    """Load the files matching the globs. Each glob must match at least one path."""
    parallelism = spark.sparkContext.defaultParallelism
    listing_conf = {
        # By default Spark starts one listing task per directory, regardless of the core count.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # Otherwise Spark checks the glob for streaming sink metadata and warns with a stack trace.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }
    with sql_defaults(spark, listing_conf):
        return reader.load(globs)


def load_if_present(
    spark: SparkSession, reader: DataFrameReader, glob: str
) -> DataFrame | None:
    """Load the files matching the glob, or return None if nothing matches."""
    try:
        return load_all(spark, reader, [glob]) if _glob_status(spark, glob) else None
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads them oldest first."""
    # Raise maxFileAge so that files copied in with old timestamps are still picked up.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the schema. The optimizer prunes it from unions and joins."""
    columns = (
        F.lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()
    )
    return spark.range(1).select(*columns).limit(0)


def matching_names(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted basenames of the paths matching the glob."""
    return sorted(status.getPath().getName() for status in _glob_status(spark, glob))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def uri_parts(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path of the fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or authority."""
    return uri_parts(spark, path)[2]


def first_line(spark: SparkSession, path: str, charset: str) -> str:
    """Return the first line of a file, or an empty string if the file is empty."""
    fs, hadoop_path = _resolve_path(spark, path)
    io = spark._jvm.java.io
    with closing(fs.open(hadoop_path)) as stream:
        return io.BufferedReader(io.InputStreamReader(stream, charset)).readLine() or ""


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


class StagingFolder:
    """A uniquely named staging directory that hides output from readers until it is complete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}.{uuid.uuid4().hex}"

    def publish_file(self, name: str, destination: str) -> None:
        """Move a staged file to ``destination``, overwriting any existing file."""
        jvm = self._spark._jvm
        fs, source = _resolve_path(self._spark, f"{self.path}/{name}")
        # Delete the local checksum file, or later manual edits would fail checksum verification.
        fs.delete(_resolve_path(self._spark, f"{self.path}/.{name}.crc")[1], False)
        file_context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), fs.getConf()
        )
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context.rename(source, _resolve_path(self._spark, destination)[1], options)

    def discard(self) -> None:
        """Recursively delete the staging directory."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _glob_status(spark: SparkSession, glob: str):
    fs, pattern = _resolve_path(spark, glob)
    return fs.globStatus(pattern) or []


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
