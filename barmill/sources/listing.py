"""List files as DataFrames without opening them."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.clock import from_instant
from barmill.functions.keys import extract_relative_key
from barmill.schemas import OBJECT_LISTING, arrow_schema, ddl
from barmill.sources import filesystem
from barmill.sources.storage import Folder


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Recursively list the key, size and UTC modification time of files under ``root/glob``.

    Following Spark's convention, zero-byte files and names that start with an underscore or a dot
    are treated as markers or incomplete output and are skipped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = filesystem.load_if_present(
        spark, reader, f"{filesystem.escape_glob(root)}/{glob}"
    )
    if files_df is None:
        return filesystem.empty_frame(spark, OBJECT_LISTING)
    root_path = filesystem.absolute_path(spark, root)
    return files_df.select(
        extract_relative_key(F.col("_metadata.file_path"), root_path).alias(
            "object_key"
        ),
        F.col("length").alias("size_bytes"),
        from_instant(F.col("modificationTime")).alias("last_modified"),
    )


def list_files_by_prefix(
    trigger_df: DataFrame, folder: Folder, prefixes: Iterable[str]
) -> DataFrame:
    """List the key, size and UTC modification time of files matching any of the key prefixes.

    The directory is listed once per row of ``trigger_df``, which may be a streaming DataFrame. One
    task lists the top level, and its subdirectories are then distributed across tasks.
    """
    prefixes = tuple(prefixes)
    parents = {prefix.partition("/")[0] for prefix in prefixes if "/" in prefix}

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in range(sum(map(len, batches))):
            entries = folder.entries().items()
            yield _as_batch(
                {k: v for k, v in entries if k.startswith(prefixes) or k in parents}
            )

    def expand_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for key in (
                batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                entries = folder.entries(key, recursive=True).items()
                yield _as_batch(
                    {k: v for k, v in entries if v.is_file and k.startswith(prefixes)}
                )

    num_partitions = trigger_df.sparkSession.sparkContext.defaultParallelism
    schema = ddl(OBJECT_LISTING)
    top_level_df = trigger_df.mapInArrow(list_top_level, schema)
    return top_level_df.repartition(num_partitions, "object_key").mapInArrow(
        expand_subdirs, schema
    )


def _as_batch(entries: Mapping[str, FileInfo]) -> pa.RecordBatch:
    """Convert listing entries to a record batch. Directories have a null size."""
    rows = [
        dict(zip(OBJECT_LISTING, (key, info.size, (info.mtime_ns or 0) // 1000)))
        for key, info in entries.items()
        if info.type in (FileType.File, FileType.Directory)
    ]
    return pa.RecordBatch.from_pylist(rows, arrow_schema(OBJECT_LISTING))
