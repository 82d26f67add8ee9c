"""DataFrame helpers shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import arrays
from barmill.operators.skew import MAX_BROADCAST_BYTES
from barmill.session import materialize_as_table, sql_defaults

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_COMPACT_WRITES = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage so that it survives executor loss.

    Joining against a materialized table also lets AQE split skewed keys on the other side.
    """
    with sql_defaults(df.sparkSession, _COMPACT_WRITES):
        return materialize_as_table(df)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, else a sort-merge join."""
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may not have."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(ByValue())


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join a (key, value) lookup table, adding the value as ``name`` (null if unmatched)."""
    join_key = temp_column_name()
    keyed_df = df.withColumn(join_key, key)
    return keyed_df.join(lookup_df.toDF(join_key, name), join_key, "left").drop(
        join_key
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as the empty string."""
    return null_to_empty(text).cast("binary")


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash.

    Unlike an id, which may be null or reused, the hash identifies any non-null content.
    """
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    Several copies of each batch are held off-heap, so Spark's 64 MB default costs hundreds of
    megabytes per core. The setting is read at execution time, so it cannot be restored before the
    plan runs.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_size: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` in chunks to bound its memory at any batch size.

    The UDF's first argument must be a binary or array column. Each chunk contains whole rows, with
    about ``chunk_size`` bytes or elements of that column in total.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in arrays.iter_chunk_slices(columns[0], chunk_size):
                yield kernel(*(column[chunk] for column in columns))
            # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)
