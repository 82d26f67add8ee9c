"""SparkSession setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmill.errors import SettingsError

# Spark's default open cost is 4 MB per file. Each day's many header-only files would dominate the
# size estimate, packing the few files with data into a few long-running tasks.
FILE_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "512k"}

# Performance and housekeeping settings only; results do not depend on them.
SESSION_DEFAULTS = {
    **FILE_SPLIT_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("barmill")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_defaults(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding those already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(conf[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="barmill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    with sql_defaults(df.sparkSession, FILE_SPLIT_CONF):
        return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so that the optimizer gets accurate size statistics.

    Prefer this to ``materialize`` in loops: a checkpoint inherits its plan's size estimate, which
    every join multiplies. The table is deleted when the application exits.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    _remove_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_on_exit(spark: SparkSession, scratch_path: str) -> None:
    location = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(
        location
    )
