"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing scope or application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, invalidating DataFrames backed by them."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialise(
    df: DataFrame, spark: SparkSession | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` to shared storage once and read it back (using ``spark``, if given).

    The result survives executor loss. Spark also gets accurate size statistics, so a join
    broadcasts it only if it is small, and otherwise shuffles and splits skewed partitions.
    ``rows_per_file`` preserves read parallelism for highly compressible data.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
