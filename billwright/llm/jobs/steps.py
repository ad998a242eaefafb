"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import json
import logging
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.filesystem import Folder
from billwright.cluster.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

COMMIT_MARKER = "finished.json"

_TABLE_DIR = "rows"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_step(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_folder(spark)}/{_TABLE_DIR}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting or "true")
    try:
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return spark.read.schema(df.schema).parquet(path)


def result_only(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialise its result and delete intermediate checkpoints."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return materialise_step(job(df, *args, **kwargs), output_dir)

    return wrapper


def run_once(
    spark: SparkSession,
    job: Callable[[DataFrame], DataFrame],
    source_path: str,
    output_dir: str,
) -> str:
    """Run ``job`` idempotently on the Parquet table at ``source_path`` and return the output path.

    The output persists after the application exits. Each attempt writes to a unique path under
    ``output_dir``, and the successful one writes a commit marker with its row count. If a marker
    exists, the job is skipped; a marker for a different source raises ``FileExistsError``. Nothing
    is overwritten or deleted, and the source is assumed to be immutable.
    """
    target = Folder(spark, output_dir)
    source_path = Folder(spark, source_path).qualified
    if not target.has(COMMIT_MARKER):
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        with scratch_scope():
            row_count = materialise_step(
                job(spark.read.parquet(source_path)), f"{output_dir}/{attempt_dir}"
            ).count()
        commit_info = {
            "source": source_path,
            "table": f"{attempt_dir}/{_TABLE_DIR}",
            "rows": row_count,
        }
        target.create_text(COMMIT_MARKER, json.dumps(commit_info))
    commit_info = json.loads(target.read_text(COMMIT_MARKER))
    if commit_info["source"] != source_path:
        raise FileExistsError(
            f"{output_dir} was made from {commit_info['source']}, not from {source_path}"
        )
    log.info("%s holds %d rows", output_dir, commit_info["rows"])
    return f"{output_dir}/{commit_info['table']}"
