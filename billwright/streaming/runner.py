"""Sources, checkpoints and micro-batch handling shared by the streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from billwright.cluster.filesystem import Folder
from billwright.cluster.scratch import materialise, create_scratch_folder, scratch_scope
from billwright.schemas import Schema, to_ddl
from billwright.sources.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 25_000


def watch_folder(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the given schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame, unchanged, as a stream of about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / num_batches)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE
    )
    landing_path = f"{create_scratch_folder(spark)}/landing"
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / max(files_per_batch, 1))
    ).parquet(landing_path)
    num_files = len(Folder(spark, landing_path).names("part-*"))
    return watch_folder(
        spark, landing_path, dict(df.dtypes), math.ceil(num_files / num_batches)
    )


def build_batch_writer(
    job_name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch(df, tag)`` with each batch's new or updated rows.

    On restart, Spark replays the unfinished batch with the same rows. Pass ``tag`` to every write
    so that tables that already committed the batch skip it, giving exactly-once semantics.
    The checkpoint is stored with the tables because neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialising evaluates the batch exactly once and also commits its operators' state.
        with scratch_scope():
            apply_batch(
                materialise(batch_df, warehouse.spark), f"{job_name}-{batch_id}"
            )

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{job_name}")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
