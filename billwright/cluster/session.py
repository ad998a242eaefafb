"""Spark session configuration and concurrent execution of independent Spark jobs."""

import contextvars
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from billwright.cluster.partitioning import SHUFFLE_PARTITIONS

# These settings only affect performance and memory use. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Billing data compresses about 15x, so even small splits contain many rows.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen for very wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One refresh generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is never evicted, so it must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column makes wide plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_SPLIT_CONF = {
    # This much compressed billing data expands to about 200 MB in memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Keep packing multiple small files into one task.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("billwright").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a new session with small input splits, for compressed files that are fully shuffled.

    A map task that writes to many partitions buffers its rows in memory and would spill at the
    default split size. The config is copied from ``spark``, which is left unchanged because its
    other reads may depend on the current split size.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, limit in SMALL_SPLIT_CONF.items():
        session.conf.set(key, min(spark.conf.get(key), limit, key=_parse_byte_size))
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
