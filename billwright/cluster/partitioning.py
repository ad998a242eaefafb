"""Partitioning helpers that balance rows across tasks."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SORT_ROWS_SETTING = "spark.billwright.sortRowsPerTask"
# Sorting this many billing rows takes about 150 MB of memory.
DEFAULT_SORT_ROWS = 400_000

RANGE_ID_COLUMN = "_range"
# Sample sizes for choosing range bounds, matching Spark's own range partitioner.
_KEYS_PER_RANGE, _MAX_KEYS = 300, 3_000_000


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_by_hash(
    df: DataFrame, *keys: Column | str, in_turn_over: int = 0
) -> DataFrame:
    """Hash-partition across all shuffle partitions before compute-heavy work on small data.

    The explicit count stops AQE from coalescing the small partitions into one task. For a
    sequential integer key, set ``in_turn_over`` to assign keys round-robin to at least that many
    partitions, which balances better than hashing.
    """
    num_partitions = get_shuffle_partition_count(df.sparkSession)
    if in_turn_over:
        return df.repartitionById(max(num_partitions, in_turn_over), *keys)
    return df.repartition(num_partitions, *keys)


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed to sort in memory, or None if Spark's default suffices.

    Spark never exceeds its configured partition count, and a task that runs out of memory spills
    to disk. The result is rounded up to a multiple of the core count to balance the load.
    """
    min_partitions = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    if min_partitions <= min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS))):
        return None
    return math.ceil(min_partitions / cores) * cores


def repartition_by_key_range(
    df: DataFrame, key: str, row_count: int, key_counts_df: DataFrame | None = None
) -> DataFrame:
    """Range-partition ``row_count`` rows so that each partition can be sorted in memory.

    The key must be a non-null string. Spark needs an extra scan to sample the bounds unless
    ``key_counts_df`` (the key and ``count``) is provided. In that case :data:`RANGE_ID_COLUMN` is
    added, and a window must partition by both it and the key to avoid another shuffle.
    """
    spark = df.sparkSession
    num_partitions = estimate_sort_partitions(spark, row_count)
    if key_counts_df is not None and row_count:
        # AQE can't coalesce partitions assigned by ID, so small inputs use the most it would keep.
        default_partitions = min(
            2 * spark.sparkContext.defaultParallelism,
            get_shuffle_partition_count(spark),
        )
        bounds = _compute_range_bounds(
            key_counts_df, key, row_count, num_partitions or default_partitions
        )
        return _with_range_id(df, key, bounds).repartitionById(
            len(bounds) + 1, RANGE_ID_COLUMN
        )
    if num_partitions:
        return df.repartitionByRange(num_partitions, key)
    return df.repartitionByRange(key)


def sort_with_skew_handling(
    df: DataFrame, sort_keys: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    """Sort globally, spreading heavily skewed keys across multiple partitions.

    Ties are broken by source partition ID, which, unlike a random salt, is stable across task
    retries. Rows with equal keys are therefore never more skewed than in the input. If
    ``row_count`` is given, the sort uses enough partitions to avoid spilling.
    """
    df = df.withColumn("_from", spark_partition_id())
    sort_keys = [*sort_keys, "_from"]
    if num_partitions := estimate_sort_partitions(df.sparkSession, row_count):
        partitioned_df = df.repartitionByRange(num_partitions, *sort_keys)
        return partitioned_df.sortWithinPartitions(*sort_keys).drop("_from")
    return df.orderBy(*sort_keys).drop("_from")


def _compute_range_bounds(
    key_counts_df: DataFrame, key: str, row_count: int, num_partitions: int
) -> list[str]:
    """Return inclusive upper bounds for ranges of similar row count. The last is unbounded."""
    sample_interval = math.ceil(
        row_count / min(_KEYS_PER_RANGE * num_partitions, _MAX_KEYS)
    )
    # Sample keys in proportion to their row count, weighting each by at least the sample interval.
    sampled_keys = (
        key_counts_df.filter(pmod(xxhash64(key), sample_interval) < col("count"))
        .select(
            make_valid_utf8(key).alias("key"),
            greatest("count", lit(sample_interval)).alias("rows"),
        )
        .toArrow()
        .sort_by("key")
    )
    if not sampled_keys.num_rows:
        return []
    cumulative_rows = np.cumsum(sampled_keys["rows"])
    bound_indices = np.searchsorted(
        cumulative_rows,
        cumulative_rows[-1] * np.arange(1, num_partitions) / num_partitions,
    )
    return sampled_keys["key"].take(np.unique(bound_indices)).to_pylist()


def _with_range_id(df: DataFrame, key: str, bounds: list[str]) -> DataFrame:
    """Add the range ID (the number of bounds below the key) by binary search, one bit per step."""
    df = df.withColumn(RANGE_ID_COLUMN, lit(0))
    range_id = col(RANGE_ID_COLUMN)
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = lit(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        is_above = col(key) > get(midpoints, range_id)
        df = df.withColumn(
            RANGE_ID_COLUMN, 2 * range_id + when(is_above, 1).otherwise(0)
        )
    return df
