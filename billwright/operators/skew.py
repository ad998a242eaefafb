"""Skew handling for ordered operations on keys with too many rows for one task.

A window or a percentile processes all rows of a key in one task. That is the cheapest plan for
non-skewed keys, so operators first count rows per key and route only skewed keys to a second path:
a distributed sort that assigns each row a global position, so the data can be split at any row.
Both paths produce the same result.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from billwright.cluster.partitioning import (
    get_shuffle_partition_count,
    repartition_by_hash,
)
from billwright.cluster.scratch import materialise
from billwright.operators.filters import split_by_key_match

MAX_GROUP_ROWS_SETTING = "spark.billwright.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows and the materialised skewed rows (None if no key is skewed).

    Keys must be non-null. Counts rows per key unless ``key_counts`` (keys and ``count``) is given.
    """
    if key_counts is None:
        key_counts = df.groupBy(*keys).count()
    skewed_keys = key_counts.filter(
        col("count") > get_max_group_rows(df.sparkSession)
    ).select(*keys)
    if skewed_keys.isEmpty():
        return df, None
    skewed, non_skewed = split_by_key_match(df, materialise(skewed_keys), keys)
    return non_skewed, _materialise_rows(skewed)


def add_global_position(
    df: DataFrame, order_by: Sequence[Column | str], at_least: int = 0
) -> DataFrame:
    """Add ``position``, each row's zero-based index in the global sort order, without a window.

    ``df`` must be read from storage without a shuffle, as skewed rows are. Row IDs are then stable
    across retries and can break ties, so even exact duplicates are distributed across tasks.
    """
    order_by = [*order_by, "_id"]
    row_id = monotonically_increasing_id()
    sorted_df = _materialise_rows(
        df.withColumn("_id", row_id)
        .repartitionByRange(
            max(get_shuffle_partition_count(df.sparkSession), at_least), *order_by
        )
        .sortWithinPartitions(*order_by)
        .withColumn("_id", row_id)
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position = get(lit(list(offsets)), partition_id) + col("_id") % (1 << _ROW_BITS)
    return sorted_df.withColumn("position", position).drop("_id")


def add_skewed_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``row_index`` and the row count ``key_rows`` per key, for keys of any size."""
    block_id = expr(f"position DIV {get_max_group_rows(df.sparkSession)}")
    positioned = add_global_position(df, [*keys, *order_by]).withColumn(
        "_block", block_id
    )
    key_window = Window.partitionBy(*keys)
    key_ranges = positioned.groupBy(*keys, "_block").agg(
        F.min(F.min("position")).over(key_window).alias("_first"),
        F.sum(count("*")).over(key_window).alias("key_rows"),
    )
    return (
        positioned.join(materialise(key_ranges), [*keys, "_block"])
        .withColumn("row_index", expr("position - _first"))
        .drop("position", "_first", "_block")
    )


def add_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``row_index`` within each key, in the given order.

    Pass ``key_counts`` (keys and ``count``) to skip the scan that detects skewed keys.
    """
    non_skewed, skewed = split_skewed_keys(df, keys, key_counts)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    indexed = non_skewed.withColumn("row_index", row_number.cast("bigint") - 1)
    if skewed is None:
        return indexed
    return indexed.unionByName(
        add_skewed_row_index(skewed, keys, order_by).drop("key_rows")
    )


def split_into_overlapping_blocks(
    df: DataFrame, order_by: Sequence[Column | str], overlap: int, at_least: int = 0
) -> DataFrame:
    """Split ordered rows into blocks that each include the preceding ``overlap`` rows.

    Adds ``position``, ``block`` and ``is_overlap``. A trailing window within a block then matches
    one over the full dataset; callers drop the overlap rows afterwards. ``at_least`` sets the
    minimum partition count, even if the session has fewer shuffle partitions.
    """
    size = max(get_max_group_rows(df.sparkSession), overlap)
    block_ids = expr(
        f"sequence(int(position DIV {size}), int((position + {overlap}) DIV {size}))"
    )
    exploded = add_global_position(df, order_by, at_least).withColumn(
        "block", explode(block_ids)
    )
    is_overlap = expr(f"block > position DIV {size}")
    return repartition_by_hash(exploded, "block", in_turn_over=at_least).withColumn(
        "is_overlap", is_overlap
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a one-based rank in ``rank_col`` if given.

    Spark also applies the limit before the shuffle, so a skewed key shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_rank", row_number).filter(col("_rank") <= n)
    return (
        top_rows.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_rows.drop("_rank")
    )


def _materialise_rows(df: DataFrame) -> DataFrame:
    return materialise(df, rows_per_file=DEFAULT_MAX_GROUP_ROWS)
