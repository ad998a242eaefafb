"""Content hashes, row keys and a salted join for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from billwright.cluster.partitioning import get_shuffle_partition_count

ROWS_PER_SALT = 500
_MAX_DOC_ID = 2**63 - 1


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, making collisions negligible at corpus scale."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def document_key() -> list[Column]:
    """Return non-null ``doc`` and ``version`` key columns that sort by document id, nulls last.

    ``version`` is a text hash that distinguishes documents with duplicate or null ids.
    """
    doc_id = coalesce(F.col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), xxhash64("text").alias("version")]


def hash_bucket(col: Column | str, buckets: Column | str | int) -> Column:
    """Hash a column to a deterministic bucket id from 0 to ``buckets - 1``."""
    return pmod(xxhash64(col), lit(buckets) if isinstance(buckets, int) else buckets)


def explode_buckets(buckets: Column | str) -> Column:
    """Generate one row for each bucket id that ``hash_bucket`` can return."""
    last_bucket = (F.col(buckets) if isinstance(buckets, str) else buckets).cast(
        "long"
    ) - 1
    return explode(sequence(lit(0).cast("long"), last_bucket))


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group's columns, salting hot keys to spread them across tasks.

    ``groups_df`` must be materialised, with one row per ``join_key`` and its row count in ``size``.
    The largest groups are salted by ``salt_by``. The number of salted keys is capped at the
    partition count, which bounds the broadcast and ensures that no group beyond the cap exceeds
    the average partition size.
    """
    num_partitions = get_shuffle_partition_count(df.sparkSession)
    hot_keys_df = broadcast(
        groups_df.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), join_key)
        .limit(num_partitions)
        .select(join_key, ceil(F.col("size") / ROWS_PER_SALT).alias("salts"))
    )
    num_salts = least(coalesce("salts", lit(1)), lit(4 * num_partitions))
    df = df.join(hot_keys_df, join_key, "left").withColumn(
        "salt", hash_bucket(salt_by, num_salts)
    )
    groups_df = groups_df.join(hot_keys_df, join_key, "left").withColumn(
        "salt", explode_buckets(num_salts)
    )
    groups_df = groups_df.drop("salts").hint("shuffle_hash")
    return df.drop("salts").join(groups_df, [join_key, "salt"], how).drop("salt")
