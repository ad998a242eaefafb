"""Row filters shared by the reports."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from billwright.cluster.scratch import materialise
from billwright.functions.dates import date_literal

MAX_BROADCAST_KEYS = 100_000

# The bitmap filter allocates this many bits per key, capped at 16 MB in total.
_SIEVE_BITS_PER_KEY = 64
_MAX_SIEVE_WORDS = 1 << 21
_BITMAP_WORDS_PER_CHUNK = 1 << 16


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def aggregate_non_null_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, excluding groups in which any key is null.

    The null filter references the row count so that Spark can't push it below the aggregation.
    If it were pushed down, every name in every row would be cleaned twice.
    """
    groups = rows.groupBy(*keys).agg(*aggregates, count("*").alias("_rows"))
    return groups.dropna(subset=[*keys, "_rows"]).drop("_rows")


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``others``.

    This runs as a semi join. Writing it as a filter lets Spark push it below the cleaning step, so
    the rows it drops are never cleaned.
    """
    return rows.filter(struct(*keys).isin(others.select(*keys)))


def build_bitmap_filter(
    others: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> Column:
    """Build a predicate matching every key in ``others``, with about 1 in 64 false positives.

    It uses a bounded-size bitmap (a single-hash Bloom filter), so unlike a join it never shuffles
    the filtered rows. Beyond two million keys, only the false positive rate grows. Pass
    ``key_count`` to avoid counting ``others``.
    """
    key_count = others.count() if key_count is None else key_count
    num_words = min(key_count * _SIEVE_BITS_PER_KEY // 64 + 1, _MAX_SIEVE_WORDS)
    bit_index_sql = f"pmod(xxhash64({', '.join(keys)}), {64 * num_words})"
    word_index = expr(f"int({bit_index_sql} DIV 64)")
    bit_mask = expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    num_chunks = math.ceil(num_words / _BITMAP_WORDS_PER_CHUNK)
    bitmap_words = (
        others.select(word_index.alias("id"), bit_mask.alias("bits"))
        .union(
            others.sparkSession.range(num_words, numPartitions=num_chunks).withColumn(
                "bits", lit(0)
            )
        )
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("id", "bits")))["bits"]
    if num_chunks == 1:
        bitmap = bitmap_words.agg(sorted_words)
    else:
        # The whole cluster waits for the bitmap, so sort in chunks to avoid a single-task bottleneck.
        chunks = bitmap_words.groupBy(expr(f"id DIV {_BITMAP_WORDS_PER_CHUNK}")).agg(
            sorted_words
        )
        bitmap = chunks.toDF("id", "bits").agg(flatten(sorted_words))
    return get(bitmap.scalar(), word_index).bitwiseAND(bit_mask) != 0


def split_by_key_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) against the keys of the stored table ``others``.

    Small key sets are broadcast. For larger ones, only rows that pass a bitmap filter are joined.
    Either way, a key's rows stay as distributed as in the input, which avoids skew.
    """
    keys, key_count = list(keys), others.count()
    if key_count <= MAX_BROADCAST_KEYS:
        broadcast_keys = broadcast(others.select(*keys))
        return rows.join(broadcast_keys, keys, "left_semi"), rows.join(
            broadcast_keys, keys, "left_anti"
        )
    is_candidate = build_bitmap_filter(others, keys, key_count)
    candidates = materialise(
        rows.filter(is_candidate).withColumn("_share", spark_partition_id())
    )
    matched_keys = (
        candidates.select(*keys, "_share").distinct().join(others, keys, "left_semi")
    )
    matched, false_positives = (
        candidates.join(matched_keys, [*keys, "_share"], how).drop("_share")
        for how in ("semi", "anti")
    )
    return matched, rows.filter(~is_candidate).unionByName(false_positives)


def get_latest_date(rows: DataFrame, column: str = "date") -> dt.date | None:
    """Return the maximum date, or None if there are no rows."""
    return rows.agg(F.max(column)).first()[0]


def is_within_lookback(as_of: dt.date | None, lookback_days: int = 0) -> Column:
    """Build the predicate ``date >= as_of - lookback_days``. Any date matches if ``as_of`` is None.

    Valid dates sort lexicographically, so this also works on raw billing. It is only pushed down
    to the scan of an export, enabling file skipping, when applied before cleaning.
    """
    start = dt.date.fromordinal(
        max((as_of or dt.date.min).toordinal() - lookback_days, 1)
    )
    return col("date") >= start.isoformat()


def recent_window(
    rows: DataFrame, days: int, as_of: dt.date | None = None
) -> DataFrame:
    """Return the rows for ``as_of`` (default: the latest date) and the ``days`` days before it."""
    end = date_literal(as_of or get_latest_date(rows))
    return rows.filter(col("date").between(date_sub(end, days), end))
