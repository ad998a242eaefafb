"""Split a corpus into shards balanced by bytes, tokens and rows using vector bin packing.

Documents with identical text form a group with a load vector of those three totals. Groups are
assigned largest first, each to the shard whose remaining capacity has the highest dot product with
its load (Panigrahy et al., 2011). If there are too many groups for one task, the same algorithm
first packs them into small bundles in parallel, then packs the bundles into shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from billwright.cluster.partitioning import get_shuffle_partition_count
from billwright.cluster.scratch import scratch_scope
from billwright.llm.jobs.batches import Columns, map_groups, apply_text_udf
from billwright.llm.jobs.keys import hash_bucket, salted_join
from billwright.llm.jobs.steps import result_only, materialise_step
from billwright.llm.kernels.text import PRESERVE_CASE_TABLE, find_word_spans
from billwright.operators.skew import add_row_index

# An item's byte, token and row counts.
_LOAD_COLUMNS = "bytes", "tokens", "size"
_BUNDLES_PER_LOT, _ITEMS_PER_BUNDLE = 64, 16


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words as a cheap approximation of the token count."""

    def count_words(texts: pa.Array) -> pa.Array:
        _, starts, _ = find_word_spans(texts, PRESERVE_CASE_TABLE)
        return pa.array(starts.lengths())

    return apply_text_udf(count_words, "long", text)


@result_only
def plan_shards(
    documents: DataFrame,
    shards: int,
    tokens: Column | None = None,
    task_items: int = 1 << 16,
) -> DataFrame:
    """Assign each row to a shard and a slot within that shard.

    Returns ``doc_id``, ``bytes``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``. ``bytes`` is
    the UTF-8 text size plus one for a separator, and ``tokens`` defaults to the word count. Slots
    are contiguous from 0 within each shard, in hash-shuffled order.

    Byte balance takes priority: a group goes to a shard with enough byte capacity, falling back to
    the one with the most free bytes. Identical texts share a shard unless they exceed a whole
    shard's byte capacity, in which case they are split by id. Null texts are treated as empty.
    Duplicate rows and rows with a null id each get a slot. Each task packs at most
    ``max(task_items, 256 * shards)`` items.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text = coalesce("text", lit(""))
    tokens = (
        word_count("text") if tokens is None else coalesce(tokens.cast("long"), lit(0))
    )
    doc_stats = materialise_step(
        documents.select(
            "doc_id",
            xxhash64(text).alias("item"),
            (octet_length(text).cast("long") + 1).alias("bytes"),
            tokens.alias("tokens"),
            crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    groups = _sum_loads_by_item(doc_stats.withColumn("size", lit(1)))
    bytes_per_shard = (groups.agg(F.sum("bytes")).first()[0] or 0) / shards
    # Safe to collect: there are always fewer oversized groups than shards.
    oversized_groups = groups.filter(
        (col("bytes") > bytes_per_shard) & (col("size") > 1)
    ).collect()
    if oversized_groups:
        salted_key = xxhash64("item", hash_bucket("doc_id", 64 * shards))
        is_oversized = col("item").isin([group["item"] for group in oversized_groups])
        doc_stats = doc_stats.withColumn(
            "item", when(is_oversized, salted_key).otherwise(col("item"))
        )
        groups = _sum_loads_by_item(doc_stats.withColumn("size", lit(1)))
    assignments = _place(groups, shards, max(task_items, 256 * shards))
    doc_stats = materialise_step(
        salted_join(doc_stats, assignments, "item", "doc_id").drop("item", "size")
    )
    return _with_shard_positions(doc_stats, shards).select(*doc_stats.columns, "slot")


@scratch_scope()
def write_shards(documents: DataFrame, plan: DataFrame, folder: str) -> None:
    """Write documents to a new Parquet dataset, partitioned by shard and sorted by slot.

    The plan's ``shard`` and ``slot`` replace any existing columns with those names. Rows with the
    same id and text each take one of that key's slots, and hot keys are spread across tasks.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    keyed_docs = documents.drop("shard", "slot").select(
        struct("doc_id", checksum.alias("text_crc32")).alias("key"),
        struct("*").alias("row"),
    )
    slots = plan.select(struct("doc_id", "text_crc32").alias("key"), "shard", "slot")
    duplicate_keys = materialise_step(
        slots.groupBy("key").count().filter(col("count") > 1)
    )
    keyed_docs = add_row_index(
        keyed_docs, ["key"], [xxhash64(col("row").cast("string"))], duplicate_keys
    )
    slots = add_row_index(slots, ["key"], ["shard", "slot"], duplicate_keys)
    sharded_docs = slots.join(keyed_docs, ["key", "row_index"]).select(
        "row.*", "shard", "slot"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def assign_bins(loads: np.ndarray, bins: int) -> np.ndarray:
    """Assign each load vector to a bin. Bin capacity is an equal share of each column's total."""
    loads = loads * bins / np.maximum(loads.sum(axis=0), 1)
    remaining = np.ones((loads.shape[1], bins))
    assignments = np.zeros(len(loads), np.int32)
    for item in np.argsort(-loads.sum(axis=1), kind="stable"):
        load = loads[item]
        best_bin = np.where(remaining[0] >= load[0], load @ remaining, -np.inf).argmax()
        assignments[item] = (
            best_bin if remaining[0, best_bin] >= load[0] else remaining[0].argmax()
        )
        remaining[:, assignments[item]] -= load
    return assignments


def _sum_loads_by_item(df: DataFrame) -> DataFrame:
    return materialise_step(
        df.groupBy("item").agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))
    )


def _place(items: DataFrame, shards: int, task_items: int) -> DataFrame:
    """Assign items to shards, returning ``item``, ``size`` and ``shard``."""
    num_items = items.count()
    if num_items <= task_items:
        assignments = _bin_pack_groups(items, 1, shards).withColumnRenamed(
            "bin", "shard"
        )
    else:
        num_groups = -(-num_items // (_BUNDLES_PER_LOT * _ITEMS_PER_BUNDLE))
        bundle_id = col("lot") * _BUNDLES_PER_LOT + col("bin")
        bundled_items = materialise_step(
            _bin_pack_groups(items, num_groups, _BUNDLES_PER_LOT).withColumn(
                "bundle", bundle_id
            )
        )
        bundles = _sum_loads_by_item(bundled_items.withColumn("item", col("bundle")))
        bundles = _place(bundles, shards, task_items).select(
            col("item").alias("bundle"), "shard"
        )
        assignments = bundled_items.join(bundles, "bundle")
    return materialise_step(assignments.select("item", "size", "shard"))


def _bin_pack_groups(items: DataFrame, num_groups: int, bins: int) -> DataFrame:
    """Hash-partition items into groups (the ``lot`` column) and bin-pack each independently."""
    bucketed_items = items.withColumn("lot", hash_bucket("item", num_groups))
    schema = "item long, bytes long, tokens long, size long, lot long, bin int"
    return map_groups(
        bucketed_items, ["lot"], partial(_bin_pack_group, bins=bins), schema
    )


def _bin_pack_group(items: pa.RecordBatch, bins: int) -> Columns:
    items = items.sort_by("item")
    loads = np.column_stack([items[name].to_numpy() for name in _LOAD_COLUMNS]).astype(
        np.float64
    )
    return *items.columns, assign_bins(loads, bins)


def _with_shard_positions(df: DataFrame, shards: int) -> DataFrame:
    """Add a per-shard ``slot`` index, computed in sections so no task processes a whole shard."""
    num_sections = -(-4 * get_shuffle_partition_count(df.sparkSession) // shards)
    df = df.withColumn(
        "section", hash_bucket(struct("doc_id", "text_crc32"), num_sections)
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("section")) - col(
        "count"
    )
    # Small enough to broadcast: about four rows per shuffle partition, or one per shard.
    section_offsets = df.groupBy("shard", "section").count().withColumn("first", offset)
    section_window = Window.partitionBy("shard", "section").orderBy(
        F.hash("doc_id"), *df.columns
    )
    numbered = df.withColumn("number", row_number().over(section_window))
    return numbered.join(broadcast(section_offsets), ["shard", "section"]).withColumn(
        "slot", col("first") + col("number") - 1
    )
