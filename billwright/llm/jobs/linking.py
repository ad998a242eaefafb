"""Set-similarity linking within arbitrarily large groups, without enumerating all pairs."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
    xxhash64,
)

from billwright.llm.jobs.batches import Columns, map_groups
from billwright.llm.jobs.keys import hash_bucket, explode_buckets, salted_join
from billwright.llm.jobs.steps import materialise_step
from billwright.llm.kernels.arrays import Ragged
from billwright.llm.kernels.overlap import OverlapJoin

SetExtractor = Callable[[pa.Array], Ragged]

# Minimum weight per set, in elements. This bounds the number of sets in a block.
_MIN_WEIGHT = 256


def build_similarity_edges(
    members_df: DataFrame,
    contents_df: DataFrame,
    sets_of: SetExtractor,
    similarity: Fraction,
    block_size: int,
) -> DataFrame:
    """Build edges (``id``, ``root``) with the same connectivity as all similar in-group pairs.

    ``members_df`` has columns ``group``, ``id`` and ``weight`` (the set size). ``contents_df`` maps
    each ``id`` to the ``content`` from which ``sets_of`` extracts its set.

    Each group is split into blocks of about ``block_size`` elements. Each block is self-joined and
    compared with the group's leader (its minimum id). Members connected to the leader are
    transitively connected to each other, which resolves most of a group of near-duplicates. Only
    the remaining unmatched members are then compared with the other blocks.
    """
    members_df = members_df.withColumn(
        "weight", greatest("weight", lit(_MIN_WEIGHT)).cast("long")
    )
    num_blocks = ceil(F.sum("weight") / block_size)
    # Deduplicate groups with identical membership.
    groups_df = materialise_step(
        members_df.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.min("id").alias("leader"),
            num_blocks.alias("blocks"),
            bit_xor(xxhash64("id")).alias("membership"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "leader", "blocks", "membership")
        .agg(F.min("group").alias("group"))
        .drop("membership")
    )
    enriched_df = salted_join(members_df, groups_df, "group", "id").hint("shuffle_hash")
    enriched_df = materialise_step(contents_df.join(enriched_df, "id").distinct())

    block_id = hash_bucket("id", "blocks")
    is_leader = col("id") == col("leader")
    tiles_df = enriched_df.withColumn(
        "visited", explode_buckets(when(is_leader, col("blocks")).otherwise(1))
    )
    tiles_df = tiles_df.withColumn(
        "block", when(is_leader, col("visited")).otherwise(block_id)
    )
    link_within = partial(_link_within_block, sets_of=sets_of, similarity=similarity)
    schema = "group long, id long, weight long, size long, root long, stray boolean"
    block_results_df = materialise_step(
        map_groups(tiles_df, ["group", "block"], link_within, schema)
    )
    edges_df = block_results_df.filter(col("id") != col("root")).select("id", "root")
    unmatched_df = block_results_df.filter("stray")
    if unmatched_df.isEmpty():
        return edges_df

    unresolved_groups_df = unmatched_df.groupBy("group").agg(
        num_blocks.alias("parties"), F.max("size").alias("size")
    )
    candidates_df = materialise_step(
        salted_join(
            enriched_df.filter("blocks > 1").drop("size"),
            materialise_step(unresolved_groups_df),
            "group",
            "id",
        )
        .join(unmatched_df.select("group", "id", "root"), ["group", "id"], "left")
        .withColumn("root", coalesce("root", "leader"))
    )
    build_df = candidates_df.select(
        "*", explode_buckets("parties").alias("party"), block_id.alias("block")
    )
    probe_df = candidates_df.filter(col("root") != col("leader")).select(
        "*",
        hash_bucket("id", "parties").alias("party"),
        explode_buckets("blocks").alias("block"),
    )
    tiles_df = build_df.withColumn("guest", lit(False)).union(
        probe_df.withColumn("guest", lit(True))
    )
    link_across = partial(_link_across_blocks, sets_of=sets_of, similarity=similarity)
    return edges_df.union(
        map_groups(
            tiles_df, ["group", "party", "block"], link_across, "id long, root long"
        )
    )


def _link_within_block(
    block: pa.RecordBatch, sets_of: SetExtractor, similarity: Fraction
) -> Columns:
    """Return members linked to a smaller id, plus those flagged as not connected to the leader."""
    ids = block["id"].to_numpy()
    join = OverlapJoin(sets_of(block["content"]), similarity, ids)
    leader_idx = ids.argmin()
    for row in np.argsort(ids).tolist():
        if row == leader_idx or join.labels[row] != join.labels[leader_idx]:
            join.probe(row)
    is_unmatched = (join.labels != ids[leader_idx]) & (block["blocks"][0].as_py() > 1)
    columns = [block[name].to_numpy() for name in ("group", "id", "weight", "size")]
    output_mask = is_unmatched | (join.labels != ids)
    return [column[output_mask] for column in (*columns, join.labels, is_unmatched)]


def _link_across_blocks(
    tile: pa.RecordBatch, sets_of: SetExtractor, similarity: Fraction
) -> Columns:
    """Probe one block with a bucket of unmatched members and return the edges between roots."""
    roots = tile["root"].to_numpy()
    join = OverlapJoin(sets_of(tile["content"]), similarity, roots)
    for row in np.flatnonzero(tile["guest"].to_numpy(zero_copy_only=False)):
        join.probe(row)
    return roots[roots != join.labels], join.labels[roots != join.labels]
