"""Near-duplicate embedding detection using a pivot-permutation index (Amato and Savino, 2008).

Each vector is represented by its ranked nearest pivots and added to the posting lists of the top
few. Vectors in the same posting list are candidates if they share enough pivots, and are linked if
their cosine similarity meets the threshold. Exact duplicates are collapsed first and long posting
lists are split into blocks, so task memory is bounded and candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)

from billwright.llm.jobs.batches import Columns, map_groups, broadcast_lazy_factory
from billwright.llm.jobs.components import connected_components
from billwright.llm.jobs.keys import hash_bucket, digest, explode_buckets, salted_join
from billwright.llm.jobs.steps import result_only, materialise_step
from billwright.llm.kernels.arrays import Ragged, component_labels, concat_ranges

_VECTORS_AT_ONCE, _VALUES_AT_ONCE = 256, 1 << 20
# Above this fraction of candidate pairs in a tile, a matrix product is faster than per-pair gathers.
_DENSITY_THRESHOLD = 0.05


@dataclass(frozen=True)
class PivotIndexConfig:
    """Tuning parameters for the pivot-permutation index.

    Pivots are chosen from a hash-based sample of one in ``vectors_per_pivot`` vectors, with the
    sample size clamped between ``min_sample`` and ``max_sample``. Each vector is represented by
    its ``nearest`` closest pivots and indexed under the first ``posted``. A candidate pair must
    share at least ``min_shared`` of its nearest pivots.
    """

    vectors_per_pivot: int = 64
    min_sample: int = 256
    max_sample: int = 16_384
    nearest: int = 16
    posted: int = 6
    min_shared: int = 3
    block_vectors: int = 1024


@result_only
def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float,
    within: str | None = None,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``cosine``. They must have the same dimension and, if ``within`` is set,
    the same value in that column. Each component is labelled by its minimum id, whose vector is kept.

    A row is never linked if its id or ``within`` value is null, or if its vector is null, all zeros
    or contains a null or non-finite value. Repeated rows count as duplicates of each other.
    Different vectors that share an id may be treated as one.
    """
    embedding = col("embedding")
    scope = col(within) if within else lit(0)
    is_valid = (
        col("vec_id").isNotNull()
        & scope.isNotNull()
        & forall(embedding, lambda value: F.abs(value) < float("inf"))
        & exists(embedding, lambda value: value != 0)
    )
    keyed_df = vectors.select(
        col("vec_id").cast("long"),
        embedding,
        is_valid.eqNullSafe(True).alias("usable"),
        digest(scope, embedding).alias("digest"),
        xxhash64(scope, size(embedding)).alias("scope"),
    )
    unique_df = materialise_step(
        keyed_df.filter("usable")
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("id"),
            count("*").alias("size"),
            first(embedding).alias("embedding"),
        )
    )
    edges_df = materialise_step(_find_similarity_edges(unique_df, cosine, index))
    components_df = connected_components(edges_df.filter(col("id") != col("root")))
    duplicates_df = materialise_step(
        unique_df.join(
            edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df, "id", "left")
        .withColumn("links", coalesce("links", lit(0)) + col("size") - 1)
        .filter(col("links") > 0)
        .select(
            "digest", "size", "links", coalesce("component", "id").alias("component")
        )
    )
    labelled_df = salted_join(
        keyed_df.filter("usable"), duplicates_df, "digest", "vec_id", "left"
    )
    component = coalesce("component", "vec_id")
    return labelled_df.unionByName(
        keyed_df.filter("NOT usable"), allowMissingColumns=True
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_similarity_edges(
    vectors_df: DataFrame, cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Return each matched ``id`` with its ``links`` count and local ``root``, per block pair."""
    get_pivots = broadcast_lazy_factory(
        vectors_df.sparkSession, np.asarray, _choose_pivots(vectors_df, cosine, index)
    )
    encoded_df = materialise_step(
        vectors_df.drop("digest").withColumn(
            "nearest", _nearest_pivots(get_pivots, index.nearest)
        )
    )
    postings_df = (
        encoded_df.withColumnRenamed("size", "copies")
        .withColumn("pivot", explode(F.slice("nearest", 1, index.posted)))
        .withColumn("list", xxhash64("scope", "pivot"))
    )
    list_sizes_df = (
        postings_df.groupBy("list")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    num_blocks = ceil(col("size") / index.block_vectors)
    tiles_df = (
        salted_join(postings_df, materialise_step(list_sizes_df), "list", "id")
        .select(
            "*",
            hash_bucket("id", num_blocks).alias("home"),
            explode_buckets(num_blocks).alias("visited"),
        )
        .withColumns(
            {"low": least("home", "visited"), "high": greatest("home", "visited")}
        )
        .drop("scope", "size", "visited")
    )
    compare = partial(_compare_blocks, cosine=cosine, index=index)
    return map_groups(
        tiles_df, ["list", "low", "high"], compare, "id long, root long, links long"
    )


def _choose_pivots(
    vectors_df: DataFrame, cosine: float, index: PivotIndexConfig
) -> np.ndarray:
    """Greedily select sampled unit vectors separated by at least twice the threshold angle.

    Without this separation, a dense cluster would get many pivots and be split across their
    posting lists.
    """
    sample_size = min(
        max(vectors_df.count() // index.vectors_per_pivot, index.min_sample),
        index.max_sample,
    )
    sample = (
        vectors_df.orderBy("digest").limit(sample_size).select("embedding").toArrow()
    )
    pivots = _normalise_embeddings(sample["embedding"].combine_chunks()).astype(
        np.float32
    )
    num_selected = 0
    max_similarity = max(2 * cosine**2 - 1, 0.5)
    for candidate in pivots:
        if (pivots[:num_selected] @ candidate).max(initial=-1) < max_similarity:
            pivots[num_selected] = candidate
            num_selected += 1
    return pivots[:num_selected]


def _nearest_pivots(get_pivots: Callable[[], np.ndarray], num_nearest: int) -> Column:
    """Return the indices of the pivots nearest to ``embedding``, ordered by distance."""

    @arrow_udf("array<int>")
    def rank_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for start in range(0, len(embeddings), _VECTORS_AT_ONCE):
                unit_vectors = _normalise_embeddings(
                    embeddings[start : start + _VECTORS_AT_ONCE]
                )
                dim = min(unit_vectors.shape[1], get_pivots().shape[1])
                k = min(num_nearest, len(get_pivots()))
                distances = (
                    -unit_vectors[:, :dim].astype(np.float32) @ get_pivots()[:, :dim].T
                )
                top_k = np.argpartition(distances, k - 1)[:, :k]
                order = np.argsort(np.take_along_axis(distances, top_k, axis=1))
                ranked = np.take_along_axis(top_k, order, axis=1).astype(np.int32)
                yield Ragged(
                    ranked.ravel(), k * np.arange(len(unit_vectors) + 1)
                ).to_lists()

    return rank_pivots("embedding")


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert valid embeddings to a matrix of L2-normalised rows, zero-padding shorter vectors."""
    vectors = Ragged.of_lists(embeddings)
    matrix = np.zeros((len(vectors), vectors.lengths().max(initial=1)))
    matrix[vectors.rows(), concat_ranges(0, vectors.lengths())] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_shared_pivots(
    left_pivots: np.ndarray, right_pivots: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows."""
    membership = np.zeros(
        (
            max(left_pivots.max(initial=0), right_pivots.max(initial=0)) + 2,
            len(right_pivots),
        ),
        "u1",
    )
    membership[right_pivots, np.arange(len(right_pivots))[:, None]] = right_pivots >= 0
    return membership[left_pivots].sum(axis=1, dtype=np.uint8)


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair in ``left[left_idx]`` and ``right[right_idx]``."""
    if len(left_idx) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[left_idx, right_idx]
    similarities = np.zeros(len(left_idx))
    chunk_size = _VALUES_AT_ONCE // left.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_idx), chunk_size)
    ):
        similarities[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return similarities


def _compare_blocks(
    tile: pa.RecordBatch, cosine: float, index: PivotIndexConfig
) -> Columns:
    """Link similar vectors across two blocks of a posting list, or within a single block."""
    ids, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "home")
    )
    pivot, low_block, high_block = (
        tile[name][0].as_py() for name in ("pivot", "low", "high")
    )
    nearest = tile["nearest"].flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)

    min_shared = min(index.min_shared, nearest.shape[1])
    candidates = _count_shared_pivots(nearest[left], nearest[right]) >= min_shared
    # Deduplicate pairs that share several posting lists by counting only the lowest pivot's list.
    lower_pivots = np.where(nearest < pivot, nearest, -1)[:, : index.posted]
    candidates &= _count_shared_pivots(lower_pivots[left], lower_pivots[right]) == 0
    left_idx, right_idx = np.nonzero(
        np.triu(candidates, 1) if low_block == high_block else candidates
    )

    unit_vectors = _normalise_embeddings(tile["embedding"])
    is_similar = (
        _cosine_similarities(
            unit_vectors[left], unit_vectors[right], left_idx, right_idx
        )
        >= cosine
    )
    left_idx = left[left_idx[is_similar]]
    right_idx = right[right_idx[is_similar]]
    link_counts = np.bincount(left_idx, copy_counts[right_idx], len(ids))
    link_counts += np.bincount(right_idx, copy_counts[left_idx], len(ids))
    roots = ids[component_labels(len(ids), left_idx, right_idx)]
    return (
        ids[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0].astype(np.int64),
    )
