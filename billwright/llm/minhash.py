"""Near-duplicate document detection using an inverted index over MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each signature by its (coordinate, value) pairs and apply prefix filtering. Signatures
   that collide on enough coordinates must share one of their rarest postings, so only those
   posting lists are scanned.
3. Count collisions by merging the short posting lists and skipping through the long ones.
   Pairs that reach the match threshold form candidate clusters.
4. Verify edges within each cluster on the full shingle sets, then compute connected components.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from billwright.llm.jobs.batches import Columns, map_batches, split_batches_by_size
from billwright.llm.jobs.components import connected_components
from billwright.llm.jobs.keys import salted_join
from billwright.llm.jobs.linking import build_similarity_edges
from billwright.llm.jobs.steps import result_only, materialise_step
from billwright.llm.kernels.arrays import Ragged, distinct, mix64
from billwright.llm.kernels.text import LOWERCASE_TABLE, hash_word_ngrams, hash_words

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>, low_bits binary"


@result_only
def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 64,
    miss_rate: float = 1e-6,
    block_size: int = 1 << 19,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    shingle set; one shorter than ``shingle_words`` forms a single shingle. Documents match if
    their Jaccard similarity is at least ``similarity``. The smallest id in a component is its
    ``component_id``, and that document is kept. There are no false positives, and each match is
    missed with probability at most ``miss_rate``. Each task compares blocks of about
    ``block_size`` shingles.

    Rows with no words or a null id never match. Rows with a null id are kept and have a null
    component. Duplicate rows get the same result. Different texts that share an id may be treated
    as one document.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, coordinates=coordinates
    )
    sketches = materialise_step(map_batches(texts, sketch_fn, _SKETCH_SCHEMA))
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = materialise_step(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("size"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "signature", "low_bits")
            ),
        )
    )
    min_matches = compute_match_threshold(coordinates, similarity, miss_rate)
    clusters = _find_candidate_clusters(
        distinct_sets, coordinates, min_matches, block_size
    )
    edges = build_similarity_edges(
        clusters.join(distinct_sets, "id").selectExpr(
            "component AS `group`", "id", "n_shingles AS weight"
        ),
        texts.toDF("id", "content"),
        partial(_build_shingle_sets, shingle_words=shingle_words),
        Fraction(similarity).limit_denominator(10**6),
        block_size,
    )
    digest_components = materialise_step(
        distinct_sets.join(connected_components(edges), "id", "left")
        .filter(col("component").isNotNull() | (col("size") > 1))
        .select("digest", "size", coalesce("component", "id").alias("component"))
    )
    rows = sketches.select("doc_id", "n_shingles", "digest")
    joined = salted_join(
        rows.filter(is_comparable), digest_components, "digest", "doc_id", "left"
    )
    component_id = coalesce("component", "doc_id")
    return joined.unionByName(
        rows.filter(~is_comparable), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def compute_match_threshold(
    coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest collision threshold whose false negative rate is at most ``miss_rate``."""
    cumulative_prob = 0.0
    for hits in range(coordinates):
        misses = coordinates - hits
        cumulative_prob += (
            math.comb(coordinates, hits) * similarity**hits * (1 - similarity) ** misses
        )
        if cumulative_prob > miss_rate:
            if not hits:
                raise ValueError("So low a similarity needs more coordinates")
            return hits
    return coordinates


@result_only
def _find_candidate_clusters(
    sets: DataFrame, coordinates: int, matches: int, block_size: int
) -> DataFrame:
    """Return connected components of signatures colliding on at least ``matches`` coordinates."""
    postings = sets.select("id", posexplode("signature")).select(
        "id", xxhash64("pos", "col").alias("group")
    )
    posting_counts = (
        postings.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # Singleton postings are the rarest, so they count towards the prefix without being scanned.
    prefix = F.slice("shared", 1, size("shared") - matches + 1)
    prefixes = materialise_step(
        salted_join(postings, materialise_step(posting_counts), "group", "id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("size", "group")))["group"].alias("shared"))
        .filter(size("shared") >= matches)
        .select("id", explode(prefix).alias("group"))
    )
    edges = build_similarity_edges(
        prefixes.withColumn("weight", lit(coordinates)),
        sets.select("id", col("low_bits").alias("content")),
        _signatures_to_sets,
        Fraction(matches, 2 * coordinates - matches),
        block_size,
    )
    return connected_components(edges)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct 64-bit shingle hashes of each text in ascending order."""
    words = hash_words(texts, LOWERCASE_TABLE)
    shingles = hash_word_ngrams(words.values, shingle_words)
    sets = [
        (
            distinct(shingles[start : start + count - shingle_words + 1])
            if count >= shingle_words
            else hash_word_ngrams(words.values[start : start + count], max(count, 1))
        )
        for start, count in zip(words.offsets.tolist(), words.lengths().tolist())
    ]
    return Ragged.of_lengths(
        np.concatenate(sets), [len(shingle_set) for shingle_set in sets]
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, coordinates: int
) -> Iterator[Columns]:
    # An odd multiplier permutes the 64-bit integers.
    multipliers = mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
    for batch in split_batches_by_size(batches):
        sets = _build_shingle_sets(batch["text"], shingle_words)
        non_empty_rows = np.flatnonzero(sets.lengths())
        signatures = np.zeros((len(sets), coordinates), np.uint64)
        signatures[non_empty_rows] = np.column_stack(
            [
                np.minimum.reduceat(
                    sets.values * multiplier, sets.offsets[non_empty_rows]
                )
                for multiplier in multipliers
            ]
        )
        values = signatures.ravel()
        offsets = coordinates * np.arange(len(sets) + 1)
        yield (
            batch["doc_id"],
            sets.lengths(),
            [
                hashlib.blake2b(sets[row], digest_size=16).digest()
                for row in range(len(sets))
            ],
            Ragged(values.view(np.int64), offsets).to_lists(),
            Ragged(values.astype("<u2"), offsets).to_binary(),
        )


def _signatures_to_sets(low_bits: pa.Array) -> Ragged:
    """Convert signatures to sets of (coordinate, value) pairs.

    Truncating values to 16 bits can add collisions but never removes any.
    """
    values = Ragged.of_bytes(low_bits).values.view("<u2").reshape(len(low_bits), -1)
    pairs = np.arange(values.shape[1]) << 16 | values
    return Ragged(pairs.ravel(), values.shape[1] * np.arange(len(values) + 1))
