"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from billwright.llm import queries
from billwright.llm.embedding_dedup import PivotIndexConfig, near_duplicate_vectors
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    sort_rows,
    read_sample_column,
    find_connected_components,
)

QUERY = queries.near_duplicate_embeddings
SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "topic": pa.int32()}
)


def run_embedding_dedup(spark, rows, **options) -> list[tuple]:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    vectors_df = spark.createDataFrame(table).withColumns(
        {name: lit("other") for name in COLLIDING_COLUMNS}
    )
    return sort_rows(near_duplicate_vectors(vectors_df, 0.93, **options).collect())


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, topics = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (topics == topics[:, None])
        & (ids != ids[:, None])
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return sort_rows((n, degree, roots[n], roots[n] == n) for n, degree in degrees)


def make_vectors_at_cosines(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(2000, 64))
    vectors = [
        *originals,
        *make_vectors_at_cosines(rng, originals, [0.9301, 0.9299] * 1000),
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    expected = {row[0] for row in brute_force_dedup(rows) if row[1]}
    actual = {
        row[0]
        for row in run_embedding_dedup(
            spark, rows, index=PivotIndexConfig(min_sample=2000)
        )
        if row[1]
    }
    assert (
        len(expected) == 2000
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_dense_cluster_and_duplicates_are_counted_exactly_across_blocks(strained_spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(300, 32))
    cluster = make_vectors_at_cosines(rng, originals[[0] * 400], 0.995)
    vectors = [
        *originals,
        *cluster,
        *cluster[[1] * 1200],
        *(3 * make_vectors_at_cosines(rng, originals[:50], 0.98)),
    ]
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    actual = run_embedding_dedup(
        strained_spark, rows, within="topic", index=PivotIndexConfig(block_vectors=50)
    )
    assert actual == brute_force_dedup(rows)


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    rows += [(23, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e299], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, 0.0], 1)]
    expected = [*singletons, (30, 2, 30, True), *[(31, 2, 30, False)] * 2]
    assert run_embedding_dedup(spark, rows, within="topic") == sort_rows(expected)
    assert run_embedding_dedup(spark, []) == []


def test_sample_matches_brute_force(sample_result):
    labels = read_sample_column("embeddings", "label")
    rows = [
        (n, vector, labels[n])
        for n, vector in read_sample_column("embeddings", "embedding").items()
    ]
    actual = sample_result.collect()
    assert sort_rows(actual) == brute_force_dedup(rows)
