"""Tests for the quality classifier: training, edge cases and held-out accuracy."""

import zlib
from dataclasses import replace

import numpy as np

from billwright.llm import queries
from billwright.llm.quality import TrainingConfig, quality_score, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_column,
)

QUERY = queries.quality_scores
FAST_TRAINING = TrainingConfig(steps=2500, examples_per_task=40, bucket_bits=14)


def generate_corrupted_text(seed: int, num_words: int = 80) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


EXAMPLES = [
    (100 + n, generate_text(n, 80) if n % 2 else generate_corrupted_text(n))
    for n in range(80)
]
LABELS = [(100 + n, n % 2) for n in range(80)]


def train_model(spark, rows, labels, training=FAST_TRAINING):
    labels = spark.createDataFrame(labels, "doc_id long, label int").coalesce(1)
    return train_quality_model(documents(spark, rows), labels, training)


def compute_scores(spark, texts, model) -> list[float]:
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_score("text", model)
    )
    return [score for _, score in sorted(scores_df.collect())]


def test_scores_unseen_texts_in_full_despite_edge_case_training_rows(spark):
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (20, 0),
        (20, 1),
        (21, None),
        (None, 1),
        (3, 7),
        (999, 1),
    ]
    model = train_model(spark, EXAMPLES + EDGE_CASE_ROWS, LABELS * 2 + edge_case_labels)
    mixed_text = f"{generate_text(502, 500)} {generate_corrupted_text(503, 40_000)}"
    good_score, bad_score, mixed_score = compute_scores(
        spark, [generate_text(500, 80), generate_corrupted_text(501), mixed_text], model
    )
    assert good_score > 0.7 > 0.3 > max(bad_score, mixed_score)
    scores = compute_scores(spark, [text for _, text in EDGE_CASE_ROWS], model)
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score <= 1 for score in scores
    )


def test_model_is_independent_of_row_order(spark):
    config = replace(FAST_TRAINING, max_examples=50, steps=300)
    model = train_model(spark, EXAMPLES, LABELS, config)
    reversed_model = train_model(spark, EXAMPLES[::-1], LABELS[::-1], config)
    assert model.embeddings.any()
    np.testing.assert_allclose(model.embeddings, reversed_model.embeddings, atol=1e-6)


def test_empty_training_set_gives_neutral_scores(spark):
    for rows, labels in (([], LABELS), (EXAMPLES, [])):
        model = train_model(spark, rows, labels)
        assert compute_scores(spark, [None, "words"], model) == [0.5, 0.5]
    assert compute_scores(spark, [], model) == []


def test_sample_held_out_recall_per_class(sample_result):
    labels = read_sample_column("labels", "quality")
    predictions = sample_result.collect()
    assert sorted(row.doc_id for row in predictions) == sorted(
        read_sample_column("documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    for label in (0, 1):
        class_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9
