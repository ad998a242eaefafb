"""Document quality classifier using supervised subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed to rows of an embedding table. Each
document's embeddings are mean-pooled, and a softmax layer gives probabilities for labels 0 and 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from billwright.llm.jobs.batches import (
    Columns,
    map_groups,
    apply_text_udf,
    iter_text_slices,
    to_valid_utf8,
)
from billwright.llm.jobs.keys import hash_bucket
from billwright.llm.kernels.arrays import Ragged, mix64
from billwright.llm.kernels.text import (
    PRESERVE_CASE_TABLE,
    iter_ngram_chunks,
    hash_words,
)

NGRAM_LENGTHS = (3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality model.

    Up to ``max_examples`` labelled documents are sampled by hash and split into tasks of about
    ``examples_per_task``. Each task runs ``steps`` SGD steps from the same initial weights, and the
    resulting models are averaged.
    """

    max_examples: int = 12_000
    examples_per_task: int = 2_000
    steps: int = 12_000
    learning_rate: float = 1.0
    bucket_bits: int = 18
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Embeddings (buckets, dimensions) and output weights (dimensions + 1, labels), bias last."""

    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on full document texts using ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1, or with no matching document, are ignored. Rows are deduplicated, and
    a document with both labels is an example of each. With no examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int").alias("label"))
        .distinct()
        .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id", "label")
        .limit(training.max_examples)
        .toArrow()
    )
    num_tasks = max(-(-len(sampled_labels) // training.examples_per_task), 1)
    examples = (
        documents.select("doc_id", "text")
        .join(
            broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "doc_id"
        )
        .distinct()
        .withColumns(
            {"task": hash_bucket("doc_id", num_tasks), "text": to_valid_utf8("text")}
        )
    )
    task_models = map_groups(
        examples,
        ["task"],
        partial(_run_sgd, training=training),
        "embeddings binary, output binary",
    ).collect()
    initial_model = _init_model(training)
    if not task_models:
        return initial_model
    embeddings, output = (
        np.mean([np.frombuffer(buffer, np.float32) for buffer in buffers], axis=0)
        for buffers in zip(*task_models)
    )
    return QualityModel(
        embeddings.reshape(initial_model.embeddings.shape), output.reshape(-1, 2)
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text. Null or blank texts use only the bias."""
    # The output layer is linear, so it can be applied to each embedding before mean pooling.
    weight_diff = model.output[:, 1] - model.output[:, 0]
    margins = model.embeddings @ weight_diff[:-1]
    bias = float(weight_diff[-1])
    bucket_bits = len(margins).bit_length() - 1

    def score_batch(texts: pa.Array) -> pa.Array:
        totals, counts = np.zeros((2, len(texts)))
        for buckets in _hash_features(texts, bucket_bits):
            totals += Ragged(margins.take(buckets.values), buckets.offsets).sums()
            counts += buckets.lengths()
        return pa.array(
            0.5 + 0.5 * np.tanh((totals / np.maximum(counts, 1) + bias) / 2)
        )

    return apply_text_udf(score_batch, "double", text)


def _normalise_whitespace(character: str) -> str:
    return " " if character.isspace() else character


def _hash_features(texts: pa.Array, bucket_bits: int) -> Iterator[Ragged]:
    """Yield hash buckets for each text's words, word bigrams and character n-grams, in chunks."""
    words = hash_words(texts, PRESERVE_CASE_TABLE)
    previous_hashes = np.roll(words.values, 1)
    previous_hashes[words.offsets[:-1][words.lengths() > 0]] = 1
    # Hashing bigrams by their difference maps all repeated-word bigrams to the same embedding.
    for hashes in words.values, words.values - previous_hashes:
        yield Ragged(
            (mix64(hashes) >> (64 - bucket_bits)).astype(np.uint32), words.offsets
        )
    for chunk in iter_ngram_chunks(texts, _normalise_whitespace, NGRAM_LENGTHS):
        for ngrams in chunk:
            yield Ragged(ngrams.values >> (32 - bucket_bits), ngrams.offsets)


def _build_feature_bags(
    texts: pa.Array, bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bags = []
    for text_slice in iter_text_slices(texts):
        feature_chunks = list(_hash_features(texts[text_slice], bucket_bits))
        for row in range(text_slice.stop - text_slice.start):
            features = np.concatenate([chunk[row] for chunk in feature_chunks])
            buckets, counts = np.unique(features, return_counts=True)
            bags.append((buckets, (counts / max(len(features), 1)).astype(np.float32)))
    return bags


def _init_model(training: TrainingConfig) -> QualityModel:
    """Initialise a model with zero embeddings, so unseen features contribute no signal."""
    output = np.random.default_rng(training.seed).normal(
        size=(training.dimensions + 1, 2)
    )
    output[-1] = 0
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    return QualityModel(embeddings, output.astype(np.float32))


def _run_sgd(examples: pa.RecordBatch, training: TrainingConfig) -> Columns:
    """Minimise cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "text")]
    )
    bags = _build_feature_bags(examples["text"], training.bucket_bits)
    labels = examples["label"].to_numpy()
    initial_model = _init_model(training)
    embeddings = initial_model.embeddings
    output = initial_model.output
    shuffled_indices = np.random.default_rng(training.seed).permutation(
        training.steps
    ) % len(bags)
    for step, example_index in enumerate(shuffled_indices):
        buckets, frequencies = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = np.append(frequencies @ vectors, np.float32(1))
        logits = hidden @ output
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[labels[example_index]] -= 1
        gradient *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - np.outer(frequencies, output[:-1] @ gradient)
        output -= np.outer(hidden, gradient) / (hidden @ hidden)
    return [embeddings.tobytes()], [output.tobytes()]
