"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams in descending order of frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from billwright.llm.jobs.batches import (
    Columns,
    map_batches,
    apply_text_udf,
    iter_text_slices,
    to_valid_utf8,
)
from billwright.llm.kernels.arrays import (
    Ragged,
    distinct,
    find,
    concat_ranges,
    find_runs,
)
from billwright.llm.kernels.text import iter_ngram_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Ascending keys (group ID in the high 32 bits, n-gram hash in the low 32) and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language hashes of up to ``size`` n-grams, each 1 to ``longest`` characters long."""

    ngrams: dict[str, list[int]]
    size: int
    longest: int


def fit_language_profiles(
    documents: DataFrame, size: int = 1000, longest: int = 3
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking n-grams by frequency across its full texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by n-gram hash.
    """
    labelled_df = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), to_valid_utf8("text").alias("text")
    )
    counts_df = map_batches(
        labelled_df,
        partial(_count_ngrams_by_language, longest=longest),
        "lang string, ngram long, count long",
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "ngram")
    profiles = (
        counts_df.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "ngram")))["ngram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"Column lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size, longest)


def identify_language(
    text: Column | str, profiles: LanguageProfiles, top: int = 300
) -> Column:
    """Return a struct of the nearest ``language`` and its ``score``, using the ``top`` n-grams.

    The score is 1 if every n-gram has the same rank in the language's profile, and 0 if none appear
    in it. Ties are broken alphabetically. Returns ``und`` with a score of 0 if the text is null or
    has no letters, or if ``profiles`` has no languages.
    """
    vocab = distinct(
        np.array(
            [g for profile in profiles.ngrams.values() for g in profile], np.uint32
        )
    )
    # The extra row is for out-of-vocabulary n-grams. The fill value always incurs the full penalty.
    ranks = np.full((len(vocab) + 1, len(profiles.ngrams)), -profiles.size, np.int32)
    languages = sorted(profiles.ngrams)
    for column, language in enumerate(languages):
        ngrams = np.array(profiles.ngrams[language], np.uint32)
        ranks[find(vocab, ngrams), column] = np.arange(len(ngrams))
    labels = pa.array([*languages, UNDETERMINED])
    penalty = profiles.size
    longest = profiles.longest

    def predict_batch(texts: pa.Array) -> pa.Array:
        doc_profiles = _build_document_profiles(texts, longest, top)
        lengths = doc_profiles.lengths()
        rank_diffs = (
            ranks[find(vocab, doc_profiles.values)]
            - concat_ranges(0, lengths).astype(np.int32)[:, None]
        )
        distances = Ragged(
            np.minimum(np.abs(rank_diffs), penalty), doc_profiles.offsets
        ).sums()
        max_distances = np.maximum(lengths, 1) * penalty
        distances[lengths == 0] = np.inf
        distances = np.column_stack([distances, max_distances])
        scores = 1 - distances.min(axis=1) / max_distances
        fields = [labels.take(distances.argmin(axis=1)), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    return apply_text_udf(predict_batch, "language string, score double", text)


def _normalise_char(character: str) -> str:
    return character.lower()[0] if character.isalpha() else " "


def _count_ngrams_by_group(
    texts: pa.Array, group_ids: np.ndarray, longest: int
) -> _NgramCounts:
    """Count n-grams per group. For a long text, memory use scales with its distinct n-grams."""
    chunks = iter_ngram_chunks(texts, _normalise_char, range(1, longest + 1))
    return reduce(
        _merge_counts, (_count_chunk_ngrams(ngrams, group_ids) for ngrams in chunks)
    )


def _count_chunk_ngrams(ngrams: list[Ragged], group_ids: np.ndarray) -> _NgramCounts:
    group_ids = group_ids.astype(np.uint64) << 32
    keys = np.concatenate(
        [np.repeat(group_ids, hashes.lengths()) | hashes.values for hashes in ngrams]
    )
    keys.sort()
    starts, counts = find_runs(keys)
    return keys[starts], counts


def _merge_counts(*parts: _NgramCounts) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(*parts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[Columns]:
    """Yield partial counts by language and n-gram for each batch."""
    for batch in filter(len, batches):
        languages, texts = batch["lang"].dictionary_encode(), batch["text"]
        lang_ids = languages.indices.to_numpy()
        parts = [
            _count_ngrams_by_group(texts[part], lang_ids[part], longest)
            for part in iter_text_slices(texts)
        ]
        keys, totals = _merge_counts(*parts)
        yield languages.dictionary.take(keys >> 32), keys.astype(np.uint32), totals


def _build_document_profiles(texts: pa.Array, longest: int, top: int) -> Ragged:
    """Return the ``top`` most frequent n-grams of each text."""
    keys, counts = _count_ngrams_by_group(texts, np.arange(len(texts)), longest)
    row_ids = (keys >> 32).view(np.int64)
    # A slice holds either few texts or short ones, so row ID and count fit in 32 bits together.
    max_count = counts.max(initial=0)
    ranked = (row_ids * (max_count + 1) + (max_count - counts)).view(
        np.uint64
    ) << 32 | keys & 0xFFFFFFFF
    ranked.sort()
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    lengths = np.minimum(np.diff(offsets), top)
    return Ragged.of_lengths(
        ranked[concat_ranges(offsets[:-1], lengths)].astype(np.uint32), lengths
    )
