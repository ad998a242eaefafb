"""Tests for the array kernels against plain Python reference implementations."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm.jobs.batches import iter_text_slices
from billwright.llm.kernels.arrays import Ragged, mix64, hash_spans
from billwright.llm.kernels.elias_fano import EliasFano
from billwright.llm.kernels.perfect_hash import PerfectHash
from billwright.llm.kernels.pieces import SPLIT_PATTERN, PieceCache, cut
from billwright.llm.kernels.text import (
    LOWERCASE_TABLE,
    hash_char_ngrams,
    to_padded_code_points,
    iter_ngram_chunks,
    iter_text_chunks,
    hash_words,
)
from billwright.llm.kernels.wand import Bm25Index

no_deadline = settings(deadline=None, database=None)
text_lists = st.lists(
    st.text("aBs'lé1.! \n\t  \x85\x1c漢\x00", max_size=30), min_size=1
)


def is_same_grouping(left: list, right: list) -> bool:
    """Return whether the values of two lists map one-to-one, position by position."""
    pairs = set(zip(left, right, strict=True))
    return len(pairs) == len(set(left)) == len(set(right))


@no_deadline
@given(st.lists(st.text("a\x00", max_size=26).map(str.encode)))
def test_span_hashes_match_iff_spans_are_equal(spans):
    data = Ragged.of_bytes(pa.array(spans, pa.binary()))
    assert is_same_grouping(
        spans, hash_spans(data.values, data.offsets[:-1], data.lengths())
    )


@no_deadline
@given(text_lists)
def test_hash_words_splits_on_ascii_whitespace(batch):
    expected = [text.encode().lower().split() for text in batch]
    actual = hash_words(pa.array(["skipped", *batch])[1:], LOWERCASE_TABLE)
    assert actual.lengths().tolist() == [len(words) for words in expected]
    assert is_same_grouping(sum(expected, []), actual.values)


@no_deadline
@given(text_lists, st.integers(1, 4))
def test_character_ngrams_stay_within_padded_words(batch, length):
    expected = [
        [
            f" {word} "[start : start + length]
            for word in filter(None, text.split(" "))
            for start in range(len(word) + 3 - length)
            if f" {word} "[start : start + length] != " "
        ]
        for text in batch
    ]
    actual = hash_char_ngrams(to_padded_code_points(pa.array(batch), str), length)
    assert actual.lengths().tolist() == [len(ngrams) for ngrams in expected]
    assert is_same_grouping(sum(expected, []), actual.values)


@settings(no_deadline, max_examples=400)
@given(text_lists)
def test_cut_preserves_pretoken_boundaries(batch):
    pieces, offsets = cut(pa.array(batch))
    for text, (start, stop) in zip(batch, itertools.pairwise(offsets), strict=True):
        pretokens = [
            regex.findall(SPLIT_PATTERN, piece.as_py().decode())
            for piece in pieces[start:stop]
        ]
        assert sum(pretokens, []) == regex.findall(SPLIT_PATTERN, text)


@no_deadline
@given(st.lists(text_lists), st.sampled_from([0, 60, 10_000]))
def test_cache_size_does_not_affect_results(batches, max_bytes):
    def to_code_points(strings):
        values = np.array([ord(character) for character in "".join(strings)], np.int32)
        return Ragged.of_lengths(values, [len(string) for string in strings])

    cache = PieceCache(to_code_points, max_bytes)
    for batch in batches:
        assert cache(pa.array(batch)).to_lists() == to_code_points(batch).to_lists()


@no_deadline
@given(
    st.lists(st.binary(max_size=20), min_size=1, unique=True),
    st.lists(st.binary(max_size=3)),
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probe_keys):
    table = PerfectHash(pa.array(keys))
    assert sorted(table.slots(pa.array(keys))) == list(range(len(keys)))
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert table.find(pa.array(keys + probe_keys)).tolist() == expected


@no_deadline
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.sampled_from([1, 300])
)
def test_elias_fano_selects_every_value(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.select([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2048, 50_000).cumsum()
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1024) + 2.2
    )


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.11, 0.41, 0.81])
def test_wand_matches_exhaustive_bm25(block, threshold):
    rng = np.random.default_rng(block)
    entries = [rng.zipf(1.3, rng.integers(0, 25)) % 90 for _ in range(200)]
    term_hashes = mix64(np.concatenate(entries).astype(np.uint64))
    index = Bm25Index(
        Ragged.of_lengths(term_hashes, [len(entry) for entry in entries]), block
    )

    term_freqs = np.array([np.bincount(entry, minlength=90) for entry in entries])
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    weights = np.log(1 + (200 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * term_freqs * 2.2
    weights /= term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    for _ in range(15):
        query = np.unique(rng.zipf(1.3, 30) % 90)
        scores = weights[:, query].sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-9)
        expected = {
            entry: scores[entry] for entry in np.flatnonzero(scores >= threshold)
        }
        terms = index.lookup(mix64(query.astype(np.uint64)))[1]
        assert index.search(terms, threshold) == pytest.approx(expected)


def test_text_slices_partition_batch_by_size():
    batch = pa.array(["x" * 400, None, "x" * 400, "x" * 5000, "x" * 400])
    assert [(part.start, part.stop) for part in iter_text_slices(batch, 1000)] == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]


@no_deadline
@given(text_lists, st.integers(1, 20), st.integers(1, 4))
def test_text_chunks_preserve_words_and_ngrams(parts, chunk_size, length):
    def get_word_hashes(batch):
        return hash_words(batch, LOWERCASE_TABLE).values.tolist()

    def get_ngram_hashes(batch):
        code_points = to_padded_code_points(
            batch, lambda character: " " if character.isspace() else character
        )
        return hash_char_ngrams(code_points, length).values.tolist()

    full_text = pa.array(["".join(parts)])
    for get_hashes in get_word_hashes, get_ngram_hashes:
        chunked_hashes = itertools.chain.from_iterable(
            map(get_hashes, iter_text_chunks(full_text, chunk_size))
        )
        assert list(chunked_hashes) == get_hashes(full_text)


@no_deadline
@given(text_lists, st.integers(1, 20))
def test_chunks_split_mid_word_yield_each_ngram_once(parts, chunk_size):
    full_text = pa.array(["".join(parts)])
    lengths = (1, 2, 3, 4)
    chunks_by_length = zip(*iter_ngram_chunks(full_text, str, lengths, chunk_size))
    for length, chunks in zip(lengths, chunks_by_length, strict=True):
        expected = hash_char_ngrams(
            to_padded_code_points(full_text, str), length
        ).values
        assert (
            np.concatenate([chunk[0] for chunk in chunks]).tolist() == expected.tolist()
        )
        assert max(len(chunk.values) for chunk in chunks) <= chunk_size
