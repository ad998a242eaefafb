"""Hashing of words, word n-grams and character n-grams for batches of texts."""

import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from billwright.llm.kernels.arrays import (
    GOLDEN,
    Ragged,
    distinct,
    mix64,
    concat_ranges,
    hash_spans,
)

SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables for `hash_words`. Any byte mapped to a space is a word delimiter.
PRESERVE_CASE_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWERCASE_TABLE = bytes.maketrans(
    _UPPER + _WHITESPACE, _LOWER + b" " * len(_WHITESPACE)
)
STRIP_SYMBOLS_TABLE = bytes.maketrans(_SYMBOLS, b" " * len(_SYMBOLS))

_GOLDEN_32 = GOLDEN >> 32
_CHUNK_SIZE = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")


def iter_text_chunks(
    texts: pa.Array, chunk_size: int = _CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Yield the batch unchanged, or a single long text in chunks of about ``chunk_size`` bytes.

    Chunks end on word boundaries, so together they contain exactly the words of the text, and
    intermediate arrays stay small regardless of its length.
    """
    data, start = Ragged.of_bytes(texts).values, 0
    if len(texts) > 1 or len(data) <= chunk_size:
        yield texts
        return
    while start < len(data):
        stop = _WORD_END.search(data.data, start + chunk_size).start()
        yield pa.array([data[start:stop].tobytes()], texts.type)
        start = stop


def find_word_spans(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the translated bytes of all texts, each text's word offsets, and the word lengths."""
    encoded = Ragged.of_bytes(texts)
    joined = b" ".join([b"", *(encoded[row].data for row in range(len(encoded))), b""])
    data = np.frombuffer(joined.translate(translation), np.uint8)
    is_space = data == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    offsets = np.searchsorted(starts, encoded.offsets + np.arange(len(encoded) + 1))
    return data, Ragged(starts, offsets), boundaries[1::2] - starts


def hash_words(texts: pa.Array, translation: bytes) -> Ragged:
    """Return a 64-bit hash of each word in each text, in order."""
    hashes = []
    offsets = np.zeros(len(texts) + 1, np.int64)
    for chunk in iter_text_chunks(texts):
        data, starts, lengths = find_word_spans(chunk, translation)
        hashes.append(hash_spans(data, starts.values, lengths))
        offsets += starts.offsets
    return Ragged(np.concatenate(hashes), offsets)


def hash_word_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive word hashes."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        hashes *= GOLDEN
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def hash_word_ngrams_by_row(word_hashes: Ragged, n: int) -> Ragged:
    """Apply ``hash_word_ngrams`` to each row."""
    counts = np.maximum(word_hashes.lengths() - n + 1, 0)
    hashes = hash_word_ngrams(word_hashes.values, n)[
        concat_ranges(word_hashes.offsets[:-1], counts)
    ]
    return Ragged.of_lengths(hashes, counts)


def to_padded_code_points(texts: pa.Array, normalise: Callable[[str], str]) -> Ragged:
    """Pad each text with a space on both sides and return each normalised character's code point."""
    return _to_code_points([f" {text} " for text in texts.to_pylist()], normalise)


def hash_char_ngrams(code_points: Ragged, n: int) -> Ragged:
    """Return 32-bit hashes of each word's n-grams, which may include the space on either side."""
    count = max(len(code_points.values) - n + 1, 0)
    hashes = np.full(count, n * _GOLDEN_32 % 2**32, np.uint32)
    for offset in range(n):
        hashes ^= hashes >> 15
        hashes += code_points.values[offset : offset + count]
        hashes *= _GOLDEN_32
    non_space = code_points.values != SPACE
    in_word = np.zeros(len(non_space), bool)
    if n <= 2:
        in_word[:count] = non_space[:count] | non_space[n - 1 :]
    else:
        in_word[:count] = np.all(
            [non_space[i : i + count] for i in range(1, n - 1)], axis=0
        )
    counts = np.add.reduceat(in_word, code_points.offsets[:-1], dtype=np.int32)
    return Ragged.of_lengths(hashes[in_word[:count]], counts)


def iter_ngram_chunks(
    texts: pa.Array,
    normalise: Callable[[str], str],
    lengths: Sequence[int],
    chunk_size: int = _CHUNK_SIZE,
) -> Iterator[list[Ragged]]:
    """Yield ``hash_char_ngrams`` for each length, per batch or per chunk of a single long text.

    Each chunk holds the n-grams that start within its ``chunk_size`` characters. It may end
    mid-word, so a script without spaces or an encoded blob needs no more memory than prose.
    """
    if len(texts) != 1:
        code_points = to_padded_code_points(texts, normalise)
        yield [hash_char_ngrams(code_points, n) for n in lengths]
        return
    padded = f" {texts[0].as_py()} "
    for start in range(0, len(padded), chunk_size):
        code_points = _to_code_points(
            [padded[start : start + chunk_size + max(lengths) - 1]], normalise
        ).values
        spans = ((code_points[: chunk_size + n - 1], n) for n in lengths)
        yield [
            hash_char_ngrams(Ragged.of_lengths(span, [len(span)]), n)
            for span, n in spans
        ]


def _to_code_points(strings: list[str], normalise: Callable[[str], str]) -> Ragged:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    alphabet = [*range(256), *distinct(code_points[code_points > 255]).tolist()]
    table = np.zeros(alphabet[-1] + 1, np.uint32)
    table[alphabet] = [ord(normalise(chr(code_point))) for code_point in alphabet]
    return Ragged.of_lengths(table.take(code_points), [len(text) for text in strings])
