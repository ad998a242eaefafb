"""Cached tokenisation that encodes each distinct word in a stream of texts only once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.kernels.arrays import Ragged

# Pre-tokenisation pattern that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _BLANK = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK

# Lookup table of the byte pairs that can end a non-ASCII whitespace character in UTF-8.
_IS_MULTIBYTE_SPACE_END = np.zeros((256, 256), bool)
for _blank in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _IS_MULTIBYTE_SPACE_END[tuple(_blank.encode()[-2:])] = True


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces at boundaries that leave ``SPLIT_PATTERN`` matches unchanged.

    No match or lookahead crosses the start of a whitespace run or a transition from alphanumeric
    to punctuation. Returns the pieces and each text's offset into them.
    """
    encoded = Ragged.of_bytes(texts)
    data = encoded.values
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (next_class == _BLANK) & (prev_class != _BLANK)
    ambiguous = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] > 127)) + 2
    is_boundary[ambiguous] = ~_IS_MULTIBYTE_SPACE_END[
        data[ambiguous - 2], data[ambiguous - 1]
    ]
    is_boundary[1:-1] |= (next_class == _PUNCTUATION) & (prev_class == _ALPHANUMERIC)
    is_boundary[encoded.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary(), np.searchsorted(
        boundaries, encoded.offsets
    )


class PieceCache:
    """Tokenises texts, caching token IDs per piece and calling ``encode`` only on cache misses.

    Above ``max_bytes`` the newer half is evicted, because frequent pieces tend to appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], Ragged], max_bytes: int = 32 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> Ragged:
        while self._pieces.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._ids
        ):
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        pieces, text_offsets = cut(texts)
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(np.int64)
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        # Hashing the batch's pieces and probing with the cache keeps the hash table small.
        batch_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._encode(
                misses[start : start + 20_000].cast(pa.string()).to_pylist()
            ).to_lists()
            for start in range(0, len(misses), 20_000)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)
