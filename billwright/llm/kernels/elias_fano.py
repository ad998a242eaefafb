"""Elias-Fano encoding of non-decreasing integers, with random access.

Uses about ``2 + log2(max_value / count)`` bits per value.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256
# Header fields: value count, low-bit width, and number of words in the high-bits vector.
_HEADER, _HEADER_BYTES = "<QQQ", 24


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    Low bits are bit-packed in ``lows``. Value ``i`` sets bit ``i + (value >> low_width)`` of
    ``highs``. ``samples`` stores the position of every 256th set bit as a skip index for ``select``.
    """

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano codes only non-decreasing values")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
        high_bits[positions] = 1
        lows = _pack_bits(bits.reshape(count, 64)[:, :low_width].ravel())
        return cls(
            count,
            low_width,
            lows,
            _pack_bits(high_bits),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_width, num_high_words = struct.unpack_from(_HEADER, data)
        lows = np.frombuffer(data, "<u8", _num_words(count * low_width), _HEADER_BYTES)
        highs = np.frombuffer(data, "<u8", num_high_words, _HEADER_BYTES + lows.nbytes)
        samples = np.frombuffer(
            data[_HEADER_BYTES + lows.nbytes + highs.nbytes :], "<u4"
        )
        return cls(count, low_width, lows, highs, samples)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the full sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"Only {self.count} values are stored")
        high = (self._set_bits(indices) - indices).astype(np.uint64)
        word_idx, shift = np.divmod((indices * self.low_width).astype(np.uint64), 64)
        next_words = self.lows[np.minimum(word_idx + 1, len(self.lows) - 1)]
        low = (self.lows[word_idx] >> shift) | (next_words << 1 << (63 - shift))
        return (high << self.low_width) | (low & ((1 << self.low_width) - 1))

    def _set_bits(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the ``i``-th set bit of ``highs`` for each ``i`` in ``indices``."""
        word_idx, bit_offset = np.divmod(
            self.samples[indices // _SAMPLE_INTERVAL].astype(np.int64), 64
        )
        words = (
            self.highs[word_idx]
            >> bit_offset.astype(np.uint64)
            << bit_offset.astype(np.uint64)
        )
        ones_to_skip = indices % _SAMPLE_INTERVAL
        active = np.arange(len(indices))
        while len(
            active := active[np.bitwise_count(words[active]) <= ones_to_skip[active]]
        ):
            ones_to_skip[active] -= np.bitwise_count(words[active])
            word_idx[active] += 1
            words[active] = self.highs[word_idx[active]]
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
        return word_idx * 64 + (
            bits.cumsum(axis=1, dtype=np.uint8) <= ones_to_skip[:, None]
        ).sum(axis=1)


def _num_words(num_bits: int) -> int:
    return num_bits // 64 + 1


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(64 * _num_words(len(bits)), np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<u8")
