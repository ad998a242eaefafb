"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billwright.llm.kernels.arrays import (
    GOLDEN,
    Ragged,
    distinct,
    mix64,
    find_runs,
    hash_spans,
)

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """Maps n distinct keys to unique slots from 0 to n - 1, with one probe per lookup.

    Keys are hashed into buckets. A multi-key bucket stores the seed that maps all its keys to free
    slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = _hash_strings(keys)
        if not len(keys) or len(distinct(hashes)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seeds = np.zeros(self._size // 2 + 1, np.int32)
        buckets = self._buckets(hashes)
        order = np.argsort(buckets)
        starts, sizes = find_runs(buckets[order])
        is_free = np.ones(self._size, bool)
        for bucket in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
            key_indices = order[starts[bucket] : starts[bucket] + sizes[bucket]]
            self._seeds[buckets[key_indices[0]]] = self._place(
                hashes[key_indices], is_free
            )
        self._seeds[buckets[order[starts[sizes == 1]]]] = ~np.flatnonzero(is_free)
        self._positions = np.argsort(self.slots(keys))
        self._keys = keys.take(self._positions)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Unknown strings map to an arbitrary key's slot."""
        hashes = _hash_strings(strings)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the original key array, or -1 if absent."""
        slots = self.slots(strings)
        is_key = pc.equal(self._keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._positions[slots], -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN) % self._size).astype(
            np.int64
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Return the first seed that maps the hashes to distinct free slots, and reserve them."""
        for first_seed in count(0, _SEED_BATCH_SIZE):
            seeds = np.arange(first_seed, first_seed + _SEED_BATCH_SIZE)
            slots = np.sort(self._displaced(hashes, seeds[:, None]))
            is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
                axis=1
            )
            if is_valid.any():
                is_free[slots[is_valid.argmax()]] = False
                return seeds[is_valid.argmax()]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = Ragged.of_bytes(strings)
    return mix64(hash_spans(encoded.values, encoded.offsets[:-1], encoded.lengths()))
