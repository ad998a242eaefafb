"""A BM25 inverted index, searched with block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left

import numpy as np

from billwright.llm.kernels.arrays import Ragged, find, concat_ranges, find_runs

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_END_OF_POSTINGS = np.iinfo(np.int64).max


class Bm25Index:
    """An inverted index over entries, where each entry is a row of hashed terms.

    Weights are normalised by each entry's score against itself, so scores range from 0 to 1 and
    one threshold works for entries of any length. Each query term counts once.
    """

    def __init__(self, entries: Ragged, block_size: int = 32) -> None:
        entry_ids = entries.rows()
        self.terms, term_ids = np.unique(entries.values, return_inverse=True)
        postings, tf = np.unique(
            term_ids * len(entries) + entry_ids, return_counts=True
        )
        term_ids, self.entries = np.divmod(postings, max(len(entries), 1))
        self.starts, self.sizes = find_runs(term_ids)

        idf = np.log1p((len(entries) - self.sizes + 0.5) / (self.sizes + 0.5))
        relative_lengths = (
            entries.lengths()[self.entries] * len(entries) / max(len(entry_ids), 1)
        )
        weights = (
            idf[term_ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_lengths))
        )
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]

        self.block, num_blocks = block_size, -(-self.sizes // block_size)
        self.first_blocks = np.cumsum(num_blocks) - num_blocks
        block_starts = np.repeat(self.starts, num_blocks) + block_size * concat_ranges(
            0, num_blocks
        )
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.maxima = np.maximum.reduceat(self.weights, self.starts)

        # Nearly all corpus terms are not in the index; this prefilter avoids searching for most.
        self._shift = 64 - (16 * len(self.terms) + 1).bit_length()
        self._possible = np.zeros(1 << (64 - self._shift), bool)
        self._possible[self.terms >> self._shift] = True

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the hashes that are in the index."""
        positions = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        term_ids = find(self.terms, hashes[positions])
        return positions[term_ids >= 0], term_ids[term_ids >= 0]

    def search(self, term_ids: np.ndarray, threshold: float) -> dict[int, float]:
        """Return all scores of at least ``threshold`` by entry ID. Term IDs must be distinct."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        scores = {}
        while leading := _get_cursors_up_to_pivot(cursors, threshold):
            pivot = leading[-1].entry
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                next_entries = [cursor.entry for cursor in cursors[len(leading) :][:1]]
                target = min([*block_ends, *next_entries])
            elif leading[0].entry == pivot:
                if (score := sum(cursor.weight() for cursor in leading)) >= threshold:
                    scores[pivot] = float(score)
                target = pivot + 1
            else:
                target = pivot
            for cursor in leading:
                cursor.advance(target)
        return scores


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: Bm25Index, term_id: int) -> None:
        self._index, self._term = index, term_id
        self._start = self._at = int(index.starts[term_id])
        self._stop = self._start + int(index.sizes[term_id])
        self.maximum, self.entry = float(index.maxima[term_id]), int(
            index.entries[self._at]
        )

    def weight(self) -> float:
        return self._index.weights[self._at]

    def advance(self, entry_id: int) -> None:
        """Move to the first posting at or after ``entry_id``."""
        self._at = bisect_left(self._index.entries, entry_id, self._at, self._stop)
        self.entry = (
            int(self._index.entries[self._at])
            if self._at < self._stop
            else _END_OF_POSTINGS
        )

    def block_of(self, entry_id: int) -> tuple[float, int]:
        """Return the max weight and exclusive end ID of the block that would hold ``entry_id``."""
        index = self._index
        position = bisect_left(index.entries, entry_id, self._at, self._stop)
        if position == self._stop:
            return 0.0, _END_OF_POSTINGS
        block = (position - self._start) // index.block
        last = min(self._start + (block + 1) * index.block, self._stop) - 1
        return (
            index.block_maxima[index.first_blocks[self._term] + block],
            index.entries[last] + 1,
        )


def _get_cursors_up_to_pivot(
    cursors: list[_PostingCursor], threshold: float
) -> list[_PostingCursor]:
    """Sort the cursors in place and return those at or before the pivot.

    The pivot is the first entry whose score upper bound meets ``threshold``.
    """
    cursors.sort(key=lambda cursor: cursor.entry)
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold and cursor.entry != _END_OF_POSTINGS:
            return [other for other in cursors if other.entry <= cursor.entry]
    return []
