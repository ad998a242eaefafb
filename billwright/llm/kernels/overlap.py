"""Set overlap counting with an inverted index (DivideSkip: Li, Lu and Lu, 2008)."""

from fractions import Fraction

import numpy as np

from billwright.llm.kernels.arrays import Ragged, find, concat_ranges, find_runs

_FIRST_TRIES, _LOOKUPS_AT_ONCE = 8, 8192


class OverlapJoin:
    """Self-joins a block of sets, connecting pairs whose Jaccard similarity meets a threshold.

    ``labels`` holds each set's connected component. Sets in the same component aren't compared.
    """

    def __init__(self, sets: Ragged, similarity: Fraction, labels: np.ndarray) -> None:
        self.labels = labels.copy()
        self._sizes = sets.lengths()
        self._share = similarity / (1 + similarity)
        order = np.argsort(sets.values, kind="stable")
        self._starts, self._lengths = find_runs(sets.values[order])
        list_ids = np.repeat(np.arange(len(self._starts)), self._lengths)
        # Postings are sorted by list ID, then by set ID.
        self._members = sets.rows()[order]
        self._postings = list_ids * len(sets) + self._members
        self._lists = Ragged(np.empty_like(list_ids), sets.offsets)
        self._lists.values[order] = list_ids
        self._shared = np.bincount(
            self._members, self._lengths[list_ids] > 1, len(sets)
        )

    def probe(self, row: int) -> None:
        """Merge the component of the set at ``row`` with those of all similar sets.

        Uses prefix filtering: a match must appear in one of the set's shortest posting lists, so
        only those are merged.
        """
        size_sums = self._sizes + self._sizes[row]
        min_overlap = -(-size_sums * self._share.numerator // self._share.denominator)
        eligible = np.minimum(self._shared, self._shared[row]) >= min_overlap
        eligible &= self.labels != self.labels[row]
        if not eligible.any():
            return
        list_ids = self._lists[row][np.argsort(self._lengths[self._lists[row]])]
        prefix, suffix = np.split(
            list_ids, [len(list_ids) - min_overlap[eligible].min() + 1]
        )
        prefix_rows = self._members[
            concat_ranges(self._starts[prefix], self._lengths[prefix])
        ]
        hits_needed = min_overlap - np.bincount(prefix_rows, minlength=len(min_overlap))
        candidates = np.flatnonzero(eligible & (hits_needed <= len(suffix)))
        # Verify the likeliest candidates first: a match lets us skip the rest of its component.
        for batch in np.split(
            candidates[np.argsort(hits_needed[candidates])], [_FIRST_TRIES]
        ):
            batch = np.sort(batch[self.labels[batch] != self.labels[row]])
            if len(matches := self._skip_through(suffix, batch, hits_needed[batch])):
                merged_labels = self.labels[np.append(matches, row)]
                self.labels[np.isin(self.labels, merged_labels)] = merged_labels.min()

    def _skip_through(
        self, list_ids: np.ndarray, rows: np.ndarray, hits_needed: np.ndarray
    ) -> np.ndarray:
        """Return the rows in at least ``hits_needed`` of the lists, using lookups, not scans."""
        while len(rows) and len(list_ids):
            batch, list_ids = np.split(list_ids, [_LOOKUPS_AT_ONCE // len(rows) + 1])
            hits = find(self._postings, batch[:, None] * len(self._sizes) + rows) >= 0
            hits_needed = hits_needed - hits.sum(axis=0)
            rows = rows[hits_needed <= len(list_ids)]
            hits_needed = hits_needed[hits_needed <= len(list_ids)]
        return rows
