"""Find all exact matches of a fixed set of short phrases."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np

from stockwright.llm.passages import HashedWords

_HASH_PREFIX_BITS = 22


class PhraseIndex:
    """An index from phrases (zero-padded rows of word hashes) to their ids in ``owners``.

    Phrases are keyed by the sum of their hashes, allowing false positives but no false negatives.
    """

    def __init__(self, phrases: np.ndarray, owners: np.ndarray):
        sums = phrases.sum(axis=1)
        order = np.argsort(sums)
        self.sums = sums[order]
        self.owners = owners[order]
        self.lengths = np.unique(np.count_nonzero(phrases, axis=1)).tolist()
        self.marks = np.zeros(1 << _HASH_PREFIX_BITS, bool)
        self.marks[_hash_prefix(sums)] = True

    def search(
        self, words: HashedWords, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(i, owners)`` for phrases that begin in ``[starts[i], starts[i + 1])``."""
        prefix_sums = np.cumulative_sum(words.hashes, include_initial=True)
        for length in self.lengths:
            sums = prefix_sums[length:] - prefix_sums[:-length]
            candidates = np.flatnonzero(self.marks[_hash_prefix(sums)])
            left, right = (
                np.searchsorted(self.sums, sums[candidates], side)
                for side in ("left", "right")
            )
            is_match = (left < right) & (words.hashes[candidates] != 0)
            segments = np.searchsorted(starts, candidates[is_match], "right") - 1
            hits = zip(
                segments.tolist(), left[is_match].tolist(), right[is_match].tolist()
            )
            for segment, ranges in groupby(hits, itemgetter(0)):
                owners = [self.owners[low:high] for _, low, high in set(ranges)]
                yield segment, np.unique(np.concatenate(owners))


def _hash_prefix(sums: np.ndarray) -> np.ndarray:
    return (sums >> 64 - _HASH_PREFIX_BITS).view(np.int64)
