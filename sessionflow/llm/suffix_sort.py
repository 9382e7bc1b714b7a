"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the
suffixes sampled by the cover are ranked up front. Any two suffixes reach sampled positions at a
common offset smaller than the period, so comparison is O(1) regardless of common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from sessionflow.llm.arrays import sliding_uint64_view

# A perfect difference set: every residue modulo the period is a difference of two members.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
BUCKET_SUFFIXES = 1 << 17

_PADDING = 2 * PERIOD
_COVERED = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT_TO_COVER = (_COVERED[:, None] & _COVERED[None]).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts any subset of the suffixes of ``text``, identified by their start offsets."""

    def __init__(self, text: np.ndarray) -> None:
        self._words = sliding_uint64_view(
            np.concatenate([text, np.zeros(_PADDING, np.uint8)])
        )
        self._sample_ranks = self._rank_sample(len(text))

    def buckets(
        self, suffixes: np.ndarray, max_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of at most ``max_size``."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max_size:
                yield self._sorted(bucket)
                continue
            sample = self._sorted(bucket[:: 1 + len(bucket) // 64])
            is_less = self._precede(bucket, sample[len(sample) // 2])
            stack += [bucket[~is_less], bucket[is_less]]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match.

        Both suffixes must be at least ``length`` bytes long.
        """
        pairs = np.arange(len(left))
        for depth in [*range(0, length - 8, 8), length - 8]:
            pairs = pairs[
                self._words[left[pairs] + depth] == self._words[right[pairs] + depth]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[pairs] = True
        return is_match

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first period of bytes, then quicksort all tied runs at once by sample rank."""
        order = self._by_first_period(bucket)
        rng = np.random.default_rng(0)
        while len(order.tied):
            starts, counts = np.unique(order.ranks[order.tied], return_counts=True)
            pivots = np.repeat(
                bucket[order.items[starts + rng.integers(counts)]], counts
            )
            order.refine(
                self._compare_by_sample(bucket[order.items[order.tied]], pivots)
            )
        return bucket[order.items]

    def _precede(self, suffixes: np.ndarray, pivot: int) -> np.ndarray:
        is_less = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, PERIOD, 8):
            keys = self._letters(suffixes[tied] + depth)
            pivot_key = self._letters(pivot + depth)
            is_less[tied] = keys < pivot_key
            tied = tied[keys == pivot_key]
        is_less[tied] = self._compare_by_sample(suffixes[tied], pivot) < 0
        return is_less

    def _compare_by_sample(
        self, left: np.ndarray, right: np.ndarray | int
    ) -> np.ndarray:
        """Compare suffix pairs that match for a full period, returning -1, 0 or 1 per pair."""
        shift = _SHIFT_TO_COVER[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._sample_ranks[periods * len(COVER) + _PLACE_IN_COVER[remainders]]

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Positions past the end get negative ranks."""
        positions = np.add.outer(np.arange(0, length + PERIOD, PERIOD), COVER).ravel()
        sample_size = np.searchsorted(positions, length)
        ranks = (sample_size - 1 - np.arange(len(positions))).astype(np.int32)
        order = self._by_first_period(positions[:sample_size])
        ranks[order.items] = order.ranks
        stride = len(COVER)
        while len(tied := order.tied):
            next_idx = order.items[tied] + stride
            order.refine(
                np.where(
                    next_idx < sample_size, ranks.take(next_idx, mode="clip"), -next_idx
                )
            )
            ranks[order.items[tied]] = order.ranks[tied]
            stride *= 2
        return ranks

    def _by_first_period(self, suffixes: np.ndarray) -> "_PartialOrder":
        order = _PartialOrder(len(suffixes))
        for depth in range(0, PERIOD, 8):
            order.refine(self._letters(suffixes[order.items[order.tied]] + depth))
        return order

    def _letters(self, positions: np.ndarray | int) -> np.ndarray:
        """Read eight bytes at each position as an integer that preserves lexicographic order."""
        return self._words[positions].byteswap()


class _PartialOrder:
    """Partially sorted item indices. Equal items share a rank; ``tied`` holds their positions."""

    def __init__(self, count: int) -> None:
        self.items = np.arange(count)
        self.ranks = np.zeros(count, np.int64)
        self.tied = np.arange(count)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of ties by ``keys``, which holds one key per tied position."""
        run_ids = self.ranks[self.tied]
        key_order = np.argsort(keys)
        permutation = key_order[
            np.sort(run_ids[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        ]
        keys = keys[permutation]
        is_run_start = np.ones(len(keys) + 1, bool)
        is_run_start[1:-1] = (keys[1:] != keys[:-1]) | (run_ids[1:] != run_ids[:-1])
        self.items[self.tied] = self.items[self.tied[permutation]]
        self.ranks[self.tied] = np.maximum.accumulate(self.tied * is_run_start[:-1])
        self.tied = self.tied[~(is_run_start[:-1] & is_run_start[1:])]
