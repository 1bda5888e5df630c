"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Only the suffixes in the *cover sample*, 9 of every 64, are ranked in advance. For any two suffixes,
a common shift of under 64 bytes moves both to sampled positions, so 64 bytes and two ranks
determine their order regardless of their common prefix length. This allows the suffix array to be
built one bucket at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np

from devicetrail.llm.arrays import sliding_uint64, mix64, run_start_mask

PERIOD = 64
# A minimal difference cover: every residue modulo 64 is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_RESIDUES = np.arange(PERIOD)
_IS_SAMPLED_AFTER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COMMON_SHIFT = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_SAMPLES_PER_SPLITTER = 16


class SuffixSorter:
    """Sorts and compares the suffixes of a byte string, identified by their start offsets."""

    def __init__(self, text: np.ndarray):
        self._eights = sliding_uint64(text, padding=3 * PERIOD)
        sample = (
            np.arange(0, len(text) + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = self._sort_by_prefix(sample)
        order = _sample_index(order)
        self._block_names = self._ranks = _ranks(order, is_group_start)
        # Prefix doubling within the sample: the suffix one period ahead is also sampled.
        # Past the end of the text, the shorter suffix sorts first.
        stride = len(DIFFERENCE_COVER)
        while not is_group_start.all():
            next_ranks = np.concatenate(
                [self._ranks[stride:], -np.arange(stride, dtype=np.int32)]
            )
            _refine_tied_groups(
                order,
                is_group_start,
                lambda tied, _, next_ranks=next_ranks: next_ranks[tied],
            )
            self._ranks = _ranks(order, is_group_start)
            stride *= 2

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given suffixes in buckets of about ``bucket_size``."""
        step = np.uint64(max(bucket_size // _SAMPLES_PER_SPLITTER, 1))
        sample = self.sort(suffixes[mix64(suffixes.astype(np.uint64)) % step == 0])
        splitters = sample[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER]
        chunks = np.array_split(suffixes, len(splitters) + 1)
        bucket_ids = np.concatenate(
            [self._buckets(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self.sort(suffixes[bucket_ids == bucket_id])

    def sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort distinct suffixes by their first ``PERIOD`` bytes, breaking ties by sample rank."""
        order, is_group_start = self._sort_by_prefix(suffixes)
        # The ranks to compare depend on the pair, so quicksort all tied groups at once.
        while not is_group_start.all():
            _refine_tied_groups(order, is_group_start, self._side_of_pivot)
        return order

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes shares its first ``length`` bytes (at least 8)."""
        num_blocks = max(length // PERIOD - 1, 0)
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        left_block = _sample_index(left + shift)
        right_block = _sample_index(right + shift)
        matches = np.arange(len(left))
        for block in range(num_blocks):
            block_names = self._block_names[block * len(DIFFERENCE_COVER) :]
            matches = matches[
                block_names[left_block[matches]] == block_names[right_block[matches]]
            ]
        head = range(0, min(PERIOD, length - 8), 8)
        tail = range(num_blocks * PERIOD, length - 8, 8)
        for depth in {*head, *tail, length - 8}:
            packed_bytes = self._eights[depth:]
            matches = matches[
                packed_bytes[left[matches]] == packed_bytes[right[matches]]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[matches] = True
        return is_match

    def _sort_by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._key(suffixes)
        key_order = np.argsort(keys)
        order = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        for depth in range(8, PERIOD, 8):
            _refine_tied_groups(
                order,
                is_group_start,
                lambda tied, _, depth=depth: self._key(tied + depth),
            )
        return order, is_group_start

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].byteswap()

    def _rank_gap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return (
            self._ranks[_sample_index(left + shift)]
            - self._ranks[_sample_index(right + shift)]
        )

    def _side_of_pivot(
        self, tied: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=len(tied))
        return np.sign(
            self._rank_gap(tied, np.repeat(tied[starts + sizes // 2], sizes))
        )

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        precedes = np.zeros(len(left), bool)
        tied = np.arange(len(left))
        for depth in range(0, PERIOD, 8):
            left_keys = self._key(left[tied] + depth)
            right_keys = self._key(right[tied] + depth)
            precedes[tied] = left_keys < right_keys
            tied = tied[left_keys == right_keys]
        precedes[tied] = self._rank_gap(left[tied], right[tied]) < 0
        return precedes

    def _buckets(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket index, the number of splitters that precede it.

        The first eight bytes usually suffice; ties are resolved by binary search.
        """
        keys = self._key(suffixes)
        splitter_keys = self._key(splitters)
        low, high = (
            np.searchsorted(splitter_keys, keys, side) for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_after = self._precedes(splitters[mid], suffixes[unresolved])
            low[unresolved[is_after]], high[unresolved[~is_after]] = (
                mid[is_after] + 1,
                mid[~is_after],
            )
        return low.astype(np.int32)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def _ranks(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_group_start)
    return ranks


def _refine_tied_groups(
    order: np.ndarray,
    is_group_start: np.ndarray,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Sort each tied group by ``key_fn``, updating ``order`` and ``is_group_start`` in place."""
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    if not len(tied):
        return
    is_tied_start = is_group_start[tied]
    keys = key_fn(order[tied], is_tied_start)
    groups = np.cumsum(is_tied_start)
    # In repetitive text most groups stay tied and need no sorting.
    group_has_split = np.zeros(groups[-1] + 1, bool)
    group_has_split[groups[run_start_mask(keys) & ~is_tied_start]] = True
    needs_sort = group_has_split[groups]
    tied = tied[needs_sort]
    keys = keys[needs_sort]
    groups = groups[needs_sort]
    key_order = np.argsort(keys)
    group_key_order = key_order[
        np.sort(groups[key_order] << 32 | np.arange(len(tied))) & 0xFFFFFFFF
    ]
    order[tied] = order[tied[group_key_order]]
    is_group_start[tied] |= run_start_mask(keys[group_key_order])
