"""NumPy helpers shared by the operators' tasks.

A *ragged* array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the finalizer multipliers and the increment (the 64-bit golden ratio).
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

EMPTY_COUNTS = np.empty(0, np.uint64), np.empty(0, np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def deterministic_random_uint64(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and runs."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_indices(
    offsets: np.ndarray, flat_indices: np.ndarray | None = None
) -> np.ndarray:
    """Map flat indices of a ragged array to row indices. Defaults to all elements."""
    if flat_indices is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, flat_indices, side="right") - 1


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row of a ragged array. Each sum is independent of adjacent rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``.

    Returns each chunk's source range index, start and length.
    """
    chunk_counts = -(-lengths // max_length)
    range_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    return (
        range_ids,
        starts[range_ids] + offsets,
        np.minimum(lengths[range_ids] - offsets, max_length),
    )


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def approx_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return mostly deduplicated 64-bit values, in arbitrary order, and the inverse indices.

    Sorting hashes with their index packed into the low bits is much faster than an ``argsort``.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    keys = (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64 & ~index_mask
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    grouped = values.take(order)
    is_run_start = run_start_mask(grouped)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return grouped[is_run_start], inverse


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit values and the inverse indices."""
    candidates, inverse = approx_unique(values)
    unique, candidate_inverse = np.unique(candidates, return_inverse=True)
    return unique, candidate_inverse.take(inverse)


def distinct_small_values(
    values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``distinct`` for values below ``2 ** value_bits``.

    Uses a single sort when each value and its index can be packed into 64 bits.
    """
    index_bits = 64 - value_bits
    if len(values) > 1 << index_bits:
        return np.unique(values, return_inverse=True)
    packed = values.view(np.uint64) << index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    packed >>= index_bits
    is_run_start = run_start_mask(packed)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return packed.compress(is_run_start).view(values.dtype), inverse


def shuffled_range(count: int) -> np.ndarray:
    """Return a permutation of ``range(count)``, ordered by ``deterministic_random_uint64``."""
    index_mask = np.uint64((1 << count.bit_length()) - 1)
    keys = deterministic_random_uint64(count) & ~index_mask | np.arange(
        count, dtype=np.uint64
    )
    keys.sort()
    return (keys & index_mask).view(np.int64)


def count_keys(
    chunks: Iterable[np.ndarray], max_keys: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count a stream of keys in bounded memory. A key may appear in multiple partial counts."""
    keys, counts = EMPTY_COUNTS
    for chunk in chunks:
        keys, counts = add_counts(keys, counts, chunk)
        if len(keys) >= max_keys:
            yield keys, counts
            keys, counts = EMPTY_COUNTS
    if len(keys):
        yield keys, counts


def add_counts(
    keys: np.ndarray, counts: np.ndarray, chunk: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts after merging in a chunk of keys. Mutates ``counts``."""
    chunk_keys, chunk_counts = np.unique(chunk, return_counts=True)
    if not len(keys):
        return chunk_keys.astype(keys.dtype, copy=False), chunk_counts
    indices = np.searchsorted(keys, chunk_keys)
    is_match = indices < len(keys)
    is_match[is_match] = keys[indices[is_match]] == chunk_keys[is_match]
    counts[indices[is_match]] += chunk_counts[is_match]
    return (
        np.insert(keys, indices[~is_match], chunk_keys[~is_match]),
        np.insert(counts, indices[~is_match], chunk_counts[~is_match]),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each ragged array row to bytes, which Spark transfers much faster than lists."""
    return [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array without nulls to a ragged array."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def from_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array without nulls to a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))
