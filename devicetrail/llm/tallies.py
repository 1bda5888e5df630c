"""Compact serialization and merging of key counts: sorted 64-bit keys and their counts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from devicetrail.llm import arrays

KeyCounts = tuple[np.ndarray, np.ndarray]

# Keep rows small, since Parquet is read in batches of thousands of rows.
_KEYS_PER_CHUNK = 4096
_SIZE_BYTES = 4
# These bits increase slowly across sorted keys, so they are delta-encoded.
_HIGH_BITS_MASK = np.uint64(0xFFFFFF << 40)


def compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, since Spark's default codecs do no entropy coding."""
    size_header = values.nbytes.to_bytes(_SIZE_BYTES)
    return size_header + pa.compress(values.tobytes(), "zstd", asbytes=True)


def decompress(data: bytes) -> np.ndarray:
    """Decompress the output of ``compress`` into a byte array."""
    size = int.from_bytes(data[:_SIZE_BYTES])
    return np.frombuffer(
        pa.decompress(data[_SIZE_BYTES:], size, "zstd", asbytes=True), np.uint8
    )


def serialize_counts(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Serialize key counts into independently readable chunks. Counts must be below ``2 ** 32``."""
    chunks = []
    for start in range(0, len(keys), _KEYS_PER_CHUNK):
        chunk = slice(start, start + _KEYS_PER_CHUNK)
        deltas = (
            np.diff(keys[chunk] & _HIGH_BITS_MASK, prepend=np.uint64(0))
            | keys[chunk] & ~_HIGH_BITS_MASK
        )
        columns = deltas, counts[chunk].astype(np.uint32)
        # Split into byte planes: bytes at the same position are similar and compress best together.
        planes = [
            column.view(np.uint8).reshape(len(column), -1).T.ravel()
            for column in columns
        ]
        chunks.append(compress(np.concatenate(planes)))
    return chunks


def from_piece(piece: bytes) -> KeyCounts:
    """Deserialize one chunk produced by ``serialize_counts``."""
    planes = decompress(piece).reshape(12, -1)
    deltas = np.stack(planes[:8], axis=1).view(np.uint64).ravel()
    counts = np.stack(planes[8:], axis=1).view(np.uint32).ravel()
    return (
        deltas & _HIGH_BITS_MASK
    ).cumsum() | deltas & ~_HIGH_BITS_MASK, counts.astype(np.int64)


def concat_counts(batches: Iterable[KeyCounts]) -> KeyCounts:
    """Concatenate one or more batches of key counts."""
    keys, counts = zip(*batches, strict=True)
    return np.concatenate(keys), np.concatenate(counts)


def merge_counts(
    batches: Iterable[KeyCounts], max_buffered_keys: int = 3 << 20
) -> Iterator[KeyCounts]:
    """Sum counts by key in bounded memory. A key may appear in several partial aggregates."""
    buffer, buffered_keys = [], 0

    def flush_buffer() -> KeyCounts:
        keys, counts = concat_counts(buffer)
        buffer.clear()
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
        counts = counts.take(order)
        run_ends = np.flatnonzero(np.roll(arrays.run_start_mask(keys), -1))
        return keys.take(run_ends), np.diff(
            counts.cumsum(out=counts).take(run_ends), prepend=0
        )

    for batch in batches:
        buffer.append(batch)
        buffered_keys += len(batch[0])
        if buffered_keys >= max_buffered_keys:
            yield flush_buffer()
            buffered_keys = 0
    if buffer:
        yield flush_buffer()
