"""Hashed-context bit predictors: counts of 0 and 1 bits following each context in a corpus.

Each document is normalized to single-space-separated words followed by an end-of-text byte. Each
byte is encoded as a 64-bit *event*: from low to high, the byte itself, the previous four bytes, and
a hash of the current word prefix. A predictor's context is a bit mask applied to the event.

Counts for all contexts are stored, hash-partitioned into regions. Every task receives a hash table
of the frequent contexts, where a bucket holds the 15 bit states of one nibble in one context. Each
block of texts fetches any missing states from their regions, so table size does not affect results.
Repeated events are also counted, so that frequent events only need to be predicted once.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from devicetrail.llm import arrays, tallies
from devicetrail.llm.blocks import map_groups
from devicetrail.llm.corpus import Columns, map_text_partitions, rebatch_by_size
from devicetrail.llm.tables import store
from devicetrail.llm.words import WHITESPACE

# Contexts: the previous one, two, three and four bytes, and the current word prefix.
CONTEXT_MASKS = np.array(
    [0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00, 0xFFFFFF000000FF00], np.uint64
)
# This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF
BUCKET_SIZE = 16

# A state packs two one-byte quantized counts: exact up to 64, then growing by 12.5% per code.
EXACT_COUNT_LIMIT = 64
CODE_TO_COUNT = np.concatenate(
    [np.arange(EXACT_COUNT_LIMIT), EXACT_COUNT_LIMIT * 1.125 ** np.arange(192)]
)

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = bytes(
    _SPACE if chr(b) in WHITESPACE else b for b in range(256)
).lower()
_HISTORY_BYTES = 4
_LETTER_HASHES = arrays.deterministic_random_uint64(32 * 256).astype(np.uint32)
_CODE_BOUNDS = (CODE_TO_COUNT[1:] + CODE_TO_COUNT[:-1]) / 2
_SMALL_COUNT_CODES = _CODE_BOUNDS.searchsorted(np.arange(1 << 12))
_PREDICTOR_IDS = np.arange(len(CONTEXT_MASKS), dtype=np.uint64)
*_NESTED, _WORD = _PREDICTOR_IDS
_CONTEXT_BITS, _REGION_BITS = 35, 9
_KEY_BITS = _CONTEXT_BITS + 8
_REGIONS = 1 << _REGION_BITS
_CONTEXT_HASH_MULTIPLIER = (arrays.GOLDEN_RATIO_64 >> (64 - _CONTEXT_BITS) | 1) << (
    64 - _CONTEXT_BITS
)
_REGION_STARTS = np.arange(_REGIONS + 1) << (_KEY_BITS - _REGION_BITS)
# Only a key's low bytes are serialized; its region implies the rest.
_BYTES_IN_REGION = 5
_INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))
# For each nibble, the indices of its four bit states within a bucket.
_BIT_TREE_NODES = (np.arange(BUCKET_SIZE)[:, None] | BUCKET_SIZE) >> np.arange(4, 0, -1)
_BUCKET_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = "region int, first long, keys binary, counts binary"
_KEYS_PER_ROW = 256
# Batch sizes chosen to fit in the CPU cache.
_KEYS_PER_PROBE = 1 << 13
_BYTES_PER_STEP = 1 << 17
_BLOCKS_PER_SHARE = 1024


class StateTable(NamedTuple):
    """Hash table of bit states, with a check value identifying each bucket's context.

    When set, ``fetched`` holds the states of the keys missing for a given set of events, in order.
    """

    states: np.ndarray
    checks: np.ndarray
    fetched: np.ndarray | None = None


class ContextCounts(NamedTuple):
    """The ``keys`` and ``counts`` of all contexts and of repeated events, by ``region``."""

    contexts: DataFrame
    events: DataFrame


def extract_byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events of each text as a ragged array of values and offsets."""
    max_events = (pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts)
    events = np.empty(max_events, np.uint64)
    ends = [np.zeros(1, np.int64)]
    for batch in rebatch_by_size([pa.record_batch({"text": texts})], _BYTES_PER_STEP):
        (batch_events, offsets), start = _events(batch["text"]), ends[-1][-1]
        events[start : start + len(batch_events)] = batch_events
        ends.append(start + offsets[1:])
    return events[: ends[-1][-1]], np.concatenate(ends)


def _events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_string_array(texts)
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    data = np.insert(data, offsets[1:], END_OF_TEXT)
    offsets = offsets + np.arange(len(offsets))
    data, offsets = _drop_bytes(
        data, offsets, np.roll((data == _SPACE) | (data == END_OF_TEXT), 1)
    )
    data, offsets = _drop_bytes(data, offsets, np.roll(data == END_OF_TEXT, -1))

    # A big-endian sliding window puts the preceding bytes in the higher-order positions.
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    history_mask = (256 << 8 * _HISTORY_BYTES) - 1
    events = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    events &= history_mask
    events |= (_word_hashes(data) >> 8).astype(np.uint64) << history_mask.bit_length()
    # Pad the history before the start of a text with end-of-text bytes (all bits set).
    for prefix_len in range(1, _HISTORY_BYTES + 1):
        positions = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        events[positions] |= history_mask >> 8 * prefix_len << 8 * prefix_len
    return events, offsets


def _drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_if_space: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    dropped = np.flatnonzero(drop_if_space & (data == _SPACE))
    return np.delete(data, dropped), offsets - np.searchsorted(dropped, offsets)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the word prefix before each byte by summing a random code per (position, byte) pair."""
    starts = np.flatnonzero(np.roll((data == _SPACE) | (data == END_OF_TEXT), 1))
    lengths = np.diff(starts, append=len(data))
    positions = (
        np.arange(len(data), dtype=np.uint16) - starts.astype(np.uint16).repeat(lengths)
    ) & 31
    codes = _LETTER_HASHES.take(positions << 8 | data, mode="wrap")
    prefix_sums = np.cumsum(codes, dtype=np.uint32) - codes
    return prefix_sums - np.repeat(prefix_sums[starts], lengths)


def _count_text_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tallies.KeyCounts]:
    return arrays.count_keys(extract_byte_events(batch["text"])[0] for batch in batches)


def count_contexts(
    texts: DataFrame,
    fan_in: int = 64,
    read: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tallies.KeyCounts]
    ] = _count_text_events,
) -> ContextCounts:
    """Count every byte of the texts in every context.

    Each task calls ``read`` to turn its partition's ``text`` column into event counts. The partial
    counts are then tree-aggregated by region, so no group receives the output of more than
    ``fan_in`` tasks.
    """

    def merge_group(parts: pa.Table) -> pa.Table:
        binary_columns = ([values.tobytes()] for values in _merge_partial_counts(parts))
        return pa.table(
            [parts["region"][:1], *binary_columns, parts["part"][:1]],
            parts.column_names,
        )

    schema = "region int, keys binary, counts binary"
    partition_id = spark_partition_id()
    counts = map_text_partitions(
        texts, lambda batches: _compute_partial_counts(read(batches)), schema
    )
    counts = counts.withColumn("part", partition_id)
    max_partition_id = (
        texts.select(partition_id.alias("part")).agg(F.max("part")).first()[0] or 0
    )
    while max_partition_id := max_partition_id // fan_in:
        regrouped = counts.withColumn("part", expr(f"int(part div {fan_in})"))
        counts = regrouped.groupBy("region", "part").applyInArrow(
            merge_group, f"{schema}, part int"
        )
    totals = store(map_groups([counts], ["region"], _sum_region, _COUNTS_SCHEMA))
    return ContextCounts(
        totals.filter(col("region") < _REGIONS),
        totals.filter(col("region") >= _REGIONS),
    )


def event_slots(events: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return each event's index in a hash table of ``2 ** slot_bits`` slots."""
    return (events * arrays.GOLDEN_RATIO_64 >> (64 - slot_bits)).view(np.int64)


def choose_slot_bits(counts: ContextCounts, max_bits: int) -> int:
    """Return the ``slot_bits`` needed to fit the repeated events, capped at ``max_bits``."""
    num_events = (
        counts.events.agg(expr("sum(octet_length(keys)) div 8")).first()[0] or 0
    )
    return min(max(num_events.bit_length(), _REGION_BITS), max_bits)


def find_frequent_events(counts: ContextCounts, slot_bits: int) -> DataFrame:
    """Return the most frequent event in each slot, packed into ``events`` by ``region``."""

    def select_most_frequent(parts: pa.Table) -> Iterator[Columns]:
        keys, frequencies = _unpack_counts(parts)
        events = keys.view(np.uint64) * _INVERSE_HASH_MULTIPLIER
        slots = event_slots(events, slot_bits)
        order = np.lexsort((-frequencies, slots))
        yield [parts["region"][0]], [
            events[order[arrays.run_start_mask(slots[order])]].tobytes()
        ]

    return map_groups(
        [counts.events], ["region"], select_most_frequent, "region int, events binary"
    )


def build_state_table(counts: ContextCounts, bucket_bits: int) -> StateTable:
    """Build a table of ``2 ** bucket_bits`` buckets, keeping the most frequent context in each."""

    def build_region(parts: pa.Table) -> Iterator[Columns]:
        states, checks = _compute_region_states(*_unpack_counts(parts), bucket_bits)
        yield [parts["region"][0]], [states.tobytes()], [checks.tobytes()]

    schema = "region int, states binary, checks binary"
    checks = np.zeros((_REGIONS, 1 << (bucket_bits - _REGION_BITS)), np.uint32)
    states = np.zeros((len(checks), checks.shape[1] * BUCKET_SIZE), np.uint16)
    for row in map_groups(
        [counts.contexts], ["region"], build_region, schema
    ).collect():
        states[row.region] = np.frombuffer(row.states, np.uint16)
        checks[row.region] = np.frombuffer(row.checks, np.uint32)
    return StateTable(states.ravel(), checks.ravel())


def fetch_states(
    blocks: DataFrame,
    block_count: int,
    counts: ContextCounts,
    get_keys: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Fetch the ``states`` of the sorted keys from ``get_keys``, by ``block`` and ``region``."""

    def build_requests(rows: pa.Table) -> Iterator[Columns]:
        keys = get_keys(rows)
        offsets = np.searchsorted(keys, _REGION_STARTS)
        regions = np.flatnonzero(np.diff(offsets))
        truncated_keys = keys.view(np.uint8).reshape(-1, 8)[:, :_BYTES_IN_REGION]
        payloads = [
            truncated_keys[offsets[i] : offsets[i + 1]].tobytes() for i in regions
        ]
        yield pa.repeat(rows["block"][0], len(regions)), regions, payloads

    def resolve_requests(requests: pa.Table, parts: pa.Table) -> Iterator[Columns]:
        if len(requests):
            requested_keys = arrays.sliding_uint64(
                _concat_binaries(requests["keys"], np.uint8)
            )[::_BYTES_IN_REGION]
            requested_keys = requested_keys.view(np.int64) & _REGION_STARTS[1] - 1
            requested_keys |= _REGION_STARTS[requests["region"][0].as_py()]
            keys, inverse = arrays.distinct_small_values(requested_keys, _KEY_BITS)
            states = _compute_key_states(*_unpack_counts(parts), keys).take(
                inverse, axis=0
            )
            ends = np.cumsum(
                pc.binary_length(requests["keys"]).to_numpy() // _BYTES_IN_REGION
            )
            payloads = [
                tallies.compress(chunk) for chunk in np.split(states, ends[:-1])
            ]
            yield requests["block"].to_numpy(), requests["region"].to_numpy(), payloads

    # Shard each region's requests by block range so group size does not grow with the block count.
    requests = map_groups(
        [blocks], ["block"], build_requests, "block long, region int, keys binary"
    )
    max_shard = (block_count - 1) // _BLOCKS_PER_SHARE
    cogroup_inputs = [
        requests.selectExpr("*", f"block div {_BLOCKS_PER_SHARE} AS share"),
        counts.contexts.selectExpr(
            "*", f"explode(sequence(0L, {max_shard}L)) AS share"
        ),
    ]
    return map_groups(
        cogroup_inputs,
        ["region", "share"],
        resolve_requests,
        "block long, region int, states binary",
    )


def find_missing_keys(table: StateTable, events: np.ndarray) -> np.ndarray:
    """Return the events' sorted (context, byte) keys that have a state missing from the table."""
    keys = [_build_context_keys(events, _WORD)]
    masked_events = events
    for predictor in reversed(_NESTED):
        masked_events = _sorted_unique(
            masked_events & (CONTEXT_MASKS[predictor] | 0xFF)
        )
        keys.append(_build_context_keys(masked_events, predictor))
    keys = _sorted_unique(np.concatenate(keys))
    is_complete = np.ones(len(keys), bool)
    for batch_slice, _, _, _, is_hit in _probe_buckets(table, keys):
        is_complete[batch_slice] &= is_hit
    return keys.compress(~is_complete)


def with_fetched_states(table: StateTable, fetched: pa.Table) -> StateTable:
    """Attach ``fetch_states`` rows. The result is only valid for the events they were fetched for."""
    payloads = fetched.sort_by("region")["states"].to_pylist()
    states = np.frombuffer(b"".join(map(tallies.decompress, payloads)), np.uint16)
    return table._replace(fetched=states.reshape(-1, 8))


def lookup_shared_states(
    table: StateTable, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows of eight states, their observed bits, and row indices by predictor and event.

    Events with the same context and byte share a row. States missing from the table are 0.
    """
    keys, indices = _distinct_keys(events)
    states = np.zeros((len(keys), 8), np.uint16)
    is_complete = np.ones(len(keys), bool)
    # Use wider views to copy all the states of a nibble or byte as a single value.
    for batch_slice, nibble_index, bucket_starts, nibbles, is_hit in _probe_buckets(
        table, keys
    ):
        is_complete[batch_slice] &= is_hit
        hits = np.flatnonzero(is_hit)
        nodes = _BIT_TREE_NODES.take(
            nibbles.take(hits), axis=0
        ).ravel() + bucket_starts.take(hits).repeat(4)
        states.view(np.uint64)[batch_slice, nibble_index][hits] = table.states.take(
            nodes
        ).view(np.uint64)
    if table.fetched is not None:
        states.view("V16").put(np.flatnonzero(~is_complete), table.fetched.view("V16"))
    return states, np.unpackbits(keys.astype(np.uint8)).reshape(-1, 8), indices


def lookup_bit_states(
    table: StateTable, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the states by predictor, bit and event (0 if missing), and the observed bits."""
    states, bits, indices = lookup_shared_states(table, events)
    return states[indices].swapaxes(1, 2), bits[indices[0]].T


def _probe_buckets(
    table: StateTable, keys: np.ndarray
) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slice, nibble index, bucket starts, nibbles, hit mask) per key batch and nibble.

    Sorted keys access the table sequentially by region.
    """
    bucket_bits = len(table.checks).bit_length() - 1
    for start in range(0, len(keys), _KEYS_PER_PROBE):
        batch_slice = slice(start, start + _KEYS_PER_PROBE)
        probes = _halves(
            keys[batch_slice] >> 8, keys[batch_slice].astype(np.uint8), bucket_bits
        )
        for nibble_index, (buckets, checks, nibbles) in enumerate(probes):
            yield batch_slice, nibble_index, buckets * BUCKET_SIZE, nibbles, table.checks.take(
                buckets
            ) == checks


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values. Sorts the input array in place."""
    values.sort()
    return values.compress(arrays.run_start_mask(values))


def _distinct_keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (context, byte) keys and their indices by predictor and event.

    Byte contexts are nested, so each is derived from the deduplicated values of the next longer one.
    """
    keys = [_build_context_keys(events, _WORD)]
    inverses = []
    masked_events = events
    for predictor in reversed(_NESTED):
        mask = CONTEXT_MASKS[predictor] | 0xFF
        masked_events, inverse = arrays.distinct_small_values(
            masked_events & mask, int(mask).bit_length()
        )
        keys.insert(0, _build_context_keys(masked_events, predictor))
        inverses.insert(0, inverse.astype(np.intp))
    distinct, ranks = arrays.distinct_small_values(np.concatenate(keys), _KEY_BITS)

    indices = np.empty((len(_PREDICTOR_IDS), len(events)), np.int32)
    for predictor, key_indices in enumerate(
        np.split(ranks, np.cumsum([len(group) for group in keys[:-1]]))
    ):
        for inverse in inverses[predictor:]:
            key_indices = key_indices.take(inverse)
        indices[predictor] = key_indices
    return distinct, indices


def _build_context_keys(events: np.ndarray, predictor: np.uint64) -> np.ndarray:
    """Build keys from a bijective hash of the predictor and 32-bit context, followed by the byte."""
    keys = np.empty(len(events), np.uint64)
    for start in range(0, len(events), _KEYS_PER_PROBE):
        batch_slice = slice(start, start + _KEYS_PER_PROBE)
        masked = events[batch_slice] & CONTEXT_MASKS[predictor]
        packed = (masked >> 8 | masked >> 40 << 8) & 0xFFFFFFFF | predictor << 32
        keys[batch_slice] = (
            packed * _CONTEXT_HASH_MULTIPLIER >> (64 - _CONTEXT_BITS) << 8
            | events[batch_slice] & 0xFF
        )
    return keys.view(np.int64)


def _halves(
    contexts: np.ndarray, byte: np.ndarray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bucket, check and value of each nibble. Both buckets are in the context's region.

    Check values are nonzero and unique within a region.
    """
    local_bits = bucket_bits - _REGION_BITS
    region_starts = (
        contexts.view(np.int64) >> (_CONTEXT_BITS - _REGION_BITS) << local_bits
    )
    high = byte >> 4
    low = byte & 15
    prefixes = contexts.astype(np.uint32) << 5
    for checks, nibbles in ((prefixes | 1, high), (prefixes | high + 2, low)):
        yield region_starts | checks * _BUCKET_HASH_MULTIPLIER >> (
            32 - local_bits
        ), checks, nibbles


def _compute_partial_counts(
    event_counts: Iterable[tallies.KeyCounts],
) -> Iterator[Columns]:
    """Yield partial counts by (context, byte) key, one row per region.

    Counts of repeated events follow, keyed by event hash, with region ids offset by ``_REGIONS``.
    """
    regions = np.arange(_REGIONS)
    for events, counts in event_counts:
        keys, indices = _distinct_keys(events)
        sums = np.zeros(len(keys), np.int64)
        for key_indices in indices:
            np.add.at(sums, key_indices, counts)
        offsets = np.searchsorted(keys, _REGION_STARTS)
        yield regions, *(arrays.to_binaries(values, offsets) for values in (keys, sums))

        repeated = np.flatnonzero(counts > 1)
        event_regions = event_slots(events[repeated], _REGION_BITS).astype(np.uint16)
        repeated = repeated[np.argsort(event_regions, kind="stable")]
        keys, sums = (events[repeated] * arrays.GOLDEN_RATIO_64).view(np.int64), counts[
            repeated
        ]
        offsets = arrays.lengths_to_offsets(
            np.bincount(event_regions, minlength=_REGIONS)
        )
        yield regions + _REGIONS, *(
            arrays.to_binaries(values, offsets) for values in (keys, sums)
        )


def _merge_partial_counts(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return next(
        tallies.merge_counts(
            [
                tuple(
                    _concat_binaries(parts[name], np.int64)
                    for name in ("keys", "counts")
                )
            ]
        )
    )


def _sum_region(parts: pa.Table) -> Iterator[Columns]:
    """Yield a region's totals in small rows, since Parquet is read thousands of rows at a time."""
    keys, counts = _merge_partial_counts(parts)
    starts = np.arange(0, len(keys), _KEYS_PER_ROW)
    binary_columns = (
        [values[i : i + _KEYS_PER_ROW].tobytes() for i in starts]
        for values in (keys, counts)
    )
    yield pa.repeat(parts["region"][0], len(starts)), starts, *binary_columns


def _unpack_counts(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = parts.sort_by("first")
    return _concat_binaries(parts["keys"], np.int64), _concat_binaries(
        parts["counts"], np.int64
    )


def _concat_binaries(binaries: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binaries.to_pylist()), dtype)


def _encode_state(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    return _quantize_counts(one_counts) << 8 | _quantize_counts(zero_counts)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    codes = _SMALL_COUNT_CODES.take(counts.astype(np.intp, copy=False), mode="clip")
    is_large = counts >= len(_SMALL_COUNT_CODES)
    codes[is_large] = _CODE_BOUNDS.searchsorted(counts[is_large])
    return codes


def _compute_key_states(
    keys: np.ndarray, counts: np.ndarray, requested_keys: np.ndarray
) -> np.ndarray:
    """Compute the eight states of each requested key, bisecting the key range at each bit."""
    prefix_sums = arrays.lengths_to_offsets(counts)
    states = np.empty((len(requested_keys), 8), np.uint16)
    low, high = (
        prefix_sums[keys.searchsorted((requested_keys >> 8) + i << 8)] for i in (0, 1)
    )
    for bit, shift in enumerate(range(7, -1, -1)):
        middle = prefix_sums[keys.searchsorted((requested_keys >> shift | 1) << shift)]
        states[:, bit] = _encode_state(middle - low, high - middle)
        is_one = requested_keys >> shift & 1
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return states


def _compute_region_states(
    keys: np.ndarray, counts: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    num_buckets = 1 << (bucket_bits - _REGION_BITS)
    probes = _halves(keys >> 8, keys.astype(np.uint8), bucket_bits)
    buckets, checks, nibbles = map(np.concatenate, zip(*probes, strict=True))
    buckets = buckets % num_buckets
    counts = np.tile(counts, 2)

    candidates, inverse = np.unique(buckets << 32 | checks, return_inverse=True)
    candidates = candidates[
        np.lexsort((-np.bincount(inverse, counts), candidates >> 32))
    ]
    most_frequent = candidates[arrays.run_start_mask(candidates >> 32)]
    states = np.zeros((num_buckets, BUCKET_SIZE), np.uint16)
    bucket_checks = np.zeros(num_buckets, np.uint32)
    bucket_checks[most_frequent >> 32] = most_frequent & 0xFFFFFFFF

    is_hit = bucket_checks[buckets] == checks
    sums = np.bincount(
        buckets * BUCKET_SIZE + nibbles, counts * is_hit, num_buckets * BUCKET_SIZE
    )
    for num_nodes in (8, 4, 2, 1):
        sums = sums.reshape(num_buckets, num_nodes, 2)
        states[:, num_nodes : 2 * num_nodes] = _encode_state(sums[..., 0], sums[..., 1])
        sums = sums.sum(axis=2)
    return states, bucket_checks
