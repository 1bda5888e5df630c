"""A bit-level language model based on logistic context mixing.

Each bit predictor converts its counts to log-odds. A mixer computes their weighted sum, using a
weight set selected by a *gate* based on the confidence of the longest contexts. An adaptive
probability map (APM) then refines the sum (Mahoney, 2005). The mixer and APM are trained online
with mini-batch gradient steps. Scoring never updates the model, so rows are scored independently.

Identical events have the same code length at any position. Scoring therefore precomputes and
broadcasts the code lengths of frequent events, and only shuffles the rest to fetch their states.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, posexplode

from devicetrail.llm import arrays, tallies
from devicetrail.llm.bit_predictors import (
    CONTEXT_MASKS,
    CODE_TO_COUNT,
    EXACT_COUNT_LIMIT,
    ContextCounts,
    StateTable,
    build_state_table,
    extract_byte_events,
    with_fetched_states,
    count_contexts,
    event_slots,
    fetch_states,
    choose_slot_bits,
    find_frequent_events,
    find_missing_keys,
    lookup_shared_states,
)
from devicetrail.llm.blocks import assign_blocks, map_groups
from devicetrail.llm.corpus import Columns, map_texts, select_texts
from devicetrail.llm.tables import store, stored, stored_meanwhile
from devicetrail.plans.layout import MEBIBYTE

# Log-odds and confidence level by state. The level increases at each of these total counts.
_CONFIDENCE_THRESHOLDS = (1, 2, 4, 8, 32, 256)
_LOG_ODDS = (
    np.log((CODE_TO_COUNT[:, None] + 0.3) / (CODE_TO_COUNT + 0.3)).astype("f4").ravel()
)
_CONFIDENCE = np.digitize(
    CODE_TO_COUNT[:, None] + CODE_TO_COUNT, _CONFIDENCE_THRESHOLDS
).astype("u1")
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = 8 * _NUM_CONFIDENCE_LEVELS**2

# The APM has one correction per gate and unit-width log-odds bin.
_MAX_LOG_ODDS = 12
_PROBABILITY_MAP_SIZE = 2 * _MAX_LOG_ODDS + 1

_BLOCK_BYTES = 3 * MEBIBYTE
_MIN_TRAINING_SAMPLES = 100_000
_EVENTS_PER_UPDATE = 512
_EVENTS_PER_SCORING = 4096
_LEARNING_RATE = 0.04
# The size of the frequent-event cache does not affect predictions.
_SLOT = np.dtype([("event", np.uint64), ("length", np.float64)])
_MOST_SLOT_BITS = 21
_BYTES_PER_LOOKUP = 1 << 17

_BlockStep = Callable[[pa.Table, pa.Table], Iterator[Columns]]


class MixerInputs(NamedTuple):
    """Log-odds indexed by predictor, event and bit, with the gates and observed bits."""

    inputs: np.ndarray
    gates: np.ndarray
    bits: np.ndarray


class Prediction(NamedTuple):
    """Each bit's APM cell index and its log-odds before and after refinement."""

    cells: np.ndarray
    mixed: np.ndarray
    refined: np.ndarray


class Mixer(NamedTuple):
    """Mixing weights indexed by predictor and gate, and the APM corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Self:
        num_predictors = len(CONTEXT_MASKS)
        weights = np.full((num_predictors, _NUM_GATES), 1 / num_predictors, np.float32)
        return cls(weights, np.zeros(_NUM_GATES * _PROBABILITY_MAP_SIZE, np.float32))

    @classmethod
    def of(cls, params: np.ndarray) -> Self:
        """Create a mixer as a view of ``params``: the weights followed by the corrections."""
        weights, corrections = np.split(params, [len(CONTEXT_MASKS) * _NUM_GATES])
        return cls(weights.reshape(-1, _NUM_GATES), corrections)

    def values(self) -> np.ndarray:
        """Return a flat array of the weights followed by the corrections."""
        return np.concatenate([field.ravel() for field in self])

    def predict(self, inputs: np.ndarray, gates: np.ndarray) -> Prediction:
        """Mix the predictors' log-odds with the weights of each bit's gate, and refine the sum."""
        mixed = (self.weights.take(gates, axis=1, mode="wrap") * inputs).sum(axis=0)
        clipped = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        cells = gates * _PROBABILITY_MAP_SIZE + (clipped + _MAX_LOG_ODDS).astype(
            np.intp
        )
        return Prediction(
            cells, clipped, clipped + self.corrections.take(cells, mode="wrap")
        )

    def code_lengths(self, table: StateTable, events: np.ndarray) -> np.ndarray:
        """Return each event's negative log-likelihood in nats."""
        lengths = np.empty(len(events), np.float32)
        for batch_slice, batch in _iter_mixer_inputs(
            *lookup_shared_states(table, events), _EVENTS_PER_SCORING
        ):
            refined = self.predict(batch.inputs, batch.gates).refined
            error_log_odds = refined * (1 - 2 * batch.bits.view(np.int8))
            lengths[batch_slice] = sum(np.log1p(np.exp(error_log_odds)).T)
        return lengths


@dataclass(frozen=True)
class ContextModel:
    """Counts for all contexts, a broadcast table of the frequent contexts, and the mixer."""

    counts: ContextCounts
    table: Broadcast
    mixer: Mixer


def fit_context_model(documents: DataFrame, bucket_bits: int = 20) -> ContextModel:
    """Fit the predictors and then the mixer, both on every byte of the documents.

    The broadcast table has ``2 ** bucket_bits`` buckets of 36 bytes; a smaller table only means
    more states are fetched. One mixer is trained online per block, and the mixers are averaged,
    weighted by byte count. Empty input gives a model that scores 8 bits per byte.
    """
    if not 10 <= bucket_bits <= 24:
        raise ValueError("bucket_bits must be from 10 to 24")
    blocks, block_count = assign_blocks(select_texts(documents), _BLOCK_BYTES)
    event_counts = map_groups(
        [blocks], ["block"], _count_block_events, "block long, piece int, tally binary"
    )
    with stored_meanwhile(event_counts) as pieces:
        counts = count_contexts(
            pieces.select(col("tally").alias("text")), read=_merge_partial_counts
        )
        table = pieces.sparkSession.sparkContext.broadcast(
            build_state_table(counts, bucket_bits)
        )
        param_rows = sorted(
            _train_averaged_mixer(pieces, block_count, counts, table).collect()
        )
    if not param_rows:
        return ContextModel(counts, table, Mixer.untrained())
    params = np.array([value for _, value in param_rows], np.float32)
    return ContextModel(counts, table, Mixer.of(params))


@stored
def score_texts(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Score full texts, returning ``doc_id``, ``score`` (log10 probability) and ``bits_per_byte``.

    Both metrics include the end-of-text byte, so null and empty texts are scored too. Texts that
    differ only in whitespace or ASCII case get the same score. Rows with a null id are dropped,
    duplicate rows count as one document, and other columns are ignored. Empty input produces an
    empty result.
    """
    table, mixer = model.table, model.mixer
    broadcast_cache = documents.sparkSession.sparkContext.broadcast(
        _compute_frequent_code_lengths(model)
    )

    def score_cached_events(batch: pa.RecordBatch) -> Columns:
        (events, offsets), slots = (
            extract_byte_events(batch["text"]),
            broadcast_cache.value,
        )
        entries = slots.take(event_slots(events, len(slots).bit_length() - 1))
        misses = np.flatnonzero(entries["event"] != events)
        lengths = entries["length"]
        lengths[misses] = 0
        uncached_events = arrays.to_binaries(
            events.take(misses), misses.searchsorted(offsets)
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            arrays.row_sums(lengths, offsets),
            uncached_events,
        )

    def add_uncached_scores(rows: pa.Table, fetched: pa.Table) -> Iterator[Columns]:
        events, offsets = _unpack_events(rows)
        lengths = mixer.code_lengths(with_fetched_states(table.value, fetched), events)
        nats = rows["nats"].to_numpy() + arrays.row_sums(lengths, offsets)
        bits_per_byte = nats / np.log(2) / rows["bytes"].to_numpy()
        yield rows["doc_id"].to_numpy(), -nats / np.log(10), bits_per_byte

    schema = "doc_id long, bytes long, nats double, events binary"
    partial_scores = store(
        map_texts(
            select_texts(documents), score_cached_events, schema, _BYTES_PER_LOOKUP
        )
    )
    broadcast_cache.destroy()
    return _map_events(
        partial_scores,
        model,
        add_uncached_scores,
        "doc_id long, score double, bits_per_byte double",
    )


def _compute_frequent_code_lengths(model: ContextModel) -> np.ndarray:
    """Build a cache holding each slot's most frequent training event and its code length."""
    table, mixer = model.table, model.mixer

    def compute_code_lengths(rows: pa.Table, fetched: pa.Table) -> Iterator[Columns]:
        events, offsets = _unpack_events(rows)
        lengths = mixer.code_lengths(with_fetched_states(table.value, fetched), events)
        yield [
            [chunk.tobytes() for chunk in np.split(values, offsets[1:-1])]
            for values in (events, lengths)
        ]

    slot_bits = choose_slot_bits(model.counts, _MOST_SLOT_BITS)
    slots = np.zeros(1 << slot_bits, _SLOT)
    # An empty slot holds an event that hashes to a different slot, so it never matches a lookup.
    slots["event"][0] = 1
    frequent_events = store(
        find_frequent_events(model.counts, slot_bits).toDF("doc_id", "events")
    )
    for row in _map_events(
        frequent_events, model, compute_code_lengths, "events binary, lengths binary"
    ).collect():
        events = np.frombuffer(row.events, np.uint64)
        slot_indices = event_slots(events, slot_bits)
        slots["event"][slot_indices] = events
        slots["length"][slot_indices] = np.frombuffer(row.lengths, np.float32)
    return slots


def _map_events(
    rows: DataFrame, model: ContextModel, func: _BlockStep, schema: str
) -> DataFrame:
    """Run ``_map_blocks`` on rows with a packed ``events`` column and a few numeric columns."""
    blocks = assign_blocks(rows, _BLOCK_BYTES, octet_length("events") + 32)
    return _map_blocks(*blocks, _unpack_events, model.counts, model.table, func, schema)


def _map_blocks(
    blocks: DataFrame,
    count: int,
    read: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    counts: ContextCounts,
    table: Broadcast,
    func: _BlockStep,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, fetching missing states for the events returned by ``read``."""
    fetched = fetch_states(
        blocks,
        count,
        counts,
        lambda rows: find_missing_keys(table.value, read(rows)[0]),
    )
    return map_groups([blocks, fetched], ["block"], func, schema)


def _unpack_events(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_string_array(rows["events"].combine_chunks())
    return data.view(np.uint64), offsets // 8


def _count_block_events(rows: pa.Table) -> Iterator[Columns]:
    """Yield a block's event counts, which are sufficient for context counting and training."""
    events, _ = extract_byte_events(rows["text"].combine_chunks())
    events.sort()
    run_starts = np.flatnonzero(arrays.run_start_mask(events))
    pieces = tallies.serialize_counts(
        events[run_starts], np.diff(run_starts, append=len(events))
    )
    yield pa.repeat(rows["block"][0], len(pieces)), np.arange(len(pieces)), pieces


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tallies.KeyCounts]:
    pieces = (piece for batch in batches for piece in batch["text"].to_pylist())
    return tallies.merge_counts(map(tallies.from_piece, pieces))


def _load_event_counts(rows: pa.Table) -> tallies.KeyCounts:
    return tallies.concat_counts(
        map(tallies.from_piece, rows.sort_by("piece")["tally"].to_pylist())
    )


@stored
def _train_averaged_mixer(
    pieces: DataFrame, blocks: int, counts: ContextCounts, table: Broadcast
) -> DataFrame:
    """Train a mixer per block and return the weighted mean ``value`` by parameter index ``place``."""

    def train_block(rows: pa.Table, fetched: pa.Table) -> Iterator[Columns]:
        events, frequencies = _load_event_counts(rows)
        mixer = _learn_online(
            with_fetched_states(table.value, fetched),
            *_build_training_samples(events, frequencies),
        )
        yield [frequencies.sum()], [mixer.values()]

    return (
        _map_blocks(
            pieces,
            blocks,
            _load_event_counts,
            counts,
            table,
            train_block,
            "bytes long, mixer array<float>",
        )
        .select("bytes", posexplode("mixer").alias("place", "value"))
        .groupBy("place")
        .agg(expr("sum(double(value) * bytes) / sum(bytes) AS value"))
    )


def _build_training_samples(
    events: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shuffled events and sample weights that account for every occurrence.

    Identical events have identical gradients, so several occurrences can share one weighted sample.
    """
    max_weight = max(times.sum() // _MIN_TRAINING_SAMPLES, 1)
    event_indices, _, sample_weights = arrays.split_ranges(
        np.zeros_like(times), times, max_weight
    )
    order = arrays.shuffled_range(len(event_indices))
    return events.take(event_indices).take(order), sample_weights.astype(
        np.float32
    ).take(order)


def _learn_online(table: StateTable, events: np.ndarray, times: np.ndarray) -> Mixer:
    """Train a mixer online with mini-batch AdaGrad, using ``times`` as sample weights."""
    params = Mixer.untrained().values()
    mixer = Mixer.of(params)
    squared_grad_sums = np.ones_like(params)
    states, bits, indices = lookup_shared_states(table, events)
    for batch_slice, batch in _iter_mixer_inputs(
        _leave_one_out_states(states, bits), bits, indices, _EVENTS_PER_UPDATE
    ):
        prediction, sample_weights = mixer.predict(batch.inputs, batch.gates), times[
            batch_slice
        ].repeat(8).reshape(-1, 8)
        mixer_error, apm_error = (
            (batch.bits - _sigmoid(log_odds)) * sample_weights
            for log_odds in (prediction.mixed, prediction.refined)
        )
        weight_grads = [
            _sum_by_key(batch.gates, terms, _NUM_GATES)
            for terms in batch.inputs * mixer_error
        ]
        gradient = np.concatenate(
            [
                *weight_grads,
                _sum_by_key(
                    prediction.cells, apm_error, _NUM_GATES * _PROBABILITY_MAP_SIZE
                ),
            ]
        )
        active = (gradient != 0).nonzero()[0]
        gradient = gradient[active]
        squared_grad_sums[active] = total = (
            squared_grad_sums[active] + gradient**2
        ).astype(np.float32)
        params[active] += _LEARNING_RATE * gradient / np.sqrt(total)
    return mixer


def _iter_mixer_inputs(
    states: np.ndarray, bits: np.ndarray, places: np.ndarray, batch_size: int
) -> Iterator[tuple[slice, MixerInputs]]:
    """Yield mixer inputs from ``lookup_shared_states`` output, ``batch_size`` events at a time."""
    log_odds = np.empty(states.shape, np.float32)
    confidence = np.empty(states.shape, np.uint8)
    for start in range(0, len(states), _EVENTS_PER_SCORING):
        batch_slice = slice(start, start + _EVENTS_PER_SCORING)
        codes = states[batch_slice].astype(np.intp)
        _LOG_ODDS.take(codes, out=log_odds[batch_slice], mode="wrap")
        _CONFIDENCE.take(codes, out=confidence[batch_slice], mode="wrap")
    gate_offsets = np.tile(np.arange(8) * _NUM_CONFIDENCE_LEVELS**2, (batch_size, 1))
    for start in range(0, places.shape[1], batch_size):
        batch_slice = slice(start, start + batch_size)
        rows = places[:, batch_slice].astype(np.intp)
        order4_confidence, word_confidence = confidence.take(rows[-2:], axis=0)
        gates = (
            order4_confidence * _NUM_CONFIDENCE_LEVELS
            + word_confidence
            + gate_offsets[: len(word_confidence)]
        )
        yield batch_slice, MixerInputs(
            log_odds.take(rows, axis=0), gates, bits.take(rows[0], axis=0)
        )


def _leave_one_out_states(states: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Subtract each training bit from its own count, where exact, to avoid target leakage."""
    adjusted = np.empty_like(states)
    for start in range(0, len(states), _EVENTS_PER_SCORING):
        batch_slice = slice(start, start + _EVENTS_PER_SCORING)
        shifts = bits[batch_slice].astype(np.uint16) << 3
        count_codes = states[batch_slice] >> shifts & 0xFF
        is_exact = (count_codes > 0) & (count_codes <= EXACT_COUNT_LIMIT)
        adjusted[batch_slice] = states[batch_slice] - (
            is_exact.astype(np.uint16) << shifts
        )
    return adjusted


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _sum_by_key(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(keys.ravel(), values.ravel(), size)
