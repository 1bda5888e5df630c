"""Language identification by minimum cross-entropy under character n-gram models.

Each language has an interpolated Kneser-Ney 4-gram model over lowercased letters, with each run of
non-letters collapsed to one space. Spark counts the training n-grams and computes the weights.
An n-gram packs four 16-bit symbols into one integer, with the predicted symbol in the lowest bits,
so a mask extracts its suffix and a shift extracts its context. Contexts that are frequent across
the corpus are sent to every task, for all languages, as arrays sorted by n-gram hash. The rest stay
in a DataFrame, which blocks of texts join against only for n-grams with a rare context.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    log2,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from devicetrail.llm import arrays
from devicetrail.llm.blocks import assign_blocks, map_groups
from devicetrail.llm.corpus import (
    Columns,
    replace_invalid_utf8,
    text_or_empty,
    map_text_partitions,
    deduplicate_by_id,
    rebatch_by_size,
    select_texts,
)
from devicetrail.llm.tables import join_shuffled, store
from devicetrail.plans.layout import MEBIBYTE, repartition_small_input

UNDETERMINED = "und"
NGRAM_ORDER = 4
DISCOUNT = 0.75

_SYMBOL_BITS = 16
_SPACE, _ASCII = ord(" "), 128
# Letters whose code points exceed 16 bits are mapped into the surrogate range and may collide.
_FIRST_SPARE, _SPARES = 0xD800, 0x800
_BLOCK_BYTES = 8 * MEBIBYTE
_BUCKETS_PER_DOUBLING = 8
_MAX_BUFFERED_KEYS = 1 << 22
_CALIBRATION_MODULUS = 8
# Above this many symbols, cross-entropy varies with topic rather than with sampling noise.
_CALIBRATION_REFERENCE_LENGTH = 400
_QUANTILE_LEVELS = np.linspace(0, 1, 201)


class HashTable(NamedTuple):
    """A lookup table keyed by sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order, sorted by ``hashes``, and their context hashes.

    ``places`` maps each n-gram of the next higher order (or each input n-gram, at the highest
    order) to the index of its suffix in this level.
    """

    grams: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    context_hashes: np.ndarray
    context_places: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """A model of one language: ``p(ngram) = weights[ngram] + backoffs[context] * p(suffix)``.

    ``rare`` holds any weights and backoffs that are not in memory, keyed by language. The remaining
    fields are calibration statistics from held-out texts: their median cross-entropy, the quantiles
    of their length-scaled excess over that median, and the sample size.
    """

    weights: HashTable
    backoffs: HashTable
    rare: DataFrame | None = None
    usual_bits: float = 0.0
    excesses: tuple[float, ...] = ()
    calibrated_on: int = 0

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``p(last symbol | context)`` for each n-gram, using only the in-memory tables."""
        levels = _build_ngram_levels(ngrams)
        return self.interpolate(levels).take(levels[-1].places)

    def interpolate(self, levels: list[NgramLevel]) -> np.ndarray:
        """Return ``probabilities`` for the last level's n-grams, looking up each key once."""
        probs = np.array([2.0**-_SYMBOL_BITS])
        suffix_indices = [0]
        for level in levels:
            weights = arrays.lookup_sorted(*self.weights, level.hashes, 0)
            backoffs = arrays.lookup_sorted(*self.backoffs, level.context_hashes, 1)
            probs = weights + backoffs.take(level.context_places) * probs.take(
                suffix_indices
            )
            suffix_indices = level.places
        return probs

    def typicality(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return conformal p-values: the fraction of calibration texts that fit no better."""
        if not self.calibrated_on:
            return np.ones(len(bits))
        excess = (bits - self.usual_bits) * np.sqrt(
            np.minimum(lengths, _CALIBRATION_REFERENCE_LENGTH)
        )
        tail_prob = 1 - np.interp(excess, self.excesses, _QUANTILE_LEVELS)
        return (tail_prob * self.calibrated_on + 1) / (self.calibrated_on + 1)


def fit_language_models(
    documents: DataFrame, most_grams: int = 2_000_000
) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` on all labelled documents that contain letters.

    Each task receives at most ``most_grams`` n-grams, taken from the most frequent contexts. The
    rest are joined to the texts that need them, so this limit does not affect results. Rejection
    is calibrated on a held-out eighth of the documents, using models trained without them.
    """
    labelled_df = repartition_small_input(
        deduplicate_by_id(documents.select("doc_id", "text", "lang"))
    ).select(
        "doc_id",
        col("lang").cast("string"),
        (xxhash64("doc_id") % _CALIBRATION_MODULUS == 0).alias("calibrates"),
        text_or_empty().alias("text"),
    )
    labelled_df = replace_invalid_utf8(labelled_df.filter(col("lang").isNotNull()))
    schema = "lang string, calibrates boolean, gram long, n long"
    counts = store(
        map_text_partitions(labelled_df, _count_ngrams, schema)
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            F.sum(expr("IF(calibrates, 0, n)")).alias("elsewhere"),
        )
    )
    models = _estimate_models(counts.drop("elsewhere"), most_grams)
    train_counts = counts.selectExpr("lang", "gram", "elsewhere AS n").filter("n > 0")
    calibration_models = _estimate_models(train_counts, most_grams)
    for lang, *calibration in _calibrate(
        labelled_df.filter("calibrates"), calibration_models
    ).collect():
        median_bits, excess_quantiles, num_texts = calibration
        models[lang] = replace(
            models[lang],
            usual_bits=median_bits,
            excesses=tuple(excess_quantiles),
            calibrated_on=num_texts,
        )
    return models


def identify_languages(
    documents: DataFrame,
    models: dict[str, CharacterModel],
    false_rejection_rate: float = 0.01,
) -> DataFrame:
    """Label each whole text with the language of lowest cross-entropy, breaking ties by name.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``rejected`` and ``bits_per_char``. A text is
    rejected if its p-value for that language is below ``false_rejection_rate``, as is typical for
    text in an unknown language. The score, from 0 to 1, is the confidence in the predicted language
    relative to the others, scaled down for rejected texts.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if
    there are no models. Rows with a null id are dropped, duplicate rows count as one document, and
    extra columns are ignored. Empty input returns no rows.
    """
    languages = sorted(models)

    def predict_batch(
        batch: pa.RecordBatch, models: dict[str, CharacterModel]
    ) -> Iterator[Columns]:
        bits, lengths = _compute_cross_entropies(
            batch["text"], [models[lang] for lang in languages]
        )
        # Append a sentinel row for "und", selected only when there are no letters or no models.
        bits = np.vstack(
            [bits, np.where(lengths > 0, np.inf, -1) if languages else lengths * 0]
        )
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        confidence = 1 / np.exp2((min_bits - bits) * np.sqrt(lengths)).sum(axis=0)
        p_values = np.zeros(len(batch))
        for i, lang in enumerate(languages):
            is_best = best_indices == i
            p_values[is_best] = models[lang].typicality(
                min_bits[is_best], lengths[is_best]
            )
        yield (
            batch["doc_id"],
            pa.array([*languages, UNDETERMINED]).take(best_indices),
            confidence * np.minimum(p_values / false_rejection_rate, 1),
            p_values < false_rejection_rate,
            pa.array(min_bits.astype(float), mask=best_indices == len(languages)),
        )

    schema = "doc_id long, lang_pred string, score double, rejected boolean, bits_per_char double"
    return _map_with_models(
        replace_invalid_utf8(select_texts(documents)), models, predict_batch, schema
    )


def _map_with_models(
    texts: DataFrame,
    models: dict[str, CharacterModel],
    batch_fn: Callable[[pa.RecordBatch, dict[str, CharacterModel]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts, with all the model entries it needs in memory."""
    frequent_models = {
        lang: replace(model, rare=None) for lang, model in models.items()
    }
    rare_tables, loaded_contexts = [], []
    for table in {model.rare for model in models.values()} - {None}:
        languages = [lang for lang, model in models.items() if model.rare is table]
        rare_tables.append(table.filter(col("lang").isin(languages)))
        loaded_contexts.append(
            _sorted_unique([models[lang].backoffs.hashes for lang in languages])
        )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from batch_fn(batch, frequent_models)

    def emit_lookup_keys(rows: pa.Table) -> Iterator[Columns]:
        batches = rebatch_by_size(rows.combine_chunks().to_batches(), MEBIBYTE)
        ngrams = _sorted_unique(
            [_sorted_unique([character_ngrams(batch["text"])[0]]) for batch in batches]
        )
        keys = _find_missing_keys(ngrams, loaded_contexts)
        yield pa.repeat(rows["block"][0], len(keys)), keys.view(np.int64)

    def process_block(rows: pa.Table, rare_entries: pa.Table) -> Iterator[Columns]:
        extended_models = {
            lang: _extend_model(model, rare_entries.filter(pc.field("lang") == lang))
            for lang, model in frequent_models.items()
        }
        for batch in rebatch_by_size(rows.combine_chunks().to_batches(), MEBIBYTE):
            yield from batch_fn(batch, extended_models)

    if not rare_tables:
        return map_text_partitions(texts, process_partition, schema)
    blocks, _ = assign_blocks(texts, _BLOCK_BYTES)
    lookup_keys = map_groups(
        [blocks], ["block"], emit_lookup_keys, "block long, key long"
    )
    rare_entries = join_shuffled(
        lookup_keys, reduce(DataFrame.union, rare_tables), "key"
    )
    return map_groups([blocks, rare_entries], ["block"], process_block, schema)


def _find_missing_keys(
    ngrams: np.ndarray, loaded_contexts: list[np.ndarray]
) -> np.ndarray:
    """Return suffix and context keys for contexts absent from at least one set of loaded hashes."""
    keys = []
    for level in _build_ngram_levels(ngrams):
        found = [
            arrays.lookup_sorted(hashes, np.ones(len(hashes)), level.context_hashes, 0)
            for hashes in loaded_contexts
        ]
        missing = level.grams[~np.all(found, axis=0).take(level.context_places)]
        keys += [missing, missing >> np.uint64(_SYMBOL_BITS)]
    return _sorted_unique(keys)


def _sorted_unique(chunks: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(chunks)
    values.sort()
    return values[arrays.run_start_mask(values)]


def _build_ngram_levels(ngrams: np.ndarray) -> list[NgramLevel]:
    """Group suffixes by order, shortest first. Keys are sorted so model lookups are sequential."""
    levels = []
    for order in range(NGRAM_ORDER, 0, -1):
        suffixes = ngrams & np.uint64(_ngram_mask(order))
        hashes, inverse = np.unique(arrays.mix64(suffixes), return_inverse=True)
        ngrams = np.empty_like(hashes)
        ngrams[inverse] = suffixes
        contexts = np.unique(
            arrays.mix64(ngrams >> np.uint64(_SYMBOL_BITS)), return_inverse=True
        )
        levels.append(NgramLevel(ngrams, hashes, inverse, *contexts))
    return levels[::-1]


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, as a ragged array.

    Texts are left-padded with spaces, and each word ends with a space.
    """
    data, _ = arrays.from_string_array(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    symbols = _code_points_to_symbols(
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    is_letter = symbols != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    # Once the symbols are reversed, each window of four has the memory layout of a packed n-gram.
    padding = np.full(NGRAM_ORDER, _SPACE, "<u2")
    reversed_symbols = np.concatenate([symbols[keep_mask][::-1], padding], dtype="<u2")
    ngrams = np.ndarray(offsets[-1], "<u8", reversed_symbols, strides=(2,))[::-1].copy()
    for order in range(1, NGRAM_ORDER):
        pad_indices = offsets[:-1][np.diff(offsets) >= order] + order - 1
        suffix_mask = np.uint64(_ngram_mask(order))
        ngrams[pad_indices] = (
            ngrams[pad_indices] & suffix_mask | padding.view("<u8") & ~suffix_mask
        )
    return ngrams, offsets


def _code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    table = np.full(max(code_points.max() + 1, _ASCII), _SPACE, np.uint16)
    non_ascii = np.flatnonzero(np.bincount(code_points[code_points >= _ASCII]))
    for letter in filter(str.isalpha, map(chr, [*range(_ASCII), *non_ascii])):
        lower = ord(letter.lower()[0])
        table[ord(letter)] = (
            lower if lower <= _ngram_mask(1) else _FIRST_SPARE + lower % _SPARES
        )
    return table.take(code_points)


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial n-gram counts, aggregating across batches until the buffer is full."""
    buffered_counts = {}

    def flush() -> Iterator[Columns]:
        while buffered_counts:
            group_key, (ngrams, counts) = buffered_counts.popitem()
            yield *(pa.repeat(value, len(ngrams)) for value in group_key), ngrams.view(
                np.int64
            ), counts

    for batch in batches:
        groups = pa.table(batch).group_by(["lang", "calibrates"], use_threads=False)
        for group in groups.aggregate([("text", "list")]).to_struct_array():
            group_key = group["lang"].as_py(), group["calibrates"].as_py()
            ngrams, _ = character_ngrams(group["text_list"].values)
            buffered_counts[group_key] = arrays.add_counts(
                *buffered_counts.get(group_key, arrays.EMPTY_COUNTS), ngrams
            )
        if (
            sum(len(ngrams) for ngrams, _ in buffered_counts.values())
            >= _MAX_BUFFERED_KEYS
        ):
            yield from flush()
    yield from flush()


def _compute_cross_entropies(
    texts: pa.Array, models: list[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol for each model and text, and the symbol count of each text."""
    ngrams, offsets = character_ngrams(texts)
    ngrams, inverse = arrays.approx_unique(ngrams)
    levels = _build_ngram_levels(ngrams)
    inverse = inverse.astype(np.intp)
    bits = np.zeros((len(models), len(texts)))
    lengths = np.diff(offsets)
    for row, model in enumerate(models):
        surprisals = -np.log2(model.interpolate(levels)).take(levels[-1].places)
        bits[row] = arrays.row_sums(surprisals.take(inverse), offsets)
    return bits / np.maximum(lengths, 1), lengths


def _estimate_models(counts: DataFrame, most_grams: int) -> dict[str, CharacterModel]:
    """Estimate Kneser-Ney models from the highest-order n-gram counts.

    Lower orders use continuation counts (distinct preceding symbols) instead of raw frequencies.
    """
    levels = [counts.withColumn("uses", col("n"))]
    agg_exprs = count("*").alias("n"), F.sum("uses").alias("uses")
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        levels.append(levels[-1].groupBy("lang", suffix).agg(*agg_exprs))
    ngrams = store(reduce(DataFrame.union, levels))

    # A context has at most one n-gram per symbol. Its backoff is the remaining probability mass.
    context = shiftrightunsigned("gram", _SYMBOL_BITS)
    context_window = Window.partitionBy("lang", context)
    total = F.sum("n").over(context_window)
    context_freq = F.sum("uses").over(Window.partitionBy(context))
    weighted_df = store(
        ngrams.select(
            *("lang", "gram", context.alias("context")),
            ((col("n") - DISCOUNT) / total).alias("weight"),
            (DISCOUNT * count("*").over(context_window) / total).alias("backoff"),
            floor(log2(context_freq) * _BUCKETS_PER_DOUBLING).alias("grade"),
        )
    )
    model_sizes = dict(weighted_df.groupBy("lang").count().collect())
    frequent_df, rare_df = weighted_df, None
    if sum(model_sizes.values()) > most_grams:
        is_rare = col("grade") <= _find_pruning_cutoff(weighted_df, most_grams)
        frequent_df, rare_df = weighted_df.filter(~is_rare), store(
            _entries(weighted_df.filter(is_rare))
        )
    entries = _entries(frequent_df).toArrow()
    empty_table = HashTable(np.empty(0, np.uint64), np.empty(0, np.float32))
    return {
        lang: _extend_model(
            CharacterModel(empty_table, empty_table, rare_df),
            entries.filter(pc.field("lang") == lang),
        )
        for lang in model_sizes
    }


def _find_pruning_cutoff(ngrams: DataFrame, most_grams: int) -> int:
    """Return the frequency bucket where the running n-gram count first exceeds ``most_grams``.

    Buckets (``grade``) are scanned from most to least frequent.
    """
    buckets, sizes = np.array(
        sorted(ngrams.groupBy("grade").count().collect(), reverse=True)
    ).T
    return int(buckets[np.cumsum(sizes) > most_grams][0])


def _entries(weighted_df: DataFrame) -> DataFrame:
    """Return n-gram weights and context backoffs as ``key``/``value`` rows."""
    weights = weighted_df.selectExpr(
        "lang", "gram AS key", "false AS is_context", "weight AS value"
    )
    return weights.union(
        weighted_df.selectExpr("lang", "context", "true", "backoff").distinct()
    )


def _extend_model(model: CharacterModel, entries: pa.Table) -> CharacterModel:
    is_context = pc.field("is_context")
    return replace(
        model,
        weights=_extend_hash_table(model.weights, entries.filter(~is_context)),
        backoffs=_extend_hash_table(model.backoffs, entries.filter(is_context)),
    )


def _extend_hash_table(table: HashTable, entries: pa.Table) -> HashTable:
    hashes = np.concatenate(
        [table.hashes, arrays.mix64(entries["key"].to_numpy().view(np.uint64))]
    )
    values = np.concatenate(
        [table.values, entries["value"].to_numpy()], dtype=np.float32
    )
    order = np.argsort(hashes, kind="stable")
    return HashTable(hashes[order], values[order])


def _calibrate(holdout_df: DataFrame, models: dict[str, CharacterModel]) -> DataFrame:
    """Compute the median cross-entropy, excess quantiles and text count for each language."""

    def score_batch(
        batch: pa.RecordBatch, models: dict[str, CharacterModel]
    ) -> Iterator[Columns]:
        for lang in models.keys() & set(pc.unique(batch["lang"]).to_pylist()):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            bits, lengths = _compute_cross_entropies(lang_batch["text"], [models[lang]])
            yield lang_batch["lang"], bits[0], lengths

    scored_df = _map_with_models(
        holdout_df, models, score_batch, "lang string, bits double, length long"
    )
    scored_df = store(scored_df.filter("length > 0"))
    medians = scored_df.groupBy("lang").agg(
        percentile_approx("bits", 0.5).alias("usual")
    )
    excess = expr(
        f"(bits - usual) * sqrt(least(length, {_CALIBRATION_REFERENCE_LENGTH}))"
    )
    return (
        scored_df.join(broadcast(medians), "lang")
        .groupBy("lang", "usual")
        .agg(percentile_approx(excess, _QUANTILE_LEVELS.tolist()), count("*"))
    )
