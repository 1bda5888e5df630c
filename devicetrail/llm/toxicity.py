"""Toxic passage detection with maximal scoring segments, and document-level toxicity scoring.

Each word is scored by the log-odds, under a Dirichlet prior, that it comes from a toxic document;
neutral words get a small penalty. A linear scan then finds all maximal scoring segments (Ruzzo and
Tompa, 1999). Segment scores in clean text have an exponential tail (Karlin and Altschul, 1990),
which gives the statistical significance of a passage in a document of a given length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    log1p,
    size,
    xxhash64,
)

from devicetrail.llm import arrays
from devicetrail.llm.corpus import (
    Columns,
    replace_invalid_utf8,
    map_text_partitions,
    map_texts,
    select_texts,
)
from devicetrail.llm.tables import store
from devicetrail.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    Words,
    hash_byte_ranges,
    split_lowercase_words,
    word_ngrams,
)

# Each word's prefix is also used as a term, so that unseen inflections still get a score.
_STEM_BYTES = 5
# Prior strength, as a number of pseudo-documents at the base rate.
_PRIOR_DOCUMENTS = 10
# A term's score is its log-odds minus this many standard errors, if the log-odds meet the minimum.
_STANDARD_ERRORS, _LEAST_LOG_ODDS = 3, 1
_NEUTRAL_WORD_PENALTY = 0.02
_RIDGE, _NEWTON_STEPS = 0.1, 30

PASSAGE_LIST_TYPE = (
    "array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
)


class Passages(NamedTuple):
    """Maximal segments of a batch: row index, start and end word offsets, and score."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``terms`` with their document counts, and calibration parameters for passage scores.

    Clean text has ``density * exp(-decay * s)`` passages per word that score above ``s``.
    """

    terms: np.ndarray
    toxic_counts: np.ndarray
    clean_counts: np.ndarray
    base_rate: float
    decay: float = 1.0
    density: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def passages(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> Passages:
        """Find passages. Pass ``train_labels`` for leave-one-out scoring of training texts."""
        scores = np.zeros(len(words.hashes))
        for terms in _term_hashes(words):
            unique, inverse = arrays.distinct(terms)
            term_indices = arrays.lookup_sorted(
                self.terms, np.arange(len(self.terms)), unique, -1
            )[inverse]
            known = np.flatnonzero(term_indices >= 0)
            toxic = self.toxic_counts[term_indices[known]]
            clean = self.clean_counts[term_indices[known]]
            if train_labels is not None:
                word_labels = train_labels[arrays.row_indices(words.offsets, known)]
                toxic = toxic - word_labels
                clean = clean - (1 - word_labels)
            log_odds, lower_bound = _log_odds(toxic, clean, self.base_rate, np)
            scores[known] = np.maximum(
                scores[known], lower_bound * (log_odds >= _LEAST_LOG_ODDS)
            )
        return find_maximal_segments(scores - _NEUTRAL_WORD_PENALTY, words.offsets)

    def surprises(self, passages: Passages, lengths: np.ndarray) -> np.ndarray:
        """Return each passage's negative log E-value (expected count in equally long clean text)."""
        return self.decay * passages.scores - np.log(
            self.density * lengths[passages.rows]
        )

    def evidence(self, passages: Passages, lengths: np.ndarray) -> np.ndarray:
        """Return ``log1p`` of each text's summed negative log E-values, ignoring E-values above 1."""
        neg_log_e_values = np.maximum(self.surprises(passages, lengths), 0)
        return np.log1p(np.bincount(passages.rows, neg_log_e_values, len(lengths)))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Samples up to ``max_examples`` labelled documents by id hash and removes near-duplicates. If
    more than ``max_terms`` terms are significant, only the strongest are kept. Null labels are
    ignored, and conflicting labels for a document resolve to toxic. Without labels, every document
    scores just below 0.5.
    """
    examples = _sample_examples(
        replace_invalid_utf8(select_texts(documents)), labels, max_examples
    )
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (num_toxic + 0.5) / (num_examples + 1.1)

    counts = map_text_partitions(
        examples, _count_terms, "term long, toxic long, clean long"
    )
    counts = counts.groupBy("term").sum("toxic", "clean").toDF("term", "toxic", "clean")
    # Keep any term that would score with one clean example left out.
    log_odds, lower_bound = _log_odds(
        F.col("toxic"), expr("greatest(clean - 1, 0)"), base_rate, F
    )
    significant = counts.filter((lower_bound > 0) & (log_odds >= _LEAST_LOG_ODDS))
    lexicon = (
        significant.orderBy(lower_bound.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, toxic_counts, clean_counts = (
        column.to_numpy() for column in lexicon.columns
    )
    model = ToxicityModel(terms.view(np.uint64), toxic_counts, clean_counts, base_rate)
    return _calibrate(model, examples)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Score documents, returning ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages``.

    ``passages`` lists, in order, all passages with an E-value of at most ``max_e_value``, with
    their start and end word offsets. A score of exactly 0.5 predicts 1.

    Null or empty texts are scored as having no passages. Rows without an id are dropped, duplicate
    rows count as one document, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_batch(batch)
        passages = model.passages(words)
        lengths = np.diff(words.offsets)
        scores = _logistic(
            model.intercept + model.slope * model.evidence(passages, lengths)
        )
        e_values = np.exp(-model.surprises(passages, lengths))
        is_significant = e_values <= max_e_value
        fields = [
            x[is_significant]
            for x in (passages.starts, passages.ends, passages.scores, e_values)
        ]
        passage_structs = pa.StructArray.from_arrays(
            fields, ["start", "end", "log_odds", "e_value"]
        )
        offsets = np.searchsorted(
            passages.rows[is_significant], np.arange(len(batch) + 1)
        )
        return batch["doc_id"], scores, arrays.to_list_array(passage_structs, offsets)

    schema = f"doc_id long, score double, passages {PASSAGE_LIST_TYPE}"
    scored = map_texts(
        replace_invalid_utf8(select_texts(documents)), score_batch, schema
    )
    return scored.selectExpr(
        "doc_id", "score", "int(score >= 0.5) AS predicted", "passages"
    )


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Passages:
    """Find all maximal scoring segments in each row of a ragged array, in linear time."""
    segments = []
    for row in np.unique(
        arrays.row_indices(offsets, np.flatnonzero(scores > 0))
    ).tolist():
        segments += [
            (row, *seg)
            for seg in _scan_maximal_segments(scores[offsets[row] : offsets[row + 1]])
        ]
    *positions, segment_scores = np.array(segments).reshape(-1, 4).T
    return Passages(*(column.astype(np.int64) for column in positions), segment_scores)


class _Segment(NamedTuple):
    """A segment, its prefix sums at both ends, and the last earlier segment with a lower ``low``."""

    start: int
    end: int
    low: float
    high: float
    lower: int


def _scan_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positives = np.flatnonzero(scores > 0)
    stack: list[_Segment] = []
    for start, low, high in zip(
        positives, prefix_sums[positives], prefix_sums[positives + 1], strict=True
    ):
        end, lower = start + 1, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].high >= high:
                break
            to_merge = stack[lower]
            del stack[lower:]
            start = to_merge.start
            low = to_merge.low
            lower = to_merge.lower
        stack.append(_Segment(start, end, low, high, lower))
    return [(seg.start, seg.end, seg.high - seg.low) for seg in stack]


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return split_lowercase_words(batch["text"], WHITESPACE_AND_PUNCTUATION)


def _term_hashes(words: Words) -> np.ndarray:
    """Return two 63-bit term hashes per word: one for the full word and one for its stem."""
    stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
    stems = hash_byte_ranges(words.data, words.starts, stem_ends)
    return np.stack([words.hashes, arrays.mix64(stems)]) >> np.uint64(1)


def _log_odds[T: (np.ndarray, Column)](
    toxic: T, clean: T, base_rate: float, backend: ModuleType
) -> tuple[T, T]:
    """Return a term's posterior log-odds against the base rate, and the lower confidence bound."""
    toxic = toxic + _PRIOR_DOCUMENTS * base_rate
    clean = clean + _PRIOR_DOCUMENTS * (1 - base_rate)
    log_odds = backend.log(toxic / clean) - _logit(base_rate)
    return log_odds, log_odds - _STANDARD_ERRORS * backend.sqrt(1 / toxic + 1 / clean)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would inflate term significance."""
    typed_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    sample = store(
        typed_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def compute_minhash(batch: pa.RecordBatch) -> Columns:
        ngrams, offsets = word_ngrams(_tokenize_batch(batch), 5)
        minhashes = [
            row.min(initial=0) for row in np.split(ngrams.view(np.int64), offsets[1:-1])
        ]
        return batch["doc_id"], batch["toxic"], minhashes

    labelled = texts.join(broadcast(sample), "doc_id")
    signatures = map_texts(
        labelled, compute_minhash, "doc_id long, toxic int, family long"
    )
    deduplicated = signatures.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return texts.join(broadcast(store(deduplicated.drop("family"))), "doc_id")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def encode_term_label_keys(batch: pa.RecordBatch) -> np.ndarray:
        words = _tokenize_batch(batch)
        terms, term_indices = arrays.distinct(_term_hashes(words).ravel())
        term_doc_keys = np.sort(
            term_indices * len(batch) + np.tile(arrays.row_indices(words.offsets), 2)
        )
        term_indices, rows = np.divmod(
            term_doc_keys[arrays.run_start_mask(term_doc_keys)], len(batch)
        )
        return (
            terms[term_indices] << np.uint64(1)
            | batch["toxic"].to_numpy().astype(np.uint64)[rows]
        )

    for keys, counts in arrays.count_keys(map(encode_term_label_keys, batches)):
        is_toxic = keys % np.uint64(2) == 1
        yield (keys >> np.uint64(1)).view(
            np.int64
        ), counts * is_toxic, counts * ~is_toxic


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the exponential tail on clean examples, then a logistic calibration of the evidence."""

    def score_passages(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_batch(batch)
        passages = model.passages(words, batch["toxic"].to_numpy())
        offsets = np.searchsorted(passages.rows, np.arange(len(batch) + 1))
        return (
            batch["toxic"],
            np.diff(words.offsets),
            arrays.to_list_array(passages.scores, offsets),
        )

    scored = store(
        map_texts(
            examples, score_passages, "toxic int, words long, scores array<double>"
        )
    )
    aggregate_scores = partial(aggregate, "scores", lit(0.0))
    sums = (
        F.sum(col)
        for col in ("words", size("scores"), aggregate_scores(lambda acc, x: acc + x))
    )
    # Add-one smoothing keeps the estimates finite when clean text has no passages.
    num_words, num_passages, score_sum = (
        (x or 0) + 1 for x in scored.filter("toxic = 0").agg(*sums).first()
    )
    decay = num_passages / score_sum
    density = num_passages / num_words

    log_expected = log(F.col("words") * density)
    evidence = log1p(
        aggregate_scores(
            lambda acc, x: acc + greatest(x * decay - log_expected, lit(0))
        )
    )
    histogram = scored.groupBy(F.round(evidence, 2), "toxic").count().collect()
    intercept, slope = _fit_logistic(
        *np.array(sorted(histogram)).reshape(-1, 3).T, model.base_rate
    )
    return replace(
        model, decay=decay, density=density, intercept=intercept, slope=slope
    )


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray, base_rate: float
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with weak L2 shrinkage towards the base rate."""
    features = np.stack([np.ones_like(evidence), evidence])
    prior = np.array([_logit(base_rate), 0])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _logistic(weights @ features)
        gradient = features @ (counts * (labels - fitted)) - _RIDGE * (weights - prior)
        hessian = (
            features * counts * fitted * (1 - fitted)
        ) @ features.T + _RIDGE * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return float(weights[0]), max(float(weights[1]), 0.0)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
