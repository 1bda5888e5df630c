"""Tokenization of text batches into words, each represented by a 64-bit hash."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from devicetrail.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    from_string_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word separators. Non-ASCII bytes are never separators.
WHITESPACE = string.whitespace
WHITESPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """A tokenized batch. ``offsets`` marks text boundaries in ``hashes``, ``starts`` and ``ends``.

    ``starts`` and ``ends`` index into ``data``, the batch's byte buffer, whose text boundaries are
    given by ``text_offsets``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Split texts into runs of non-separator bytes, without normalization."""
    data, text_offsets = from_string_array(texts)
    word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        hash_byte_ranges(data, starts, ends), offsets, starts, ends, data, text_offsets
    )


def split_lowercase_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Lowercase texts, then apply ``split_words``. Byte offsets refer to the lowercased texts."""
    return split_words(pc.utf8_lower(texts), separators)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range. Optimized for many short ranges."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_chunks = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunks)
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending
    ]
    return hashes


def word_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hashes as a ragged array, including duplicates.

    A text with fewer than ``size`` words yields one n-gram, and a text with no words yields none.
    """
    counts = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + np.arange(len(counts)) * (size - 1)
    padded = np.zeros(len(words.hashes) + (len(counts) + 1) * (size - 1), np.uint64)
    padded[concat_ranges(padded_starts, counts)] = words.hashes
    num_windows = len(padded) - size + 1
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + num_windows]
    ngram_counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return mix64(
        hashes[concat_ranges(padded_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
