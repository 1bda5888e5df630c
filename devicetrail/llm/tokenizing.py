"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from devicetrail.llm import arrays
from devicetrail.llm.corpus import (
    Columns,
    replace_invalid_utf8,
    map_text_partitions,
    select_texts,
)
from devicetrail.llm.words import Words, split_words
from devicetrail.plans.layout import MEBIBYTE, core_count, estimated_bytes

_MAX_CACHED_WORDS = 3_000_000
_WORDS_PER_CALL = 2_000
_STORED_BYTES_PER_TASK = 128 * MEBIBYTE
_MAX_TASKS = 1 << 30


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file, read on the driver, and the end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and uses no context across it. Each task
    then encodes each distinct word once, which produces the same ids many times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    documents: DataFrame, config: TokenizerConfig, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``ids``. Only a document's last
    piece can be shorter. A null or empty text produces only ``end_id``.
    """
    tokenizer_json = Path(config.path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = (_CachingWordEncoder if config.by_word else _Encoder)(tokenizer_json)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], config.end_id)
            counts = np.diff(offsets) + 1
            rows, starts, lengths = arrays.split_ranges(
                np.zeros_like(counts), counts, max_length
            )
            offsets = arrays.lengths_to_offsets(lengths)
            checksums = [
                zlib.crc32(piece)
                for piece in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
            pieces = arrays.to_list_array(ids, offsets)
            yield batch["doc_id"].take(
                rows
            ), starts // max_length, starts, lengths, checksums, pieces

    texts = replace_invalid_utf8(select_texts(documents))
    if config.by_word:
        # Larger partitions improve the hit rate of each task's word cache.
        num_tasks = min(
            math.ceil(estimated_bytes(texts) / _STORED_BYTES_PER_TASK), _MAX_TASKS
        )
        texts = texts.coalesce(max(num_tasks, core_count(texts)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return map_text_partitions(texts, encode_partition, schema, 2 * MEBIBYTE)


class _Encoder:
    """Encodes batches of texts as ragged arrays of token ids."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self._encode_each(texts.to_pylist())
        return ids, arrays.lengths_to_offsets(lengths)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
        return ids, np.fromiter(map(len, ids_per_text), np.int64)


class _CachingWordEncoder(_Encoder):
    """Encodes texts word by word, caching each word's token ids by its hash."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _MAX_CACHED_WORDS:
            self._forget()
        words = split_words(texts)
        hashes, inverse_indices = arrays.distinct(words.hashes)
        entries = arrays.lookup_sorted(self._hashes, self._entries, hashes, -1)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))
        is_cache_miss = entries < 0
        entries[is_cache_miss] = self._learn(words, word_indices[is_cache_miss])

        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts)[inverse_indices]
        ids = self._ids.take(arrays.concat_ranges(starts[inverse_indices], lengths))
        return ids, arrays.lengths_to_offsets(lengths)[words.offsets]

    def _learn(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Encode and cache the words at ``indices`` (in hash order); return their cache entries."""
        data = words.data.tobytes()
        bounds = zip(
            words.starts[indices].tolist(), words.ends[indices].tolist(), strict=True
        )
        ids, lengths = self._encode_each(
            [data[start:end].decode() for start, end in bounds]
        )
        entries = len(self._hashes) + np.arange(len(indices), dtype=np.int32)
        insert_positions = np.searchsorted(self._hashes, words.hashes[indices])
        self._hashes = np.insert(self._hashes, insert_positions, words.hashes[indices])
        self._entries = np.insert(self._entries, insert_positions, entries)
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, ids)
        return entries

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)
