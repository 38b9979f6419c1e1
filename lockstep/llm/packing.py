"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its token count, and chunks are
bucketed by length. Each chunk is its own training sequence, so no sequence crosses a document
boundary or needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, pairwise
from operator import not_
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lockstep.llm.analysis import with_analysis
from lockstep.llm.rows import temp_column_name, with_position
from lockstep.scratch import Scratch

ID_TYPE = np.dtype("<u4")
_CHUNKS_SCHEMA = (
    "doc_tokens long, pieces array<struct<start long, length long, ids binary>>"
)
_WORD_BATCH_SIZE = 10_000
_SEPARATOR = b" \x01 "


class Encoder:
    """Encodes text as token IDs, serialized as little-endian unsigned 32-bit integers.

    Args:
        path: A ``tokenizers`` JSON file. It is read on the driver and sent to the executors.
        end_id: The end-of-document token ID appended to every document.
        by_word: Encode each distinct word once and cache the result, which is several times faster.
            This is exact only for a tokenizer that splits on whitespace and discards it.
        max_cached_words: Cache size limit per worker, in words.
    """

    def __init__(
        self,
        path: str,
        end_id: int,
        by_word: bool = False,
        max_cached_words: int = 1_000_000,
    ) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._by_word = by_word
        self._max_cached_words = max_cached_words
        self._known: dict[bytes, bytes] = {}
        self._cache_load = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _divider_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    def __call__(self, data: bytes) -> bytes:
        if not self._by_word:
            return self._ids(data).tobytes() + self._end
        words = data.split()
        batches = (
            words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        return b"".join([*map(self._encode, batches), self._end])

    def _ids(self, data: bytes) -> np.ndarray:
        texts = [data.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _encode(self, words: list[bytes]) -> bytes:
        if self._cache_load > self._max_cached_words:
            self._known.clear()
            self._cache_load = 0
        encoded = list(map(self._known.get, words))
        if cache_misses := list(compress(range(len(words)), map(not_, encoded))):
            self._learn(list({words[index] for index in cache_misses}))
            for index in cache_misses:
                encoded[index] = self._known[words[index]]
        return b"".join(encoded)

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache the words in one call, or individually if separators are ambiguous."""
        ids = self._ids(_SEPARATOR.join([*words, b""]))
        ends = (
            []
            if len(self._divider_ids) != 1
            else np.flatnonzero(ids == self._divider_ids[0])
        )
        if len(ends) == len(words):
            data, width = ids.tobytes(), ID_TYPE.itemsize
            bounds = pairwise([-width, *(ends * width).tolist()])
            self._known.update(
                zip(words, [data[prev + width : end] for prev, end in bounds])
            )
        else:
            self._known.update((word, self._ids(word).tobytes()) for word in words)
        # Very long words count as multiple entries toward the cache limit.
        self._cache_load += max(len(words), len(ids) // 16)


def chunk_lengths(n_tokens: int, max_length: int) -> Iterator[int]:
    """Yield powers of two up to ``max_length`` that sum to ``n_tokens``, largest first."""
    while n_tokens:
        length = min(max_length, 1 << (n_tokens.bit_length() - 1))
        yield length
        n_tokens -= length


class _Decomposer:
    def __init__(self, encoder: Encoder, max_length: int) -> None:
        self._encode = encoder
        self._max_length = max_length

    def __call__(self, data: bytes) -> tuple[int, list[tuple[int, int, bytes]]]:
        ids = np.frombuffer(self._encode(data), ID_TYPE)
        chunks, start = [], 0
        for length in chunk_lengths(len(ids), self._max_length):
            chunks.append((start, length, ids[start : start + length].tobytes()))
            start += length
        return len(ids), chunks


def decompose(docs: DataFrame, encoder: Encoder, max_length: int = 4096) -> DataFrame:
    """Split documents into chunks (``doc_id, start, length, ids, doc_tokens``) without a shuffle.

    Null or empty text produces one chunk containing only the end token. Every row is processed,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    decomposer = _Decomposer(encoder, max_length)
    chunked_df = with_analysis(
        docs.select("doc_id", "text"), decomposer, _CHUNKS_SCHEMA, "text"
    )
    return chunked_df.select("doc_id", F.inline("pieces"), "doc_tokens")


def bucket_chunks(
    chunks: DataFrame,
    scratch: Scratch,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Assign each chunk its own sequence and a position within its length bucket.

    Adds ``bucket`` (log2 of the length), ``position`` (consecutive from 0 within the bucket, in a
    deterministic pseudorandom order), ``batch`` (``batch_tokens`` tokens from one bucket), a unique
    ``sequence_id``, and ``offset`` (the chunk's offset in its sequence, always 0). Duplicate chunks
    get adjacent positions. Other columns pass through.
    """
    n_buckets = max_length.bit_length()
    order_col = temp_column_name("order")
    bucket = F.bit_count(F.col("length") - 1)
    staged_df = scratch.keep(
        chunks.withColumns(
            {"bucket": bucket, order_col: F.xxhash64("doc_id", "start", "doc_tokens")}
        )
    )
    return (
        with_position(staged_df, "position", "bucket", n_buckets, order_col)
        .drop(order_col)
        .withColumns(
            {
                "batch": F.expr(f"position * length DIV {batch_tokens}"),
                "sequence_id": F.col("position") * n_buckets + F.col("bucket"),
                "offset": F.lit(0).cast("long"),
            }
        )
    )
