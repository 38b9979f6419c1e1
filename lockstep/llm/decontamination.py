"""Benchmark contamination detection using an Aho-Corasick automaton.

Benchmark questions and answers are normalised to ignore ASCII case and punctuation, then indexed as
blocks of half an n-gram, so the automaton scales with the text size rather than with the
overlapping n-grams. Every n-gram contains a complete block. Each document is normalised the same
way and scanned once. The n-grams around each matched block are verified exactly, and matches are
mapped back to character offsets in the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import Any

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.analysis import with_analysis
from lockstep.llm.rows import LookupTable, nest_row, unnest_row
from lockstep.llm.words import normalize_text, word_offsets
from lockstep.scratch import Scratch

_SCAN_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")


class _NgramIndex:
    """Index from benchmark word n-grams to item ids, with an automaton for candidate lookup."""

    def __init__(
        self, items: Iterable[tuple[str | None, str]], window_words: int
    ) -> None:
        self._window_words = window_words
        self._block_words = (window_words + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Most n-grams belong to one item; a set per n-gram would use more memory than the automaton.
        self._owner: dict[bytes, str | None] = {}
        self._co_owners: dict[bytes, set[str | None]] = defaultdict(set)
        for item_id, text in items:
            if words := normalize_text(text.encode()).split():
                self._add(item_id, words)
        self._automaton.make_automaton()

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        ngram_size = min(self._window_words, len(words))
        block_size = (
            self._block_words if ngram_size == self._window_words else ngram_size
        )
        for i in range(0, len(words) - block_size + 1, block_size):
            self._automaton.add_word(
                _join_padded_words(words[i : i + block_size]), block_size
            )
        for i in range(len(words) - ngram_size + 1):
            ngram = b" ".join(words[i : i + ngram_size])
            if self._owner.setdefault(ngram, item_id) != item_id:
                self._co_owners[ngram].add(item_id)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Return a mask of the words covered by benchmark n-grams, and the matching item ids."""
        is_hit = np.zeros(len(words), bool)
        matched_ngrams = set()
        for candidate in self._candidates(words):
            if (ngram := b" ".join(words[candidate])) in self._owner:
                is_hit[candidate] = True
                matched_ngrams.add(ngram)
        item_ids = {self._owner[ngram] for ngram in matched_ngrams}
        item_ids.update(*(self._co_owners.get(ngram, ()) for ngram in matched_ngrams))
        return is_hit, item_ids - {None}

    def _candidates(self, words: list[bytes]) -> Iterator[slice]:
        """Yield slices for matched blocks and short items, and for n-grams covering each block."""
        if not self._owner:
            return
        text = _join_padded_words(words)
        end, char_offset = 0, 1
        for match_end, length in self._automaton.iter(text):
            end += text.count(" ", char_offset, match_end + 1)
            char_offset = match_end + 1
            yield slice(end - length, end)
            if length == self._block_words:
                for start in range(max(0, end - self._window_words), end - length + 1):
                    yield slice(start, start + self._window_words)


class _ContaminationScanner:
    """Scanner serialised as benchmark texts; each worker builds the much larger automaton lazily."""

    def __init__(
        self, items: Iterable[tuple[str | None, str]], window_words: int
    ) -> None:
        self._items = [tuple(item) for item in items]
        self._window_words = window_words

    @cached_property
    def _windows(self) -> _NgramIndex:
        return _NgramIndex(self._items, self._window_words)

    def __call__(self, data: bytes, prior_hits: dict[str, Any] | None = None) -> tuple:
        words = normalize_text(data).split()
        is_hit, item_ids = self._windows.find(words)
        prior_hits = prior_hits or {"item_ids": [], "spans": []}
        if not is_hit.any() and not prior_hits["spans"]:
            return len(words), 0, [], []
        starts, ends = word_offsets(data)
        for span in prior_hits["spans"]:
            is_hit[slice(*np.searchsorted(starts, [span["start"], span["end"]]))] = True
        boundaries = np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        spans = list(
            zip(starts[boundaries[::2]].tolist(), ends[boundaries[1::2] - 1].tolist())
        )
        return (
            len(words),
            int(is_hit.sum()),
            sorted(item_ids.union(prior_hits["item_ids"])),
            spans,
        )


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Pad words with spaces so only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, **options: Any
) -> DataFrame:
    """Add the contamination columns ``n_words, n_hit, item_ids, spans, contaminated``.

    A word is a hit if a benchmark n-gram covers it, and ``spans`` are the runs of consecutive hits.
    An item shorter than ``window_words`` is treated as a single n-gram. ``item_ids`` are distinct
    and sorted lexicographically.

    Null or empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Items without words match nothing. Items with a null id produce hits but are omitted from
    ``item_ids``. Duplicate items count once, duplicate documents are each scored, and empty input
    returns an empty DataFrame.

    Keyword Args:
        columns: The benchmark's text columns, such as its question and answer. Default ``text``.
        window_words: Number of words per n-gram. Default 13.
        percent: Minimum percentage of hit words to flag a document as contaminated. Default 5.
        max_benchmark_bytes: Bytes of benchmark text per automaton. The automaton uses about 60
            times as much memory on each worker. Larger benchmarks are hash-partitioned and need one
            scan per partition, with only the hits persisted between scans. Default 5 MB.
    """
    return unnest_row(
        _score_contamination(docs, benchmark, scratch, **options), *_RESULT_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, **options: Any
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    return unnest_row(
        _score_contamination(docs, benchmark, scratch, **options).where(
            "NOT contaminated"
        )
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    columns: Sequence[str] = ("text",),
    window_words: int = 13,
    percent: int = 5,
    max_benchmark_bytes: int = 5_000_000,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array_compact(F.array(*columns))).alias("text"),
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    n_partitions = max(1, math.ceil((n_bytes or 0) / max_benchmark_bytes))

    def scan(df: DataFrame, partition: int, *prior_hits: Column) -> DataFrame:
        subset = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition
        )
        scanner = _ContaminationScanner(subset.collect(), window_words)
        return with_analysis(df, scanner, _SCAN_SCHEMA, "row.text", *prior_hits)

    keyed_docs = nest_row(docs).withColumn(
        "digest", F.unhex(F.sha2(F.col("row.text").cast("string"), 256))
    )
    scanned = scan(keyed_docs, 0)
    for partition in range(1, n_partitions):
        hits = scanned.where("n_hit > 0").select(
            "digest", F.struct("item_ids", "spans").alias("hits")
        )
        prior_hits = LookupTable.keep(hits.distinct(), scratch)
        scanned = scan(
            prior_hits.join_to(keyed_docs, "digest", "left"), partition, F.col("hits")
        )
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    return scanned.withColumn("contaminated", is_contaminated)
