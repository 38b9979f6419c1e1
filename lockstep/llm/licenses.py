"""Licence scanning using MinHash LSH over sliding windows, verified by shingle containment.

A template matches a text span that contains most of its shingles and is at most 25% longer than the
template. Templates are grouped by length, and each group's window is wide enough that any such span
fits in one of the overlapping windows. This gives a lower bound on the Jaccard similarity of that
window and the template, which determines the number of bands. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lockstep.llm.analysis import with_analysis
from lockstep.llm.license_templates import TEMPLATES
from lockstep.llm.rows import nest_row, unnest_row
from lockstep.llm.words import normalize_text, shingle_hashes, word_offsets

MAX_TEMPLATE_SHINGLES = 2_000_000
_FILTER_BITS = 20


class _Template(NamedTuple):
    license: str
    shingles: frozenset[int]
    needed: int
    reach: int


class _Match(NamedTuple):
    """A text span containing ``found`` of a template's ``total`` shingles."""

    license: str
    first: int
    last: int
    found: int
    total: int

    def rank(self) -> tuple:
        """Return a sort key: highest found minus missing shingles, then earliest, then longest."""
        return self.total - 2 * self.found, self.first, -self.last, self.license


class BandIndex:
    """MinHash LSH index of the templates that share a window width."""

    def __init__(
        self,
        width: int,
        templates: list[_Template],
        band_rows: int,
        miss_probability: float,
    ) -> None:
        self.width, self.stride = width, width // 4
        self._templates = templates
        self._needed = min(template.needed for template in templates)
        min_jaccard = min(
            t.needed / (width + len(t.shingles) - t.needed) for t in templates
        )
        band_miss_probability = 1 - min_jaccard**band_rows
        self.bands = math.ceil(
            math.log(miss_probability) / math.log(band_miss_probability)
        )
        self.collision_probability = 1 - band_miss_probability**self.bands
        shape = (self.bands, band_rows, 1)
        rng = np.random.default_rng(0)
        self._multipliers = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        self._buckets = defaultdict(list)
        for template_id, template in enumerate(templates):
            for key in self._band_keys(np.array(list(template.shingles), np.uint64)):
                self._buckets[key].append(template_id)

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        signature = (self._multipliers * shingles).min(axis=2, keepdims=True)
        return (signature * self._multipliers).sum(axis=(1, 2)).tolist()

    def matches(self, shingles: np.ndarray, hits: np.ndarray) -> Iterator[_Match]:
        """Yield verified matches. ``hits`` lists the shingle positions that passed the prefilter.

        Windows with too few hits cannot pass verification, so they are not hashed.
        """
        if len(hits) < self._needed:
            return
        starts = np.arange(0, len(shingles), self.stride)
        hit_counts = np.searchsorted(hits, starts + self.width) - np.searchsorted(
            hits, starts
        )
        for start in starts[hit_counts >= self._needed].tolist():
            window = shingles[start : start + self.width]
            collisions = self._buckets.keys() & self._band_keys(window)
            for template_id in {i for key in collisions for i in self._buckets[key]}:
                yield from _verify_matches(
                    self._templates[template_id], window.tolist(), start
                )


def _verify_matches(
    template: _Template, window: list[int], start: int
) -> Iterator[_Match]:
    """Yield window spans that satisfy the template's length limit and containment threshold."""
    positions = [i for i, shingle in enumerate(window) if shingle in template.shingles]
    counts, left = Counter(), 0
    for last in positions:
        counts[window[last]] += 1
        while (
            last - (first := positions[left]) >= template.reach
            or counts[window[first]] > 1
        ):
            counts[window[first]] -= 1
            if not counts[window[first]]:
                del counts[window[first]]
            left += 1
        if (n_found := len(counts)) >= template.needed:
            yield _Match(
                template.license,
                start + first,
                start + last,
                n_found,
                len(template.shingles),
            )


class LicenseScanner:
    """Finds licence templates in UTF-8 text, ignoring ASCII case and punctuation.

    Args:
        templates: Pairs of licence name and text. They are broadcast, so they are limited to
            ``MAX_TEMPLATE_SHINGLES`` shingles in total. Each must have at least one shingle.
        shingle_words: Number of words per shingle.
        min_percent: Minimum percentage of a template's distinct shingles that a match must contain.
        band_rows: Number of MinHash values per band.
        miss_probability: Maximum probability that LSH fails to retrieve a matching template.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        shingle_words: int = 3,
        min_percent: int = 80,
        band_rows: int = 2,
        miss_probability: float = 1e-6,
    ) -> None:
        self._shingle_words = shingle_words
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        by_width, n_shingles = defaultdict(list), 0
        for name, text in templates:
            hashes = self._shingles(text.encode())
            n_shingles += len(hashes)
            if not len(hashes):
                raise ValueError(
                    f"a wording of {name} has fewer than {shingle_words} words"
                )
            if n_shingles > MAX_TEMPLATE_SHINGLES:
                raise ValueError(
                    "the templates are too large to broadcast; scan for them in parts"
                )
            self._filter[_filter_slots(hashes)] = True
            unique_hashes = frozenset(hashes.tolist())
            max_span, width = math.ceil(1.25 * len(hashes)), 4
            while width - width // 4 + 1 < max_span:
                width *= 2
            min_overlap = math.ceil(len(unique_hashes) * min_percent / 100)
            by_width[width].append(
                _Template(name, unique_hashes, min_overlap, max_span)
            )
        self.indexes = [
            BandIndex(*item, band_rows, miss_probability) for item in by_width.items()
        ]

    def _shingles(self, data: bytes) -> np.ndarray:
        return shingle_hashes(normalize_text(data).split(), self._shingle_words)

    def __call__(self, data: bytes) -> tuple[list[tuple[str, int, int, float]]]:
        shingles = self._shingles(data)
        hits = np.flatnonzero(self._filter[_filter_slots(shingles)])
        matches = {
            match for index in self.indexes for match in index.matches(shingles, hits)
        }
        if not matches:
            return ([],)
        starts, ends = word_offsets(data)
        is_covered = np.zeros(len(shingles), bool)
        licenses = []
        for name, first, last, n_found, total in sorted(matches, key=_Match.rank):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                end = ends[last + self._shingle_words - 1]
                licenses.append((name, int(starts[first]), int(end), n_found / total))
        return (sorted(licenses, key=lambda match: match[1]),)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def find_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``licenses``, an array of ``(kind, start, end, containment)`` sorted by start offset.

    Overlapping matches are resolved by highest found minus missing shingle count, then earliest
    start, then longest span. Null or empty texts have no matches. Rows are scanned independently,
    so duplicate rows and null ids are preserved. Empty input returns an empty DataFrame.
    """
    schema = (
        "licenses array<struct<kind string, start long, end long, containment double>>"
    )
    scanned = with_analysis(
        nest_row(docs), scanner or LicenseScanner(), schema, "row.text"
    )
    return unnest_row(scanned, "licenses")
