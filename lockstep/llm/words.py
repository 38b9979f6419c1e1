"""Normalisation, word offsets and shingle hashing for UTF-8 text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_text(data: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII with spaces, preserving byte offsets."""
    return data.translate(_NORMALIZATION_TABLE)


def word_offsets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end code point offsets of each word in ``normalize_text(data).split()``."""
    byte_values = np.frombuffer(normalize_text(data), np.uint8)
    in_word = byte_values[byte_values & 0xC0 != 0x80] != _SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash per ``width``-word shingle, in order; empty if there are fewer words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(0, len(words) - width + 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        shingles ^= word_hashes[offset : offset + n_shingles]
        shingles *= _ODD_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    return shingles
