"""Transducers that deobfuscate text and track character offsets back to the source."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

# Map Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPH_TABLE = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaoivpuABEZHIKMNOPTYX",
)
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}


class _Edit(NamedTuple):
    """Maps the output span ``start:end`` to the input span ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of ``pattern`` and leaves the remaining text unchanged."""

    pattern: re.Pattern[str]
    rewrite: Callable[[re.Match[str]], str]

    def __call__(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and the edits that shifted character offsets."""
        edits: list[_Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class _AsciiFoldingTable(dict):
    """A ``str.translate`` table that lazily computes and caches ASCII equivalents."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        folded = unicodedata.normalize("NFKC", char)
        if char.isdecimal():
            folded = str(int(char))
        elif unicodedata.category(char) == "Pd" or char == "\N{MINUS SIGN}":
            folded = "-"
        self[code_point] = folded if len(folded) == 1 and folded.isascii() else char
        return self[code_point]


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation grouped by first letter, so each initial is tested only once."""
    by_initial = groupby(sorted(words), key=lambda word: word[0])
    return "|".join(
        f"{initial}(?:{'|'.join(w[1:] for w in group)})"
        for initial, group in by_initial
    )


_ASCII_FOLDING_TABLE = _AsciiFoldingTable(_HOMOGLYPH_TABLE)
_DIGIT_NAME = rf"(?:{_build_alternation(_DIGITS)})\b"
_BRACKETED = r" ?[\[({<] ?%s ?[\])}>] ?"
# "@" and ".", with their names in English, German, French and Spanish.
_BRACKETED_AT = _BRACKETED % "(?:at|@|ät|arobase|arroba)"
_BRACKETED_DOT = _BRACKETED % r"(?:dot|\.|punkt|point|punto)"
_DOT = rf"(?:{_BRACKETED_DOT}| dot |_dot_| punkt )"
_LABEL = r"[a-z0-9-]{1,63}"
# Common top-level domains that are not English words.
_TLDS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|nl|ch|ca|au|br|ru|cn|jp"
# "point" and "punto" are common words, so match them only before a known TLD.
_LAST_DOT = rf" (?:point|punto) (?=(?:{_TLDS})\b)"
_HOST = rf"(?:{_LABEL}(?:\.|{_DOT})){{0,4}}{_LABEL}"
# A bare "at" is also a common word. Match it only before a domain with an obfuscated dot, or in
# upper case before a lower-case domain. The other forms of "@" only require a known TLD.
_BARE_AT = (
    rf" at (?={_HOST}{_DOT}(?:{_TLDS})\b)"
    rf"|(?-i: AT (?={_LABEL}\.[a-z]))"
    rf"|(?: (?:@|ät|arobase|arroba) |_at_)(?={_HOST}(?:\.|{_DOT}|{_LAST_DOT})(?:{_TLDS})\b)"
)
# Prefixes of all obfuscated symbols. Checking these first rejects most spaces early.
_SYMBOL_LOOKAHEAD = r"(?=[\[({<_]|pl| (?:[\[({<@ä]|a[tr]|do|p[ou]))"
_SYMBOLS = {"at": "@", "dot": ".", "plus": "+"}

# HTML character references, and percent-encoded "@", "." and "+".
ESCAPES = Transducer(
    re.compile(
        r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%(?:40|2[BbEe])"
    ),
    lambda match: html.unescape(unquote(match[0])),
)
# The soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
INVISIBLES = Transducer(re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]+"), lambda _: "")
# Accented Latin letters are preserved.
HOMOGLYPHS = Transducer(
    re.compile(r"[^\x00-\x7f\xc0-\u024f]+"),
    lambda match: match[0].translate(_ASCII_FOLDING_TABLE),
)
SPELLED_DIGITS = Transducer(
    re.compile(rf"\b({_DIGIT_NAME})(?:[ -](?={_DIGIT_NAME}))?", re.IGNORECASE),
    lambda match: _DIGITS.get(match[1].lower(), match[0]),
)
SPELLED_SYMBOLS = Transducer(
    re.compile(
        rf"{_SYMBOL_LOOKAHEAD}(?:(?P<at>{_BRACKETED_AT}|{_BARE_AT})"
        rf"|(?P<dot>{_DOT}|{_LAST_DOT})|(?P<plus>\bplus ?(?=[0-9])))",
        re.IGNORECASE | re.ASCII,
    ),
    lambda match: _SYMBOLS[match.lastgroup],
)


class Deobfuscated:
    """Deobfuscated text with an offset mapping back to the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._layers: list[list[_Edit]] = []
        for transducer in (
            ESCAPES,
            INVISIBLES,
            HOMOGLYPHS,
            SPELLED_DIGITS,
            SPELLED_SYMBOLS,
        ):
            self.text, edits = transducer(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[_Edit], offset: int) -> tuple[int, int]:
    """Return the transducer input span that produced the output character at ``offset``."""
    if index := bisect_right(edits, offset, key=lambda edit: edit.start):
        edit = edits[index - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1
