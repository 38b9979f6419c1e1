"""Detect and redact emails, IP addresses, card numbers and phone numbers, even when obfuscated.

The detectors run on the original text, then again on its deobfuscated form. Matches from the second
pass are mapped back to character offsets in the original.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame

from lockstep.llm.deobfuscation import Deobfuscated
from lockstep.llm.spans import Span, redact_spans, with_spans

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Scanning outward from each "@" takes linear time regardless of word length.
    cursor = 0
    for match in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield start, match.end()
            cursor = match.end()
        else:
            cursor = match.start() + 1


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _find_phones(digits):
            yield match.span()


def _find_phones(digits: str) -> bool:
    # Validates a card number's Luhn checksum. Phone numbers are detected by `_phones`.
    weighted = (
        int(digit) << (index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _phones,
}
KINDS = tuple(_DETECTORS)


def pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by kind (in ``KINDS`` order), start and end."""
    deobfuscated = Deobfuscated(text)
    spans = []
    for kind, detect in _DETECTORS.items():
        is_base = dict.fromkeys(detect(text), True)
        if deobfuscated.text != text:
            for match_span in detect(deobfuscated.text):
                start, end = deobfuscated.source_span(*match_span)
                # Treat a single word such as "un" or "one" after a complete plain match as prose.
                prefix, _, last_word = text[start:end].rpartition(" ")
                if not (
                    last_word.isalpha() and is_base.get((start, start + len(prefix)))
                ):
                    is_base.setdefault((start, end), False)
        spans += [Span(kind, *bounds, base) for bounds, base in sorted(is_base.items())]
    return spans


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, base)``; ``base`` is false if obfuscated.

    Spans may overlap. Null or empty text has no spans. Each row is scanned independently in linear
    time, so duplicate rows and null IDs are preserved, and empty input produces empty output.
    """
    return with_spans(docs, pii_spans)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    All rows are preserved and ``n_chars`` is updated. Null text and text without PII are unchanged.
    """
    return redact_spans(docs, pii_spans)
