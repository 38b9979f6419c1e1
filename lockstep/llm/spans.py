"""Detection, formatting and redaction of labelled text spans in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.analysis import with_analysis
from lockstep.llm.rows import nest_row, unnest_row


class Span(NamedTuple):
    """A detected span. ``base`` is true if a basic pattern matched the text as written."""

    kind: str
    start: int
    end: int
    base: bool = True


Finder = Callable[[str], list[Span]]


def with_spans(docs: DataFrame, find: Finder) -> DataFrame:
    """Add a ``spans`` column with the result of ``find`` for each text."""
    schema = "spans array<struct<kind string, start long, end long, base boolean>>"
    return unnest_row(
        with_analysis(nest_row(docs), partial(_find_spans, find), schema, "row.text"),
        "spans",
    )


def redact_spans(docs: DataFrame, find: Finder) -> DataFrame:
    """Redact the spans returned by ``find`` and update any int or bigint ``n_chars`` column."""
    analyzed = with_analysis(
        nest_row(docs), partial(_redact_text, find), "redacted string", "row.text"
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        row = row.withField("n_chars", F.coalesce(F.length("redacted"), "row.n_chars"))
    return unnest_row(analyzed.withColumn("row", row))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def spans_as_text(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _find_spans(find: Finder, data: bytes) -> tuple[list[Span]]:
    return (find(data.decode(errors="replace")),)


def _redact_text(find: Finder, data: bytes) -> tuple[str | None]:
    text = data.decode(errors="replace")
    spans = find(text)
    return (mask_spans(text, spans) if spans else None,)
