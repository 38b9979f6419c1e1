"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import queries
from lockstep.llm.pii import find_pii, pii_spans, redact_pii
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@._+- 1(é😀",
    "b.c",
    "@d.e",
    "256",
    "1.2.3.4",
    "4111111111111111",
    " dot ",
    " one ",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in pii_spans(text) if span.base] == find_reference_spans(
        text
    )


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.com"),
        ("email", "jane AT example.com"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER A}ne\N{FULLWIDTH COMMERCIAL AT}example.com",
        ),
        ("email", "jane@\N{ZERO WIDTH SPACE}exam\N{SOFT HYPHEN}ple.com"),
        ("email", "jane @ example.com"),
        ("email", "jane_at_example_dot_org"),
        ("email", "jane%40example%2Ecom"),
        ("email", "&#106;ane&#x40;example&period;co&#109;"),
        ("email", "jana (ät) example punkt de"),
        ("email", "jeanne arobase example point fr"),
        ("email", "juana arroba example punto es"),
        ("email", "juana [arroba] example [punto] museum"),
        ("phone", "%2B1 202 555 0143"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192[.]0[.]2[.]１７"),
        ("card", "Four one one one 1111 1111 eins eins eins eins"),
        ("phone", "plus one two zero two 555 zero one four three"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    text = f"😀 two\N{ZERO WIDTH JOINER} (dot) things: {disguised}; six more"
    assert (kind, disguised, False) in [
        (k, text[start:end], base) for k, start, end, base in pii_spans(text)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at nine, one or two of us at the dot on the map.",
        "It was at this point de facto law: 3 apples @ 1.50 each, up 5%40 days later.",
        "Desde mi punto de vista, una arroba de vino; created_at_time.max &#0; &#9999999;",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert not pii_spans(text)


def test_phone_span_extends_over_spelled_digits_but_not_single_word():
    assert pii_spans("+1 202 555 0143 Un homme") == [("phone", 0, 15, True)]
    assert pii_spans("+1 202 555 01 four three")[-1] == ("phone", 0, 24, False)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "one ", " at a", " @ a", "&#1;", "+1 "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert pii_spans(unit * 100_000 + ", jane@example.com")[0].kind == "email"


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_prose(50_000)
    texts = [
        *BLANK_TEXTS,
        f"{long_text} a [at] b.org",
        "192.0.2.1@x.org!",
        "192.0.2.1@x.org!",
    ]
    docs_df = make_documents_df(spark, texts, ids=[0, 1, None, 3, 4, 4])
    assert [len(row.spans) for row in find_pii(docs_df).collect()] == [0, 0, 0, 1, 2, 2]

    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    rows = redacted_df.collect()
    assert [row.text for row in rows] == [
        *BLANK_TEXTS,
        f"{long_text} [EMAIL]",
        *["[EMAIL]!"] * 2,
    ]
    assert all(
        row.n_chars == len(row.text or "") and row.spans == "mine" for row in rows
    )
    assert (
        not find_pii(docs_df.limit(0)).collect()
        + redact_pii(docs_df.limit(0)).collect()
    )


def test_query_hashes_and_counts_match_reference_spans(spark, sample_dir):
    rows_by_id = collect_by_doc_id(queries.personal_data(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        spans, row = find_reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
