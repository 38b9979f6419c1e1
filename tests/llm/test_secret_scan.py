"""Tests for regex and randomness-based secret detection. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import queries
from lockstep.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    redact_secrets,
    train_secret_model,
)
from lockstep.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
RANDOM_TOKEN = "zQ7xK2mP9vLw4RtB8nYc3HdJ"


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        bootstrap_samples(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


TEXT_FRAGMENTS = [
    *" =:'\"é",
    "Token",
    "API_KEY",
    "ſecret",
    "abc",
    "0123456789ab",
    "AKIA",
    "MADEUP00",
]


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(model, text):
    assert [span[:3] for span in model(text) if span.base] == find_reference_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
    ],
)
def test_detects_unseen_random_strings(model, alphabet):
    rng = random.Random(0)
    tokens = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    assert (
        sum(model(f"é {t}.") == [("random", 2, len(t) + 2, False)] for t in tokens)
        >= 285
    )


def test_does_not_flag_unseen_identifiers(model):
    assert not model(
        "AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONCURRENT_DOWNLOADS "
        "internationalization_settings usr/local/share/applications how-to-bake-bread-at-home "
        "------------------------------ 3141592653589793238462 Donaudampfschifffahrtsgesellschaft"
    )


def test_model_scores_follow_training_labels(spark):
    ascending = string.ascii_lowercase
    descending = string.ascii_lowercase[::-1]
    examples = [
        (ascending, True),
        (descending, False),
        (None, True),
        ("é", False),
        (descending, None),
    ]
    rows = [{"text": text, "is_secret": label} for text, label in examples * 5]
    trained_model = train_secret_model(
        create_small_dataframe(spark, rows, "text string, is_secret boolean")
    )
    assert trained_model.score(ascending) > 1 > -1 > trained_model.score(descending)


def test_empty_corpus_falls_back_to_pattern_matching(spark):
    untrained_model = train_secret_model(
        bootstrap_samples(make_documents_df(spark, []))
    )
    assert [
        span.kind for span in untrained_model(f"{RANDOM_TOKEN} passwd: made-up")
    ] == ["assign"]
    assert not find_secrets(make_documents_df(spark, []), untrained_model).collect()


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_prose(50_000)
    assignment = f"token={'0f' * 12}!"
    texts = [
        *BLANK_TEXTS,
        f"{long_text} {RANDOM_TOKEN}==",
        "x" * 500_000,
        assignment,
        assignment,
    ]
    docs_df = make_documents_df(spark, texts, ids=[0, 1, 2, None, 4, 5, 5])
    trained_model = train_secret_model(bootstrap_samples(docs_df, per_document=200))
    assert [
        len(row.spans) for row in find_secrets(docs_df, trained_model).collect()
    ] == [0, 0, 0, 1, 0, 2, 2]
    rows = redact_secrets(docs_df, trained_model).collect()
    assert [row.text for row in rows[3:]] == [
        f"{long_text} [RANDOM]",
        texts[4],
        *["[ASSIGN]!"] * 2,
    ]
    assert all(row.spans == "mine" for row in rows)


def test_query_hashes_and_counts_match_reference_spans(spark, data_root):
    rows_by_id = collect_by_doc_id(
        queries.leaked_secrets(spark, str(data_root / "sf0.01"))
    )
    for doc in read_table_rows(data_root / "sf0.01", "documents"):
        spans, row = find_reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
