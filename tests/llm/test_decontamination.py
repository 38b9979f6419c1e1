"""Test automaton-based contamination matching against a brute-force n-gram comparison."""

import hashlib
import random
import re

import pytest

from lockstep.llm import queries
from lockstep.llm.decontamination import drop_contaminated, find_contamination
from lockstep.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    generate_prose,
    read_table_rows,
)

QUESTION = generate_prose(30, seed=1)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Ça va, 42?"),
    (3, "ha ha"),
    (None, "no id"),
]
ITEMS += [(4, None), (5, "?!")]
TEXTS = [
    *BLANK_TEXTS,
    f"😀 -- {QUESTION.upper().replace(' ', ', ')}! Ça VA (42) und ça va 42",
    " ".join(QUESTION.split()[5:17]),
    f"{generate_prose(100_000)} {' '.join(QUESTION.split()[5:18])}",
    "aha ha ha ha hat",
    f"No ID {generate_prose(38)}",
    f"No ID {generate_prose(39)}",
]


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(text, items, window_words=13):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        width = min(window_words, len(item))
        ngrams = {item[i : i + width] for i in range(len(item) - width + 1)}
        for i in (i for i in range(len(words)) if words[i : i + width] in ngrams):
            hit_positions.update(range(i, i + width))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        0 < len(words) <= 20 * len(hit_positions),
    )


def make_benchmark_df(spark, items):
    rows = [
        {"item_id": item_id, "text": text, "answer": "forty two"}
        for item_id, text in items
    ]
    return create_small_dataframe(
        spark, rows, "item_id long, text string, answer string"
    )


@pytest.mark.parametrize("max_bytes", [1_000_000, 70])
def test_handles_edge_cases_with_single_or_multiple_automata(spark, scratch, max_bytes):
    docs_df = make_documents_df(spark, TEXTS)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    rows = collect_by_doc_id(
        find_contamination(
            docs_df, benchmark_df, scratch, max_benchmark_bytes=max_bytes
        )
    )
    for doc_id, text in enumerate(TEXTS):
        row = rows[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, ITEMS)
    assert [TEXTS[3][start:end] for start, end in rows[3].spans] == [TEXTS[3][5:-14]]
    assert [TEXTS[6][start:end] for start, end in rows[6].spans] == ["ha ha ha"]


@pytest.mark.parametrize("window_words", [1, 4, 7, 13])
def test_finds_ngrams_regardless_of_block_alignment(spark, scratch, window_words):
    rng = random.Random(window_words)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "b", "ab"], [6, 3, 1], k=rng.randint(3, max_words))
        )

    items = [
        (0, QUESTION),
        (1, QUESTION),
        *((item_id, generate_text(30)) for item_id in range(2, 20)),
    ]
    question_words = QUESTION.split()
    lengths = (window_words - 1, window_words)
    texts = [
        " ".join(question_words[i : i + length])
        for i in range(30)
        for length in lengths
    ]
    texts += [generate_text(60) for _ in range(100)]
    docs_df = make_documents_df(spark, texts)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), scratch, window_words=window_words
    )
    for row in result_df.collect():
        actual = (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        assert actual == brute_force_contamination(row.text, items, window_words)


def test_materializes_only_hits_between_benchmark_chunks(spark, scratch, monkeypatch):
    original_keep, materialized_dfs = scratch.keep, []

    def spy_keep(df):
        materialized_dfs.append(original_keep(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(scratch, "keep", spy_keep)
    monkeypatch.setattr("lockstep.llm.rows.MAX_BROADCAST_BYTES", 0)
    items = [(item_id, generate_prose(15, item_id)) for item_id in range(8)]
    benchmark_text = " ".join(text for _, text in items)
    texts = [None, "clean", benchmark_text, benchmark_text]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    rows = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, scratch, max_benchmark_bytes=400)
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for _, row in sorted(rows.items())]
    assert actual == [brute_force_contamination(text, items)[:3] for text in texts]
    assert [(df.columns, df.count()) for df in materialized_dfs] == [
        (["digest", "hits"], 1)
    ]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, scratch):
    docs_df = make_documents_df(
        spark, [None, "clean", "clean", QUESTION, "Forty-two."], [None, 1, 1, 2, 3]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, ITEMS), scratch, columns=["text", "answer"]
    )
    assert clean_df.collect() == docs_df.collect()[:3]


def test_handles_empty_tables(spark, scratch):
    clean_df = drop_contaminated(
        make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, []), scratch
    )
    assert clean_df.count() == 1
    assert not find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, ITEMS), scratch
    ).collect()


def test_query_matches_brute_force(spark, sample_dir, scratch):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    rows = collect_by_doc_id(queries.contamination(spark, sample_dir, scratch))
    assert any(row.contaminated for row in rows.values())
    for doc in read_table_rows(sample_dir, "documents"):
        n_words, n_hit, item_ids, is_contaminated = brute_force_contamination(
            doc["text"], items
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc["doc_id"]][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            is_contaminated,
        )
