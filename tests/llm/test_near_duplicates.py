"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from lockstep.llm import queries, statements
from lockstep.llm.bottom_k import SimilarityConfig
from lockstep.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_prose
from tests.support import assert_matches_sql


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_clusters(texts):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build variants around the threshold, a transitive chain, ties, boilerplate and edge cases."""
    rng = random.Random(3)
    variants = [
        apply_random_edits(generate_prose(300, 1), rng.randint(0, 11), rng)
        for _ in range(70)
    ]
    base_words = generate_prose(700, 2).split()
    chain = [" ".join(base_words[start : start + 200]) for start in range(0, 500, 25)]
    ties = [
        " ".join(generate_prose(404, 3).split()[:length]) for length in (404, 304, 228)
    ]
    boilerplate = [
        f"{generate_prose(60, 4)} {generate_prose(rng.randint(1, 25), 100 + n)}"
        for n in range(40)
    ]
    long_pair = [
        generate_prose(20_000, 5),
        apply_random_edits(generate_prose(20_000, 5), 300, rng),
    ]
    short_texts = [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a b c d e",
        "a b c d e",
    ]
    texts = [
        *variants,
        *chain,
        *ties,
        *boilerplate,
        *long_pair,
        *short_texts,
        *BLANK_TEXTS,
        *BLANK_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr("lockstep.llm.rows.MAX_BROADCAST_BYTES", 0)
    texts = make_edge_case_corpus()
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), scratch, block_size=6
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(texts)


def test_single_tile_matches_brute_force():
    texts = [text for text in make_edge_case_corpus() if shingles(text)]
    config = SimilarityConfig()
    shingle_sets = [config.shingle_set(text.encode()) for text in texts]
    labels = config.merge_labels(shingle_sets, np.arange(len(shingle_sets))).tolist()
    assert [labels.index(label) for label in labels] == [
        row[2] for row in brute_force_clusters(texts)
    ]


def test_sketch_prefilter_cutoff_is_well_below_threshold():
    assert 60 <= SimilarityConfig().least_shared <= 68


def test_keeps_one_row_per_cluster(spark, scratch):
    text_a = generate_prose(100, 1)
    text_b = generate_prose(100, 2)
    texts = [text_a, text_a, f"{text_a} more", text_b, text_a, None, ""]
    docs_df = make_documents_df(spark, texts, ids=[5, 5, 7, 7, None, 8, 9])
    deduped_df = drop_near_duplicates(docs_df, scratch)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(5, text_a), (7, text_b), (None, text_a), (8, None), (9, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert not find_near_duplicates(make_documents_df(spark, []), scratch).collect()


def test_query_matches_reference_sql(spark, sample_dir, scratch):
    result_df = queries.near_duplicates(spark, sample_dir, scratch)
    assert_matches_sql(result_df, sample_dir, statements.NEAR_DUPLICATES)
