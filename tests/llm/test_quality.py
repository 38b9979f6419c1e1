"""Test quality metrics against a Python reference and filter decisions against the labels."""

import math
import re
from collections import Counter

import pytest

from lockstep.llm import queries
from lockstep.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    compute_reference_profiles,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import plan

CLEAN_TEXTS = [generate_prose(150, seed) for seed in range(30)]
# Synthetic low-quality texts: all caps, excessive symbols, a keyword list and a repeated phrase.
LOW_QUALITY_TEXTS = [
    generate_prose(150).upper(),
    generate_prose(150).replace(" ", "$$$ "),
    " ".join(word for word in generate_prose(400).split() if len(word) == 6),
    f"{generate_prose(10)} " * 9,
]
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def jensen_shannon_distance(p_dist, q_dist):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    mixture_entropy = entropy(
        [(p + q) / 2 for p, q in zip(p_dist, q_dist, strict=True)]
    )
    return math.sqrt(mixture_entropy - (entropy(p_dist) + entropy(q_dist)) / 2)


def test_edge_case_counts_and_distances_match_reference(spark, scratch):
    passage = generate_prose(9, seed=50)
    edge_cases = [
        *BLANK_TEXTS,
        "a " * 8,
        "a " * 9,
        "é😀\xa0x\v<#>\r\nsame\nsame\n \n \nsame\r\n",
        f"{passage} {generate_prose(42, 51)} {passage}",
        f"{passage} {generate_prose(41, 51)} {passage}",
        f"{generate_prose(60_000, 52)} {generate_prose(500, 52)}",
    ]
    texts = [*edge_cases, f"Mr. X paid 12 $ {generate_prose(80)}", *CLEAN_TEXTS]
    docs_df = make_documents_df(spark, texts)
    profiles_df = scratch.keep(compute_reference_profiles(docs_df, scratch))
    rows_by_id = collect_by_doc_id(
        evaluate_quality(docs_df, scratch, references=profiles_df)
    )
    assert [
        tuple(rows_by_id[doc_id][column] for column in COUNT_COLUMNS)
        for doc_id in sorted(rows_by_id)
    ] == list(map(counts, texts))
    assert [rows_by_id[doc_id].kept for doc_id in range(len(edge_cases))] == [
        False
    ] * 6 + [True, False, True]
    assert rows_by_id[4].char_distance is None and rows_by_id[4].word_distance is None

    row = rows_by_id[len(edge_cases)]
    english_profile = profiles_df.where("lang = 'en'").first()
    char_classes = ("[a-z]", " ", "[A-Z]", "[0-9]", "[.]", "[$]")
    frequencies = [
        len(re.findall(pattern, row.text)) / len(row.text) for pattern in char_classes
    ]
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance(frequencies, english_profile.class_shares)
    )
    words = row.text.split()
    frequencies = [
        words.count(word) / len(words) for word in english_profile.common_words
    ]
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*frequencies, 1 - sum(frequencies)], english_profile.word_shares
        )
    )


def test_common_words_are_exact_regardless_of_word_length(spark, scratch):
    texts = {
        "short": " ".join([*"abcdefghijklmnopqrst"] * 9 + ["lengthy", "wording"]),
        "mixed": generate_prose(3000) + " Nevertheless | größtenteils etc." * 120,
        "tied": " ".join([*"bcdefghijklmnopq", "aardvark"] * 9),
        "long": "kuitenkin esimerkiksi kuitenkin " * 20,
    }
    docs_df = make_documents_df(spark, list(texts.values()), langs=list(texts))
    profiles_df = compute_reference_profiles(
        docs_df, scratch, QualityRules(min_reference_documents=1)
    )
    profiles_by_lang = {row.lang: row for row in profiles_df.collect()}
    for lang, text in texts.items():
        word_counts = Counter(text.split())
        common_words = sorted(
            filter(str.isalpha, word_counts),
            key=lambda word: (-word_counts[word], word),
        )[:16]
        frequencies = [word_counts[word] / word_counts.total() for word in common_words]
        assert profiles_by_lang[lang].common_words == common_words
        assert profiles_by_lang[lang].word_shares == pytest.approx(
            [*frequencies, 1 - sum(frequencies)]
        )


def test_drops_low_quality_rows_and_preserves_others(spark, scratch):
    texts = [
        *CLEAN_TEXTS,
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1],
        CLEAN_TEXTS[2],
        *LOW_QUALITY_TEXTS,
        LOW_QUALITY_TEXTS[0],
    ]
    langs = ["en"] * 31 + [None, "rare"] + ["en"] * 4 + [None]
    docs_df = make_documents_df(
        spark, texts, [*range(30), 0, None, *range(32, 38)], langs
    )
    assert Counter(drop_low_quality(docs_df, scratch).collect()) == Counter(
        docs_df.collect()[:33]
    )


def test_handles_too_few_documents_for_reference_profile(spark, scratch):
    assert not evaluate_quality(make_documents_df(spark, []), scratch).collect()
    assert (
        evaluate_quality(make_documents_df(spark, LOW_QUALITY_TEXTS[:1]), scratch)
        .first()
        .kept
    )


def test_query_matches_labels_without_python_udfs(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir, scratch)
    assert not re.search("Python|Pandas|Arrow|hashpartitioning", plan(verdicts_df))
    rows_by_id = collect_by_doc_id(verdicts_df)
    for doc in read_table_rows(data_dir, "documents"):
        assert rows_by_id[doc["doc_id"]][1:7] == counts(doc["text"])
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
