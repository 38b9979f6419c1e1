"""Test that license templates are detected at any offset, even with minor edits."""

import random

import pytest

from lockstep.llm import queries
from lockstep.llm.license_templates import TEMPLATES
from lockstep.llm.licenses import LicenseScanner, find_licenses
from lockstep.llm.words import normalize_text
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)

SCANNER = LicenseScanner()


def shingles(text):
    words = normalize_text(text.encode()).split()
    return list(zip(words, words[1:], words[2:]))


def test_band_settings_guarantee_retrieval():
    assert all(index.collision_probability >= 1 - 1e-6 for index in SCANNER.indexes)


def test_detects_each_template_with_correct_license_and_span():
    for i, (name, template) in enumerate(TEMPLATES):
        text = f"Ünïcode {generate_prose(i)} {template.upper()} {generate_prose(30)}"
        [(license_id, start, end, containment)] = SCANNER(text.encode())[0]
        assert (license_id, text[start:end], containment) == (
            name,
            template.upper().rstrip("."),
            1.0,
        )


def test_retrieval_matches_brute_force_sliding_window():
    rng, outcomes = random.Random(1), set()
    for name, template in TEMPLATES[:9] * 8:
        words = template.split()
        for _ in range(rng.randint(0, len(words) // 7 + 1)):
            words.insert(rng.randrange(len(words)), "other")
        text = f"{generate_prose(rng.randint(0, 200))} {' '.join(words)}"
        template_shingles, doc_shingles = set(shingles(template)), shingles(text)
        window_size = -(-5 * len(shingles(template)) // 4)
        max_overlap = max(
            len(template_shingles.intersection(doc_shingles[i : i + window_size]))
            for i in range(len(doc_shingles))
        )
        expected = (
            [max_overlap / len(template_shingles)]
            if 100 * max_overlap >= 80 * len(template_shingles)
            else []
        )
        assert [
            match[3] for match in LicenseScanner([(name, template)])(text.encode())[0]
        ] == expected
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


def test_scattered_fragments_do_not_match():
    words = TEMPLATES[0][1].split()
    text = f" {generate_prose(20)} ".join(
        " ".join(words[i : i + 8]) for i in range(0, len(words), 5)
    )
    assert SCANNER(text.encode()) == ([],)


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError):
        LicenseScanner([("Short", "two words")])


def test_handles_edge_cases(spark):
    notice = "All rights reserved."
    texts = [
        *BLANK_TEXTS,
        f"{notice} {generate_prose(100_000)} under the MIT license",
        notice,
        notice,
    ]
    docs_df = make_documents_df(spark, texts, ids=[0, 1, None, 3, 4, 4])
    rows = find_licenses(docs_df).collect()
    assert [len(row.licenses) for row in rows] == [0, 0, 0, 2, 1, 1]
    assert all(row.analysis == "mine" for row in rows)
    assert not find_licenses(docs_df.limit(0)).collect()


def test_query_finds_notices_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_by_doc_id(queries.license_notices(spark, data_dir))
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
    }
    for doc in read_table_rows(data_dir, "documents"):
        detected_ids = set(rows[doc["doc_id"]].license_ids.split(","))
        assert detected_ids & markers.keys() == {
            name for name in markers if markers[name] in (doc["text"] or "")
        }
