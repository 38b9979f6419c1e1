"""Test language identification for held-out accuracy and confidence calibration."""

import pytest

from lockstep.llm import queries
from lockstep.llm.language_id import Training, identify_language, train_language_model
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def model(spark, folder):
    return train_language_model(
        spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 2 = 0")
    )


def test_held_out_accuracy(spark, folder):
    rows = collect_by_doc_id(queries.languages(spark, folder))
    held_out = [
        doc
        for doc in read_table_rows(folder, "documents")
        if rows[doc["doc_id"]].held_out
    ]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(
        rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) > 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_short_text_scores_are_calibrated(model, folder):
    held_out = [
        doc for doc in read_table_rows(folder, "documents") if doc["doc_id"] % 2
    ]
    predictions = [
        (doc["lang"], *model(doc["text"][-n:].encode()))
        for doc in held_out
        for n in (4, 12)
    ]
    correct = [lang == lang_pred for lang, lang_pred, _, _ in predictions]
    assert abs(sum(pred[2] for pred in predictions) - sum(correct)) < 0.07 * len(
        predictions
    )
    accepted = [
        is_correct for is_correct, pred in zip(correct, predictions) if not pred[3]
    ]
    assert len(accepted) < len(correct)
    assert sum(accepted) / len(accepted) > max(0.95, sum(correct) / len(correct))


def test_end_of_long_text_affects_prediction(model, folder):
    text_by_lang = {lang: "" for lang in ("de", "fr")}
    for doc in read_table_rows(folder, "documents"):
        text_by_lang[doc["lang"]] = text_by_lang.get(doc["lang"], "") + doc["text"]
    assert model((text_by_lang["de"][:20_000] + text_by_lang["fr"]).encode())[0] == "fr"


def test_handles_edge_cases(spark):
    texts = [
        *BLANK_TEXTS,
        "12 + 3",
        generate_prose(50_000),
        "ωμέγα και άλφα",
        "ωμέγα και άλφα",
        "και",
    ]
    langs = ["xx", "xx", None, "xx", "en", "el", "el", None]
    docs_df = make_documents_df(spark, texts, [0, 1, 2, 3, None, 5, 5, 6], langs)
    rows = identify_language(docs_df, train_language_model(docs_df)).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["en", "el", "el", "el"]
    assert all(
        row.score == 0 and row.rejected and row.analysis == "mine" for row in rows[:4]
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert untrained_model(b"some words") == ("und", 0.0, True)
    assert not identify_language(
        make_documents_df(spark, []), untrained_model
    ).collect()


def test_rejects_too_many_languages(spark):
    docs_df = make_documents_df(spark, ["a", "b", "c"], langs=["x", "y", "z"])
    with pytest.raises(ValueError):
        train_language_model(docs_df, Training(max_documents=2))
