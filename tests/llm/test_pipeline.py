"""End-to-end tests that the packed sequences reflect every stage of the corpus pipeline."""

import corpus_pipeline
from lockstep.llm.queries import load_word_encoder
from lockstep.operators.frames import create_small_dataframe
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, generate_prose

QUESTION = generate_prose(40, seed=99)


def get_packed_ids(spark, scratch, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [{"item_id": 1, "text": QUESTION}], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, str(data_dir), scratch).orderBy("start").collect()
    ):
        token_ids_by_doc[row.doc_id] = token_ids_by_doc.get(row.doc_id, b"") + row.ids
    return token_ids_by_doc


def test_packs_only_filtered_deduplicated_and_redacted_texts(spark, scratch, tmp_path):
    clean_texts = {doc_id: generate_prose(150, doc_id) for doc_id in range(20)} | {
        None: generate_prose(150, 20),
        21: generate_prose(9000, 21),
    }
    duplicate_rows = [
        (0, clean_texts[0]),
        (30, clean_texts[1]),
        (31, f"{clean_texts[2]} and more"),
    ]
    rejected_rows = [
        (32, generate_prose(150, 32).upper()),
        (33, f"{generate_prose(100, 33)} {QUESTION}"),
    ]
    # The email address is synthetic.
    pii_row = (34, f"{generate_prose(150, 34)} jane [at] example.com")
    rows = [
        *clean_texts.items(),
        *duplicate_rows,
        *rejected_rows,
        pii_row,
        *enumerate(BLANK_TEXTS, 40),
    ]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )

    encode = load_word_encoder()
    expected_texts = clean_texts | {34: f"{generate_prose(150, 34)} [EMAIL]"}
    expected_token_ids = {
        doc_id: encode(text.encode()) for doc_id, text in expected_texts.items()
    }
    assert get_packed_ids(spark, scratch, tmp_path, docs_df) == expected_token_ids


def test_empty_corpus_produces_no_sequences(spark, scratch, tmp_path):
    assert not get_packed_ids(spark, scratch, tmp_path, make_documents_df(spark, []))
