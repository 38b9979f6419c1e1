"""Test that reassembled chunks exactly reproduce the tokenizer's token ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lockstep.llm import queries
from lockstep.llm.packing import Encoder, bucket_chunks, decompose, chunk_lengths
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(f"{TOKENIZER_DIR}/word_bpe_49k.json")
SMALL_CACHE_ENCODER = Encoder(
    f"{TOKENIZER_DIR}/word_bpe_49k.json", end_id=2, by_word=True, max_cached_words=20
)


def encode_text(text, tokenizer=TOKENIZER):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x01",
    "\x1c",
    "\xa0",
    "\N{COMBINING ACUTE ACCENT}",
    "'s",
    "ΑΣ",
    "İ",
    "<|endoftext|>",
]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert SMALL_CACHE_ENCODER(text.encode()) == encode_text(text).tobytes()


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = f"{TOKENIZER_DIR}/byte_bpe_50k.json"
    text = "Two  words\n\nand more"
    assert (
        Encoder(path, 2)(text.encode())
        == encode_text(text, Tokenizer.from_file(path)).tobytes()
    )


def test_chunk_lengths_follow_binary_decomposition():
    assert list(chunk_lengths(2 * 4096 + 512 + 5, 4096)) == [4096, 4096, 512, 4, 1]


def test_edge_case_rows_round_trip(spark, scratch):
    texts = [
        *BLANK_TEXTS,
        generate_prose(30_000),
        "x" * 20_000,
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [0, 1, 2, 3, 4, 5, 5, None]
    chunks_df = decompose(
        make_documents_df(spark, texts, doc_ids), queries.load_word_encoder()
    )
    rows = bucket_chunks(chunks_df, scratch, batch_tokens=8192).collect()

    for doc_id, text in zip(doc_ids, texts):
        chunks = sorted(
            {(row.start, bytes(row.ids)) for row in rows if row.doc_id == doc_id}
        )
        assert b"".join(chunk for _, chunk in chunks) == encode_text(text).tobytes()
    assert sum(row.length for row in rows) == sum(
        len(encode_text(text)) for text in texts
    )
    assert len({row.sequence_id for row in rows}) == len(rows)
    bucket_positions = defaultdict(list)
    for row in rows:
        assert (row.length, row.offset) == (2**row.bucket, 0)
        assert row.batch == row.position // (8192 // row.length)
        bucket_positions[row.bucket].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in bucket_positions.values()
    )


def test_empty_input_returns_no_chunks(spark, scratch):
    assert not bucket_chunks(
        decompose(make_documents_df(spark, []), queries.load_word_encoder()), scratch
    ).count()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose(
            make_documents_df(spark, []), queries.load_word_encoder(), max_length=1000
        )


def test_query_covers_every_token_exactly_once(spark, sample_dir, scratch):
    token_ids = {
        doc["doc_id"]: encode_text(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    offsets = dict.fromkeys(token_ids, 0)
    for row in sorted(queries.packed_sequences(spark, sample_dir, scratch).collect()):
        assert (row.start, row.doc_tokens) == (
            offsets[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        offsets[row.doc_id] += row.length
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
