"""Helpers for building small test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from lockstep.operators.frames import create_small_dataframe

# Extra input columns whose names deliberately collide with output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "analysis",
    "spans",
    "kept",
    "size",
    "count",
    "key",
    "score",
    "host",
    "a.b",
)
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)
BLANK_TEXTS = [None, "", " \t\n"]
_FUNCTION_WORDS = "the of and to in is that it was for".split()


def make_documents_df(spark, texts, ids=None, langs=None):
    """Build a documents DataFrame. By default, ids start at 0 and the language is English."""
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def generate_prose(n_words, seed=0):
    """Generate English-like text by mixing function words with random pseudowords."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    return " ".join(generate_word() for _ in range(n_words))


def collect_by_doc_id(df):
    """Collect a DataFrame into a dict of rows keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def read_table_rows(data_dir, table_name):
    """Read a table's rows from a data directory without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def lower_ascii(text):
    """Lowercase ASCII letters only. Return an empty string for None."""
    return (text or "").encode().lower().decode()
