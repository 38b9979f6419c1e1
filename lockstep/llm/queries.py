"""Predefined corpus queries over a data folder with ``documents``, ``pages`` and ``benchmark``.

Queries that need temporary storage accept a ``Scratch``. If none is given, they create one and do
not clean it up, because the returned DataFrame reads from it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import pii, secret_scan
from lockstep.llm.decontamination import find_contamination
from lockstep.llm.language_id import identify_language, train_language_model
from lockstep.llm.licenses import find_licenses
from lockstep.llm.near_duplicates import find_near_duplicates
from lockstep.llm.packing import Encoder, bucket_chunks, decompose
from lockstep.llm.quality import evaluate_quality
from lockstep.llm.sharding import assign_shards
from lockstep.llm.spans import spans_as_text
from lockstep.llm.url_filters import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder

SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# URL patterns for gambling, adult, pharmacy, spam and advertising sites, and for non-prose pages.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^cheap-pills^",
    "^viagra^",
    "||spam^",
    "||ads^",
    "||adserver^",
    "/wp-login.php^",
    "/checkout/*?*cart=",
)
CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the 49k word-level BPE from ``tokenizer_dir`` or ``TOKENIZER_DIR``, with end ID 2."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Encoder(path, end_id=2, by_word=True)


def packed_sequences(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return the sequence, bucket and token ID checksum of each power-of-two document chunk."""
    chunks = decompose(_read_documents(spark, data_dir), load_word_encoder())
    checksummed_df = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    bucketed_df = bucket_chunks(checksummed_df, scratch or Scratch(spark))
    return bucketed_df.select(*CHUNK_COLUMNS, "bucket", "position", "batch")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated matches."""
    return _span_report(pii.find_pii(_read_documents(spark, data_dir)), pii.KINDS)


def near_duplicates(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), scratch or Scratch(spark)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, their spans and minimum containment."""
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("licenses.kind")), ",").alias(
            "license_ids"
        ),
        spans_as_text("licenses").alias("spans"),
        F.array_min("licenses.containment").alias("min_containment"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return each page's host, path, matching site rule or pattern, and verdict."""
    sites = _literal_table(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _literal_table(
        spark, [(p, "block") for p in BLOCKED_PATTERNS], "pattern", "verdict"
    )
    pages = DataFolder(spark, data_dir).read("pages").select("page_id", "url")
    rules = compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))
    return classify_urls(pages, rules, scratch or Scratch(spark)).drop("url")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training by ID checksum."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def shards(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Assign documents to eight shards of similar byte size. Identical texts share a shard."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return assign_shards(docs, scratch or Scratch(spark), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contamination(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, benchmark items and spans."""
    benchmark = DataFolder(spark, data_dir).read("benchmark")
    matches_df = find_contamination(
        _read_documents(spark, data_dir), benchmark, scratch or Scratch(spark)
    )
    span_strings = F.transform(
        "spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(span_strings, ",").alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return each document's counts, distances from its language profile, and quality verdict."""
    docs = _read_documents(spark, data_dir, "lang")
    return evaluate_quality(docs, scratch or Scratch(spark)).drop("text", "lang")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.bootstrap_samples(docs))
    return _span_report(secret_scan.find_secrets(docs, model), secret_scan.BASE_KINDS)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *extra_cols)
    )


def _literal_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .toDF(*columns)
    )


def _span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans_as_text(base_spans), 256).alias("base_sha256"),
        spans_as_text("spans").alias("spans"),
    )
