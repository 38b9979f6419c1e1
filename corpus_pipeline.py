"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents`` and ``benchmark``. Every stage except the last preserves its input columns, regardless
of their names. All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.decontamination import drop_contaminated
from lockstep.llm.near_duplicates import drop_near_duplicates
from lockstep.llm.packing import bucket_chunks, decompose
from lockstep.llm.pii import redact_pii
from lockstep.llm.quality import drop_low_quality
from lockstep.llm.queries import CHUNK_COLUMNS, load_word_encoder
from lockstep.scratch import Scratch
from lockstep.session import get_session
from lockstep.sources.inputs import DataFolder


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive or atypical for its language."""
    return drop_low_quality(docs, scratch or Scratch(spark))


def deduplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, scratch or Scratch(spark))


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages.

    Documents with no words are kept.
    """
    benchmark_df = DataFolder(spark, sf_dir).read("benchmark")
    return drop_contaminated(docs, benchmark_df, scratch or Scratch(spark))


def redact(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_pii(docs)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Split each document into sequences of token ``ids`` with power-of-two lengths.

    Null text is treated as empty.
    """
    sequences_df = bucket_chunks(
        decompose(docs, load_word_encoder()), scratch or Scratch(spark)
    )
    checksummed_df = sequences_df.withColumn("ids_crc32", F.crc32("ids"))
    return checksummed_df.select(*CHUNK_COLUMNS, "bucket", "position", "batch", "ids")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, scratch: Scratch | None = None) -> DataFrame:
    """Run all stages on ``documents``, with each reading the previous stage's Parquet output.

    Stage outputs are stored in ``scratch``. A stage's temporary files are deleted when it finishes.
    """
    scratch = scratch or Scratch(spark)
    docs = DataFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        with Scratch(spark) as stage_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir, stage_scratch))
    return docs


def main(data_dir: str, output_dir: str) -> None:
    """Write the sequences to a new directory, partitioned by length bucket."""
    spark = get_session()
    with Scratch(spark) as scratch:
        run(spark, data_dir, scratch).write.partitionBy("bucket").parquet(output_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    main(*sys.argv[1:])
