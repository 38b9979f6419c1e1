"""Outgoing requests, stored as JSON Lines with one batch and its ready-to-send ``body`` per line.

Each line also includes its ``batch_no`` and the ``row_nos`` of its drafts, so that a request
rejected by the source can be traced back to its input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BODY_SCHEMA = "struct<inputs array<struct<properties map<string,string>>>>"
BATCH_SCHEMA = f"batch_no bigint, row_nos array<bigint>, body {BODY_SCHEMA}"


def write_batches(batches: DataFrame, path: str) -> None:
    """Write batches to a new folder. If any batch fails, the job fails and nothing is committed."""
    batches.write.json(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read stored batches. A line that does not match the schema fails the job."""
    return spark.read.schema(BATCH_SCHEMA).json(path, mode="FAILFAST")
