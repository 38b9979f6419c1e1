"""Bucketed Parquet datasets that can be joined on their bucket key without a shuffle.

Spark only supports bucketed reads and writes through catalog tables, so these helpers register a
table for the duration of each call. The table is external, so dropping it preserves the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"lockstep_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketSpec:
    """A specification for hash-partitioning rows by ``key`` into ``count`` buckets."""

    spark: SparkSession
    count: int
    key: tuple[str, ...]

    def write(self, writer: DataFrameWriter, path: str) -> None:
        """Write a new bucketed dataset. Rows should already be partitioned to match the buckets."""
        with _temp_table_name(self.spark) as name:
            bucketed_writer = writer.bucketBy(self.count, *self.key).sortBy(*self.key)
            bucketed_writer.saveAsTable(name, format="parquet", path=path)

    def read(self, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed dataset created by ``write``."""
        key_columns = ", ".join(f"`{column}`" for column in self.key)
        location = path.replace("'", r"\'")
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({key_columns}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name).select("*")
