"""Small DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lockstep.entities import COLUMN_DEFAULTS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "object_type"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies the source of each row."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into every predicate that uses it, so
    work such as parsing is repeated for each one. Generator output is never inlined.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def add_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Append any ``fields`` missing from ``df``, filled with their default values."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = {
        field.name: F.lit(COLUMN_DEFAULTS.get(field.name)).cast(field.dataType)
        for field in fields
        if field.name.lower() not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few report rows.

    Keys outside the schema are ignored and missing keys become null. The rows are transferred via
    Arrow, so reading them starts no Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
