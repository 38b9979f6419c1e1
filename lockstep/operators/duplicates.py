"""Duplicate key detection and deduplication. The warehouse does not enforce unique keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY


def _value_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name != KEY]


def _max_aggregates(columns: list[str]) -> list[Column]:
    return [F.expr(f"max(`{name}`) AS `{name}`") for name in columns]


def _count_row_copies(table: DataFrame) -> DataFrame:
    """Return the distinct rows of a table with their occurrence count in ``copies``."""
    return table.groupBy(*table.columns).agg(F.count("*").alias("copies"))


def collapse_max(table: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate by id, taking the maximum non-null value of each column.

    Any tombstone marks the result as deleted, and the result may mix values from different rows.
    ``count_as`` adds a column with the number of input rows per id.
    """
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return table.groupBy(KEY).agg(*_max_aggregates(_value_columns(table)), *count_aggs)


def audit_collapse(table: DataFrame) -> DataFrame:
    """Like ``collapse_max``, adding ``n_rows`` and ``mixed`` (the result matches no input row)."""
    value_cols = _value_columns(table)
    # A row with the maximum of every column also sorts highest, so only that row can match.
    max_row = F.max(F.struct(*value_cols)).alias("greatest_row")
    return (
        table.groupBy(KEY)
        .agg(*_max_aggregates(value_cols), F.count("*").alias("n_rows"), max_row)
        .withColumn("mixed", F.col("greatest_row") != F.struct(*value_cols))
        .drop("greatest_row")
    )


def collapse_latest(table: DataFrame, count_as: str | None = None) -> DataFrame:
    """Keep the most recently synced row per id, breaking ties by the greatest column values."""
    order_cols = dict.fromkeys(["synced_at", "modified_at", *_value_columns(table)])
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    latest = table.groupBy(KEY).agg(
        F.max(F.struct(*order_cols)).alias("row"), *count_aggs
    )
    return latest.select(
        KEY, *(f"row.`{name}`" for name in _value_columns(table)), *latest.columns[2:]
    )


def duplicate_keys(table: DataFrame) -> DataFrame:
    """Return duplicated ids with ``n_rows`` and ``n_variants``, which is 1 for exact duplicates."""
    return (
        _count_row_copies(table)
        .groupBy(KEY)
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .where("n_rows > 1")
    )


def duplicate_summary(table: DataFrame) -> DataFrame:
    """Return one row counting the table's rows, distinct ids, duplicated ids and surplus rows."""
    return (
        table.groupBy(KEY)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS n_rows",
            "count(*) AS n_ids",
            "count_if(copies > 1) AS duplicated_ids",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
        )
    )
