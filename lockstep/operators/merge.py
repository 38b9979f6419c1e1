"""Key-based upserts and inserts.

These avoid full outer joins, which always shuffle both sides. The table is not shuffled if the
batch is small enough for Spark to broadcast; otherwise it is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import DELETE_COLUMNS, KEY
from lockstep.operators.skew import lookup_join

INSERTED = "_inserted"


def lookup_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose id appears in ``keys``."""
    return df.join(keys.select(KEY), KEY, "left_semi")


def exclude_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the rows whose key does not appear in ``keys``."""
    return df.join(keys.select(*on), list(on), "left_anti").select(*df.columns)


def upserted_rows(
    table: DataFrame, batch: DataFrame, rank: Column | None = None
) -> DataFrame:
    """Return the rows updated or inserted by upserting ``batch``, which must have one row per id.

    Every column in the batch overwrites the existing value, even with null, except the delete
    columns, which only reconciliation changes. Columns missing from the batch keep their values.
    Only the preserved columns are read from the table. ``_inserted`` flags new ids.

    If ``rank`` is given, it is evaluated on both sides, and an existing row that ranks higher than
    the incoming row is left unchanged. Without it, an older version overwrites a newer one.
    """
    rank = F.lit(0) if rank is None else rank
    update_cols = set(batch.columns) - set(DELETE_COLUMNS)
    preserved_cols = [name for name in table.columns if name not in update_cols]
    existing = lookup_by_keys(table, batch).select(
        KEY, F.struct(rank.alias("_rank"), *preserved_cols).alias("stored")
    )

    def build_merge_expr(name: str) -> str:
        if name in update_cols:
            return f"`{name}`"
        if name in batch.columns:
            return f"IF(stored IS NULL, `{name}`, stored.`{name}`) AS `{name}`"
        return f"stored.`{name}`"

    return (
        batch.join(existing, KEY, "left")
        .where(F.isnull("stored") | (rank >= F.col("stored._rank")))
        .selectExpr(
            *map(build_merge_expr, table.columns), f"stored IS NULL AS {INSERTED}"
        )
    )


def untouched_rows(
    table: DataFrame, batch: DataFrame, rank: Column | None = None
) -> DataFrame:
    """Return the rows an upsert leaves unchanged, with the same schema as ``upserted_rows``."""
    if rank is None:
        unchanged = exclude_keys(table, batch)
    else:
        batch_ranks = batch.select(F.col(KEY).alias("_key"), rank.alias("_rank"))
        is_superseded = (F.col(KEY) == F.col("_key")) & (F.col("_rank") >= rank)
        unchanged = table.join(batch_ranks, is_superseded, "left_anti")
    return unchanged.withColumn(INSERTED, F.lit(False))


def upsert(table: DataFrame, batch: DataFrame, rank: Column | None = None) -> DataFrame:
    """Return the full table after an upsert. The table must not be heavily skewed on any id."""
    return untouched_rows(table, batch, rank).unionByName(
        upserted_rows(table, batch, rank)
    )


def insert_rows(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch``, whose ids must be new, and flag its rows with ``_inserted``."""
    inserted = batch.withColumn(INSERTED, F.lit(True))
    return table.withColumn(INSERTED, F.lit(False)).unionByName(
        inserted, allowMissingColumns=True
    )


def _filter_new_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    return exclude_keys(batch, table.select(KEY).distinct())


def insert_missing(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the ``batch`` rows whose id is not in the table, even as a tombstone."""
    return insert_rows(table, _filter_new_rows(batch, table))


def upsert_with_duplicates(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert into a table that is not deduplicated, where an id may have any number of rows."""
    update_cols = [name for name in batch.columns if name not in (KEY, *DELETE_COLUMNS)]
    joined = lookup_join(
        table, batch.select(KEY, F.struct(*update_cols).alias("offer")), KEY
    )
    updates = {
        name: F.expr(f"IF(offer IS NULL, `{name}`, offer.`{name}`)")
        for name in update_cols
    }
    return insert_rows(
        joined.withColumns(updates).drop("offer"), _filter_new_rows(batch, table)
    )
