"""Soft deletes. Deleted records remain in the warehouse as tombstones (rows flagged as deleted)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.entities import KEY
from lockstep.functions.times import timestamp_lit, epoch_micros, month_start
from lockstep.operators.ordering import with_rank
from lockstep.operators.skew import HotKeys, lookup_join

FLAGGED = "_flagged"
RESTORED = "_restored"

# The labels that analysts see in the status column.
DELETED_LABEL = "❌ Deleted"
ACTIVE_LABEL = "✅ Active"


def is_tombstone() -> Column:
    """Return whether a row is soft-deleted. Never null: a null flag means active."""
    return F.expr("is_deleted <=> true")


def active_rows(df: DataFrame) -> DataFrame:
    """Return the rows where ``is_deleted`` is false or null."""
    return df.where("is_deleted = false OR is_deleted IS NULL")


def deleted_rows(df: DataFrame) -> DataFrame:
    """Return the soft-deleted rows."""
    return df.where("is_deleted")


def create_active_view(df: DataFrame, view_name: str) -> None:
    """Register a temp view of the rows where ``is_deleted`` is false, excluding null flags."""
    df.where("NOT is_deleted").createOrReplaceTempView(view_name)


def with_status(df: DataFrame) -> DataFrame:
    """Add a human-readable ``status`` column."""
    return df.withColumn(
        "status", F.when(is_tombstone(), DELETED_LABEL).otherwise(ACTIVE_LABEL)
    )


def _flag_matching_ids(
    df: DataFrame, ids: DataFrame, flag_col: str, hot_keys: HotKeys | None
) -> DataFrame:
    joined = lookup_join(
        df, ids.select(KEY, F.lit(True).alias(flag_col)), KEY, hot=hot_keys
    )
    return joined.fillna({flag_col: False})


def _set_delete_columns(
    df: DataFrame, flag_col: str, deleted_at: datetime | None
) -> DataFrame:
    is_flagged = F.col(flag_col)
    return df.withColumns(
        {
            "is_deleted": F.when(is_flagged, deleted_at is not None).otherwise(
                F.col("is_deleted")
            ),
            "deleted_at": F.when(is_flagged, timestamp_lit(deleted_at)).otherwise(
                F.col("deleted_at")
            ),
        }
    )


def soft_delete(
    df: DataFrame,
    ids: DataFrame,
    detected_at: datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Soft-delete all rows matching the distinct ``ids`` and mark them with ``_flagged``."""
    return _set_delete_columns(
        _flag_matching_ids(df, ids, FLAGGED, hot_keys), FLAGGED, detected_at
    )


def restore(
    df: DataFrame, ids: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Restore the tombstones matching the distinct ``ids`` and mark them with ``_restored``."""
    with_match_flag = _flag_matching_ids(df, ids, RESTORED, hot_keys)
    with_restore_flag = with_match_flag.withColumn(
        RESTORED, F.col(RESTORED) & is_tombstone()
    )
    return _set_delete_columns(with_restore_flag, RESTORED, None)


def is_expired(now: datetime, retention_months: int) -> Column:
    """Return whether a row was soft-deleted more than ``retention_months`` ago. Never null."""
    cutoff = timestamp_lit(now) - F.make_ym_interval(months=F.lit(retention_months))
    return (
        is_tombstone()
        & F.col("deleted_at").isNotNull()
        & (F.col("deleted_at") < cutoff)
    )


def build_deletion_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return tombstones by descending ``deleted_at``, nulls first, with their rank in ``place``."""
    tombstones = deleted_rows(df).select(KEY, *columns, "deleted_at")
    ranked = with_rank(tombstones, -epoch_micros("deleted_at"), "place")
    # The last sort key lets Spark split heavily duplicated rows across partitions to avoid skew.
    return ranked.orderBy("place", KEY, F.spark_partition_id())


def count_deletions_by_month(df: DataFrame, count_as: str) -> DataFrame:
    """Count tombstones by the ``month`` in which the deletion was detected."""
    month = month_start("deleted_at").alias("month")
    return deleted_rows(df).groupBy(month).agg(F.count("*").alias(count_as))


def population_by_month(df: DataFrame) -> DataFrame:
    """Count created, deleted and active ids per ``object_type`` and month.

    Ids with no creation timestamp, and deleted ids with no deletion timestamp, are excluded.
    """
    lifetimes = (
        df.groupBy("object_type", KEY)
        .agg(
            F.max("created_at").alias("created_at"),
            F.max("deleted_at").alias("deleted_at"),
            F.bool_or(is_tombstone()).alias("deleted"),
        )
        .where("created_at IS NOT NULL AND (NOT deleted OR deleted_at IS NOT NULL)")
    )
    events = lifetimes.selectExpr(
        "object_type",
        "stack(2, created_at, true, IF(deleted, deleted_at, NULL), false) AS (time, creation)",
    ).where("time IS NOT NULL")
    monthly_counts = events.groupBy(
        "object_type", month_start("time").alias("month")
    ).agg(
        F.expr("count_if(creation) AS n_created"),
        F.expr("count_if(NOT creation) AS n_deleted"),
    )
    cumulative_window = Window.partitionBy("object_type").orderBy("month")
    return monthly_counts.withColumn(
        "active_at_end", F.expr("sum(n_created - n_deleted)").over(cumulative_window)
    )
