"""Change feed monitoring: property profiling, freshness, late updates and upsert previews."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.functions.times import timestamp_lit, epoch_micros, truncate_to_millis
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.records import changed_between
from lockstep.operators.versions import VersionOrder, latest_per_key

FRESHNESS_TARGET = timedelta(minutes=5)


def property_census(feed: DataFrame, entity: Entity) -> DataFrame:
    """Profile each property: total, null and empty counts, max length, first seen, sync status."""
    return (
        feed.selectExpr("received_at", "explode(properties) AS (property, value)")
        .groupBy("property")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr("count_if(value IS NULL) AS n_null"),
            F.expr("count_if(value = '') AS n_empty"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min(received_at) AS first_seen"),
        )
        .withColumn("synced", F.col("property").isin(*entity.properties))
    )


def freshness_by_day(
    changes: DataFrame, target: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Summarize the lag from source modification to first delivery, by arrival day."""
    lag = (epoch_micros("arrived_at") - epoch_micros("modified_at")) / 1e6
    return (
        changed_between(changes)
        .groupBy(KEY, "modified_at")
        .agg(F.min("received_at").alias("arrived_at"))
        .select(F.col("arrived_at").cast("date").alias("day"), lag.alias("lag_s"))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(F.col("lag_s") > target.total_seconds()).alias("n_over_target"),
            F.avg("lag_s").alias("mean_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def lost_late_updates(
    changes: DataFrame, table: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Find stored ids whose latest change is newer than their row but older than the watermark.

    Incremental runs skip these late-arriving updates, and reconciliation only compares ids.
    """
    cutoff = timestamp_lit(watermark and truncate_to_millis(watermark))
    latest = latest_per_key(
        changes, ["seq", "modified_at", "received_at"], VersionOrder.TIME
    )
    missed = latest.where(F.col("modified_at") < cutoff).selectExpr(
        KEY, "seq", "modified_at AS lost_version", "received_at"
    )
    stored = table.groupBy(KEY).agg(F.max("modified_at").alias("stored_version"))
    return missed.join(stored, KEY).where(
        "stored_version IS NULL OR stored_version < lost_version"
    )


def upsert_preview(batch: DataFrame, table: DataFrame, entity: Entity) -> DataFrame:
    """Return the upsert ``action`` and changed column counts for each id in a flattened ``batch``.

    A ``stale`` action would overwrite the row with an older version.
    """
    latest = latest_per_key(batch, ["seq", "modified_at", *entity.payload]).alias("new")
    stored = collapse_max(table, count_as="n_rows").alias("old")

    def count_columns_where(condition: str) -> str:
        sum_sql = " + ".join(
            f"int({condition.format(f'`{name}`')})" for name in entity.payload
        )
        return f"IF(n_rows IS NULL, 0, {sum_sql})"

    compared = latest.join(stored, KEY, "left").selectExpr(
        KEY,
        "seq",
        count_columns_where("new.{0} IS DISTINCT FROM old.{0}") + " AS n_changed",
        count_columns_where("new.{0} IS NULL AND old.{0} IS NOT NULL")
        + " AS n_blanked",
        "old.is_deleted <=> true AS on_tombstone",
        """CASE
          WHEN n_rows IS NULL THEN 'insert'
          WHEN new.modified_at < old.modified_at THEN 'stale'
          WHEN n_changed > 0 THEN 'update'
          ELSE 'unchanged'
        END AS action""",
    )
    return compared.select(
        KEY, "seq", "action", "n_changed", "n_blanked", "on_tombstone"
    )
