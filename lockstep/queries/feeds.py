"""Queries that profile the source and monitor the sync using the change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES, KEY
from lockstep.operators import history, models, monitoring, sketches
from lockstep.operators.frames import union_labelled
from lockstep.operators.records import changed_between
from lockstep.queries.common import RUN_AT, create_warehouse, read_watermark
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder


def property_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source property, including those that are not synced."""
    data = DataFolder(spark, data_dir)
    return union_labelled(
        {
            entity.name: monitoring.property_census(data.feed(entity), entity)
            for entity in ENTITIES
        }
    )


def freshness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery lag per entity and day."""
    data = DataFolder(spark, data_dir)
    return union_labelled(
        {
            entity.name: monitoring.freshness_by_day(data.changes(entity))
            for entity in ENTITIES
        }
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag percentiles per entity."""
    data = DataFolder(spark, data_dir)
    return union_labelled(
        {
            entity.name: sketches.approx_lag_percentiles(data.changes(entity))
            for entity in ENTITIES
        }
    )


def approx_hot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequently updated records (hot keys) in each entity's feed."""
    data = DataFolder(spark, data_dir)
    return union_labelled(
        {
            entity.name: sketches.approx_hot_records(data.feed(entity))
            for entity in ENTITIES
        }
    )


def upsert_preview(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Preview what the next contacts upsert would insert, update, revert or clear."""
    data = DataFolder(spark, data_dir)
    batch = changed_between(
        data.changes(CONTACTS), read_watermark(data, CONTACTS), run_at
    )
    return monitoring.upsert_preview(batch, data.table(CONTACTS), CONTACTS)


def lost_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving contact updates that syncs miss because they predate the watermark."""
    data = DataFolder(spark, data_dir)
    watermark = read_watermark(data, CONTACTS)
    return monitoring.lost_late_updates(
        data.changes(CONTACTS), data.table(CONTACTS), watermark
    )


def contact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact history table with a validity interval per version (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    table = create_warehouse(data).table("contact_history", key=(KEY, "version_no"))
    with Scratch(spark) as scratch:
        table.replace(
            history.version_history(data.changes(CONTACTS), CONTACTS, scratch), True
        )
    return table.read()


def field_change_counts(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Count value changes per company field and day."""
    changes = DataFolder(spark, data_dir).changes(COMPANIES)
    return history.field_change_counts(changes, COMPANIES, scratch or Scratch(spark))


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 1),
    training_days: int = 23,
    forecast_days: int = 7,
) -> DataFrame:
    """Return predicted and actual hourly contact change counts after the training period."""
    feed = DataFolder(spark, data_dir).feed(CONTACTS)
    return models.forecast_hourly_volume(
        feed, start, 24 * training_days, 24 * forecast_days
    )
