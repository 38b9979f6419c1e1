"""Queries over tables with soft-deleted rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES
from lockstep.operators import models, tombstones
from lockstep.operators.frames import union_labelled
from lockstep.plans import maintenance
from lockstep.queries.common import RUN_AT, create_warehouse
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active contacts: those whose delete flag is false or null."""
    return tombstones.active_rows(DataFolder(spark, data_dir).table(CONTACTS))


def active_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the SQL view ``active_contacts``: contacts whose delete flag is false."""
    tombstones.create_active_view(
        DataFolder(spark, data_dir).table(CONTACTS), "active_contacts"
    )
    return spark.table("active_contacts")


def deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that were deleted in the source."""
    return tombstones.deleted_rows(DataFolder(spark, data_dir).table(COMPANIES))


def with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contacts, labelled as active or deleted."""
    return tombstones.with_status(DataFolder(spark, data_dir).table(CONTACTS))


def deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted contacts with their deletion timestamps, most recent first."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS)
    return tombstones.build_deletion_audit(contacts, ["email", "firstname", "lastname"])


def deletions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted contacts by the month in which the deletion was detected."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS)
    return tombstones.count_deletions_by_month(contacts, count_as="contacts_deleted")


def population_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, deleted and active records per entity and month."""
    data = DataFolder(spark, data_dir)
    columns = ["id", "created_at", "is_deleted", "deleted_at"]
    tables = {entity.name: data.table(entity).select(*columns) for entity in ENTITIES}
    return tombstones.population_by_month(union_labelled(tables))


def archive_deleted(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Archive tombstones older than a year and return all contacts with their ``location``."""
    warehouse = create_warehouse(DataFolder(spark, data_dir), CONTACTS.name)
    maintenance.archive_deleted(warehouse, CONTACTS, run_at)
    current_df = warehouse.table(CONTACTS.name).read()
    archive_df = maintenance.archive_table(warehouse, CONTACTS).read(current_df.schema)
    combined_df = union_labelled(
        {"current": current_df, "archive": archive_df}, "location"
    )
    return combined_df.select(*current_df.columns, "location")


def deletion_risk(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Predict each contact's deletion probability, trained on the other contacts' tombstones."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS)
    return models.deletion_risk(contacts, scratch or Scratch(spark))
