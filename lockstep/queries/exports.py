"""Queries for bulk exports to the source system and for generating sample data to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, Entity
from lockstep.operators.batches import (
    describe_batches,
    summarise_export,
    unpack_batches,
)
from lockstep.operators.frames import union_labelled
from lockstep.plans import export
from lockstep.queries.common import SEED, create_warehouse
from lockstep.scratch import is_local_mode
from lockstep.sources.inputs import DataFolder


def _export_drafts(data: DataFolder, entity: Entity) -> DataFrame:
    return export.export_batches(
        is_local_mode(data.spark, "outbox"), entity, data.drafts(entity)
    )


def export_contact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact drafts and return one row per property in the request bodies."""
    records = unpack_batches(_export_drafts(DataFolder(spark, data_dir), CONTACTS))
    return records.selectExpr(
        "batch_no", "position", "explode(properties) AS (property, value)"
    )


def export_company_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the company drafts and describe the contents of each request body."""
    return describe_batches(_export_drafts(DataFolder(spark, data_dir), COMPANIES))


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requested drafts with the records in the exported files, per entity."""
    data = DataFolder(spark, data_dir)
    return union_labelled(
        {
            entity.name: summarise_export(
                data.drafts(entity), _export_drafts(data, entity)
            )
            for entity in (COMPANIES, CONTACTS)
        }
    )


def load_linked_records(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return exported contacts, each linked to an exported company with an email at its domain."""
    data = DataFolder(spark, data_dir)
    outbox = is_local_mode(spark, "outbox")
    linked_df = export.load_linked_records(
        outbox, data.drafts(COMPANIES), data.drafts(CONTACTS), seed
    )
    return linked_df.select(
        "row_no",
        "firstname",
        "lastname",
        "company_row_no",
        "company",
        "domain",
        "email",
    )


def generate_companies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate sample companies, matching the row count of the data folder's companies table."""
    data = DataFolder(spark, data_dir)
    return export.write_sample_companies(
        create_warehouse(data), data.table(COMPANIES).count(), seed
    )


def generate_contacts(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate sample contacts linked to sample companies, matching the contacts table's size."""
    data = DataFolder(spark, data_dir)
    n_contacts = data.table(CONTACTS).count()
    n_companies = data.table(COMPANIES).count()
    return export.write_sample_contacts(
        create_warehouse(data), n_contacts, n_companies, seed
    )
