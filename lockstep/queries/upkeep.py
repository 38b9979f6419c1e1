"""Table maintenance queries for deduplication, schema migration and retention."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES, KEY
from lockstep.operators import duplicates
from lockstep.operators.frames import create_small_dataframe, union_labelled
from lockstep.plans import landing, maintenance
from lockstep.queries.common import create_feed_log, create_warehouse
from lockstep.sources.inputs import DataFolder, Source


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple rows and report whether those rows conflict."""
    data = DataFolder(spark, data_dir)
    keys_by_table = {
        entity.name: duplicates.duplicate_keys(data.table(entity))
        for entity in ENTITIES
    }
    return union_labelled(keys_by_table, "table_name")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's row count with its distinct id count, without modifying the table."""
    data = DataFolder(spark, data_dir)
    summaries = {
        entity.name: duplicates.duplicate_summary(data.table(entity))
        for entity in ENTITIES
    }
    return union_labelled(summaries, "table_name")


def collapse_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contacts column-wise and flag results that combine several rows as ``mixed``."""
    return duplicates.audit_collapse(DataFolder(spark, data_dir).table(CONTACTS))


def collapse_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the companies table, keeping the most recently synced row for each id."""
    table = create_warehouse(DataFolder(spark, data_dir), COMPANIES.name).table(
        COMPANIES.name
    )
    table.replace(
        duplicates.collapse_latest(table.read(), count_as="_n_rows"), unique=True
    )
    return table.read("_n_rows bigint").withColumnRenamed("_n_rows", "n_rows")


def cleanup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each table and report the duplicates found and the resulting counts."""
    names = [entity.name for entity in ENTITIES]
    warehouse = create_warehouse(DataFolder(spark, data_dir), *names)
    reports = [maintenance.cleanup_duplicates(warehouse, name) for name in names]
    schema = (
        "table_name string, rows_before bigint, duplicated_ids bigint, surplus_rows bigint,"
        " rows_after bigint, ids_after bigint, clean boolean"
    )
    return create_small_dataframe(
        spark, [{**asdict(report), "clean": report.clean} for report in reports], schema
    )


def migrate_soft_delete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add soft-delete columns to a legacy contacts table. The second migration run is a no-op."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, COMPANIES.name, contacts="legacy_contacts")
    for entity in ENTITIES * 2:
        maintenance.migrate_columns(warehouse, entity.name)
    return warehouse.table(CONTACTS.name).read()


def add_property_column(
    spark: SparkSession, data_dir: str, name: str = "lead_stage"
) -> DataFrame:
    """Add a source property as a new column and return the contacts table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    maintenance.add_property_column(warehouse, CONTACTS, data.listing(CONTACTS), name)
    return warehouse.table(CONTACTS.name).read()


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove superseded versions past retention from both feed logs and return retained records."""
    data = DataFolder(spark, data_dir)
    retained = {}
    for entity in ENTITIES:
        feed_log = create_feed_log(data, entity)
        feed_log.land(data.feed(entity))
        landing.compact_log(feed_log, data.state())
        changes = Source(entity, feed_log.read).changes
        retained[entity.name] = changes.select(
            "seq", KEY, "version_text", "received_at"
        )
    return union_labelled(retained)
