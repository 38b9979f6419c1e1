"""Ingest source data and quarantine invalid pages and records."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import Entity
from lockstep.functions.times import timestamp_lit
from lockstep.operators.pages import PAGE_ORDER, page_changes, page_entries
from lockstep.operators.records import with_sync_columns, with_width_check
from lockstep.operators.state import Mode
from lockstep.plans.run import SyncReport
from lockstep.plans.steps import deduplicate_changes
from lockstep.plans.sync import start_run, write_table
from lockstep.sources.inputs import Source
from lockstep.sources.parts import AppendOnlyTable
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    "page_id bigint, position int, problem string, id string, properties map<string,string>,"
    " body string"
)


def parse_and_store_pages(
    pages_table: AppendOnlyTable, label: str, responses: DataFrame
) -> DataFrame:
    """Parse responses once, write their ``page_entries`` and read them back.

    Partitioning by status and object type separates valid and quarantined rows in a single write.
    """
    entries = page_entries(responses)
    path = pages_table.add(label, entries, partition_by=["status", "object_type"])
    return responses.sparkSession.read.schema(entries.schema).parquet(path)


def parse_pages_for_run(
    warehouse: Warehouse, responses: DataFrame, report: SyncReport
) -> DataFrame:
    """Parse responses into ``<entity>_pages`` and record the rejected count in the report."""
    pages_table = warehouse.parts(f"{report.object_type}_pages")
    entries = parse_and_store_pages(pages_table, pages_table.next_label(), responses)
    report.rejected = entries.where("status <> 'record'").count()
    return entries


def read_quarantine(pages_table: AppendOnlyTable) -> DataFrame:
    """Return all quarantined entries: invalid pages and records missing an id or properties."""
    return pages_table.read(_QUARANTINE_SCHEMA).where("problem IS NOT NULL")


def sync_from_pages(
    warehouse: Warehouse, entity: Entity, responses: DataFrame, run_at: datetime
) -> SyncReport:
    """Upsert all records in an entity's responses, regardless of version.

    The sync state is not updated, as the responses may not cover the period since the watermark.
    """
    entity_responses = responses.where(F.col("object_type") == entity.name)
    with warehouse.one_run():
        run = start_run(warehouse, Source(entity), run_at, Mode.INCREMENTAL)
        changes = page_changes(
            parse_pages_for_run(warehouse, entity_responses, run.report), entity
        )
        latest_records = deduplicate_changes(
            changes, entity, run_at, arrival=PAGE_ORDER
        )
        report = write_table(warehouse, run, latest_records)
    log.info("%s", report)
    return report


def stage_records(
    warehouse: Warehouse, entity: Entity, changes: DataFrame, run_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Stage flattened changes, quarantining rows that exceed the declared column widths.

    Returns the staging table, which has the entity's schema, and the quarantine table, which lists
    violations in ``too_long``. Both include the metadata columns ``_seq`` and ``_bad_times``.
    """
    checked = with_width_check(
        with_sync_columns(changes, timestamp_lit(run_at)), entity.text_widths
    )
    rows = checked.selectExpr(
        *entity.columns, "too_long", "seq AS _seq", "bad_times AS _bad_times"
    )
    staging = warehouse.table(f"{entity.name}_staging")
    quarantine = warehouse.table(f"{entity.name}_quarantine")
    quarantine.replace(rows.where("too_long <> ''"))
    staging.replace(rows.where("too_long = ''").drop("too_long"))
    metadata_schema = "_seq bigint, _bad_times int"
    return staging.read(metadata_schema), quarantine.read(metadata_schema)
