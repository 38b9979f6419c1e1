"""Standalone jobs for running individual reconciliation phases without a full sync.

Each job flags the rows it modifies in a metadata column, which ``Table.read`` includes on request.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.errors import CountMismatch
from lockstep.functions.times import timestamp_lit
from lockstep.operators.merge import INSERTED, insert_rows
from lockstep.operators.reconcile import compare_counts, outdated_rows
from lockstep.operators.records import flatten, with_sync_columns
from lockstep.operators.tombstones import FLAGGED, RESTORED, restore, soft_delete
from lockstep.plans.steps import (
    KeyDifferences,
    MergePlan,
    ensure_deduplicated_table,
    deduplicate_changes,
)
from lockstep.scratch import Scratch, observe_metrics
from lockstep.sources.inputs import Source
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESHED = "_refreshed"


def _write_flagged_rows(table: Table, df: DataFrame, flag_col: str) -> None:
    """Patch only the flagged rows if the table's keys are unique; otherwise overwrite the table."""
    if table.is_unique:
        table.patch(df.where(flag_col))
    else:
        table.replace(df)


def recover_missing(warehouse: Warehouse, source: Source, run_at: datetime) -> int:
    """Insert source records whose ids are missing from the target, and return the count."""
    entity = source.entity
    table = warehouse.table(source.entity.name)
    with Scratch(warehouse.spark) as scratch:
        diff = KeyDifferences.find(scratch, source.live_records, table.read())
        if diff.missing:
            missing_records = flatten(
                diff.records(source.live_records, "missing"), entity
            )
            rows = deduplicate_changes(missing_records, entity, run_at).select(
                *entity.columns
            )
            _write_flagged_rows(table, insert_rows(table.read(), rows), INSERTED)
    log.info("%s: recovered %d ids", entity.name, diff.missing)
    return diff.missing


def flag_deleted(
    warehouse: Warehouse,
    source: Source,
    run_at: datetime,
    max_fraction: float | None = None,
) -> int:
    """Soft-delete active ids that are no longer in the source, and return the count.

    Raises:
        TooManyDeletions: Deletions exceed ``max_fraction`` of the active ids. Nothing is written.
    """
    table = warehouse.table(source.entity.name)
    with Scratch(warehouse.spark) as scratch:
        diff = KeyDifferences.find(scratch, source.live_records, table.read())
        diff.check_deletions(max_fraction)
        if diff.vanished:
            _write_flagged_rows(
                table, soft_delete(table.read(), diff.ids("vanished"), run_at), FLAGGED
            )
    log.info("%s: flagged %d ids as deleted", source.entity.name, diff.vanished)
    return diff.vanished


def restore_deleted(warehouse: Warehouse, source: Source) -> int:
    """Restore all tombstones whose ids are in the source, and return the number of ids restored."""
    table = warehouse.table(source.entity.name)
    with Scratch(warehouse.spark) as scratch:
        diff = KeyDifferences.find(
            scratch, source.live_records, table.read(), tombstone_wins=True
        )
        if diff.returned:
            _write_flagged_rows(
                table, restore(table.read(), diff.ids("returned")), RESTORED
            )
    log.info("%s: restored %d ids", source.entity.name, diff.returned)
    return diff.returned


def refresh_outdated(warehouse: Warehouse, source: Source, run_at: datetime) -> int:
    """Overwrite stale rows with the current source values, and return the count.

    This repairs updates that arrived behind the watermark or were never delivered, which comparing
    ids cannot detect.
    """
    entity = source.entity
    source_records = source.live_records
    table = ensure_deduplicated_table(warehouse, entity)
    with Scratch(warehouse.spark) as scratch:
        outdated, observation = observe_metrics(
            outdated_rows(source_records, table.read(), entity), ids="count(*)"
        )
        updates = source_records.join(scratch.keep(outdated), "seq", "left_semi")
        if n_outdated := observation.get["ids"]:
            rows = with_sync_columns(
                flatten(updates, entity), timestamp_lit(run_at)
            ).select(*entity.columns)
            MergePlan.plan(
                table, scratch.keep(rows.withColumn(REFRESHED, F.lit(True)))
            ).write()
    log.info("%s: refreshed %d outdated rows", entity.name, n_outdated)
    return n_outdated


def validate_counts(warehouse: Warehouse, source: Source) -> int:
    """Check that the source and warehouse have the same active record count, and return it.

    Raises:
        CountMismatch: The source and warehouse counts differ.
    """
    name = source.entity.name
    counts = compare_counts(source.live_records, warehouse.table(name).read()).first()
    if not counts.counts_match:
        raise CountMismatch(name, counts.source_count, counts.target_count)
    log.info(
        "%s: source and warehouse both hold %d live records", name, counts.source_count
    )
    return counts.source_count
