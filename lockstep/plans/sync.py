"""Sync a warehouse table with its source, then save the sync state.

A run writes the table before the state. If it fails between the two writes, the next run fetches
the same changes again, which is safe because applying them is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from lockstep.operators.frames import add_missing_columns
from lockstep.operators.skew import NO_HOT_KEYS
from lockstep.operators.state import Mode
from lockstep.operators.tombstones import active_rows, restore, soft_delete
from lockstep.plans.run import (
    DEFAULT_OPTIONS,
    SyncOptions,
    SyncReport,
    SyncRun,
    get_updated_state,
)
from lockstep.plans.steps import MergePlan, observe_batch_metrics
from lockstep.scratch import Scratch
from lockstep.sources.inputs import Source
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def start_run(
    warehouse: Warehouse,
    source: Source,
    run_at: datetime,
    mode: Mode | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
) -> SyncRun:
    """Prepare the entity's tables and start a run from the stored state."""
    warehouse.prepare(source.entity)
    return SyncRun(warehouse.state.read(), source, run_at, mode, options)


def write_table(
    warehouse: Warehouse, run: SyncRun, deduped_df: DataFrame | None = None
) -> SyncReport:
    """Apply a run's changes to its table and validate the result, without updating the state.

    To reuse an already fetched batch, pass the output of ``deduplicate_changes`` as ``deduped_df``.
    """
    table = warehouse.table(run.entity.name)
    report = run.report
    deduped_df = run.fetch() if deduped_df is None else deduped_df
    if run.mode is Mode.INITIAL and table.read().isEmpty():
        # The target is empty, so write the batch directly without staging or merging.
        rows, observation = observe_batch_metrics(
            table.arranged(deduped_df), run.entity
        )
        table.replace(add_missing_columns(rows, table.read().schema), unique=True)
        report.count_batch(observation)
        report.count_merge(inserted=report.records_synced, rows_collapsed=0)
    else:
        with Scratch(warehouse.spark) as scratch:
            merge_plan = _plan_merge(table, run, deduped_df, scratch)
            if report.records_synced or report.deleted or not merge_plan.is_patch:
                report.count_merge(**merge_plan.write())
    if run.validates:
        report.target_count = active_rows(table.read()).count()
    return report


def preview_sync(warehouse: Warehouse, run: SyncRun) -> SyncReport:
    """Dry run: report what ``write_table`` would do, without writing or validating."""
    with Scratch(warehouse.spark) as scratch:
        merge_plan = _plan_merge(
            warehouse.table(run.entity.name), run, run.fetch(), scratch
        )
        run.report.count_merge(**merge_plan.count())
    return replace(run.report, source_count=None)


def _plan_merge(
    table: Table, run: SyncRun, deduped_df: DataFrame, scratch: Scratch
) -> MergePlan:
    """Plan a run's upserts, soft deletes and restores as a single write."""
    changes = run.plan(deduped_df, table.read(), scratch)
    merge_plan = MergePlan.plan(
        table,
        changes.upserts,
        run.options.guard_version,
        rewrite=run.mode is Mode.INITIAL,
        other_ids=changes.reflagged,
    )
    rows = merge_plan.rows
    if changes.deletions is not None:
        rows = soft_delete(rows, changes.deletions, run.run_at, NO_HOT_KEYS)
    if changes.restorations is not None:
        rows = restore(rows, changes.restorations, NO_HOT_KEYS)
    return replace(merge_plan, rows=rows)


def save_state(warehouse: Warehouse, *reports: SyncReport) -> None:
    """Save completed runs, at most one per object type, to the sync state in a single write."""
    warehouse.state.replace(
        get_updated_state(warehouse.state.read(), *reports), unique=True
    )
    for report in reports:
        log.info("%s", report)


def sync_entity(
    warehouse: Warehouse,
    source: Source,
    run_at: datetime,
    mode: Mode | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fail_on_mismatch: bool = True,
) -> SyncReport:
    """Sync one entity. If omitted, ``mode`` is derived from the entity's sync state.

    Raises:
        CountMismatch: Validation failed. The table and the state are still saved, and the saved
            counts trigger reconciliation on the next run.
        TooManyDeletions: Deletions would exceed ``options.max_delete_fraction``. Nothing is saved.
    """
    with warehouse.one_run():
        report = write_table(
            warehouse, start_run(warehouse, source, run_at, mode, options)
        )
        save_state(warehouse, report)
    if fail_on_mismatch:
        report.raise_on_mismatch()
    return report


def sync_all(
    warehouse: Warehouse,
    sources: Sequence[Source],
    run_at: datetime,
    options: SyncOptions = DEFAULT_OPTIONS,
    fail_on_mismatch: bool = True,
) -> list[SyncReport]:
    """Prepare the warehouse and sync the entities sequentially, stopping at the first failure."""
    reports = []
    with warehouse.one_run():
        warehouse.prepare(*(source.entity for source in sources))
        for source in sources:
            reports.append(
                sync_entity(warehouse, source, run_at, None, options, fail_on_mismatch)
            )
            if reports[-1].status != "ok":
                break
    return reports
