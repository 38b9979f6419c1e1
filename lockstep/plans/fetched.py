"""Jobs that sync from landed API responses, which may include failures, and save the sync state."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.functions.times import timestamp_lit
from lockstep.operators.merge import lookup_by_keys, exclude_keys
from lockstep.operators.pages import PAGE_ORDER, audit_scans, page_changes
from lockstep.operators.records import changed_between
from lockstep.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from lockstep.operators.state import Mode
from lockstep.operators.tombstones import active_rows, soft_delete
from lockstep.plans.ingest import parse_pages_for_run
from lockstep.plans.run import SyncReport
from lockstep.plans.steps import (
    KeyDifferences,
    MergePlan,
    observe_batch_metrics,
    deduplicate_changes,
)
from lockstep.plans.sync import save_state, start_run, write_table
from lockstep.scratch import Scratch
from lockstep.sources.inputs import Source
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _filter_responses(responses: DataFrame, entity: Entity, endpoint: str) -> DataFrame:
    return responses.where(
        (F.col("object_type") == entity.name) & (F.col("endpoint") == endpoint)
    )


def outcomes_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table of mismatched ids and outcomes from the last ``reconcile_from_lookups``."""
    return warehouse.table(f"{entity.name}_outcomes")


def reconcile_from_lookups(
    warehouse: Warehouse,
    entity: Entity,
    source_ids: DataFrame,
    responses: DataFrame,
    run_at: datetime,
    max_delete_fraction: float | None = None,
) -> SyncReport:
    """Reconcile against ``source_ids``, recovering missing records from ``batch_read`` responses.

    An id missing from the target is ``recovered`` if a response contains it, and ``unfetched``
    otherwise. Active ids absent from the source are labelled ``vanished`` and soft-deleted.
    Tombstones present in the source are labelled ``returned`` and remain deleted. The watermark is
    not updated because this job does not search for changes.

    Raises:
        CountMismatch: Validation failed. The table and state are still saved.
        TooManyDeletions: Deletions exceed ``max_delete_fraction`` of the ids. Nothing is saved.
    """
    with warehouse.one_run(), Scratch(warehouse.spark) as scratch:
        run = start_run(warehouse, Source(entity), run_at, Mode.RECONCILE)
        table = warehouse.table(entity.name)
        report = run.report
        diff = KeyDifferences.find(scratch, source_ids, table.read())
        diff.check_deletions(max_delete_fraction)

        entries = parse_pages_for_run(
            warehouse, _filter_responses(responses, entity, "batch_read"), report
        )
        fetched_records = deduplicate_changes(
            page_changes(entries, entity), entity, run_at, arrival=PAGE_ORDER
        )
        rows, observation = observe_batch_metrics(
            lookup_by_keys(fetched_records, diff.ids("missing")), entity
        )
        recovered = scratch.keep(rows)
        deleted_ids = diff.ids("vanished")
        report.count_batch(observation)
        report.watermark, report.recovered = None, report.records_synced
        report.missing, report.deleted = diff.missing + diff.returned, diff.vanished

        merge_plan = MergePlan.plan(table, recovered, other_ids=deleted_ids)
        merged_rows = soft_delete(merge_plan.rows, deleted_ids, run_at, NO_HOT_KEYS)
        report.count_merge(**replace(merge_plan, rows=merged_rows).write())
        outcomes_table(warehouse, entity).replace(
            _classify_lookup_outcomes(diff, recovered), unique=True
        )
        report.source_count, report.target_count = (
            diff.listed,
            active_rows(table.read()).count(),
        )
        save_state(warehouse, report)
    if n_unfetched := diff.missing - report.recovered:
        log.warning(
            "%d ids are still unfetched; see the table %s_outcomes",
            n_unfetched,
            entity.name,
        )
    report.raise_on_mismatch()
    return report


def _classify_lookup_outcomes(diff: KeyDifferences, recovered: DataFrame) -> DataFrame:
    joined = diff.rows.join(recovered.selectExpr(KEY, "true AS answered"), KEY, "left")
    missing_outcome_expr = "IF(answered, 'recovered', 'unfetched')"
    outcome = F.expr(f"IF(difference = 'missing', {missing_outcome_expr}, difference)")
    return joined.select(KEY, outcome.alias("outcome"))


def scans_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table of per-scan ``status`` and counts from the last ``sync_audited_scans``."""
    return warehouse.table(f"{entity.name}_scans", key=("scan_id",))


def sync_audited_scans(
    warehouse: Warehouse, entity: Entity, responses: DataFrame, run_at: datetime
) -> SyncReport:
    """Sync from the ``search`` responses of scans whose pagination completed.

    A scan that ended before the watermark is ``old`` and is not parsed. An incomplete scan is
    ``held`` and must be refetched. The rest are ``applied``, but only those that began before every
    held scan advance the watermark, so records on missing pages are not skipped.
    """
    with warehouse.one_run(), Scratch(warehouse.spark) as scratch:
        run = start_run(warehouse, Source(entity), run_at, Mode.INCREMENTAL)
        search_pages = _filter_responses(responses, entity, "search")
        hot_keys = HotKeys.find(search_pages, "scan_id")
        scans = scratch.keep(_classify_scans(search_pages, run.since, hot_keys))

        applied_pages = lookup_join(
            search_pages,
            scans.where("status = 'applied'"),
            "scan_id",
            "inner",
            hot_keys,
        )
        entries = parse_pages_for_run(warehouse, applied_pages, run.report)
        batch = changed_between(page_changes(entries, entity), run.since, run_at)
        latest_records = deduplicate_changes(
            batch, entity, run_at, arrival=PAGE_ORDER, carry=["scan_id"]
        )
        latest_records = scratch.keep(latest_records)
        scan_metrics = _count_by_scan(
            scans, batch, latest_records, warehouse.table(entity.name).read()
        )
        report = write_table(warehouse, run, latest_records)

        scans_table(warehouse, entity).replace(scan_metrics, unique=True)
        scans = scans_table(warehouse, entity).read()
        n_incomplete, first_incomplete_start = (
            scans.where("status = 'held'").selectExpr("count(*)", "min(began)").first()
        )
        watermark_scans = (
            scans.where(F.col("began") < first_incomplete_start)
            if n_incomplete
            else scans
        )
        report.watermark = run.since
        report.advance_watermark(watermark_scans.agg(F.max("newest")).first()[0])
        save_state(warehouse, report)
    if n_incomplete:
        log.warning(
            "%d scans must be fetched again; see the table %s_scans",
            n_incomplete,
            entity.name,
        )
    return report


def _classify_scans(
    search_pages: DataFrame, watermark: datetime | None, hot_keys: HotKeys
) -> DataFrame:
    """Return each ``scan_id`` with its first page id (``began``) and its ``status``."""
    is_old = F.coalesce(
        F.max("fetched_at") < timestamp_lit(watermark), F.lit(False)
    ).alias("is_old")
    scans = search_pages.groupBy("scan_id").agg(F.min("page_id").alias("began"), is_old)
    recent_pages = lookup_join(
        search_pages, scans.where("NOT is_old"), "scan_id", "inner", hot_keys
    )
    return scans.join(audit_scans(recent_pages), "scan_id", "left").selectExpr(
        "scan_id",
        "began",
        "IF(is_old, 'old', IF(complete, 'applied', 'held')) AS status",
    )


def _count_by_scan(
    scans: DataFrame, batch: DataFrame, latest_records: DataFrame, target: DataFrame
) -> DataFrame:
    new_records = exclude_keys(
        latest_records, lookup_by_keys(target, latest_records).select(KEY).distinct()
    )
    metric_specs = (
        (batch, ["count(*) AS fetched", "max(modified_at) AS newest"]),
        (latest_records, ["count(*) AS records_synced"]),
        (new_records, ["count(*) AS inserted"]),
    )
    for df, aggregates in metric_specs:
        scans = scans.join(
            df.groupBy("scan_id").agg(*map(F.expr, aggregates)), "scan_id", "left"
        )
    return scans.fillna(0, ["fetched", "records_synced", "inserted"])
