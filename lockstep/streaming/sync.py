"""Streaming upserts into a warehouse table, tolerating late, duplicate and out-of-order changes.

A record replaces a row unless its version is older. Version ties go to the earliest arrival, which
the stream tracks in a dedicated table that no other job rewrites. The result is therefore
independent of batch boundaries, batch retries and other jobs' maintenance of the entity's table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockstep.entities import KEY, Entity
from lockstep.functions.times import timestamp_lit, utc_now
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.pages import PAGE_ORDER, page_changes
from lockstep.operators.records import flatten, with_sync_columns
from lockstep.operators.state import Mode, read_watermarks
from lockstep.operators.versions import (
    FEED_ORDER,
    VersionOrder,
    latest_per_key,
    version_sort_key,
)
from lockstep.plans.ingest import parse_and_store_pages
from lockstep.plans.run import SyncReport
from lockstep.plans.steps import MergePlan, ensure_deduplicated_table
from lockstep.plans.sync import save_state
from lockstep.scratch import Scratch, observe_metrics
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.sinks import batch_label, for_each_batch

_BATCH_SCHEMA = (
    "batch_id bigint, fetched bigint, rejected bigint, records_synced bigint"
)


def _upsert_latest_records(
    warehouse: Warehouse,
    entity: Entity,
    job_name: str,
    latest_df: DataFrame,
    arrival: Sequence[str],
) -> dict[str, int]:
    """Upsert the records in ``latest_df``, skipping any outranked by a record of an earlier batch.

    The ranks are written before the target table. A batch retried after a crash ties with its own
    stored ranks, so it is reapplied.
    """
    ranks_table = warehouse.table(f"{job_name}_ranks")
    rank = version_sort_key("modified_at", arrival)
    with Scratch(warehouse.spark) as scratch:
        batch_df = scratch.keep(latest_df.select(*entity.columns, *arrival))
        if ranks_table.exists:
            stored_ranks_df = ranks_table.read().join(
                batch_df.select(KEY), KEY, "left_semi"
            )
            batch_df = batch_df.join(
                stored_ranks_df.select(KEY, rank.alias("best")), KEY, "left"
            )
            batch_df = scratch.keep(
                batch_df.where(F.isnull("best") | (rank >= F.col("best"))).drop("best")
            )
            ranks_table.patch(batch_df.select(KEY, "modified_at", *arrival))
        else:
            ranks_table.replace(
                batch_df.select(KEY, "modified_at", *arrival), unique=True
            )
        target = warehouse.table(entity.name)
        return MergePlan.plan(
            target, batch_df.select(*entity.columns), guard_version=True
        ).write()


def read_batch_reports(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return counts of valid records, rejected records and distinct ids per ``sync_feed`` batch."""
    return warehouse.parts(f"sync_{entity.name}_batches").read(_BATCH_SCHEMA)


def sync_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    entity: Entity,
    clock: Callable[[], datetime] = utc_now,
) -> DataStreamWriter:
    """Upsert a stream of records, saving the version high watermark after each table write.

    Records without a valid version cannot be ordered. They are dropped and counted as rejected in
    ``read_batch_reports``.
    """
    warehouse.prepare()
    ensure_deduplicated_table(warehouse, entity)
    job_name = f"sync_{entity.name}"
    columns = [*FEED_ORDER, *entity.payload, "created_at", "modified_at"]

    @warehouse.one_run()
    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        now = clock()
        invalid_count = F.expr("count_if(modified_at IS NULL) AS n_unusable")
        latest_df, observation = observe_metrics(
            latest_per_key(
                changes_df, columns, VersionOrder.TIME, extras=[invalid_count]
            ),
            fetched="coalesce(sum(n_records - n_unusable), 0)",
            rejected="coalesce(sum(n_unusable), 0)",
            records_synced="count(modified_at)",
            watermark="max(modified_at)",
        )
        updates_df = with_sync_columns(
            latest_df.where("modified_at IS NOT NULL"), timestamp_lit(now)
        )
        merge_metrics = _upsert_latest_records(
            warehouse, entity, job_name, updates_df, FEED_ORDER
        )

        report = SyncReport(
            entity.name, Mode.STREAM, now, **observation.get, **merge_metrics
        )
        report.duplicates_dropped = report.fetched - report.records_synced
        report_df = create_small_dataframe(
            warehouse.spark, [asdict(report) | {"batch_id": batch_id}], _BATCH_SCHEMA
        )
        warehouse.parts(f"{job_name}_batches").add(batch_label(batch_id), report_df)
        watermarks = read_watermarks(warehouse.state.read(), [entity.name])
        report.advance_watermark(watermarks[entity.name])
        save_state(warehouse, report)

    flattened_df = flatten(feed, entity).select(KEY, *columns)
    return for_each_batch(flattened_df, warehouse, job_name, process_batch)


def sync_pages(
    responses: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Upsert records from a stream of raw responses, using each page's fetch time as the sync time.

    Invalid pages and records are quarantined in ``<entity>_streamed_pages``, once per batch.
    """
    ensure_deduplicated_table(warehouse, entity)
    job_name = f"sync_{entity.name}_pages"
    pages_table = warehouse.parts(f"{entity.name}_streamed_pages")
    columns = [*PAGE_ORDER, *entity.payload, "created_at", "modified_at", "fetched_at"]

    @warehouse.one_run()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = page_changes(
            parse_and_store_pages(pages_table, batch_label(batch_id), batch_df), entity
        )
        latest_df = latest_per_key(changes_df, columns, VersionOrder.TIME, PAGE_ORDER)
        updates_df = with_sync_columns(latest_df, F.col("fetched_at"))
        _upsert_latest_records(warehouse, entity, job_name, updates_df, PAGE_ORDER)

    entity_responses_df = responses.where(F.col("object_type") == entity.name)
    return for_each_batch(entity_responses_df, warehouse, job_name, process_batch)
