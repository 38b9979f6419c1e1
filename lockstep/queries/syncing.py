"""End-to-end sync runs for each sync mode."""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES, KEY, Entity
from lockstep.functions.times import timestamp_lit, to_utc_ntz
from lockstep.operators import merge
from lockstep.operators.frames import create_small_dataframe, union_all, union_labelled
from lockstep.operators.records import changed_between
from lockstep.operators.state import Cadence, Mode, read_watermarks
from lockstep.plans import change_check as checks
from lockstep.plans import fetched, ingest, sync
from lockstep.plans.backfill import Backfill, get_chunk_id
from lockstep.plans.external import ExternalTable
from lockstep.plans.keyed import ChangeLogSpec, sync_change_log
from lockstep.plans.replay import replay_runs
from lockstep.plans.run import DEFAULT_OPTIONS, REPAIRING_OPTIONS, SyncOptions
from lockstep.plans.steps import deduplicate_changes
from lockstep.queries.common import (
    RUN_AT,
    create_feed_log,
    create_warehouse,
    reopen_warehouse,
    read_watermark,
)
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder, Source
from lockstep.sources.jdbc import Database
from lockstep.sources.responses import land_responses, read_responses
from lockstep.sources.warehouse import STATE_TABLE

SYNC_INTERVAL = timedelta(minutes=15)

_ALL_TABLES = (*(entity.name for entity in ENTITIES), STATE_TABLE)


def _table_after_sync(
    data: DataFolder,
    entity: Entity,
    start_from: tuple[str, ...],
    run_at: datetime,
    mode: Mode | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run one sync and return the table as written, even if validation failed."""
    warehouse = create_warehouse(data, *start_from)
    sync.sync_entity(
        warehouse, data.source(entity), run_at, mode, options, fail_on_mismatch=False
    )
    return warehouse.table(entity.name).read()


def initial_sync_contacts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run an initial load into an empty warehouse and return the contacts table."""
    return _table_after_sync(DataFolder(spark, data_dir), CONTACTS, (), run_at)


def initial_sync_companies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a full load over existing companies, simulating lost state, and return the table."""
    return _table_after_sync(
        DataFolder(spark, data_dir), COMPANIES, (COMPANIES.name,), run_at
    )


def incremental_sync_contacts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Apply the changes since the watermark and return the contacts table."""
    data = DataFolder(spark, data_dir)
    return _table_after_sync(data, CONTACTS, _ALL_TABLES, run_at, Mode.INCREMENTAL)


def incremental_sync_companies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Apply the changes since the watermark and return the companies table."""
    data = DataFolder(spark, data_dir)
    return _table_after_sync(data, COMPANIES, _ALL_TABLES, run_at, Mode.INCREMENTAL)


def reconciling_sync_contacts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync contacts, recover missing ids, apply soft deletes and return the table."""
    data = DataFolder(spark, data_dir)
    return _table_after_sync(data, CONTACTS, _ALL_TABLES, run_at, Mode.RECONCILE)


def reconciling_sync_companies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync companies, recover missing ids, apply soft deletes and return the table."""
    data = DataFolder(spark, data_dir)
    return _table_after_sync(data, COMPANIES, _ALL_TABLES, run_at, Mode.RECONCILE)


def repairing_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reconcile contacts with all safeguards enabled, so the active ids match the source."""
    data = DataFolder(spark, data_dir)
    options = REPAIRING_OPTIONS
    return _table_after_sync(
        data, CONTACTS, _ALL_TABLES, run_at, Mode.RECONCILE, options
    )


def lookback_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT, days: int = 7
) -> DataFrame:
    """Sync contacts with a lookback window before the watermark to catch late-arriving updates."""
    data = DataFolder(spark, data_dir)
    options = replace(REPAIRING_OPTIONS, lookback=timedelta(days=days))
    return _table_after_sync(
        data, CONTACTS, _ALL_TABLES, run_at, Mode.INCREMENTAL, options
    )


def _get_pending_batch(
    data: DataFolder, entity: Entity, run_at: datetime, scratch: Scratch
) -> DataFrame:
    """Return one row in the warehouse schema for each id that changed since the watermark."""
    changes = changed_between(
        data.changes(entity), read_watermark(data, entity), run_at
    )
    return scratch.keep(
        deduplicate_changes(changes, entity, run_at).select(*entity.columns)
    )


def upsert(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Upsert pending contacts, keeping existing duplicates, and flag new rows as ``inserted``."""
    data = DataFolder(spark, data_dir)
    batch = _get_pending_batch(data, CONTACTS, run_at, scratch or Scratch(spark))
    merged = merge.upsert_with_duplicates(data.table(CONTACTS), batch)
    return merged.withColumnRenamed(merge.INSERTED, "inserted")


def insert_missing(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Run an insert-only merge of pending company changes and flag new rows as ``inserted``."""
    data = DataFolder(spark, data_dir)
    batch = _get_pending_batch(data, COMPANIES, run_at, scratch or Scratch(spark))
    merged = merge.insert_missing(data.table(COMPANIES), batch)
    return merged.withColumnRenamed(merge.INSERTED, "inserted")


def sync_all(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync all entities and return the mode, status and resulting state of each."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    sources = [data.source(entity) for entity in ENTITIES]
    reports = sync.sync_all(warehouse, sources, run_at, fail_on_mismatch=False)
    executed = [{**asdict(report), "status": report.status} for report in reports]
    skipped = [
        {"object_type": entity.name, "status": "not_run"}
        for entity in ENTITIES[len(executed) :]
    ]
    runs = create_small_dataframe(
        spark, executed + skipped, "object_type string, mode string, status string"
    )
    return runs.join(warehouse.state.read(), "object_type", "left")


def scheduled_sync_runs(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    runs: int = 3,
    frequency: int = 5,
) -> DataFrame:
    """Run scheduled contact syncs with automatic mode selection and return each saved state."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    source = data.source(CONTACTS)
    options = SyncOptions(Cadence(frequency))
    states = []
    for run_index in range(runs):
        now = run_at + run_index * SYNC_INTERVAL
        report = sync.sync_entity(
            warehouse, source, now, options=options, fail_on_mismatch=False
        )
        saved_state = warehouse.state.read().where(
            F.col("object_type") == CONTACTS.name
        )
        states.append(
            saved_state.selectExpr(
                f"{run_index + 1} AS run_no",
                f"'{report.mode}' AS mode",
                f"'{report.status}' AS status",
                *(
                    "watermark",
                    "records_synced",
                    "source_count",
                    "target_count",
                    "skipped_runs",
                ),
            )
        )
    return union_all(states)


def sync_restart_after_stop(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stop a sync before it saves its state, restart it and return the contacts table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    source = data.source(CONTACTS)
    sync.write_table(
        warehouse, sync.start_run(warehouse, source, run_at, Mode.INCREMENTAL)
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    sync.sync_entity(
        reopened_warehouse, source, run_at + SYNC_INTERVAL, Mode.INCREMENTAL
    )
    return reopened_warehouse.table(CONTACTS.name).read()


def sync_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Dry-run a reconciling sync and return per-phase metrics for each entity."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    sources = [data.source(entity) for entity in ENTITIES]
    runs = [
        sync.start_run(warehouse, source, run_at, Mode.RECONCILE) for source in sources
    ]
    schema = (
        "object_type string, fetched bigint, duplicates_dropped bigint, inserted bigint,"
        " missing bigint, recovered bigint, deleted bigint, rows_collapsed bigint,"
        " records_synced bigint, watermark timestamp_ntz"
    )
    reports = create_small_dataframe(
        spark, [asdict(sync.preview_sync(warehouse, run)) for run in runs], schema
    )
    return reports.withColumnRenamed("watermark", "new_watermark")


def sync_from_pages(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Land the raw responses as JSON files, sync them and return the contacts table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    landing_path = (warehouse.folder / "landing").path
    land_responses(
        data.responses().where(F.col("object_type") == CONTACTS.name), landing_path
    )
    ingest.sync_from_pages(
        warehouse, CONTACTS, read_responses(spark, landing_path), run_at
    )
    return warehouse.table(CONTACTS.name).read()


def sync_audited_scans(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each search scan's status (applied, held or old), counts and the saved watermark."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    scans = {}
    for entity in ENTITIES:
        fetched.sync_audited_scans(warehouse, entity, data.responses(), run_at)
        scans[entity.name] = (
            fetched.scans_table(warehouse, entity).read().drop("began", "newest")
        )
    watermarks = warehouse.state.read().select("object_type", "watermark")
    return union_labelled(scans).join(watermarks, "object_type")


def sync_from_change_log(
    spark: SparkSession,
    data_dir: str,
    cycles: tuple[datetime, ...] = (RUN_AT - timedelta(days=3), RUN_AT),
) -> DataFrame:
    """Land, check and sync in each cycle, then return contacts with their ``n_logged`` counts."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name, STATE_TABLE)
    feed = data.feed(CONTACTS)
    feed_log = create_feed_log(data, CONTACTS)
    source = Source(CONTACTS, feed_log.read)
    for now in cycles:
        feed_log.land(feed.where(F.col("received_at") <= timestamp_lit(now)))
        checks.check_changes(warehouse, [source], now).publish(
            warehouse.folder / "change_checks"
        )
        sync.sync_entity(warehouse, source, now, Mode.INCREMENTAL)
    log_counts = feed_log.read().groupBy(KEY).agg(F.count("*").alias("n_logged"))
    return (
        warehouse.table(CONTACTS.name)
        .read()
        .join(log_counts, KEY, "left")
        .fillna({"n_logged": 0})
    )


def change_check(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish and return whether a sync is needed, with the count of changed ids per entity."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, STATE_TABLE)
    check = checks.check_changes(
        warehouse, [data.source(entity) for entity in ENTITIES], run_at
    )
    count_fields = ", ".join(f"{entity.name}_changed bigint" for entity in ENTITIES)
    reader = spark.read.schema(
        f"has_changes boolean, {count_fields}, checked_at timestamp_ntz"
    )
    return reader.json(check.publish(warehouse.folder / "change_checks"))


def gated_sync(
    spark: SparkSession,
    data_dir: str,
    triggers: tuple[datetime, ...] = (
        RUN_AT.replace(hour=3),
        RUN_AT.replace(hour=3, minute=5),
    ),
    min_changes: int = 10,
) -> DataFrame:
    """Return the change counts, whether a sync ran and the watermarks for each trigger."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, *_ALL_TABLES)
    sources = [data.source(entity) for entity in ENTITIES]
    rows = []
    for trigger_no, now in enumerate(triggers, start=1):
        check, reports = checks.sync_if_changed(
            warehouse, sources, now, min_changes, Mode.INCREMENTAL
        )
        watermarks = read_watermarks(warehouse.state.read(), list(check.changed))
        watermark_fields = {
            f"{name}_watermark": watermark for name, watermark in watermarks.items()
        }
        rows.append(
            {"trigger_no": trigger_no, "synced": bool(reports)}
            | check.summary()
            | watermark_fields
        )
    schema = (
        "trigger_no int, contacts_changed bigint, companies_changed bigint, synced boolean,"
        " contacts_watermark timestamp_ntz, companies_watermark timestamp_ntz"
    )
    return create_small_dataframe(spark, rows, schema)


def chunked_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stop and resume a backfill, then return each contact with its ``chunk`` id."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data)
    source = data.source(CONTACTS)
    Backfill.start(warehouse, source, run_at).load(max_chunks=2)

    resumed = Backfill.start(reopen_warehouse(warehouse), source, run_at)
    resumed.load()
    resumed.publish()
    return (
        warehouse.table(CONTACTS.name)
        .read()
        .withColumn("chunk", get_chunk_id(resumed.n_chunks))
    )


def replay_sync_runs(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    runs: int = 6,
    every: timedelta = timedelta(days=5),
) -> DataFrame:
    """Replay periodic contact syncs up to ``run_at`` from an empty table and return the run log."""
    data = DataFolder(spark, data_dir)
    run_times = [run_at - offset * every for offset in reversed(range(runs))]
    return replay_runs(create_warehouse(data), data.source(CONTACTS), run_times)


def sync_keyed_table(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 1, 30, 12),
) -> DataFrame:
    """Sync events in two runs, split at ``first_run_at``, and return each user's latest event."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data)
    events = data.read("events")
    if ("ts", "timestamp") in events.dtypes:
        events = events.withColumn("ts", to_utc_ntz("ts"))
    spec = ChangeLogSpec(
        "users", "user_id", "ts", "event_id", payload=("event_type", "props")
    )
    first_batch = events.where(F.col("ts") < timestamp_lit(first_run_at))
    sync_change_log(
        warehouse, spec, first_batch, first_run_at, {"synced_run": F.lit(1)}
    )
    sync_change_log(warehouse, spec, events, RUN_AT, {"synced_run": F.lit(2)})
    return warehouse.table(spec.name, key=(spec.key,)).read()


def sync_to_external_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Incrementally sync contacts into the session's SQL database and return the table.

    A database with no contacts is first seeded with the data folder's contacts and sync state.
    """
    data = DataFolder(spark, data_dir)
    table = ExternalTable(Database.from_session(spark), CONTACTS)
    table.take_over(data.table(CONTACTS), data.state())
    table.sync(data.source(CONTACTS), run_at, Mode.INCREMENTAL)
    return table.read()
