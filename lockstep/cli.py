"""Command-line interface. Each command runs one job, either on a schedule or manually.

Reports are printed to stdout. The exit status is 1 if a validation or safety check fails.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from inspect import signature

from pyspark.sql import SparkSession

from lockstep.entities import ENTITIES, Entity
from lockstep.errors import SyncError
from lockstep.files import Folder
from lockstep.functions.times import utc_now
from lockstep.operators.duplicates import collapse_latest, collapse_max
from lockstep.operators.state import Cadence
from lockstep.plans import (
    change_check,
    export,
    fetched,
    healing,
    ingest,
    landing,
    maintenance,
    sync,
)
from lockstep.plans.backfill import CHUNK_SIZE, WAVE_SIZE, Backfill
from lockstep.plans.external import ExternalTable
from lockstep.plans.run import DEFAULT_OPTIONS, REPAIRING_OPTIONS, SyncOptions
from lockstep.queries.catalog import get_query_registry
from lockstep.scratch import Scratch
from lockstep.session import get_session
from lockstep.sources.inputs import DataFolder, Source
from lockstep.sources.jdbc import Database
from lockstep.sources.responses import read_responses
from lockstep.sources.warehouse import STATE_TABLE, Warehouse
from lockstep.streaming.sinks import catch_up
from lockstep.streaming.sync import sync_feed

_DEDUP_STRATEGIES = {"max": collapse_max, "latest": collapse_latest}


def _select_entities(args: Namespace) -> list[Entity]:
    return [entity for entity in ENTITIES if args.only in (None, entity.name)]


def _build_sources(spark: SparkSession, args: Namespace) -> list[Source]:
    data_dir = DataFolder(spark, args.data)
    feed_dir = DataFolder(spark, args.logs or args.data)
    return [
        replace(data_dir.source(entity), feed=feed_dir.source(entity).feed)
        for entity in _select_entities(args)
    ]


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    table_names = [*(entity.name for entity in ENTITIES), STATE_TABLE]
    seed_paths = (
        DataFolder(spark, args.start_from).paths(*table_names)
        if args.start_from
        else {}
    )
    return Warehouse(spark, args.warehouse, seed_paths, args.bucketed)


def _build_sync_options(args: Namespace) -> SyncOptions:
    enforce_monotonic = args.repair or args.lookback_minutes > 0
    return replace(
        REPAIRING_OPTIONS if args.repair else DEFAULT_OPTIONS,
        guard_version=enforce_monotonic,
        safe_watermark=enforce_monotonic,
        cadence=Cadence(args.frequency, args.always_reconcile),
        lookback=timedelta(minutes=args.lookback_minutes),
        max_delete_fraction=args.max_delete_fraction,
    )


def run_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync each object type, selecting the sync mode from its saved state."""
    warehouse = _build_warehouse(spark, args)
    sources = _build_sources(spark, args)
    options = _build_sync_options(args)
    if args.min_changes:
        change_check.sync_if_changed(
            warehouse, sources, args.run_at, args.min_changes, options=options
        )
    else:
        sync.sync_all(warehouse, sources, args.run_at, options)


def run_sync_sql(spark: SparkSession, args: Namespace) -> None:
    """Sync to a SQL database, which also stores the sync state."""
    database = Database(spark, args.url)
    for source in _build_sources(spark, args):
        ExternalTable(database, source.entity).sync(
            source, args.run_at, options=_build_sync_options(args)
        )


def run_sync_pages(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from landed API responses and quarantine invalid data."""
    warehouse = _build_warehouse(spark, args)
    responses_df = read_responses(spark, args.responses)
    for entity in _select_entities(args):
        ingest.sync_from_pages(warehouse, entity, responses_df, args.run_at)


def run_sync_scans(spark: SparkSession, args: Namespace) -> None:
    """Sync the landed results of completed searches and advance the watermarks past them."""
    warehouse = _build_warehouse(spark, args)
    responses_df = read_responses(spark, args.responses)
    for entity in _select_entities(args):
        fetched.sync_audited_scans(warehouse, entity, responses_df, args.run_at)


def run_reconcile_ids(spark: SparkSession, args: Namespace) -> None:
    """Reconcile against id-only listings, recovering records from landed lookup responses."""
    warehouse = _build_warehouse(spark, args)
    responses_df = read_responses(spark, args.responses)
    for source in _build_sources(spark, args):
        entity = source.entity
        source_ids_df = source.live_records
        fetched.reconcile_from_lookups(
            warehouse,
            entity,
            source_ids_df,
            responses_df,
            args.run_at,
            args.max_delete_fraction,
        )


def run_land(spark: SparkSession, args: Namespace) -> None:
    """Append new feed files to the feed logs, which let sync and check scan far less data."""
    data_dir = DataFolder(spark, args.data)
    log_dir = DataFolder(spark, args.logs)
    for entity in _select_entities(args):
        landing.land_new_files(data_dir, log_dir.feed_log(entity))


def run_compact_logs(spark: SparkSession, args: Namespace) -> None:
    """Compact the feed logs by removing superseded versions that no future sync will read."""
    log_dir = DataFolder(spark, args.logs)
    state_df = _build_warehouse(spark, args).state.read()
    for entity in _select_entities(args):
        landing.compact_log(
            log_dir.feed_log(entity), state_df, timedelta(days=args.retention_days)
        )


def run_check(spark: SparkSession, args: Namespace) -> None:
    """Check for changes since the last sync and print the result as JSON."""
    result = change_check.check_changes(
        _build_warehouse(spark, args), _build_sources(spark, args), args.run_at
    )
    if args.publish_to:
        result.publish(Folder(spark, args.publish_to))
    print(result.to_json())


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream feed files that arrived since the last run, regardless of their records' age."""
    warehouse = _build_warehouse(spark, args)
    data_dir = DataFolder(spark, args.data)
    for entity in _select_entities(args):
        catch_up(sync_feed(data_dir.feed_stream(entity), warehouse, entity))


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a chunked initial load."""
    warehouse = _build_warehouse(spark, args)
    for source in _build_sources(spark, args):
        backfill = Backfill.start(
            warehouse, source, args.run_at, args.chunk_size, args.wave_size
        )
        backfill.load()
        backfill.publish()


def run_validate(spark: SparkSession, args: Namespace) -> None:
    """Fail if the active record counts in the source and the warehouse differ."""
    warehouse = _build_warehouse(spark, args)
    for source in _build_sources(spark, args):
        healing.validate_counts(warehouse, source)


def run_heal(spark: SparkSession, args: Namespace) -> None:
    """Repair one type of drift between the source listing and the warehouse without syncing."""
    warehouse = _build_warehouse(spark, args)
    for source in _build_sources(spark, args):
        match args.kind:
            case "missing":
                healing.recover_missing(warehouse, source, args.run_at)
            case "vanished":
                healing.flag_deleted(
                    warehouse, source, args.run_at, args.max_delete_fraction
                )
            case "returned":
                healing.restore_deleted(warehouse, source)
            case "outdated":
                healing.refresh_outdated(warehouse, source, args.run_at)


def run_cleanup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate by id and verify that no duplicates remain."""
    warehouse = _build_warehouse(spark, args)
    for entity in _select_entities(args):
        if not maintenance.cleanup_duplicates(
            warehouse, entity.name, _DEDUP_STRATEGIES[args.keep]
        ).clean:
            raise SyncError(f"{entity.name} still has duplicate ids")


def run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Add the soft delete columns to tables that lack them."""
    warehouse = _build_warehouse(spark, args)
    for entity in _select_entities(args):
        maintenance.migrate_columns(warehouse, entity.name)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Move old tombstones to the archive tables."""
    warehouse = _build_warehouse(spark, args)
    for entity in _select_entities(args):
        maintenance.archive_deleted(warehouse, entity, args.run_at, args.keep_months)


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of superseded table and log versions that a retention job can delete."""
    warehouse = _build_warehouse(spark, args)
    stores = [
        *(warehouse.table(entity.name) for entity in _select_entities(args)),
        warehouse.state,
    ]
    if args.logs:
        stores += map(DataFolder(spark, args.logs).feed_log, _select_entities(args))
    for store in stores:
        for path in store.superseded():
            print(path)


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export drafts as request bodies for the source's bulk endpoints, companies first."""
    data_dir = DataFolder(spark, args.data)
    outbox = Folder(spark, args.outbox)
    for entity in reversed(_select_entities(args)):
        drafts_df = data_dir.drafts(entity)
        export.count_written(
            entity, drafts_df, export.export_batches(outbox, entity, drafts_df)
        )


def run_generate(spark: SparkSession, args: Namespace) -> None:
    """Generate linked sample companies and contacts, and optionally their request bodies."""
    warehouse = _build_warehouse(spark, args)
    export.write_sample_contacts(warehouse, args.contacts, args.companies, args.seed)
    if args.outbox:
        export.export_samples(warehouse, Folder(spark, args.outbox))


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query on a data directory and write the result or show its first rows."""
    query = get_query_registry()[args.name]
    with Scratch(spark) as scratch:
        query_kwargs = (
            {"scratch": scratch} if "scratch" in signature(query).parameters else {}
        )
        result_df = query(spark, args.data, **query_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def _build_parser() -> ArgumentParser:
    data, warehouse, entity_filter, run_at, delete_limit, sync_options = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument(
        "--data", required=True, help="folder with the feeds, listings and drafts"
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--start-from", help="folder with existing tables to take over"
    )
    warehouse.add_argument(
        "--bucketed", action="store_true", help="write tables bucketed by id"
    )
    entity_filter.add_argument("--only", choices=[entity.name for entity in ENTITIES])
    run_at.add_argument(
        "--run-at", type=datetime.fromisoformat, default=utc_now(), help="in UTC"
    )
    delete_limit.add_argument(
        "--max-delete-fraction", type=float, help="refuse to flag more of the ids"
    )

    logs = ArgumentParser(add_help=False)
    responses = ArgumentParser(add_help=False)
    logs.add_argument(
        "--logs", help="folder of the logs that land keeps; used instead of the feeds"
    )
    responses.add_argument(
        "--responses", required=True, help="JSON-lines files of API attempts"
    )

    add_arg = sync_options.add_argument
    add_arg(
        "--frequency",
        type=int,
        default=Cadence.frequency,
        help="runs between reconciliations",
    )
    add_arg(
        "--always-reconcile",
        action="store_true",
        help="reconcile even if the counts match",
    )
    add_arg(
        "--repair", action="store_true", help="turn on the safeguards against bad data"
    )
    add_arg(
        "--lookback-minutes",
        type=int,
        default=0,
        help="fetch from before the watermark",
    )

    parser = ArgumentParser(prog="lockstep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, logs=None)
        return subparser.add_argument

    add_arg = add_command(
        "sync",
        run_sync,
        data,
        logs,
        warehouse,
        entity_filter,
        run_at,
        delete_limit,
        sync_options,
    )
    add_arg(
        "--min-changes", type=int, help="do nothing unless this many ids have changed"
    )

    add_arg = add_command(
        "sync-sql",
        run_sync_sql,
        data,
        logs,
        entity_filter,
        run_at,
        delete_limit,
        sync_options,
    )
    add_arg("--url", required=True, help="JDBC URL of the database")

    add_command(
        "sync-pages", run_sync_pages, responses, warehouse, entity_filter, run_at
    )
    add_command(
        "sync-scans", run_sync_scans, responses, warehouse, entity_filter, run_at
    )
    add_command(
        "reconcile-ids",
        run_reconcile_ids,
        data,
        responses,
        warehouse,
        entity_filter,
        run_at,
        delete_limit,
    )

    add_arg = add_command("land", run_land, data, entity_filter)
    add_arg("--logs", required=True, help="folder of the logs")

    add_arg = add_command("compact-logs", run_compact_logs, warehouse, entity_filter)
    add_arg("--logs", required=True, help="folder of the logs")
    add_arg(
        "--retention-days",
        type=float,
        default=landing.RETENTION.days,
        help="at least the lookback",
    )

    add_arg = add_command(
        "check", run_check, data, logs, warehouse, entity_filter, run_at
    )
    add_arg("--publish-to", help="folder that gets the result as a JSON file")

    add_command("stream", run_stream, data, warehouse, entity_filter)

    add_arg = add_command(
        "backfill", run_backfill, data, warehouse, entity_filter, run_at
    )
    add_arg(
        "--chunk-size",
        type=int,
        default=CHUNK_SIZE,
        help="records per chunk, on average",
    )
    add_arg(
        "--wave-size",
        type=int,
        default=WAVE_SIZE,
        help="chunks that are loaded side by side",
    )

    add_command("validate", run_validate, data, warehouse, entity_filter)

    add_arg = add_command(
        "heal", run_heal, data, warehouse, entity_filter, run_at, delete_limit
    )
    add_arg("kind", choices=["missing", "vanished", "returned", "outdated"])

    add_arg = add_command("cleanup", run_cleanup, warehouse, entity_filter)
    add_arg(
        "--keep",
        choices=_DEDUP_STRATEGIES,
        default="max",
        help="column maxima, or the latest row",
    )

    add_command("migrate", run_migrate, warehouse, entity_filter)

    add_arg = add_command("archive", run_archive, warehouse, entity_filter, run_at)
    add_arg(
        "--keep-months", type=int, default=12, help="age up to which tombstones stay"
    )

    add_command("superseded", run_superseded, logs, warehouse, entity_filter)

    add_arg = add_command("export", run_export, data, entity_filter)
    add_arg("--outbox", required=True, help="new folder for the request bodies")

    add_arg = add_command("generate", run_generate, warehouse)
    add_arg("--contacts", type=int, default=10, help="how many contacts")
    add_arg("--companies", type=int, default=5, help="how many companies")
    add_arg("--seed", type=int, default=0, help="the same seed gives the same rows")
    add_arg("--outbox", help="new folder for the request bodies")

    add_arg = add_command("query", run_query, data)
    add_arg(
        "name", choices=get_query_registry(), metavar="name", help="one of %(choices)s"
    )
    add_arg("--output", help="new folder for the result, as Parquet")
    return parser


class _ConsoleReporter(logging.Handler):
    """Logging handler that prints job reports to stdout, and warnings and errors to stderr."""

    def emit(self, record: logging.LogRecord) -> None:
        print(
            self.format(record),
            file=sys.stderr if record.levelno > logging.INFO else sys.stdout,
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logger = logging.getLogger(__package__)
    console_handler = _ConsoleReporter()
    logger.setLevel(logging.INFO)
    logger.addHandler(console_handler)
    try:
        args.run(get_session(), args)
    except SyncError as error:
        logger.error("failed: %s", error)
        return 1
    finally:
        logger.removeHandler(console_handler)
    return 0
