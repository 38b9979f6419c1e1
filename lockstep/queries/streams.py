"""Streaming jobs that replay a data folder's feeds in batches, restarting after each batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES, KEY, Entity
from lockstep.operators.frames import union_labelled
from lockstep.operators.records import flatten
from lockstep.queries.common import RUN_AT, create_warehouse
from lockstep.sources.inputs import DataFolder
from lockstep.streaming import batching, monitors, sync
from lockstep.streaming.replay import Replay, run_replay
from lockstep.streaming.sinks import configure_state_store


def _replay_feed(data: DataFolder, entity: Entity) -> Replay:
    return Replay(data.feed(entity), arrival="received_at")


def _replay_all_changes(data: DataFolder) -> tuple[DataFrame, list[Replay]]:
    """Return a single stream of all entities' flattened changes and the replays that feed it."""
    replays = {entity: _replay_feed(data, entity) for entity in ENTITIES}
    streams = {
        entity.name: flatten(replay.stream, entity).select(
            "seq", KEY, "modified_at", "received_at"
        )
        for entity, replay in replays.items()
    }
    return union_labelled(streams), list(replays.values())


def stream_sync_contacts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stream the entire feed into the contacts table and return the table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    feed = _replay_feed(data, CONTACTS)
    run_replay(
        sync.sync_feed(feed.stream, warehouse, CONTACTS, clock=lambda: run_at), feed
    )
    return warehouse.table(CONTACTS.name).read()


def stream_sync_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the companies table using only the stream of raw responses."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data)
    responses = Replay(data.responses(), arrival="fetched_at")
    run_replay(sync.sync_pages(responses.stream, warehouse, COMPANIES), responses)
    return warehouse.table(COMPANIES.name).read()


def stream_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the current state row for each entity."""
    data = DataFolder(spark, data_dir)
    warehouse, (changes, feeds) = create_warehouse(data), _replay_all_changes(data)
    with configure_state_store(spark, keys=len(feeds)):
        run_replay(monitors.track_feed_state(changes, warehouse), *feeds)
    return monitors.feed_state_table(warehouse).read()


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and count changes and changed ids per entity and 15-minute window."""
    data = DataFolder(spark, data_dir)
    warehouse, (changes, feeds) = create_warehouse(data), _replay_all_changes(data)
    with configure_state_store(spark, keys=sum(feed.n_rows for feed in feeds)):
        run_replay(monitors.count_changes(changes, warehouse), *feeds)
    return monitors.change_counts_table(warehouse).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the company feed and return each version once."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data)
    feed = _replay_feed(data, COMPANIES)
    with configure_state_store(spark, keys=feed.n_rows):
        run_replay(monitors.drop_redeliveries(feed.stream, warehouse, COMPANIES), feed)
    return monitors.read_distinct_versions(warehouse, COMPANIES)


def stream_change_batches(
    spark: SparkSession, data_dir: str, min_records: int = 200
) -> DataFrame:
    """Batch the contact feed for syncing and return the emitted batches and pending remainder."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data)
    feed = Replay(data.feed(CONTACTS).select(KEY, "received_at"), arrival="received_at")
    run_replay(
        batching.batch_changes(feed.stream, warehouse, CONTACTS, min_records), feed
    )
    return batching.batches_table(warehouse, CONTACTS).read()


def stream_tombstone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for contacts that changed after being soft-deleted."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    feed = _replay_feed(data, CONTACTS)
    changes = flatten(feed.stream, CONTACTS)
    run_replay(monitors.alert_on_tombstones(changes, warehouse, CONTACTS), feed)
    return monitors.read_tombstone_alerts(warehouse, CONTACTS)
