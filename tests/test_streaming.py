"""Tests that streaming results do not depend on micro-batch boundaries, ordering or restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lockstep import CONTACTS, Source
from lockstep.operators.frames import create_small_dataframe, union_all
from lockstep.plans import healing, maintenance
from lockstep.queries import statements, streams
from lockstep.sources.inputs import FEED_SCHEMA
from lockstep.sources.table import MAX_PATCHES
from lockstep.streaming import batching, monitors, replay, sinks, sync
from lockstep.streaming.replay import Replay, run_replay
from tests.support import (
    assert_matches_sql,
    collect_by_id,
    day,
    record,
    records,
    table,
    values,
)

STREAMING_QUERIES = [name for name in statements.names() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, awkward_dir, monkeypatch, name
):
    crashed_batch_ids = []

    def for_each_batch_with_crash(stream, warehouse, job, apply):
        def apply_then_crash(batch, batch_id):
            apply(batch, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("crash after the write")

        return sinks.for_each_batch(stream, warehouse, job, apply_then_crash)

    def catch_up_with_restart(writer):
        try:
            sinks.catch_up(writer)
        except StreamingQueryException as error:
            assert "crash after the write" in str(error)
            sinks.catch_up(writer)

    for module in (batching, monitors, sync):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_crash)
    monkeypatch.setattr(replay, "catch_up", catch_up_with_restart)
    result_df = getattr(streams, name)(spark, awkward_dir)
    assert crashed_batch_ids
    assert_matches_sql(result_df, awkward_dir, statements.load_statement(name))


def test_lowest_seq_wins_version_tie_even_from_later_batch(spark, warehouse):
    versions = [day(2), day(2), day(1), day(2), "junk", day(1)]
    feed = records(
        spark, *(record("1", ts, phone=str(seq)) for seq, ts in enumerate(versions))
    )
    reversed_feed = feed.withColumn(
        "received_at", F.expr("received_at - seq * INTERVAL '1' HOUR")
    )
    stream = Replay(reversed_feed, "received_at", instalments=4)
    run_replay(sync.sync_feed(stream.stream, warehouse, CONTACTS), stream)
    assert collect_by_id(warehouse.table("contacts").read(), "phone") == {"1": "0"}
    assert values(warehouse.state.read(), "watermark") == {(day(2),): 1}


def test_maintenance_and_repair_jobs_do_not_affect_tie_breaking(
    spark, warehouse, tmp_path
):
    feed = records(spark, *(record("1", day(2), phone=str(seq)) for seq in range(2)))
    contacts = warehouse.table("contacts")
    input_dir = str(tmp_path / "inbox")

    def stream_record(seq):
        feed.where(f"seq = {seq}").write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
        sinks.catch_up(sync.sync_feed(stream_df, warehouse, CONTACTS))

    stream_record(0)
    for _ in range(MAX_PATCHES):
        contacts.patch(
            table(spark, {"id": "old", "is_deleted": True, "deleted_at": day(1)})
        )
    maintenance.archive_deleted(warehouse, CONTACTS, day(9), keep_months=0)
    healing.flag_deleted(warehouse, Source(CONTACTS, listing=feed.limit(0)), day(9))
    healing.restore_deleted(warehouse, Source(CONTACTS, listing=feed))
    maintenance.add_property_column(warehouse, CONTACTS, feed, "stage")
    stream_record(1)
    assert collect_by_id(contacts.read(), "phone") == {"1": "0"}


def test_replayed_batch_leaves_state_and_counts_unchanged(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        sync, "for_each_batch", lambda df, _, __, apply: lambda: apply(df, 0)
    )
    feed = records(spark, record("1", day(2)), record("1", "junk"), record("2", None))
    process_batch = sync.sync_feed(feed, warehouse, CONTACTS, clock=lambda: day(9))
    for _ in range(2):
        process_batch()
        expected_state = ("contacts", day(2), 1, None, None, None, 0, None, day(9))
        assert values(warehouse.state.read()) == {expected_state: 1}
        assert values(
            sync.read_batch_reports(warehouse, CONTACTS), "fetched", "rejected"
        ) == {(1, 2): 1}


def test_state_store_count_is_configurable(spark):
    with sinks.session_settings(
        spark, {sinks.STATE_STORES_SETTING: "7"}
    ), sinks.configure_state_store(spark, 1):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"


def test_poll_split_across_micro_batches_stays_in_one_output_batch(spark, warehouse):
    minutes = [0, 1, 2, 3, 4, 4, 5, 10, 15]
    rows = [
        {"id": str(n % 2), "received_at": day(1).replace(minute=n)} for n in minutes
    ]
    stream = Replay(
        create_small_dataframe(spark, rows, "id string, received_at timestamp_ntz"),
        "received_at",
    )
    run_replay(
        batching.batch_changes(stream.stream, warehouse, CONTACTS, min_records=2),
        stream,
    )
    batches = batching.batches_table(warehouse, CONTACTS).read()
    assert values(batches, "batch_no", "n_records", "n_ids", "released") == {
        (1, 6, 2, True): 1,
        (2, 2, 2, True): 1,
        (3, 1, 1, False): 1,
    }


def test_replay_micro_batches_contain_each_row_exactly_once(spark):
    timestamps = [None, day(1), day(2), day(2), day(3), day(4)]
    df = create_small_dataframe(
        spark, [{"time": ts} for ts in timestamps], "time timestamp_ntz"
    )
    assert values(union_all(Replay(df, "time").instalments)) == values(df)


def test_streams_restore_session_config_and_leave_no_active_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_sync_state(spark, empty_dir)
    streams.stream_drop_redeliveries(spark, empty_dir)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
