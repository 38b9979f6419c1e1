"""Tests for the output, idempotency and crash recovery of the jobs that support the sync."""

from datetime import datetime

import pytest

from lockstep import (
    CONTACTS,
    CountMismatch,
    DataFolder,
    Source,
    SyncError,
    TooManyDeletions,
)
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.pages import page_changes
from lockstep.plans import healing, ingest, maintenance
from lockstep.plans.backfill import Backfill
from lockstep.plans.keyed import ChangeLogSpec, sync_change_log
from lockstep.queries import statements
from lockstep.queries.common import RUN_AT, reopen_warehouse
from lockstep.sources.parts import AppendOnlyTable
from lockstep.sources.responses import RESPONSE_SCHEMA, land_responses, read_responses
from tests.support import assert_matches_sql, day, record, records, table, values

NOW = day(20)


def listing(spark, *ids):
    return Source(
        CONTACTS, listing=records(spark, *(record(str(key), day(1)) for key in ids))
    )


@pytest.fixture
def contacts(warehouse):
    return warehouse.table("contacts")


def test_deduplication_skips_write_when_no_duplicates(spark, warehouse, contacts):
    contacts.replace(table(spark, {"id": "1"}, {"id": "1"}, {"id": "2"}))
    assert maintenance.cleanup_duplicates(warehouse, "contacts").surplus_rows == 1
    version = contacts.version
    assert maintenance.cleanup_duplicates(warehouse, "contacts").clean
    assert contacts.version == version


def test_migration_adds_only_missing_columns(spark, warehouse, contacts):
    contacts.replace(table(spark, {"id": "1"}).drop("deleted_at"))
    assert maintenance.migrate_columns(warehouse, "contacts") == ["deleted_at"]
    version = contacts.version
    assert maintenance.migrate_columns(warehouse, "contacts") == []
    assert contacts.version == version
    assert values(contacts.read(), "is_deleted", "deleted_at") == {(None, None): 1}


def test_archive_resumed_with_later_cutoff_moves_rows_exactly_once(
    spark, warehouse, contacts
):
    deletions = [("old", day(1)), ("old", day(1)), ("next", day(2)), ("recent", day(9))]
    contacts.replace(
        table(
            spark,
            *(
                {"id": key, "is_deleted": True, "deleted_at": ts}
                for key, ts in deletions
            )
        )
    )
    maintenance.copy_to_archive(warehouse, CONTACTS, datetime(2026, 1, 2))
    for _ in range(2):
        maintenance.archive_deleted(
            reopen_warehouse(warehouse), CONTACTS, datetime(2026, 1, 3)
        )
    archive = maintenance.archive_table(warehouse, CONTACTS).read(CONTACTS.schema)
    assert values(archive, "id") == {("old",): 2, ("next",): 1}
    assert values(contacts.read(), "id") == {("recent",): 1}


def test_repair_jobs_are_idempotent_and_resolve_count_mismatch(
    spark, warehouse, contacts
):
    contacts.replace(
        table(spark, {"id": "1"}, {"id": "gone"}, {"id": "back", "is_deleted": True})
    )
    source = listing(spark, "1", "back", "new", "new")
    with pytest.raises(CountMismatch):
        healing.validate_counts(warehouse, source)
    for expected in (1, 0):
        assert healing.recover_missing(warehouse, source, NOW) == expected
        assert healing.flag_deleted(warehouse, source, NOW) == expected
        assert healing.restore_deleted(warehouse, source) == expected
    assert healing.validate_counts(warehouse, source) == 3
    assert contacts.read().columns == CONTACTS.columns


def test_deletion_limit_is_inclusive(spark, warehouse, contacts):
    contacts.replace(table(spark, *({"id": str(key)} for key in range(30))))
    with pytest.raises(TooManyDeletions, match="4 of 30"):
        healing.flag_deleted(
            warehouse, listing(spark, *range(26)), NOW, max_fraction=0.1
        )
    assert contacts.version == 1
    assert (
        healing.flag_deleted(
            warehouse, listing(spark, *range(27)), NOW, max_fraction=0.1
        )
        == 3
    )


def test_backfill_skips_completed_chunks_after_failure(
    spark, warehouse, awkward_dir, monkeypatch
):
    source = DataFolder(spark, awkward_dir).source(CONTACTS)
    labels = []
    original_add = AppendOnlyTable.add
    backfill = Backfill.start(warehouse, source, RUN_AT, chunk_size=3, wave_size=7)

    def add_but_fail_once(parts, label, *args, **kwargs):
        labels.append(label)
        if len(labels) == 4:
            raise OSError("stopped")
        return original_add(parts, label, *args, **kwargs)

    monkeypatch.setattr(AppendOnlyTable, "add", add_but_fail_once)
    with pytest.raises(OSError, match="stopped"):
        backfill.load()
    resumed = Backfill.start(reopen_warehouse(warehouse), source, RUN_AT)
    assert (resumed.finished(), resumed.pending()) == (
        set(range(21)),
        list(range(21, 44)),
    )
    resumed.load()
    assert [int(label.split("-")[0]) for label in labels] == [
        0,
        7,
        14,
        21,
        21,
        28,
        35,
        42,
    ]
    resumed.publish()
    result_df = warehouse.table("contacts").read()
    assert_matches_sql(
        result_df, awkward_dir, statements.load_statement("initial_sync_contacts")
    )


def test_backfill_resumes_with_original_chunks_and_saves_watermark_last(
    spark, warehouse
):
    backfill = Backfill.start(
        warehouse, listing(spark, *range(50)), NOW, chunk_size=5, wave_size=1
    )
    backfill.load(max_chunks=6)
    completed_parts = warehouse.folder.glob("*/loaded/*")
    with pytest.raises(SyncError, match="before 4 more chunks"):
        backfill.publish()
    assert not warehouse.state.exists

    resumed = Backfill.start(
        reopen_warehouse(warehouse), listing(spark), NOW, chunk_size=1000
    )
    assert (resumed.n_chunks, resumed.pending()) == (10, [6, 7, 8, 9])
    resumed.load()
    parts = warehouse.folder.glob("*/loaded/*")
    assert (parts[:6], len(parts)) == (completed_parts, 10)
    assert resumed.publish().target_count == 50
    assert values(warehouse.state.read(), "watermark", "counts_match") == {
        (day(1), True): 1
    }
    with pytest.raises(SyncError, match="loaded already"):
        resumed.publish()


def test_landed_responses_round_trip(spark, awkward_dir, tmp_path):
    responses = DataFolder(spark, awkward_dir).responses()
    land_responses(responses, str(tmp_path / "landing"))
    assert values(read_responses(spark, str(tmp_path / "landing"))) == values(responses)


def test_quarantine_records_page_id_and_failure_reason(spark, warehouse):
    # These responses are synthetic.
    mixed_body = (
        '{"results": [{"id": "1", "properties": {}}, {"id": "2"}, {"properties": {}}]}'
    )
    attempts = [
        (200, mixed_body),
        (200, mixed_body[:30]),
        (429, "slow down"),
        (None, None),
        (200, "{}"),
    ]
    rows = [
        {
            "page_id": page_id,
            "object_type": "contacts",
            "http_status": status,
            "body": body,
        }
        for page_id, (status, body) in enumerate(attempts)
    ]
    responses = create_small_dataframe(spark, rows, RESPONSE_SCHEMA)
    parts = warehouse.parts("pages")
    for _ in range(2):
        entries = ingest.parse_and_store_pages(parts, "same batch", responses)
    assert values(page_changes(entries, CONTACTS), "id") == {("1",): 1}
    assert values(ingest.read_quarantine(parts), "page_id", "problem", "body") == {
        (0, "no_properties", None): 1,
        (0, "no_id", None): 1,
        (1, "malformed_body", mixed_body[:30]): 1,
        (2, "http_429", "slow down"): 1,
        (3, "no_response", None): 1,
    }


def test_syncs_change_log_with_custom_schema(spark, warehouse):
    def make_changes_df(*rows):
        row_dicts = [dict(zip(["sku", "at", "n", "price"], row)) for row in rows]
        return create_small_dataframe(
            spark, row_dicts, "sku int, at timestamp_ntz, n bigint, price double"
        )

    spec = ChangeLogSpec(
        "prices", key="sku", version="at", order="n", payload=("price",)
    )
    invalid_rows = (None, day(9), 3, 0.0), (3, None, 4, 0.0)
    first_batch = make_changes_df(
        (1, day(1), 1, 5.0), (2, day(2), 2, 6.0), *invalid_rows
    )
    report = sync_change_log(warehouse, spec, first_batch, NOW)
    assert (report.records_synced, report.rejected, report.watermark) == (2, 2, day(2))

    sync_change_log(
        warehouse,
        spec,
        make_changes_df((1, day(1, 5), 5, 9.0), (2, day(3), 6, None)),
        day(21),
    )
    result_df = warehouse.table("prices", key=("sku",)).read()
    assert values(result_df) == {
        (1, 5.0, day(1), NOW): 1,
        (2, None, day(3), day(21)): 1,
    }
