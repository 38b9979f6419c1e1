"""Tests for the sync job using small, hand-verifiable datasets."""

from datetime import timedelta

import pytest
from pyspark import TaskContext

from lockstep import (
    COMPANIES,
    CONTACTS,
    Cadence,
    CountMismatch,
    DataFolder,
    Entity,
    Mode,
    Source,
    SyncOptions,
    TooManyDeletions,
    Warehouse,
    sync_all,
    sync_entity,
)
from lockstep.files import Folder
from lockstep.plans.change_check import check_changes, sync_if_changed
from lockstep.plans.maintenance import add_property_column
from lockstep.plans.sync import start_run, write_table
from lockstep.queries.common import reopen_warehouse
from lockstep.sources.parts import AppendOnlyTable
from tests.support import collect_by_id, day, record, records, table, values

NOW = day(20)


def source(spark, *items, listed=None):
    """Build a contacts source with ``items`` as its feed and ``listed`` (default: ``items``) as its listing."""
    listing = items if listed is None else listed
    return Source(CONTACTS, records(spark, *items), records(spark, *listing))


def contacts(warehouse):
    return warehouse.table("contacts").read()


def state(warehouse):
    return warehouse.state.read().where("object_type = 'contacts'").first()


def test_initial_load_validates_and_counts_unparseable_timestamps(spark, warehouse):
    listed = [
        record("1", day(1)),
        record("1", day(3)),
        record("2", "junk", createdate="junk"),
    ]
    report = sync_entity(warehouse, source(spark, *listed), NOW)
    assert (report.mode, report.fetched, report.duplicates_dropped) == (
        Mode.INITIAL,
        3,
        1,
    )
    assert (report.inserted, report.bad_times) == (2, 2)
    assert tuple(state(warehouse)) == ("contacts", day(3), 2, 2, 2, True, 0, None, NOW)


def test_empty_initial_load_keeps_next_run_in_initial_mode(spark, warehouse):
    sync_entity(warehouse, source(spark), NOW)
    assert state(warehouse).watermark is None
    assert (
        sync_entity(warehouse, source(spark, record("1", day(1))), NOW).mode
        is Mode.INITIAL
    )


def test_reconciliation_frequency_counts_skipped_runs(spark, warehouse):
    static_source = source(spark, record("1", day(1)))
    options = SyncOptions(Cadence(frequency=2))
    modes = [
        sync_entity(warehouse, static_source, NOW, options=options).mode
        for _ in range(5)
    ]
    assert modes == [
        "initial",
        "incremental",
        "incremental",
        "reconcile",
        "incremental",
    ]
    always_options = SyncOptions(Cadence(always=True))
    assert (
        sync_entity(warehouse, static_source, NOW, options=always_options).mode
        is Mode.RECONCILE
    )


def test_run_without_changes_writes_only_sync_state(spark, warehouse):
    sync_entity(warehouse, source(spark, record("1", day(1))), NOW)
    version = warehouse.table("contacts").version
    sync_entity(warehouse, source(spark), day(21))
    assert warehouse.table("contacts").version == version
    assert tuple(state(warehouse)) == (
        "contacts",
        day(1),
        0,
        1,
        1,
        True,
        1,
        None,
        day(21),
    )


@pytest.mark.parametrize(("guard", "phone"), [(False, None), (True, "5")])
def test_stale_record_overwrites_row_unless_version_guarded(
    spark, warehouse, guard, phone
):
    existing_df = table(spark, {"id": "1", "phone": "5", "modified_at": day(2)})
    warehouse.table("contacts").replace(existing_df)
    options = SyncOptions(guard_version=guard)
    sync_entity(
        warehouse, source(spark, record("1", day(1))), NOW, Mode.INCREMENTAL, options
    )
    assert collect_by_id(contacts(warehouse), "phone") == {"1": phone}


def test_reappearing_soft_deleted_id_fails_validation_until_restored(spark, warehouse):
    contact1 = record("1", day(1))
    contact2 = record("2", day(2))
    sync_entity(warehouse, source(spark, contact1, contact2), NOW)
    assert (
        sync_entity(warehouse, source(spark, contact2), NOW, Mode.RECONCILE).deleted
        == 1
    )

    with pytest.raises(CountMismatch, match="difference 1"):
        sync_entity(
            warehouse, source(spark, contact1, contact2), day(21), Mode.RECONCILE
        )
    assert collect_by_id(contacts(warehouse), "deleted_at") == {"1": NOW, "2": None}
    assert (state(warehouse).counts_match, state(warehouse).updated_at) == (
        False,
        day(21),
    )

    options = SyncOptions(restore=True)
    report = sync_entity(
        warehouse, source(spark, contact1, contact2), day(22), options=options
    )
    assert (report.mode, report.status) == (Mode.RECONCILE, "ok")
    assert values(contacts(warehouse), "is_deleted", "deleted_at") == {(False, None): 2}


@pytest.mark.parametrize(("safe", "watermark"), [(False, day(1)), (True, day(3))])
def test_recovery_rewinds_watermark_unless_safe_watermark_set(
    spark, warehouse, safe, watermark
):
    synced = record("1", day(3))
    missing = record("2", day(1))
    sync_entity(warehouse, source(spark, synced), NOW)
    next_source = source(spark, listed=[synced, missing])
    options = SyncOptions(safe_watermark=safe)
    assert (
        sync_entity(warehouse, next_source, NOW, Mode.RECONCILE, options).recovered == 1
    )
    assert state(warehouse).watermark == watermark


def test_empty_listing_soft_deletes_all_rows_unless_deletions_are_limited(
    spark, warehouse
):
    sync_entity(warehouse, source(spark, record("1", day(1)), record("2", day(1))), NOW)
    options = SyncOptions(max_delete_fraction=0.5)
    with pytest.raises(TooManyDeletions):
        sync_entity(warehouse, source(spark), day(21), Mode.RECONCILE, options)
    assert values(contacts(warehouse), "is_deleted") == {(False,): 2}
    assert state(warehouse).updated_at == NOW

    assert sync_entity(warehouse, source(spark), day(21), Mode.RECONCILE).status == "ok"
    assert values(contacts(warehouse), "is_deleted", "synced_at") == {(True, NOW): 2}


def test_lookback_captures_late_arriving_update(spark, warehouse):
    sync_entity(warehouse, source(spark, record("1", day(1)), record("2", day(5))), NOW)
    late_source = source(spark, record("1", day(4), phone="5"))
    sync_entity(warehouse, late_source, NOW)
    assert collect_by_id(contacts(warehouse), "phone")["1"] is None
    options = SyncOptions(
        guard_version=True, safe_watermark=True, lookback=timedelta(days=1)
    )
    sync_entity(warehouse, late_source, NOW, options=options)
    assert collect_by_id(contacts(warehouse), "phone")["1"] == "5"
    assert state(warehouse).watermark == day(5)


def test_lookback_requires_version_guard_and_safe_watermark():
    with pytest.raises(ValueError, match="lookback needs"):
        SyncOptions(lookback=timedelta(days=1))


def test_restart_before_state_write_counts_run_once(spark, warehouse):
    sync_entity(warehouse, source(spark, record("1", day(1))), NOW)
    updated_source = source(spark, record("1", day(2)), record("2", day(3)))
    write_table(warehouse, start_run(warehouse, updated_source, NOW))
    assert (state(warehouse).watermark, state(warehouse).skipped_runs) == (day(1), 0)

    sync_entity(reopen_warehouse(warehouse), updated_source, NOW)
    assert collect_by_id(contacts(warehouse), "modified_at") == {
        "1": day(2),
        "2": day(3),
    }
    assert (state(warehouse).watermark, state(warehouse).skipped_runs) == (day(3), 1)


def test_task_retries_do_not_affect_rows_or_metrics(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    sync_entity(
        warehouse, source(spark, record("1", day(1)), record("gone", day(1))), NOW
    )
    changes = [record("1", day(2)), record("1", day(3)), record("new", day(2))]
    stable = source(spark, *changes, listed=[*changes, record("forgotten", day(1))])
    flaky = (
        df.mapInArrow(fail_first_attempt, df.schema)
        for df in (stable.feed, stable.listing)
    )
    report = sync_entity(warehouse, Source(CONTACTS, *flaky), NOW, Mode.RECONCILE)
    assert (report.fetched, report.inserted, report.recovered, report.deleted) == (
        3,
        1,
        1,
        1,
    )
    assert (report.source_count, report.target_count, contacts(warehouse).count()) == (
        3,
        3,
        4,
    )


def test_count_mismatch_aborts_remaining_entities(spark, warehouse):
    warehouse.table("contacts").replace(table(spark, {"id": "unlisted"}))
    company_source = Source(COMPANIES, listing=records(spark, record("1", day(1))))
    with pytest.raises(CountMismatch):
        sync_all(warehouse, [source(spark), company_source], NOW)
    assert warehouse.table("companies").read().isEmpty()
    assert values(warehouse.state.read(), "object_type") == {("contacts",): 1}


def test_schemas_predating_soft_deletes_are_migrated_before_sync(spark, warehouse):
    static_source = source(spark, record("1", day(1)))
    sync_entity(warehouse, static_source, NOW)
    warehouse.table("contacts").replace(
        contacts(warehouse).drop("is_deleted", "deleted_at")
    )
    warehouse.state.replace(
        warehouse.state.read().drop("skipped_runs", "last_reconciliation_at")
    )
    sync_all(warehouse, [static_source], NOW)
    assert values(contacts(warehouse), "is_deleted", "deleted_at") == {(False, None): 1}
    assert state(warehouse).skipped_runs == 1


def test_other_object_types_share_the_state_table(spark, warehouse):
    sync_entity(warehouse, source(spark, record("1", day(1))), NOW)
    state_before = state(warehouse)
    deals = Entity("deals", "deal", payload=("amount", "deal stage"))
    properties = {
        "amount": "5",
        "deal stage": "won",
        "hs_lastmodifieddate": "2025-01-02",
    }
    listing_df = records(spark, {"id": "1", "properties": properties})
    assert sync_entity(
        warehouse, Source(deals, listing=listing_df), day(21)
    ).watermark == day(2)
    sync_entity(
        warehouse, Source(deals, listing_df, listing_df), day(22), Mode.RECONCILE
    )
    assert values(warehouse.table("deals").read(), "amount", "deal stage") == {
        ("5", "won"): 1
    }
    assert state(warehouse) == state_before


def test_added_column_is_preserved_across_runs(spark, warehouse):
    initial_source = source(spark, record("1", day(1), stage="won"))
    sync_entity(warehouse, initial_source, NOW)
    assert add_property_column(warehouse, CONTACTS, initial_source.listing, "stage")
    assert not add_property_column(warehouse, CONTACTS, initial_source.listing, "stage")
    updated_source = source(spark, record("1", day(2)), record("2", day(2)))
    for mode in (Mode.INCREMENTAL, Mode.RECONCILE):
        sync_entity(warehouse, updated_source, NOW, mode)
        assert collect_by_id(contacts(warehouse), "stage") == {"1": "won", "2": None}


def test_change_check_counts_record_at_watermark_only_when_inclusive(spark, warehouse):
    static_source = source(
        spark, record("1", day(1)), record("2", day(2)), record("2", day(2))
    )
    sync_entity(warehouse, static_source, NOW)
    assert check_changes(warehouse, [static_source], NOW).changed == {"contacts": 1}
    assert not check_changes(
        warehouse, [static_source], NOW, inclusive=False
    ).needs_sync()


def test_unreadable_state_requires_sync(spark, warehouse, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "state.parquet").write_text("not parquet")
    warehouse.seeds["sync_state"] = str(tmp_path / "state.parquet")
    check = check_changes(warehouse, [source(spark)], NOW)
    assert check.changed == {"contacts": 1}
    assert check.needs_sync(min_changes=10)


def test_sync_if_changed_writes_nothing_below_threshold(spark, warehouse):
    static_source = source(spark, record("1", day(1)))
    sync_entity(warehouse, static_source, NOW)
    files_before = warehouse.folder.glob("*/*")
    assert sync_if_changed(warehouse, [static_source], day(21), min_changes=2)[1] == []
    assert warehouse.folder.glob("*/*") == files_before


def test_corrupt_feed_does_not_affect_other_entity_count(spark, awkward_dir, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "company_feed.parquet").write_text("not parquet")
    data = DataFolder(spark, awkward_dir)
    corrupt_data = DataFolder(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), data.paths("sync_state"))
    baseline = check_changes(warehouse, [data.source(CONTACTS)], NOW).changed[
        "contacts"
    ]
    check = check_changes(
        warehouse, [data.source(CONTACTS), corrupt_data.source(COMPANIES)], NOW
    )
    assert baseline > 1
    assert (check.changed, check.unknown) == (
        {"contacts": baseline, "companies": 1},
        {"companies"},
    )

    published = [check.publish(warehouse.folder / "checks") for _ in range(2)]
    assert published[0] < published[1]


def test_sync_if_changed_stops_at_first_count_mismatch(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    warehouse = Warehouse(
        spark, str(tmp_path), data.paths("contacts", "companies", "sync_state")
    )
    sources = [data.source(CONTACTS), data.source(COMPANIES)]
    with pytest.raises(CountMismatch, match="contacts"):
        sync_if_changed(warehouse, sources, NOW, mode=Mode.RECONCILE)
    assert (warehouse.state.version, warehouse.table("companies").version) == (1, 0)


def test_run_lists_each_table_once_and_skips_superseded_parts(
    spark, warehouse, monkeypatch
):
    static_source = source(spark, record("1", day(1)))
    for _ in range(3):
        sync_entity(warehouse, static_source, NOW)
    superseded_parts = {
        *warehouse.table("contacts").superseded(),
        *warehouse.state.superseded(),
    }
    listed, opened = [], []
    names = Folder.names
    is_complete = AppendOnlyTable.is_complete
    monkeypatch.setattr(Folder, "glob", None)
    monkeypatch.setattr(
        Folder, "names", lambda self: listed.append(self.path) or names(self)
    )
    monkeypatch.setattr(
        AppendOnlyTable,
        "is_complete",
        lambda self, p: opened.append(p) or is_complete(self, p),
    )
    sync_entity(warehouse, static_source, NOW)
    assert len(listed) == len(set(listed)) == 2
    assert superseded_parts and superseded_parts.isdisjoint(opened)
