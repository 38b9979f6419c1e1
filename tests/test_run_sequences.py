"""Tests comparing consecutive runs, each resuming from saved state, with a brute-force reference."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from lockstep import REPAIRING_OPTIONS, DataFolder, Warehouse, sync_entity
from lockstep.entities import CONTACTS, ENTITIES
from lockstep.functions.times import truncate_to_millis
from lockstep.plans.steps import ensure_deduplicated_table
from lockstep.queries import statements, syncing
from tests.brute_force import BruteForceSync
from tests.folders import RUN_AT, generate_edge_case_tables, write_folder
from tests.support import assert_matches_sql, values

STATES = {
    "usual": {},
    "never_loaded": {
        "contacts": None,
        "companies": {"watermark": None, "skipped_runs": None},
    },
    "after_mismatch": {
        "contacts": {"target_count": 4},
        "companies": {"source_count": None},
    },
    "new_companies": {"contacts": {"skipped_runs": None}, "companies": None},
}


@pytest.fixture(params=STATES)
def folder(request, tmp_path):
    return write_folder(
        tmp_path, generate_edge_case_tables(request.param, STATES[request.param])
    )


def test_sync_all_selects_mode_from_state(spark, folder):
    assert_matches_sql(
        syncing.sync_all(spark, folder), folder, statements.load_statement("sync_all")
    )


def test_scheduled_runs_resume_from_saved_state(spark, folder):
    reference = BruteForceSync(folder, CONTACTS)
    expected = Counter()
    columns = [
        "watermark",
        "records_synced",
        "source_count",
        "target_count",
        "skipped_runs",
    ]
    for run_index in range(3):
        mode = reference.mode(frequency=5)
        status = reference.run(RUN_AT + timedelta(minutes=15 * run_index), mode)
        expected[
            run_index + 1, mode, status, *(reference.state[name] for name in columns)
        ] += 1
    assert values(syncing.scheduled_sync_runs(spark, folder)) == expected


def test_patched_table_matches_reference_after_each_run(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    reference = BruteForceSync(awkward_dir, CONTACTS)
    warehouse = Warehouse(spark, str(tmp_path), data.paths("contacts", "sync_state"))
    modes = [
        "incremental",
        "incremental",
        "reconcile",
        "incremental",
        "reconcile",
        "initial",
    ]
    for run_index, mode in enumerate(modes):
        now = RUN_AT + timedelta(days=run_index - 4)
        report = sync_entity(
            warehouse, data.source(CONTACTS), now, mode, fail_on_mismatch=False
        )
        assert report.status == reference.run(now, mode)
        expected = Counter(tuple(row.values()) for row in reference.rows)
        assert values(warehouse.table("contacts").read()) == expected


def test_repair_by_patch_matches_full_rewrite(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), data.paths("contacts", "sync_state"))
    table = ensure_deduplicated_table(warehouse, CONTACTS)
    sync_entity(
        warehouse, data.source(CONTACTS), RUN_AT, "reconcile", REPAIRING_OPTIONS
    )
    assert table.superseded() == []
    assert_matches_sql(
        table.read(), awkward_dir, statements.load_statement("repairing_sync")
    )


def test_sync_runs_only_at_change_threshold_or_on_initial_load(spark, folder):
    references = [BruteForceSync(folder, entity) for entity in ENTITIES]
    expected = Counter()
    for run_number, minute in enumerate([0, 5], start=1):
        has_watermark = [ref.state["watermark"] is not None for ref in references]
        id_counts = [
            len({record["id"] for record in ref.pending()}) for ref in references
        ]
        change_counts = [
            count if loaded else 1 for count, loaded in zip(id_counts, has_watermark)
        ]
        should_sync = max(change_counts) >= 10 or not all(has_watermark)
        for ref in references if should_sync else ():
            ref.run(RUN_AT.replace(hour=3, minute=minute), "incremental")
        expected[
            run_number,
            *change_counts,
            should_sync,
            *(ref.state["watermark"] for ref in references),
        ] += 1
    assert values(syncing.gated_sync(spark, folder)) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_replay_logs_fetched_and_missed_counts_per_run(spark, request, tables):
    folder = request.getfixturevalue(tables)
    reference, expected, last_run_at = (
        BruteForceSync(folder, CONTACTS),
        Counter(),
        datetime.min,
    )
    reference.rows, reference.state["watermark"] = [], None
    for run_number in range(1, 7):
        now = datetime(2025, 6, 1) + timedelta(days=5 * run_number)
        since, rows_before = truncate_to_millis(
            reference.state["watermark"] or datetime.min
        ), len(reference.rows)
        arrived = [
            r
            for r in reference.feed
            if r["time"] and last_run_at < r["received_at"] <= now
        ]
        batch = [r for r in reference.pending(now) if r["received_at"] <= now]
        reference.run(now, "incremental", batch)
        counts = (
            len(batch),
            reference.state["records_synced"],
            len(reference.rows) - rows_before,
        )
        missed = sum(record["time"] < since for record in arrived)
        expected[
            run_number,
            now,
            *counts,
            len(reference.rows),
            missed,
            reference.state["watermark"],
        ] += 1
        last_run_at = now
    assert values(syncing.replay_sync_runs(spark, folder)) == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_resumed_backfill_matches_single_initial_load(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result_df = syncing.chunked_backfill(spark, folder)
    assert_matches_sql(
        result_df.drop("chunk"),
        folder,
        statements.load_statement("initial_sync_contacts"),
    )
    assert len(values(result_df, "chunk")) == (4 if tables == "awkward_dir" else 0)
