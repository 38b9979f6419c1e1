"""End-to-end CLI tests covering arguments, stored tables, output and exit codes."""

import json

import pytest

from lockstep import CONTACTS
from lockstep.cli import main
from lockstep.sources.jdbc import Database
from tests.support import collect_by_id, day, record, records, table, values


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a command on the test warehouse and returns (exit code, stdout)."""

    def run_command(*args):
        exit_code = main([*map(str, args), "--warehouse", warehouse.folder.path])
        return exit_code, capsys.readouterr().out

    return run_command


def test_check_then_sync_then_validate(run, sample_dir, tmp_path):
    data_args = ("--data", sample_dir)
    run_at_args = ("--run-at", "2025-07-01T02:00+02:00")
    exit_code, output = run(
        "check", *data_args, *run_at_args, "--publish-to", tmp_path / "checks"
    )
    [published_path] = (tmp_path / "checks").glob("*.json")
    assert (exit_code, json.loads(output)) == (
        0,
        json.loads(published_path.read_text()),
    )
    assert json.loads(output) == {
        "has_changes": True,
        "contacts_changed": 1,
        "companies_changed": 1,
        "checked_at": "2025-07-01T00:00:00",
    }

    exit_code, output = run("sync", *data_args, *run_at_args)
    assert (exit_code, output.count("mode=initial"), output.count("status=ok")) == (
        0,
        2,
        2,
    )
    assert run("validate", *data_args)[0] == 0
    assert "no sync needed" in run("sync", *data_args, "--min-changes", 1000)[1]
    assert len(run("superseded", "--only", "contacts")[1].splitlines()) == 3


def test_sync_fails_on_mismatch_and_succeeds_with_repair(run, awkward_dir):
    args = [
        "sync",
        "--data",
        awkward_dir,
        "--start-from",
        awkward_dir,
        "--only",
        "contacts",
    ]
    exit_code, output = run(*args, "--always-reconcile", "--lookback-minutes", 60)
    assert (exit_code, "status=mismatch" in output) == (1, True)
    exit_code, output = run(*args, "--repair")
    assert (exit_code, "mode=reconcile" in output) == (0, True)


def test_migrate_cleanup_and_archive(spark, run, warehouse):
    contacts_table = warehouse.table("contacts")
    entity_args = ("--only", "contacts")
    contacts_table.replace(
        table(spark, {"id": "1"}, {"id": "1"}).drop("is_deleted", "deleted_at")
    )
    exit_code, output = run("migrate", *entity_args)
    assert (exit_code, output.count("is_deleted")) == (0, 1)
    assert "surplus_rows=1" in run("cleanup", *entity_args, "--keep", "latest")[1]

    contacts_table.patch(
        table(spark, {"id": "2", "is_deleted": True, "deleted_at": day(1)})
    )
    assert (
        run("archive", *entity_args, "--keep-months", 1, "--run-at", "2025-02-02")[0]
        == 0
    )
    assert collect_by_id(contacts_table.read(), "is_deleted") == {"1": False}


def test_backfill_then_stream(spark, run, warehouse, tmp_path):
    args = ("--data", tmp_path, "--only", "contacts")
    records(spark, record("1", day(5))).write.parquet(
        f"{tmp_path}/contact_listing.parquet"
    )
    assert run("backfill", *args)[0] == 0
    for record_id in "23":
        late_df = records(spark, record(record_id, day(1)))
        late_df.write.parquet(f"{tmp_path}/contact_feed.parquet", mode="append")
        assert run("stream", *args)[0] == 0
    stored_df = warehouse.table(CONTACTS.name).read()
    assert collect_by_id(stored_df, "modified_at") == {
        "1": day(5),
        "2": day(1),
        "3": day(1),
    }
    assert values(warehouse.state.read(), "watermark", "records_synced") == {
        (day(5), 1): 1
    }


def test_validate_passes_after_healing_each_difference_type(run, awkward_dir):
    args = ["--data", awkward_dir, "--start-from", awkward_dir, "--only", "companies"]
    assert run("validate", *args)[0] == 1
    assert run("heal", "vanished", *args, "--max-delete-fraction", 0)[0] == 1
    for kind in ("outdated", "missing", "vanished", "returned"):
        assert run("heal", kind, *args)[0] == 0
    assert run("validate", *args)[0] == 0


def test_sync_from_landed_pages(run, warehouse, tmp_path):
    # The API response is synthetic.
    body = json.dumps(
        {"results": [record("1", day(1)), record("1", day(2)), {"id": "2"}]}
    )
    response = {
        "page_id": 1,
        "object_type": "contacts",
        "http_status": 200,
        "body": body,
    }
    (tmp_path / "responses.json").write_text(json.dumps(response))
    exit_code, output = run("sync-pages", "--responses", tmp_path / "responses.json")
    assert (exit_code, "fetched=2 duplicates_dropped=1 rejected=1" in output) == (
        0,
        True,
    )
    assert collect_by_id(warehouse.table("contacts").read(), "modified_at") == {
        "1": day(2)
    }


def test_sync_to_database(spark, sample_dir, capsys):
    args = ["sync-sql", "--data", sample_dir, "--url", Database.from_session(spark).url]
    assert main(args) == 0
    assert capsys.readouterr().out.count("status=ok") == 2


def test_generate_and_export(run, awkward_dir, tmp_path, capsys):
    exit_code, output = run(
        "generate", "--contacts", 120, "--outbox", tmp_path / "samples"
    )
    assert (exit_code, "contacts: wrote 120 of 120" in output) == (0, True)
    assert (
        main(["export", "--data", awkward_dir, "--outbox", str(tmp_path / "drafts")])
        == 0
    )
    assert capsys.readouterr().out.startswith("companies: wrote 230 of 230")


def test_query_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    args = ["query", "validate_counts", "--data", sample_dir]
    assert main(args) == 0
    assert "counts_match" in capsys.readouterr().out
    assert main([*args, "--output", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
