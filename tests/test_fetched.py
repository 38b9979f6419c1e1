"""Tests for the sync state saved by runs over landed API responses. All responses are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from lockstep import CONTACTS, DataFolder, Mode, Source, sync_entity
from lockstep.cli import main
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.state import STATE_SCHEMA
from lockstep.plans import fetched
from lockstep.sources.responses import RESPONSE_SCHEMA, land_responses
from tests.support import collect_by_id, day, record, table, values

NOW = day(20)


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Seed two contacts and a watermark, and return a function that runs the CLI on responses."""
    seed_state = ("contacts", day(5), 0, 7, 7, True, 3, None, None)
    warehouse.state.replace(
        create_small_dataframe(
            spark, [dict(zip(STATE_SCHEMA.names, seed_state))], STATE_SCHEMA
        )
    )
    warehouse.table("contacts").replace(
        table(spark, {"id": "1"}, {"id": "gone"}), unique=True
    )

    def run_command(endpoint, pages, *args):
        defaults = {
            "object_type": "contacts",
            "endpoint": endpoint,
            "fetched_at": day(19),
        }
        rows = [
            {"page_id": page_id, **defaults, **page}
            for page_id, page in enumerate(pages)
        ]
        folder = str(tmp_path_factory.mktemp("responses") / "landed")
        land_responses(create_small_dataframe(spark, rows, RESPONSE_SCHEMA), folder)
        options = [
            "--responses",
            folder,
            "--warehouse",
            warehouse.folder.path,
            "--only",
            "contacts",
        ]
        return main([*args, *options, "--run-at", NOW.isoformat()])

    return run_command


def page(scan_id, *results, after=None, next_page=None):
    body = json.dumps({"results": results, "paging": {"next": {"after": next_page}}})
    return {
        "scan_id": scan_id,
        "request_after": after,
        "http_status": 200,
        "body": body,
    }


def test_validation_fails_until_all_missing_ids_are_fetched(
    spark, warehouse, run, tmp_path
):
    ids = create_small_dataframe(spark, [{"id": key} for key in "123"], "id string")
    ids.write.parquet(f"{tmp_path}/contact_listing.parquet")
    args = ["reconcile-ids", "--data", str(tmp_path)]
    with pytest.raises(PySparkException, match="bare ids"):
        listing_df = DataFolder(spark, str(tmp_path)).listing(CONTACTS)
        sync_entity(
            warehouse,
            Source(CONTACTS, listing_df.limit(0), listing_df),
            NOW,
            Mode.RECONCILE,
        )

    responses = [
        page(1, record("2", day(9)), record("1", day(9))),
        {"scan_id": 2, "http_status": 500},
    ]
    assert run("batch_read", responses, *args) == 1
    outcomes = collect_by_id(
        fetched.outcomes_table(warehouse, CONTACTS).read(), "outcome"
    )
    assert outcomes == {"2": "recovered", "3": "unfetched", "gone": "vanished"}
    contacts = warehouse.table("contacts")
    assert collect_by_id(contacts.read(), "modified_at") == {
        "1": None,
        "2": day(9),
        "gone": None,
    }
    assert values(warehouse.state.read()) == {
        ("contacts", day(5), 1, 3, 2, False, 0, NOW, NOW): 1
    }

    assert run("batch_read", [page(3, record("3", day(9)))], *args) == 0
    assert collect_by_id(contacts.read(), "deleted_at") == {
        "1": None,
        "2": None,
        "3": None,
        "gone": NOW,
    }


def test_watermark_does_not_advance_past_incomplete_scan(warehouse, run):
    pages = [
        page(1, record("old", day(6))) | {"fetched_at": day(4)},
        page(2, record("1", day(7))),
        page(3, record("2", day(8)), next_page="next"),
        page(4, record("4", day(10))),
    ]
    assert run("search", pages, "sync-scans") == 0
    scan_statuses = dict(
        fetched.scans_table(warehouse, CONTACTS)
        .read()
        .select("scan_id", "status")
        .collect()
    )
    assert scan_statuses == {1: "old", 2: "applied", 3: "held", 4: "applied"}
    assert collect_by_id(warehouse.table("contacts").read(), "synced_at") == {
        "1": NOW,
        "4": NOW,
        "gone": None,
    }
    assert values(warehouse.state.read()) == {
        ("contacts", day(7), 2, 7, 7, True, 4, None, NOW): 1
    }

    assert (
        run(
            "search", [*pages, page(3, record("3", day(9)), after="next")], "sync-scans"
        )
        == 0
    )
    assert warehouse.table("contacts").read().count() == 5
    assert values(warehouse.state.read(), "watermark") == {(day(10),): 1}
