"""Tests that planned read requests fetch each record once from a fake source API."""

import json

from lockstep.entities import CONTACTS
from lockstep.functions.times import EPOCH, MILLISECOND
from lockstep.operators import requests
from lockstep.queries import extraction, reconciling
from lockstep.sources.inputs import DataFolder
from tests.brute_force import BruteForceSync
from tests.folders import RUN_AT, WATERMARK


def fetch(feed, body, cap):
    """Simulate the source API. Searches ignore the run time and return up to `cap` hits, newest first."""
    if "inputs" in body:
        return [record for record in feed if {"id": record["id"]} in body["inputs"]]
    [group] = body["filterGroups"]
    bounds = {
        f["operator"]: EPOCH + int(f["value"]) * MILLISECOND for f in group["filters"]
    }
    hits = [r for r in feed if r["time"] and bounds["GTE"] <= r["time"] < bounds["LT"]]
    hits.sort(key=lambda record: record["time"], reverse=True)
    return hits[:cap][int(body.get("after", 0)) :][: body["limit"]]


def test_search_pages_return_exactly_the_pending_changes(spark, data_root, scratch):
    folder = str(data_root / "sf0.01")
    reference = BruteForceSync(folder, CONTACTS)
    request_rows = extraction.search_requests(spark, folder, scratch=scratch).collect()
    pages = [
        fetch(reference.feed, json.loads(row.body), 10_000) for row in request_rows
    ]
    assert all(pages)
    assert sorted(r["seq"] for page in pages for r in page) == [
        r["seq"] for r in reference.pending(RUN_AT)
    ]


def test_over_cap_slices_are_flagged_and_covered_by_lookups(
    spark, awkward_dir, scratch
):
    reference = BruteForceSync(awkward_dir, CONTACTS)
    changes = DataFolder(spark, awkward_dir).changes(CONTACTS)
    request_rows = requests.pending_requests(
        changes, CONTACTS, WATERMARK, RUN_AT, scratch, 5, 2
    ).collect()
    assert {(row.over_cap, row.endpoint) for row in request_rows} == {
        (False, "search"),
        (True, "batch_read"),
    }
    pages = [fetch(reference.feed, json.loads(row.body), cap=5) for row in request_rows]
    assert all(pages)
    assert {r["seq"] for page in pages for r in page} >= {
        r["seq"] for r in reference.pending(RUN_AT)
    }


def get_requested_ids(requests_df):
    bodies = [json.loads(row.body) for row in requests_df.collect()]
    assert all(0 < len(body["inputs"]) <= 100 for body in bodies)
    assert all(body["properties"] == list(CONTACTS.properties) for body in bodies)
    return sorted(item["id"] for body in bodies for item in body["inputs"])


def test_lookups_request_source_ids_not_active_in_target(spark, awkward_dir, empty_dir):
    reference = BruteForceSync(awkward_dir, CONTACTS)
    active_ids = {row["id"] for row in reference.rows if not row["is_deleted"]}
    missing_ids = {record["id"] for record in reference.listing} - active_ids
    assert get_requested_ids(reconciling.lookup_requests(spark, awkward_dir)) == sorted(
        missing_ids
    )
    assert get_requested_ids(reconciling.lookup_requests(spark, empty_dir)) == []


def test_lookup_batches_are_nearly_full_for_large_input(spark):
    requests_df = requests.lookup_requests(
        spark.range(50_000).selectExpr("string(id)"), CONTACTS
    )
    assert get_requested_ids(requests_df) == sorted(map(str, range(50_000)))
    assert requests_df.count() <= 503
