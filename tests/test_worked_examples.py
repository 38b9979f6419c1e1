"""Tests for report queries on a small synthetic dataset with hand-computed expected results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from lockstep.queries.catalog import get_query_registry
from tests.folders import write_folder
from tests.support import day, record, values

FEBRUARY = datetime(2025, 2, 1)
MINUTE = timedelta(minutes=1)
FEED = [
    (record("1", day(4), phone="late"), day(12)),
    (record("2", day(11), phone=""), day(11) + 5 * MINUTE),
    (record("2", day(11), phone="tie"), day(12)),
    (record("3", day(11), phone=None), day(11) + 7 * MINUTE),
    (record("9", day(12)), day(12) - MINUTE),
    (record("9", "junk", phone="9" * 51, stage="won"), day(13)),
]
LISTING = [
    record("1", day(4), email="a@ash.example", phone="late"),
    record("2", day(1), email="other"),
    record("3", day(11), email=""),
]
TABLES = {
    "sync_state": [{"object_type": "contacts", "watermark": day(10)}],
    "contacts": [
        {
            "id": "1",
            "email": "a@ash.example",
            "created_at": day(1),
            "modified_at": day(2),
        },
        {"id": "1", "created_at": day(2), "modified_at": day(3)},
        {"id": "2", "email": "b@Ash.example", "created_at": day(1), "is_deleted": True}
        | {"deleted_at": FEBRUARY},
        {"id": "3", "created_at": FEBRUARY, "modified_at": day(12)},
    ],
    "companies": [
        {"id": "1", "domain": " ASH.example", "is_deleted": True},
        {"id": "2"},
    ],
    "contact_feed": [
        {"seq": n, **item, "received_at": ts} for n, (item, ts) in enumerate(FEED)
    ],
    "contact_listing": [{"seq": n, **item} for n, item in enumerate(LISTING)],
    "contact_drafts": [
        {"row_no": n, "email": email}
        for n, email in enumerate(
            [" A@ash.example", "b@ash.example", "B@ash.example ", " "]
        )
    ],
    "api_pages": [
        {"page_id": n, "scan_id": 1, "object_type": "contacts", "endpoint": "search"}
        | {
            "http_status": 200,
            "body": json.dumps({"results": [record("1", v) for v in versions]}),
        }
        for n, versions in enumerate([["first", ""], ["third", "fourth"]])
    ],
}
EXPECTED = {
    "population_by_month": [
        ("contacts", day(1), 2, 0, 2),
        ("contacts", FEBRUARY, 1, 1, 2),
    ],
    "property_census": [
        ("contacts", "lastmodifieddate", 6, 0, 0, 20, day(11) + 5 * MINUTE, True),
        ("contacts", "phone", 5, 1, 1, 51, day(11) + 5 * MINUTE, True),
        ("contacts", "stage", 1, 0, 0, 3, day(13), False),
    ],
    "freshness_by_day": [
        ("contacts", date(2025, 1, 11), 3, 1, (300 + 420 - 60) / 3, 420),
        ("contacts", date(2025, 1, 12), 1, 1, 8 * 86_400, 8 * 86_400),
    ],
    "upsert_preview": [
        ("2", 1, "update", 2, 1, True),
        ("3", 3, "stale", 0, 0, False),
        ("9", 4, "insert", 0, 0, False),
    ],
    "lost_late_updates": [("1", 0, day(4), day(12), day(3))],
    "value_drift": [("1", "phone", "late", None), ("3", "email", "", None)],
    "company_contact_counts": [
        ("1", "ash.example", True, 1, 1, True),
        ("2", None, False, 0, 0, False),
    ],
    "skip_known_emails": [
        (0, "a@ash.example", "exists", "1"),
        (1, "b@ash.example", "create", None),
        (2, "b@ash.example", "repeat", None),
        (3, None, "no_email", None),
    ],
    "sample_versions": [(1, 1, "first"), (1, 3, "third")],
    "stage_contacts": [
        *((seq, "", False, 0) for seq in range(5)),
        (5, "phone", True, 1),
    ],
    "refresh_outdated": [
        ("1", "a@ash.example", "late", True),
        ("2", "other", None, True),
    ]
    + [("3", None, None, False)],
}
COMPARED_COLUMNS = {
    "stage_contacts": ("seq", "too_long", "quarantined", "bad_times"),
    "refresh_outdated": ("id", "email", "phone", "refreshed"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    result_df = get_query_registry()[name](spark, folder)
    assert values(result_df, *COMPARED_COLUMNS.get(name, ())) == Counter(EXPECTED[name])
