"""Edge-case tests for individual operators."""

from datetime import timedelta

import pytest

from lockstep.entities import CONTACTS
from lockstep.functions.text import derive_domain, derive_email
from lockstep.operators import duplicates, pages, tombstones
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.records import flatten
from lockstep.operators.slices import time_slices
from lockstep.operators.versions import VersionOrder, latest_per_key
from lockstep.sources.responses import RESPONSE_SCHEMA
from tests.support import collect_by_id, day, record, records, table, values


@pytest.mark.parametrize(
    ("versions", "by_text", "by_time"),
    [
        ([day(1), day(2), day(2)], 1, 1),
        ([None, day(3)], 0, 1),
        (["", day(3)], 0, 1),
        ([day(1), None], 0, 0),
        (["999", "1000"], 0, 1),
        ([day(1), "junk"], 1, 0),
    ],
)
def test_latest_per_key_respects_version_order(spark, versions, by_text, by_time):
    df = flatten(
        records(spark, *(record("1", version) for version in versions)), CONTACTS
    )
    for order, seq in {VersionOrder.TEXT: by_text, VersionOrder.TIME: by_time}.items():
        assert collect_by_id(latest_per_key(df, ["seq"], order), "seq") == {"1": seq}


def test_deduplicating_by_column_max_can_mix_values_across_rows(spark):
    df = table(
        spark,
        {"id": "1", "email": "z", "synced_at": day(1), "is_deleted": True},
        {"id": "1", "email": "a", "synced_at": day(2), "is_deleted": False},
    )
    columns = ["email", "synced_at", "is_deleted"]
    audit_df = duplicates.audit_collapse(df)
    assert values(audit_df, *columns, "mixed") == {("z", day(2), True, True): 1}
    assert values(duplicates.collapse_latest(df), *columns) == {("a", day(2), False): 1}


def test_deletion_audit_ranks_by_deleted_at_desc_nulls_first(spark):
    deletions = {"a": day(1), "b": day(3), "c": None, "d": day(3), "e": day(2)}
    rows = [
        {"id": key, "is_deleted": True, "deleted_at": ts}
        for key, ts in deletions.items()
    ]
    audit = tombstones.build_deletion_audit(table(spark, *rows), []).collect()
    assert [row.id for row in audit] == list("cbdea")
    assert [row.place for row in audit] == [1, 2, 2, 4, 5]


def test_derived_domain_and_email(spark):
    df = spark.sql(
        "SELECT 'Ash-Lee, Oak and Co.' AS name, 7L AS n, 'ÉVA' AS first, ' O.' AS last"
    )
    email = derive_email("first", "last", "n", derive_domain("name", "n"))
    assert df.select(email).first()[0] == "éva. o..7@ash-leeoakandco7.com"


def test_page_body_must_be_single_json_object_matching_schema(spark):
    # The malformed bodies are synthetic.
    valid = ["{}", ' {"total": 1}\n', '{"results": [null], "unknown": {"results": 1}}']
    invalid = [
        "",
        "null",
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{}}",
        "{'total': 1}",
        '{"x": NaN}',
    ]
    invalid += [
        '{"total": "many"}',
        '{"results": {}}',
        '{"results": [1]}',
        '{"results": [{"id": "1"}]',
    ]
    invalid += [
        '{"results":[{"id":"1","properties":{}}]}],"x":[1',
        '{}],"closed":true} junk',
    ]
    invalid += ['{}],"pages":[{}', "{},{}]} junk"]
    rows = [{"body": body, "http_status": 200} for body in valid + invalid]
    parsed = pages.parse_pages(create_small_dataframe(spark, rows, RESPONSE_SCHEMA))
    assert {row.body for row in parsed.where("page IS NOT NULL").collect()} == set(
        valid
    )


def test_unsplittable_time_slice_is_retained_and_flagged_over_cap(spark):
    changes = records(spark, *[record("1", day(1, 1))] * 3, record("2", day(1, 4)))
    slices = time_slices(flatten(changes, CONTACTS), day(1), day(2), caps=[3]).orderBy(
        "lo"
    )
    over_cap, under_cap = slices.collect()
    assert (over_cap.level, over_cap.n_rows, over_cap.over_cap) == (15, 3, True)
    assert over_cap.lo <= day(1, 1) < over_cap.hi <= over_cap.lo + timedelta(seconds=1)
    assert tuple(under_cap) == (3, day(1, 3), day(1, 6), 1, 1, False)
