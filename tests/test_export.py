"""Test request bodies, linked record loads and sample data against a Python reference."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest

from lockstep import COMPANIES, CONTACTS, DataFolder
from lockstep.files import Folder
from lockstep.operators import samples
from lockstep.plans.export import load_linked_records
from lockstep.queries import exports
from tests.folders import read_table
from tests.support import values


def expected_domain(company_name, row_no):
    return f"{re.sub('[ ,.]', '', company_name.lower())}{row_no}.com"


def written(outbox_dir):
    """Read the properties of all records in an outbox directory, keyed by row number."""
    file_contents = [path.read_bytes() for path in Path(outbox_dir).glob("*.json")]
    batches = [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
    assert all(len(batch["body"]["inputs"]) <= 100 for batch in batches)
    pairs_by_batch = (
        zip(batch["row_nos"], batch["body"]["inputs"], strict=True) for batch in batches
    )
    return {
        row_no: item["properties"] for pairs in pairs_by_batch for row_no, item in pairs
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_company_request_bodies_match_drafts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    drafts = sorted(
        read_table(data_dir, "company_drafts"), key=lambda draft: draft["row_no"]
    )
    expected = []
    for start in range(0, len(drafts), 100):
        batch = drafts[start : start + 100]
        payloads = [
            {k: row[k] for k in COMPANIES.payload if row[k] or k == "name"}
            for row in batch
        ]
        body = {"inputs": [{"properties": properties} for properties in payloads]}
        row_bounds = batch[0]["row_no"], batch[-1]["row_no"]
        expected.append(
            (start // 100 + 1, len(batch), *row_bounds, sum(map(len, payloads)), body)
        )
    rows = exports.export_company_batches(spark, data_dir).orderBy("batch_no").collect()
    assert [(*row[:-1], json.loads(row.body)) for row in rows] == expected


def test_links_contacts_to_exported_companies_regardless_of_row_order(
    spark, awkward_dir, tmp_path
):
    companies_df, contacts_df = (
        DataFolder(spark, awkward_dir).drafts(e) for e in (COMPANIES, CONTACTS)
    )
    linked_df = load_linked_records(
        Folder(spark, tmp_path / "a"), companies_df, contacts_df, seed=1
    )
    exported_companies = written(tmp_path / "a/companies")
    exported_contacts = written(tmp_path / "a/contacts")

    assert values(companies_df.dropna(subset="name"), "row_no") == {
        (row_no,): 1 for row_no in exported_companies
    }
    assert values(linked_df, "row_no", "lastname") == values(
        contacts_df, "row_no", "lastname"
    )
    assert len(values(linked_df, "company_row_no")) > len(exported_companies) / 2
    for row in linked_df.collect():
        company = exported_companies[row.company_row_no]
        assert row.company == company["name"]
        assert (
            row.domain
            == company["domain"]
            == expected_domain(row.company, row.company_row_no)
        )
        names = [row.firstname, row.lastname]
        expected_email = (
            None
            if None in names
            else f"{'.'.join(names).lower()}.{row.row_no}@{row.domain}"
        )
        assert row.email == exported_contacts[row.row_no]["email"] == expected_email

    repartitioned_dfs = companies_df.repartition(7), contacts_df.repartition(3)
    rerun_df = load_linked_records(
        Folder(spark, tmp_path / "b"), *repartitioned_dfs, seed=1
    )
    assert values(rerun_df) == values(linked_df)


def test_contacts_get_synthetic_companies_when_none_exist(
    spark, awkward_dir, empty_dir, tmp_path
):
    companies_df = DataFolder(spark, empty_dir).drafts(COMPANIES)
    contacts_df = DataFolder(spark, awkward_dir).drafts(CONTACTS)
    rows = load_linked_records(
        Folder(spark, tmp_path), companies_df, contacts_df, seed=1
    ).collect()
    assert len(rows) == contacts_df.count()
    assert all(
        row.company_row_no is None and row.company and row.domain for row in rows
    )


def test_sample_companies(spark):
    rows = samples.generate_companies(spark, 4500, seed=1).collect()
    assert [row.row_index for row in rows] == list(range(4500))
    assert all(row.domain == expected_domain(row.name, row.row_index) for row in rows)
    assert all(
        row.city and row.country and re.fullmatch(r"\D+", row.name) for row in rows
    )
    assert len({row.name for row in rows}) > 4400
    industry_counts = Counter(row.industry for row in rows)
    assert len(industry_counts) == 45
    assert all(60 < count < 140 for count in industry_counts.values())
    assert samples.generate_companies(spark, 10, seed=1).collect() == rows[:10]
    assert samples.generate_companies(spark, 10, seed=2).collect() != rows[:10]


def test_sample_contacts_reference_sample_companies(spark, sample_dir):
    companies = {
        row[0]: row for row in exports.generate_companies(spark, sample_dir).collect()
    }
    contacts = exports.generate_contacts(spark, sample_dir).collect()
    assert len(companies) == len(read_table(sample_dir, "companies"))
    assert len({row.email for row in contacts}) == len(
        read_table(sample_dir, "contacts")
    )
    assert {row.jobtitle for row in contacts} == set(samples.JOB_TITLES)
    for row in contacts:
        company = companies[row.company_index]
        assert row.company == company.name
        assert (
            row.email
            == f"{row.firstname}.{row.lastname}.{row[0]}@{company.domain}".lower()
        )


def test_sample_contacts_without_companies(spark):
    rows = samples.generate_contacts(spark, 5, n_companies=0, seed=1).collect()
    assert [row.company_index for row in rows] == [None] * 5
    assert all(row.company and row.email for row in rows)
