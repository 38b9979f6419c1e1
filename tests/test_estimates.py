"""Test sketches against exact results, and models and fuzzy matching against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES
from lockstep.functions.times import MILLISECOND, truncate_to_millis
from lockstep.operators import models, samples
from lockstep.operators.fuzzy import fuzzy_link
from lockstep.queries import deletions, feeds, linking, reconciling
from lockstep.sources.inputs import DataFolder
from tests.brute_force import BruteForceSync
from tests.folders import read_table
from tests.support import collect_by_id, table, values


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_listed_and_active_ids(data_dir, entity):
    listed_ids = {
        row["id"] for row in read_table(data_dir, f"{entity.singular}_listing")
    }
    return listed_ids, {
        row["id"] for row in read_table(data_dir, entity.name) if not row["is_deleted"]
    }


def test_approx_distinct_counts_are_within_two_percent(spark, folder):
    estimates = {
        row[0]: row[1:]
        for row in reconciling.approx_count_check(spark, folder).collect()
    }
    for entity in ENTITIES:
        listed_ids, active_ids = read_listed_and_active_ids(folder, entity)
        exact_counts = len(listed_ids), len(active_ids), len(listed_ids | active_ids)
        assert estimates[entity.name] == pytest.approx(exact_counts, rel=0.02)


def test_approx_missing_keys_has_no_false_positives_and_high_recall(spark, folder):
    differences = collect_by_id(
        reconciling.approx_missing_keys(spark, folder), "difference"
    )
    listed_ids, active_ids = read_listed_and_active_ids(folder, CONTACTS)
    for kind, expected_ids in {
        "missing": listed_ids - active_ids,
        "vanished": active_ids - listed_ids,
    }.items():
        detected_ids = {
            key for key, difference in differences.items() if difference == kind
        }
        assert detected_ids <= expected_ids
        assert len(detected_ids) >= 0.95 * len(expected_ids)


def test_lag_percentiles_are_within_rank_error_bound(spark, folder):
    rows = feeds.approx_lag_percentiles(spark, folder).collect()
    for entity in ENTITIES:
        timestamped_records = [
            record for record in BruteForceSync(folder, entity).feed if record["time"]
        ]
        lags = sorted(
            truncate_to_millis(r["received_at"]) - truncate_to_millis(r["time"])
            for r in timestamped_records
        )
        entity_rows = [row for row in rows if row.object_type == entity.name]
        assert [row.percent for row in entity_rows] == (
            [50, 90, 95, 99] if lags else []
        )
        for _, percent, total, lag_ms in entity_rows:
            assert total == len(lags)
            lag = lag_ms * MILLISECOND
            ranks = range(bisect_left(lags, lag), bisect_right(lags, lag))
            assert any(
                abs(rank + 1 - percent / 100 * total) <= total / 1000 + 1
                for rank in ranks
            )


def test_approx_hot_records_detects_heavy_hitters(spark, folder):
    rows = feeds.approx_hot_records(spark, folder).collect()
    for entity in ENTITIES:
        exact_counts = Counter(
            row["id"] for row in read_table(folder, f"{entity.singular}_feed")
        )
        hot_records = {row.id: row for row in rows if row.object_type == entity.name}
        assert hot_records.keys() >= {
            key
            for key in exact_counts
            if exact_counts[key] >= exact_counts.total() / 100
        }
        for key, row in hot_records.items():
            assert row.feed_records == exact_counts.total()
            assert (
                abs(row.n_records - exact_counts[key])
                <= exact_counts.total() / 200
                <= exact_counts[key]
            )


def test_deletion_risk_ranks_unseen_contacts_and_is_calibrated(spark, larger_dir):
    rows = deletions.deletion_risk(spark, larger_dir).collect()
    active_risks = sorted(row.risk for row in rows if not row.was_deleted)
    deleted_risks = [row.risk for row in rows if row.was_deleted]
    mean_rank = mean(
        (bisect_left(active_risks, risk) + bisect_right(active_risks, risk)) / 2
        for risk in deleted_risks
    )
    roc_auc = mean_rank / len(active_risks)
    assert roc_auc > 0.68
    assert mean(row.risk for row in rows) == pytest.approx(
        len(deleted_risks) / len(rows), abs=0.01
    )


def test_deletion_risk_has_no_label_leakage(spark, sample_dir, scratch):
    contacts_df = DataFolder(spark, sample_dir).table(CONTACTS)
    contact_id = contacts_df.first().id

    def score_with_label(label):
        is_deleted = F.when(F.col("id") == contact_id, label).otherwise(
            F.col("is_deleted")
        )
        return collect_by_id(
            models.deletion_risk(
                contacts_df.withColumn("is_deleted", is_deleted), scratch
            ),
            "risk",
        )

    risks_if_deleted = score_with_label(True)
    risks_if_active = score_with_label(False)
    assert risks_if_deleted[contact_id] == risks_if_active[contact_id]
    assert risks_if_deleted != risks_if_active


@pytest.mark.parametrize("flags", [[], [True, True], [False, None], [True, False]])
def test_deletion_risk_handles_minimal_training_data(spark, scratch, flags):
    contacts_df = table(
        spark, *({"id": str(n), "is_deleted": flag} for n, flag in enumerate(flags))
    )
    risks = list(
        collect_by_id(models.deletion_risk(contacts_df, scratch), "risk").values()
    )
    if len(set(map(bool, flags))) < 2:
        assert risks == [float(bool(flag)) for flag in flags]
    assert all(0 <= risk <= 1 for risk in risks)


def test_forecast_beats_mean_baseline_without_lookahead(spark, larger_dir):
    start = datetime(2025, 6, 1)
    cutoff = datetime(2025, 6, 24)
    arrival_times = [
        row["received_at"] for row in read_table(larger_dir, "contact_feed")
    ]
    hourly_volumes = Counter(
        (time - start) // timedelta(hours=1) for time in arrival_times
    )
    forecast_df = feeds.change_volume_forecast(spark, larger_dir)
    rows = forecast_df.orderBy("hour_start").collect()
    assert rows[0].hour_start == cutoff
    assert [row.actual for row in rows] == [
        hourly_volumes[hour] for hour in range(552, 720)
    ]

    baseline = mean(hourly_volumes[hour] for hour in range(552))
    median_abs_error = median(abs(row.predicted - row.actual) for row in rows)
    assert median_abs_error <= 0.85 * median(abs(baseline - row.actual) for row in rows)
    train_df = (
        DataFolder(spark, larger_dir).feed(CONTACTS).where(f"received_at < '{cutoff}'")
    )
    backtest_df = models.forecast_hourly_volume(train_df, start, 552, 168)
    assert values(backtest_df, "hour_start", "predicted") == values(
        forecast_df, "hour_start", "predicted"
    )


def test_fuzzy_link_covers_each_match_type(spark, scratch):
    # The companies and addresses are synthetic.
    company_tuples = [
        ("1", "Alder Freight, Inc.", "www.alder-freight.example"),
        ("2", "Birch Optics Ltd.", "rowan-lenses.example"),
        ("3", "Cedar Paper", "cedar-paper.example"),
        ("4", "Cedar Marine", "cedar-marine.example"),
        ("5", "Zeta Mail", "mail.example"),
        ("6", "Nokia", None),
        ("7", "Google", None),
        ("8", "Larch Tolos", None),
        ("9", "Larch Tool", None),
    ]
    cases = {
        ("ÁLDER  freight & Co.", None): ("same_name", "1"),
        ("AlderFreight", "a@cedar-paper.example"): ("same_name", "1"),
        ("Rowan Lenses Group", None): ("former_name", "2"),
        ("Birch", None): ("shortened", "2"),
        ("Brich Optics", None): ("misspelt", "2"),
        ("Cedar", "a@Cedar-Marine.example"): ("email_domain", "4"),
        ("Cedar", "a@mail.example"): ("ambiguous", "3"),
        ("Nokai", None): ("misspelt", "6"),
        ("Gogle", "a@mail.example"): ("misspelt", "7"),
        ("Birch Opt.", None): ("shortened", "2"),
        ("Larch Tools", None): ("ambiguous", "9"),
        ("Yew Looms", "a@alder-freight.example"): ("email_domain", "1"),
        ("Yew Looms", None): ("none", None),
        ("???", None): ("none", None),
    }
    companies = [
        dict(zip(["id", "name", "domain"], company)) for company in company_tuples
    ]
    companies.append({"id": "0", "name": "Yew Looms", "is_deleted": True})
    contacts = [
        {"id": str(case), "company": case[0], "email": case[1]} for case in cases
    ]
    links_df = fuzzy_link(
        table(spark, *contacts), table(spark, *companies, entity=COMPANIES), scratch
    )
    expected = {(str(case), *link): 1 for case, link in cases.items()}
    assert values(links_df, "id", "matched_by", "company_id") == expected
    scores = dict(links_df.select("company", "score").collect())
    assert (scores["Rowan Lenses Group"], scores["Nokai"], scores["???"]) == (
        1,
        0.6,
        None,
    )


def test_fuzzy_link_matches_misspelt_company_names(spark, scratch):
    rng = random.Random(1)
    companies = samples.generate_companies(spark, 1000, seed=1).collect()

    def misspell(name):
        pos = rng.randrange(7)
        return name[:pos] + rng.choice(["", "q", name[pos] * 2]) + name[pos + 1 :]

    companies_df = table(
        spark,
        *({"id": str(row[0]), "name": row.name} for row in companies),
        entity=COMPANIES,
    )
    contacts_df = table(
        spark,
        *({"id": str(row[0]), "company": misspell(row.name)} for row in companies),
    )
    links = collect_by_id(fuzzy_link(contacts_df, companies_df, scratch), "company_id")
    assert (
        sum(contact_id == company_id for contact_id, company_id in links.items()) >= 990
    )


def test_fuzzy_links_have_one_row_per_active_contact_with_company(spark, folder):
    ids_with_company, deleted_ids = set(), set()
    for row in read_table(folder, "contacts"):
        ids_with_company |= {row["id"]} if (row["company"] or "").strip(" ") else set()
        deleted_ids |= {row["id"]} if row["is_deleted"] else set()
    assert (
        collect_by_id(linking.fuzzy_company_links(spark, folder), "company_id").keys()
        == ids_with_company - deleted_ids
    )
