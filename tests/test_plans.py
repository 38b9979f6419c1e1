"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from lockstep import CONTACTS, DataFolder
from lockstep.operators.merge import lookup_by_keys, upsert, upserted_rows
from lockstep.operators.pages import audit_scans
from lockstep.operators.reconcile import compare_keys
from lockstep.operators.records import changed_between
from lockstep.operators.tombstones import active_rows
from lockstep.plans.steps import deduplicate_changes
from lockstep.plans.sync import start_run, write_table
from lockstep.queries import feeds, reconciling
from tests.folders import RUN_AT, WATERMARK
from tests.support import plan


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", plan(df), re.MULTILINE))


def test_deduplication_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    changes = changed_between(
        DataFolder(spark, sample_dir).changes(CONTACTS), WATERMARK, RUN_AT
    )
    batch = deduplicate_changes(changes, CONTACTS, RUN_AT)
    assert plan(batch).count("rtrim(version_text") == 1
    assert plan(batch).count("rtrim(created_text") == 1
    assert "partial_max_by" in plan(batch)
    assert count_shuffles(batch) == 1


def test_patch_scans_only_key_and_soft_delete_columns_of_target(
    spark, sample_dir, awkward_dir
):
    target, batch = (
        DataFolder(spark, path).table(CONTACTS) for path in (sample_dir, awkward_dir)
    )
    scans = [
        node
        for node in plan(upserted_rows(target, batch)).split("\n\n")
        if sample_dir in node
    ]
    assert len(scans) == 1
    assert "struct<id:string,is_deleted:boolean,deleted_at:timestamp_ntz>" in scans[0]


def test_small_batch_upsert_avoids_shuffle(spark, sample_dir, awkward_dir):
    target, batch = (
        DataFolder(spark, path).table(CONTACTS) for path in (sample_dir, awkward_dir)
    )
    assert count_shuffles(upsert(target, batch)) == 0


def test_key_comparison_prunes_payload_columns_and_shuffles_once(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    comparison_df = compare_keys(data.listing(CONTACTS), data.table(CONTACTS))
    schemas = re.findall(r"ReadSchema: (.*)", plan(comparison_df))
    assert schemas == ["struct<id:string>", "struct<id:string,is_deleted:boolean>"]
    assert count_shuffles(comparison_df) == 1


def test_change_log_scan_prunes_partitions_before_watermark(
    spark, sample_dir, tmp_path
):
    logs = DataFolder(spark, str(tmp_path))
    logs.feed_log(CONTACTS).land(DataFolder(spark, sample_dir).feed(CONTACTS))
    plan_text = plan(logs.source(CONTACTS).changed_between(WATERMARK, RUN_AT))
    assert re.search(r"PartitionFilters: .*log_day#\d+ >= 2025-06-24", plan_text)
    assert "GreaterThanOrEqual(modified_at,2025-06-24T09:41:07.250)" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        reconciling.approx_count_check,
        feeds.approx_lag_percentiles,
        feeds.approx_hot_records,
    ],
)
def test_single_partition_sketch_merge_has_bounded_fan_in(spark, sample_dir, query):
    plan_text = plan(query(spark, sample_dir))
    partition_counts = re.findall(
        r"^\(\d+\) Coalesce\n.*\nArguments: (\d+)", plan_text, re.MULTILINE
    )
    assert partition_counts == ["4"] * plan_text.count("SinglePartition") != []


def test_state_query_avoids_single_partition(spark, sample_dir):
    assert not re.search(
        "Coalesce|SinglePartition",
        plan(reconciling.reconciliation_due(spark, sample_dir)),
    )


def test_approx_missing_keys_scans_each_input_once_and_shuffles_once(spark, sample_dir):
    missing_df = reconciling.approx_missing_keys(spark, sample_dir)
    assert (plan(missing_df).count("ReadSchema"), count_shuffles(missing_df)) == (2, 1)


def test_active_filter_is_pushed_down(spark, sample_dir):
    active_df = active_rows(DataFolder(spark, sample_dir).table(CONTACTS))
    assert re.search(r"PushedFilters: .*IsNull\(is_deleted\)", plan(active_df))


def test_page_bodies_are_parsed_once(spark, sample_dir):
    plan_text = plan(audit_scans(DataFolder(spark, sample_dir).responses()))
    assert len(re.findall(r'\{"pages_\w+":\[', plan_text)) == 1
