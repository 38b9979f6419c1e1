"""Queries that extract source pages, feeds and listings as typed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.entities import COMPANIES, CONTACTS, KEY
from lockstep.functions.times import EPOCH, epoch_millis, format_iso_timestamp
from lockstep.operators import pages, requests, slices
from lockstep.operators.records import changed_between, flatten, time_texts
from lockstep.operators.versions import compare_version_orderings
from lockstep.plans import ingest
from lockstep.queries.common import (
    RUN_AT,
    create_feed_log,
    create_warehouse,
    read_watermark,
    to_typed_rows,
)
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder, Source


def full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full contact listing as typed rows, as in an initial load."""
    return to_typed_rows(
        flatten(DataFolder(spark, data_dir).listing(CONTACTS), CONTACTS), CONTACTS
    )


def incremental_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Extract all company versions between the watermark and ``run_at`` as typed rows."""
    data = DataFolder(spark, data_dir)
    since = read_watermark(data, COMPANIES)
    return to_typed_rows(
        changed_between(data.changes(COMPANIES), since, run_at), COMPANIES
    )


def change_log_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Ingest the contact feed into a date-partitioned log and extract the pending versions."""
    data = DataFolder(spark, data_dir)
    feed_log = create_feed_log(data, CONTACTS)
    feed_log.land(data.feed(CONTACTS))
    since = read_watermark(data, CONTACTS)
    return to_typed_rows(
        Source(CONTACTS, feed_log.read).changed_between(since, run_at), CONTACTS
    )


def time_slices(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    caps: tuple[int, ...] = (slices.SEARCH_CAP, 50),
) -> DataFrame:
    """Split the pending contact changes into time slices under each result limit in ``caps``."""
    data = DataFolder(spark, data_dir)
    start = read_watermark(data, CONTACTS) or EPOCH
    return slices.time_slices(data.changes(CONTACTS), start, run_at, caps)


def search_requests(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Build the search request bodies needed to refetch the pending contact changes."""
    data = DataFolder(spark, data_dir)
    scratch = scratch or Scratch(spark)
    since = read_watermark(data, CONTACTS) or EPOCH
    return requests.pending_requests(
        data.changes(CONTACTS), CONTACTS, since, run_at, scratch
    )


def stage_contacts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stage the contact feed in the target schema. Rows over length limits are ``quarantined``."""
    data = DataFolder(spark, data_dir)
    staging, quarantine = ingest.stage_records(
        create_warehouse(data), CONTACTS, data.changes(CONTACTS), run_at
    )
    return quarantine.unionByName(staging.withColumn("too_long", F.lit(""))).selectExpr(
        "_seq AS seq",
        *CONTACTS.columns,
        "too_long",
        "too_long <> '' AS quarantined",
        "_bad_times AS bad_times",
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both timestamp strings of each contact change, with their format and UTC value."""
    return time_texts(DataFolder(spark, data_dir).feed(CONTACTS), CONTACTS)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contact's ``modified_at`` as ISO 8601 and epoch millis for source filters."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS).select(KEY, "modified_at")
    return contacts.withColumns(
        {
            "iso_text": format_iso_timestamp("modified_at"),
            "epoch_ms": epoch_millis("modified_at"),
        }
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the record a sync keeps with the chronologically latest, per contact in the feed."""
    return compare_version_orderings(DataFolder(spark, data_dir).changes(CONTACTS))


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store response pages; return one row per record, excluding quarantined pages."""
    data = DataFolder(spark, data_dir)
    entries = ingest.parse_and_store_pages(
        create_warehouse(data).parts("pages"), "all", data.responses()
    )
    n_properties = F.expr("array_size(map_keys(properties)) AS n_properties")
    return entries.where("status <> 'bad_page'").select(
        *pages.PAGE_ORDER, "object_type", KEY, n_properties, pages.version_text()
    )


def page_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request was read to completion."""
    return pages.audit_scans(DataFolder(spark, data_dir).responses())


def sample_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of the first three records of each search, for the run log."""
    return pages.sample_versions(DataFolder(spark, data_dir).responses())
