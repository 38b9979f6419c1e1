"""Queries that compare the source with the warehouse and repair each type of discrepancy."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS, ENTITIES, KEY
from lockstep.errors import CountMismatch, TooManyDeletions
from lockstep.operators import reconcile, requests, sketches, state
from lockstep.operators.frames import union_labelled
from lockstep.operators.merge import INSERTED
from lockstep.operators.records import flatten
from lockstep.operators.tombstones import FLAGGED, RESTORED
from lockstep.plans import fetched, healing
from lockstep.plans.steps import KeyDifferences
from lockstep.queries.common import RUN_AT, create_warehouse, to_typed_rows
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder
from lockstep.sources.table import Table
from lockstep.sources.warehouse import STATE_TABLE

log = logging.getLogger(__name__)


def _compare_entities(
    data: DataFolder, compare: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Compare each entity's source listing with its warehouse table."""
    return union_labelled(
        {
            entity.name: compare(data.listing(entity), data.table(entity))
            for entity in ENTITIES
        }
    )


def _read_with_flag(table: Table, flag: str, name: str) -> DataFrame:
    """Read the table with a job's boolean flag renamed to ``name`` (false if it wrote nothing)."""
    return (
        table.read(f"{flag} boolean")
        .withColumnRenamed(flag, name)
        .fillna({name: False})
    )


def source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids that are active in the source."""
    return _compare_entities(
        DataFolder(spark, data_dir), lambda listing, _: reconcile.source_keys(listing)
    )


def active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids that have an active row in the warehouse."""
    return _compare_entities(
        DataFolder(spark, data_dir), lambda _, table: reconcile.active_keys(table)
    )


def lookup_by_keys(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return the source records to recover for contacts with no active warehouse row."""
    data = DataFolder(spark, data_dir)
    listing = data.listing(CONTACTS)
    diffs = KeyDifferences.find(
        scratch or Scratch(spark), listing, data.table(CONTACTS)
    )
    return to_typed_rows(
        flatten(diffs.records(listing, "missing", "returned"), CONTACTS), CONTACTS
    )


def lookup_requests(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Build request bodies to fetch the contacts to recover when the listing has only ids."""
    data = DataFolder(spark, data_dir)
    listing = data.listing(CONTACTS)
    diffs = KeyDifferences.find(
        scratch or Scratch(spark), listing, data.table(CONTACTS)
    )
    return requests.lookup_requests(diffs.ids("missing", "returned"), CONTACTS)


def key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ids active in only the source or the warehouse as missing, returned or vanished."""
    ids = _compare_entities(DataFolder(spark, data_dir), reconcile.compare_keys)
    return ids.where("difference IS NOT NULL").drop("listed", "active")


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts of active source ids and active warehouse rows per entity."""
    return _compare_entities(DataFolder(spark, data_dir), reconcile.compare_counts)


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored contact values that differ from the source, which count checks cannot detect."""
    data = DataFolder(spark, data_dir)
    return reconcile.value_drift(data.listing(CONTACTS), data.table(CONTACTS), CONTACTS)


def approx_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of source ids, active warehouse ids and their union per entity."""
    return _compare_entities(DataFolder(spark, data_dir), sketches.approx_id_counts)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts active only in the source (``missing``) or the warehouse (``vanished``).

    Callers can rely on nearly all differences being found. The result is currently exact: the
    comparison takes one shuffle of ids, and a Bloom filter (two scans) benchmarked slower.
    """
    data = DataFolder(spark, data_dir)
    ids = reconcile.compare_keys(data.listing(CONTACTS), data.table(CONTACTS))
    difference_expr = "IF(listed, 'missing', 'vanished') AS difference"
    return ids.where("listed <> active").selectExpr(KEY, difference_expr)


def reconcile_from_lookups(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reconcile from ids alone and return each source or warehouse contact with its ``outcome``."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name, STATE_TABLE)
    source_ids = data.listing(CONTACTS).select(KEY)
    try:
        fetched.reconcile_from_lookups(
            warehouse, CONTACTS, source_ids, data.responses(), run_at
        )
    except CountMismatch as exc:
        log.warning("%s", exc)
    outcomes = fetched.outcomes_table(warehouse, CONTACTS).read()
    contacts = warehouse.table(CONTACTS.name).read().join(outcomes, KEY, "left")
    unfetched = outcomes.where("outcome = 'unfetched'")
    return contacts.fillna({"outcome": "kept"}).unionByName(
        unfetched, allowMissingColumns=True
    )


def reconciliation_due(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return whether each object type's next run must reconcile, and its counter after that run."""
    sync_state = DataFolder(spark, data_dir).state()
    names = [entity.name for entity in ENTITIES]
    return state.reconciliation_due(sync_state, names, state.Cadence(), run_at)


def recover_missing(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Insert missing source companies and return the table with a ``recovered`` flag."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, COMPANIES.name)
    healing.recover_missing(warehouse, data.source(COMPANIES), run_at)
    return _read_with_flag(warehouse.table(COMPANIES.name), INSERTED, "recovered")


def soft_delete_guarded(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    max_delete_fraction: float = 0.1,
) -> DataFrame:
    """Soft-delete contacts absent from the source (``flagged_now``), unless over the threshold."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    try:
        healing.flag_deleted(
            warehouse, data.source(CONTACTS), run_at, max_delete_fraction
        )
    except TooManyDeletions as exc:
        log.warning("%s", exc)
    return _read_with_flag(warehouse.table(CONTACTS.name), FLAGGED, "flagged_now")


def restore_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore soft-deleted contacts that exist in the source and flag them as ``restored``."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    healing.restore_deleted(warehouse, data.source(CONTACTS))
    return _read_with_flag(warehouse.table(CONTACTS.name), RESTORED, "restored")


def refresh_outdated(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return deduplicated contacts with stale rows updated from the source (``refreshed``)."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse(data, CONTACTS.name)
    healing.refresh_outdated(warehouse, data.source(CONTACTS), run_at)
    return _read_with_flag(
        warehouse.table(CONTACTS.name), healing.REFRESHED, "refreshed"
    )
