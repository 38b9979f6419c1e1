"""Idempotent table maintenance jobs: deduplication, schema migration and archival."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lockstep.entities import DELETE_FIELDS, KEY, Entity
from lockstep.operators.duplicates import collapse_max, duplicate_summary
from lockstep.operators.records import property_value
from lockstep.operators.skew import lookup_join
from lockstep.operators.tombstones import is_expired
from lockstep.operators.versions import latest_per_key
from lockstep.sources.parts import AppendOnlyTable
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupReport:
    """Duplicate counts for a table, and its row and id counts after deduplication."""

    table_name: str
    rows_before: int
    duplicated_ids: int
    surplus_rows: int
    rows_after: int
    ids_after: int

    @property
    def clean(self) -> bool:
        """Whether every id has exactly one row after deduplication."""
        return self.rows_after == self.ids_after


def cleanup_duplicates(
    warehouse: Warehouse,
    table_name: str,
    deduplicate: Callable[[DataFrame], DataFrame] = collapse_max,
) -> CleanupReport:
    """Deduplicate a table by id and verify the result. Skip the write if it has no duplicates."""
    table = warehouse.table(table_name)
    before = after = duplicate_summary(table.read()).first()
    if before.duplicated_ids:
        table.replace(deduplicate(table.read()), unique=True)
        after = duplicate_summary(table.read()).first()
    report = CleanupReport(
        table_name,
        before.n_rows,
        before.duplicated_ids,
        before.surplus_rows,
        after.n_rows,
        after.n_ids,
    )
    log.info("%s", report)
    return report


def migrate_columns(
    warehouse: Warehouse, table_name: str, fields: Sequence[StructField] = DELETE_FIELDS
) -> list[str]:
    """Add any missing ``fields`` to an existing table and return the added column names."""
    table = warehouse.table(table_name)
    dtypes_before = table.read().dtypes
    table.ensure(fields)
    dtypes_after = table.read().dtypes
    log.info("columns of %s before: %s", table_name, dtypes_before)
    log.info("columns of %s after: %s", table_name, dtypes_after)
    return [column for column, _ in dtypes_after[len(dtypes_before) :]]


def add_property_column(
    warehouse: Warehouse, entity: Entity, listing: DataFrame, name: str
) -> bool:
    """Add a column for the source property ``name`` and backfill it from the source listing.

    Returns False without changes if the column already exists. Later syncs preserve its values; add
    the property to the entity's payload to keep them up to date.
    """
    table = warehouse.table(entity.name)
    rows = table.read()
    if name.lower() in map(str.lower, rows.columns):
        return False
    version = property_value(entity.version_property).alias("version_text")
    source_df = listing.select(KEY, "seq", version, property_value(name).alias(name))
    latest_values = latest_per_key(source_df, [name]).select(KEY, name).dropna()
    table.replace(lookup_join(rows, latest_values, KEY), table.is_unique)
    return True


def archive_table(warehouse: Warehouse, entity: Entity) -> AppendOnlyTable:
    """Return the archive table for an entity's expired tombstones."""
    return warehouse.parts(f"{entity.name}_archive")


def copy_to_archive(
    warehouse: Warehouse, entity: Entity, now: datetime, keep_months: int = 12
) -> None:
    """Append expired tombstones to the archive, skipping those already archived."""
    archive = archive_table(warehouse, entity)
    expired = warehouse.table(entity.name).read().where(is_expired(now, keep_months))
    if archive.finished():
        # Duplicates of a row are archived in a single write, so the archive has all or none.
        row_struct = F.struct(*expired.columns)
        archived = (
            archive.read(expired.schema).select(row_struct.alias("archived")).distinct()
        )
        expired = expired.join(archived, row_struct == F.col("archived"), "left_anti")
    archive.add(archive.next_label(), expired)


def archive_deleted(
    warehouse: Warehouse, entity: Entity, now: datetime, keep_months: int = 12
) -> None:
    """Copy tombstones older than ``keep_months`` to the archive, then remove them from the table.

    If the job fails between the two steps, a retry does not archive the same rows again.
    """
    table = warehouse.table(entity.name)
    rows = table.read()
    expired = is_expired(now, keep_months)
    if not rows.where(expired).isEmpty():
        copy_to_archive(warehouse, entity, now, keep_months)
        table.replace(rows.where(~expired), table.is_unique)
