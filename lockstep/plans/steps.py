"""Steps shared by batch and streaming jobs: deduplication, key comparison and merging."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.errors import TooManyDeletions
from lockstep.functions.times import timestamp_lit
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.merge import (
    INSERTED,
    lookup_by_keys,
    untouched_rows,
    upsert,
    upserted_rows,
)
from lockstep.operators.reconcile import compare_keys
from lockstep.operators.records import with_sync_columns
from lockstep.operators.skew import lookup_join
from lockstep.operators.versions import FEED_ORDER, VersionOrder, latest_per_key
from lockstep.scratch import Scratch, observe_metrics
from lockstep.sources.table import Table, get_metadata_schema
from lockstep.sources.warehouse import Warehouse

_DUPLICATE_COUNT = "_copies"
_MERGE_METRICS = {
    "inserted": f"count_if({INSERTED})",
    "rows_collapsed": f"coalesce(sum({_DUPLICATE_COUNT} - 1), 0)",
}


def deduplicate_changes(
    changes: DataFrame,
    entity: Entity,
    synced_at: datetime,
    order: VersionOrder = VersionOrder.TEXT,
    arrival: Sequence[str] = FEED_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate flattened changes to one warehouse row per id.

    Each row also has ``n_records``, ``bad_times`` and any pass-through columns named in ``carry``.
    """
    columns = [*entity.payload, "created_at", "modified_at", "bad_times", *carry]
    return with_sync_columns(
        latest_per_key(changes, columns, order, arrival), timestamp_lit(synced_at)
    )


def observe_batch_metrics(
    deduped_df: DataFrame, entity: Entity
) -> tuple[DataFrame, Observation]:
    """Attach batch metrics to the output of ``deduplicate_changes`` and select the table's columns.

    The metrics are collected when the returned DataFrame is written.
    """
    rows, observation = observe_metrics(
        deduped_df,
        fetched="coalesce(sum(n_records), 0)",
        ids="count(*)",
        bad_times="coalesce(sum(bad_times), 0)",
        newest="max(modified_at)",
    )
    return rows.select(*entity.columns), observation


def ensure_deduplicated_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's table, creating or deduplicating it if needed so it can be patched."""
    table = warehouse.table(entity.name)
    table.ensure(entity.schema.fields)
    if not table.is_unique:
        table.replace(collapse_max(table.read()), unique=True)
    return table


@dataclass(frozen=True)
class KeyDifferences:
    """Ids that differ between a source listing and a target table, with counts by type."""

    rows: DataFrame
    listed: int
    active: int
    missing: int
    returned: int
    vanished: int

    @classmethod
    def find(
        cls,
        scratch: Scratch,
        listing: DataFrame,
        target_df: DataFrame,
        batch: DataFrame | None = None,
        tombstone_wins: bool = False,
    ) -> KeyDifferences:
        """Run ``compare_keys`` once. Only ids are shuffled and only mismatches are materialized."""
        diff_types = ("missing", "returned", "vanished")
        ids, observation = observe_metrics(
            compare_keys(listing, target_df, batch, tombstone_wins),
            listed="count_if(listed)",
            active="count_if(active)",
            **{
                diff_type: f"count_if(difference = '{diff_type}')"
                for diff_type in diff_types
            },
        )
        rows = scratch.keep(
            ids.where("difference IS NOT NULL").select(KEY, "difference")
        )
        return cls(rows, **observation.get)

    def ids(self, *diff_types: str) -> DataFrame:
        """Return the ids with any of the given difference types."""
        return self._of(diff_types).select(KEY)

    def records(self, listing: DataFrame, *diff_types: str) -> DataFrame:
        """Return the source records for the given difference types, each with its ``difference``.

        For a small set of ids, the listing is scanned without a shuffle. Reading an id-only record
        raises an error, because it would be stored as an empty row.
        """
        id_only_error = F.raise_error(
            "the listing holds bare ids; reconcile from lookups instead"
        )
        matched_df = lookup_join(listing, self._of(diff_types), KEY, "inner")
        return matched_df.withColumn(
            "properties", F.coalesce("properties", id_only_error)
        )

    def _of(self, diff_types: Sequence[str]) -> DataFrame:
        return self.rows.where(F.col("difference").isin(*diff_types))

    def check_deletions(self, max_fraction: float | None) -> None:
        """Raise ``TooManyDeletions`` if over ``max_fraction`` of active ids would be deleted."""
        if (
            max_fraction is not None
            and self.vanished / max(self.active, 1) > max_fraction
        ):
            raise TooManyDeletions(self.vanished, self.active, max_fraction)


@dataclass(frozen=True)
class MergePlan:
    """An upsert into a target table that is planned but not yet written."""

    table: Table
    rows: DataFrame
    is_patch: bool

    @classmethod
    def plan(
        cls,
        table: Table,
        batch: DataFrame,
        guard_version: bool = False,
        rewrite: bool = False,
        other_ids: DataFrame | None = None,
    ) -> MergePlan:
        """Plan an upsert of ``batch``, which has one row per id and should be backed by files.

        A table known to have unique ids is patched with only the changed rows. Any other table is
        deduplicated during the merge, which requires a one-time full rewrite.

        Args:
            guard_version: Keep target rows that are newer than the incoming rows.
            rewrite: Force a full rewrite, for a batch that is about as large as the table.
            other_ids: Extra ids whose target rows a patch must include, for the caller to update.
        """
        metadata_schema = get_metadata_schema(batch.schema)
        sort_key = F.struct("modified_at") if guard_version else None
        if not table.is_unique:
            deduped_df = collapse_max(table.read(metadata_schema), _DUPLICATE_COUNT)
            return cls(table, upsert(deduped_df, batch, sort_key), is_patch=False)
        target_df = table.read(metadata_schema).withColumn(_DUPLICATE_COUNT, F.lit(1))
        if rewrite:
            return cls(table, upsert(target_df, batch, sort_key), is_patch=False)
        rows = upserted_rows(target_df, batch, sort_key)
        if other_ids is not None:
            rows = rows.unionByName(
                untouched_rows(lookup_by_keys(target_df, other_ids), batch, sort_key)
            )
        return cls(table, rows, is_patch=True)

    def write(self) -> dict[str, int]:
        """Write the rows and return the ``inserted`` and ``rows_collapsed`` counts."""
        output_df = self.rows if self.is_patch else self.table.arranged(self.rows)
        rows, observation = observe_metrics(output_df, **_MERGE_METRICS)
        rows = rows.drop(INSERTED, _DUPLICATE_COUNT)
        if self.is_patch:
            self.table.patch(rows)
        else:
            self.table.replace(rows, unique=True)
        return observation.get

    def count(self) -> dict[str, int]:
        """Return the same metrics as ``write`` without writing."""
        metric_exprs = (f"{expr} AS {name}" for name, expr in _MERGE_METRICS.items())
        return self.rows.selectExpr(*metric_exprs).first().asDict()
