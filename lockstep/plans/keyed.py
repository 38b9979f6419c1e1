"""Watermark-based sync for generic typed change logs, without property maps or soft deletes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.times import as_utc, timestamp_lit, truncate_to_millis
from lockstep.operators.state import Mode, read_watermarks
from lockstep.operators.versions import version_sort_key
from lockstep.plans.run import SyncReport
from lockstep.plans.sync import save_state
from lockstep.scratch import observe_metrics
from lockstep.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ChangeLogSpec:
    """Column mapping for reading a table as a change log.

    Attributes:
        name: Name of the target warehouse table and its sync state row.
        key: The primary key column.
        version: A ``timestamp_ntz`` column in UTC. It is stored as ``modified_at``.
        order: An integer column with the arrival order. The lowest value breaks version ties.
        payload: The columns to copy. Remaining ties resolve to the maximum of each column.
    """

    name: str
    key: str
    version: str
    order: str
    payload: tuple[str, ...]


def _newest_rows(changes: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Return the latest row per key. Rows with a null key or version count under the null key."""
    sort_key = version_sort_key(spec.version, [spec.order])
    valid_key = F.when(F.col(spec.version).isNotNull(), F.col(spec.key))
    return changes.groupBy(valid_key.alias(spec.key)).agg(
        *(F.max(F.struct(sort_key, name))[name].alias(name) for name in spec.payload),
        F.max(spec.version).alias("modified_at"),
        F.count("*").alias("_records"),
    )


def sync_change_log(
    warehouse: Warehouse,
    spec: ChangeLogSpec,
    changes: DataFrame,
    run_at: datetime,
    audit_columns: dict[str, Column] | None = None,
) -> SyncReport:
    """Upsert rows at or after the watermark (all rows on the initial load), then save the state.

    ``audit_columns`` are added to the rows that this run writes. The default is ``synced_at``.
    """
    warehouse.prepare()
    since = read_watermarks(warehouse.state.read(), [spec.name])[spec.name]
    if since:
        version = F.col(spec.version)
        changes = changes.where(
            version.isNull() | (version >= timestamp_lit(truncate_to_millis(since)))
        )

    table = warehouse.table(spec.name, key=(spec.key,))
    is_valid = f"`{spec.key}` IS NOT NULL"
    rows, observation = observe_metrics(
        table.arranged(_newest_rows(changes, spec)),
        fetched=f"coalesce(sum(IF({is_valid}, _records, 0)), 0)",
        rejected=f"coalesce(sum(IF({is_valid}, 0, _records)), 0)",
        records_synced=f"count_if({is_valid})",
        watermark=f"max(IF({is_valid}, modified_at, NULL))",
    )
    rows = (
        rows.where(is_valid)
        .drop("_records")
        .withColumns(audit_columns or {"synced_at": timestamp_lit(run_at)})
    )

    # Each upsert replaces the entire row, so there is no need to read the target table.
    if table.exists:
        table.patch(rows)
    else:
        table.replace(rows, unique=True)

    mode = Mode.INCREMENTAL if since else Mode.INITIAL
    report = SyncReport(spec.name, mode, as_utc(run_at), **observation.get)
    report.duplicates_dropped = report.fetched - report.records_synced
    save_state(warehouse, report)
    return report
