"""Options, reporting and change planning for a single sync run.

This module is storage-agnostic. ``plans.sync`` applies the changes to a Parquet warehouse and
``plans.external`` to a SQL database.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lockstep.errors import CountMismatch
from lockstep.functions.times import as_utc
from lockstep.operators.frames import create_small_dataframe, union_all
from lockstep.operators.records import flatten
from lockstep.operators.state import (
    OUTCOME_SCHEMA,
    Cadence,
    Mode,
    merge_sync_state,
    next_run,
)
from lockstep.operators.versions import VersionOrder
from lockstep.plans.steps import (
    KeyDifferences,
    observe_batch_metrics,
    deduplicate_changes,
)
from lockstep.scratch import Scratch, observe_metrics
from lockstep.sources.inputs import Source


@dataclass(frozen=True)
class SyncOptions:
    """Options for handling stale, late or inconsistent data. The defaults trust the source.

    Attributes:
        cadence: How often to reconcile.
        version_order: The ordering used to select the latest record per id.
        guard_version: Skip incoming records that are older than the stored row.
        restore: Restore a soft-deleted row whose id reappears in the source. Otherwise it stays
            deleted, and validation fails until the mismatch is resolved manually.
        safe_watermark: Only move the watermark forward, and only based on records from the feed.
            Otherwise it is set to the latest version fetched, including recovered records.
        lookback: How far before the watermark to start fetching, to catch late-arriving updates.
            Requires ``guard_version`` and ``safe_watermark``, or stale records would revert newer
            ones.
        max_delete_fraction: Fail before writing if more than this fraction of the active ids would
            be deleted.
    """

    cadence: Cadence = field(default_factory=Cadence)
    version_order: VersionOrder = VersionOrder.TEXT
    guard_version: bool = False
    restore: bool = False
    safe_watermark: bool = False
    lookback: timedelta = timedelta(0)
    max_delete_fraction: float | None = None

    def __post_init__(self) -> None:
        if self.lookback and not (self.guard_version and self.safe_watermark):
            raise ValueError("lookback needs guard_version and safe_watermark")


DEFAULT_OPTIONS = SyncOptions()
REPAIRING_OPTIONS = SyncOptions(
    version_order=VersionOrder.TIME,
    guard_version=True,
    restore=True,
    safe_watermark=True,
)


@dataclass
class SyncReport:
    """Metrics for one sync run on one table.

    Attributes:
        fetched: Records in the batch before deduplication, including ``duplicates_dropped``.
        rejected: Pages and records rejected as invalid.
        bad_times: Timestamp strings in the retained records that failed to parse and became null.
        inserted: Ids in the batch that had no row in the target.
        missing: Source ids that were not active after the upsert. Their records are fetched, and
            those with no row in the target count as ``recovered``.
        deleted: Active ids that were soft-deleted because they are no longer in the source listing.
        rows_collapsed: Duplicate rows removed from the target.
        records_synced: Ids in the batch plus missing ids.
        watermark: The new watermark, or None to keep the old one.
        source_count: Distinct source ids; None, like ``target_count``, if the run did not validate.
        target_count: Active rows in the target after the write.
    """

    object_type: str
    mode: Mode
    run_at: datetime
    fetched: int = 0
    duplicates_dropped: int = 0
    rejected: int = 0
    bad_times: int = 0
    inserted: int = 0
    missing: int = 0
    recovered: int = 0
    deleted: int = 0
    rows_collapsed: int = 0
    records_synced: int = 0
    watermark: datetime | None = None
    source_count: int | None = None
    target_count: int | None = None

    @property
    def status(self) -> str:
        """``mismatch`` if the run validated and the counts differ, otherwise ``ok``."""
        return "ok" if self.source_count == self.target_count else "mismatch"

    def raise_on_mismatch(self) -> None:
        """Raise ``CountMismatch`` if the source and target counts differ."""
        if self.status == "mismatch":
            raise CountMismatch(self.object_type, self.source_count, self.target_count)

    def count_batch(self, observation: Observation) -> None:
        """Record the metrics that ``observe_batch_metrics`` collected during the batch write."""
        metrics = observation.get
        self.fetched, self.records_synced = metrics["fetched"], metrics["ids"]
        self.duplicates_dropped = self.fetched - self.records_synced
        self.bad_times = metrics["bad_times"]
        self.advance_watermark(metrics["newest"])
        if self.mode is Mode.INITIAL:
            self.source_count = metrics["ids"]

    def count_merge(self, inserted: int, rows_collapsed: int) -> None:
        """Record the metrics of a ``MergePlan``, excluding recovered ids from its insert count."""
        self.inserted, self.rows_collapsed = inserted - self.recovered, rows_collapsed

    def advance_watermark(self, version: datetime | None) -> None:
        """Set the watermark to the later of its current value and ``version``, ignoring None."""
        self.watermark = max(filter(None, (self.watermark, version)), default=None)

    def __str__(self) -> str:
        summary = " ".join(f"{name}={value}" for name, value in asdict(self).items())
        return f"{summary} status={self.status}"


def get_updated_state(state: DataFrame, *reports: SyncReport) -> DataFrame:
    """Return the sync state updated with the given reports, at most one per object type."""
    outcomes = [asdict(report) for report in reports]
    return merge_sync_state(
        state, create_small_dataframe(state.sparkSession, outcomes, OUTCOME_SCHEMA)
    )


@dataclass(frozen=True)
class ChangeSet:
    """Changes to apply to a table, in the order listed.

    Attributes:
        upserts: One warehouse row per id.
        deletions: Distinct ids to soft-delete, or None if there are none.
        restorations: Distinct soft-deleted ids to restore, or None if there are none.
    """

    upserts: DataFrame
    deletions: DataFrame | None = None
    restorations: DataFrame | None = None

    @property
    def reflagged(self) -> DataFrame | None:
        """All ids whose delete flag changes, or None."""
        id_dfs = [df for df in (self.deletions, self.restorations) if df is not None]
        return union_all(id_dfs) if id_dfs else None


class SyncRun:
    """A sync run for one entity. If omitted, ``mode`` is derived from its row in ``state``."""

    def __init__(
        self,
        state: DataFrame,
        source: Source,
        run_at: datetime,
        mode: Mode | None = None,
        options: SyncOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.source = source
        self.entity = source.entity
        self.run_at = as_utc(run_at)
        self.options = options

        run_state = next_run(state, self.entity.name, options.cadence)
        self.mode = Mode(mode or run_state.mode)
        self.since: datetime | None = run_state.watermark
        self.report = SyncReport(self.entity.name, self.mode, self.run_at)
        if options.safe_watermark:
            self.report.advance_watermark(self.since)

    @property
    def validates(self) -> bool:
        """Whether the run reads the full source listing, which allows row count validation."""
        return self.mode is not Mode.INCREMENTAL

    def fetch(self) -> DataFrame:
        """Return the deduplicated batch: the full listing on initial load, else pending changes."""
        if self.mode is Mode.INITIAL:
            return self._winners(flatten(self.source.live_records, self.entity))
        since = self.since and self.since - self.options.lookback
        return self._winners(self.source.changed_between(since, self.run_at))

    def plan(
        self, deduped_df: DataFrame, target_df: DataFrame, scratch: Scratch
    ) -> ChangeSet:
        """Stage the batch and, when reconciling, any further changes needed in ``target_df``."""
        rows, observation = observe_batch_metrics(deduped_df, self.entity)
        batch = scratch.keep(rows)
        self.report.count_batch(observation)
        if self.mode is Mode.RECONCILE:
            return self._reconcile(batch, target_df, scratch)
        return ChangeSet(batch)

    def _reconcile(
        self, batch: DataFrame, target_df: DataFrame, scratch: Scratch
    ) -> ChangeSet:
        report, options = self.report, self.options
        diff = KeyDifferences.find(
            scratch, self.source.live_records, target_df, batch, options.restore
        )
        diff.check_deletions(options.max_delete_fraction)
        report.source_count, report.deleted = diff.listed, diff.vanished
        report.missing, report.recovered = diff.missing + diff.returned, diff.missing
        report.records_synced += report.missing
        return ChangeSet(
            upserts=(
                batch.unionByName(self._recover(diff, scratch))
                if report.missing
                else batch
            ),
            deletions=diff.ids("vanished") if diff.vanished else None,
            restorations=(
                diff.ids("returned") if diff.returned and options.restore else None
            ),
        )

    def _recover(self, diff: KeyDifferences, scratch: Scratch) -> DataFrame:
        """Fetch source records with no active target row, and return those with no row at all."""
        records = diff.records(self.source.live_records, "missing", "returned")
        deduped_df = self._winners(flatten(records, self.entity), carry=["difference"])
        fetched_df, observation = observe_metrics(deduped_df, newest="max(modified_at)")
        missing_df = scratch.keep(
            fetched_df.where("difference = 'missing'").select(*self.entity.columns)
        )
        if not self.options.safe_watermark:
            self.report.advance_watermark(observation.get["newest"])
        return missing_df

    def _winners(self, changes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        order = self.options.version_order
        return deduplicate_changes(
            changes, self.entity, self.run_at, order, carry=carry
        )
