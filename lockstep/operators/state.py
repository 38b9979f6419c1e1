"""The sync state: one row per object type, which decides what its next run does."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lockstep.functions.times import timestamp_lit
from lockstep.operators.frames import create_small_dataframe

STATE_SCHEMA = StructType(
    [
        StructField("object_type", StringType()),
        StructField("watermark", TimestampNTZType()),
        StructField("records_synced", LongType()),
        StructField("source_count", LongType()),
        StructField("target_count", LongType()),
        StructField("counts_match", BooleanType()),
        StructField("skipped_runs", LongType()),
        StructField("last_reconciliation_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

# What a finished run contributes. The watermark and the counts are null if it found none.
OUTCOME_SCHEMA = (
    "object_type string, mode string, run_at timestamp_ntz, records_synced bigint,"
    " watermark timestamp_ntz, source_count bigint, target_count bigint"
)

# The reconciliation counter and time after a run, over a state row with `known`, `mode`, `run_at`.
_NEXT_SKIPPED_RUNS = """CASE
  WHEN mode = 'incremental' THEN coalesce(skipped_runs, 0) + 1
  WHEN mode IN ('initial', 'stream') AND known THEN skipped_runs
  ELSE 0
END"""
_NEXT_RECONCILIATION_AT = "IF(mode = 'reconcile', run_at, last_reconciliation_at)"


class Mode(StrEnum):
    """What a run does.

    ``INITIAL`` loads the whole listing and validates. ``INCREMENTAL`` applies the changes since the
    watermark. ``RECONCILE`` does that too, then recovers missing ids, flags deleted ones and
    validates. ``STREAM`` marks a stream's batch, which may be replayed and so counts as no run.
    """

    INITIAL = "initial"
    INCREMENTAL = "incremental"
    RECONCILE = "reconcile"
    STREAM = "stream"


@dataclass(frozen=True)
class Cadence:
    """How often runs reconcile while the counts match: after ``frequency`` skips, or ``always``."""

    frequency: int = 10
    always: bool = False


def read_watermarks(
    state: DataFrame, object_types: Sequence[str]
) -> dict[str, datetime | None]:
    """The watermark of each given object type; None for one that was never loaded."""
    rows = state.where(F.col("object_type").isin(*object_types)).select(
        "object_type", "watermark"
    )
    return dict.fromkeys(object_types) | dict(rows.collect())


def _join_state(state: DataFrame, other: DataFrame) -> DataFrame:
    """Full join on object type; ``known`` is true where there is a state row."""
    stored = state.withColumn("known", F.lit(True)).alias("old")
    return stored.join(other.alias("new"), "object_type", "full")


def next_runs(
    state: DataFrame, object_types: Sequence[str], cadence: Cadence
) -> DataFrame:
    """The state rows, with the ``mode`` of the next run, and whether and why it is ``due``.

    ``object_types`` get a row even if they have no state yet. The counts compared are those of the
    last validation, so one mismatch makes every run reconcile until they match again.
    """
    wanted = [{"object_type": name} for name in object_types]
    rows = _join_state(
        state, create_small_dataframe(state.sparkSession, wanted, "object_type string")
    )
    return _with_mode(rows, cadence)


def next_run(state: DataFrame, object_type: str, cadence: Cadence) -> Row:
    """The row of ``next_runs`` for one object type, found in one job without a shuffle."""
    stored = state.where(F.col("object_type") == object_type).withColumn(
        "known", F.lit(True)
    )
    blank = create_small_dataframe(
        state.sparkSession, [{"object_type": object_type}], "object_type string"
    )
    candidates = stored.unionByName(blank, allowMissingColumns=True)
    return _with_mode(candidates, cadence).orderBy(F.desc_nulls_last("known")).first()


def _with_mode(rows: DataFrame, cadence: Cadence) -> DataFrame:
    reason = f"""CASE
      WHEN known IS NULL THEN 'no_state'
      WHEN source_count IS NULL OR target_count IS NULL THEN 'unknown_counts'
      WHEN source_count <> target_count THEN 'mismatch'
      WHEN coalesce(skipped_runs, 0) >= {cadence.frequency} THEN 'periodic'
      WHEN {cadence.always} THEN 'always'
      ELSE 'counts_match'
    END"""
    mode = "IF(watermark IS NULL, 'initial', IF(due, 'reconcile', 'incremental'))"
    return rows.selectExpr(
        "*", f"{reason} AS reason", "reason <> 'counts_match' AS due", f"{mode} AS mode"
    )


def reconciliation_due(
    state: DataFrame, object_types: Sequence[str], cadence: Cadence, run_at: datetime
) -> DataFrame:
    """Per object type: whether a run at ``run_at`` must reconcile, and its counter afterwards."""
    runs = next_runs(state, object_types, cadence).withColumn(
        "run_at", timestamp_lit(run_at)
    )
    return runs.selectExpr(
        "object_type",
        "due",
        "reason",
        f"{_NEXT_SKIPPED_RUNS} AS next_skipped_runs",
        f"{_NEXT_RECONCILIATION_AT} AS next_reconciliation_at",
    )


def merge_sync_state(state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The state after the runs in ``outcomes``, one per object type. Other rows are unchanged.

    A run's watermark replaces the stored one, even if it is older.
    """
    return _join_state(state, outcomes).selectExpr(
        "object_type",
        *(
            f"coalesce(new.{name}, old.{name}) AS {name}"
            for name in ("watermark", "records_synced", "source_count", "target_count")
        ),
        "coalesce(new.source_count = new.target_count, old.counts_match) AS counts_match",
        f"IF(mode IS NULL, skipped_runs, {_NEXT_SKIPPED_RUNS}) AS skipped_runs",
        f"{_NEXT_RECONCILIATION_AT} AS last_reconciliation_at",
        "coalesce(run_at, updated_at) AS updated_at",
    )
