"""Replay past runs over an ingested feed to rebuild a table and count missed records per run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.times import timestamp_lit, truncate_to_millis
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.records import changed_between
from lockstep.operators.state import Mode
from lockstep.plans.sync import save_state, start_run, write_table
from lockstep.scratch import Scratch
from lockstep.sources.inputs import Source
from lockstep.sources.warehouse import Warehouse

RUN_LOG_SCHEMA = (
    "run_no int, run_at timestamp_ntz, fetched bigint, records_synced bigint, inserted bigint,"
    " table_rows bigint, missed bigint, watermark timestamp_ntz"
)


def replay_runs(
    warehouse: Warehouse, source: Source, run_times: Sequence[datetime]
) -> DataFrame:
    """Replay incremental syncs into an empty warehouse, using the data received by each run time.

    Returns one row per run. ``missed`` counts late-arriving records: those received since the
    previous run with a version older than the watermark, which no run will ever fetch.
    """
    received_at = F.col("received_at")
    runs = []
    late_conditions = []
    table_rows = 0
    prev_run_at = None
    with Scratch(warehouse.spark) as scratch:
        # Parse the feed once and sort within files so each run can skip data outside its range.
        changes = scratch.keep(
            changed_between(source.changes).sortWithinPartitions("modified_at")
        )
        for run_no, run_at in enumerate(run_times, start=1):
            snapshot = Source(
                source.entity, changes.where(received_at <= timestamp_lit(run_at))
            )
            run = start_run(warehouse, snapshot, run_at, Mode.INCREMENTAL)
            report = write_table(warehouse, run)
            save_state(warehouse, report)

            table_rows += report.inserted
            metrics = {
                "table_rows": table_rows,
                "watermark": report.watermark or run.since,
            }
            runs.append({"run_no": run_no, **asdict(report), **metrics})
            is_late = F.col("modified_at") < timestamp_lit(
                run.since and truncate_to_millis(run.since)
            )
            late_conditions.append(
                is_late
                & (received_at > timestamp_lit(prev_run_at))
                & (received_at <= timestamp_lit(run_at))
            )
            prev_run_at = run_at
        missed_counts = changes.select(*map(F.count_if, late_conditions)).first()
    rows = [{**run, "missed": count} for run, count in zip(runs, missed_counts)]
    return create_small_dataframe(warehouse.spark, rows, RUN_LOG_SCHEMA)
