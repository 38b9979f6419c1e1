"""Resumable initial load, split into chunks so that a failure loses only those in progress.

Chunks are loaded in parallel in fixed-size groups (waves), with one Spark job per wave. The work
lost on interruption is therefore independent of table size, and is smallest with a wave size of 1.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.errors import SyncError
from lockstep.operators.records import flatten
from lockstep.operators.state import Mode
from lockstep.plans.run import SyncReport
from lockstep.plans.steps import deduplicate_changes
from lockstep.plans.sync import save_state, start_run, write_table
from lockstep.sources.inputs import Source
from lockstep.sources.parts import AppendOnlyTable
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHUNK_SIZE = 50_000
MIN_CHUNKS = 4
# Each chunk is written by one task, so the wave size should roughly match the cluster's core count.
WAVE_SIZE = 1_000


def get_chunk_id(n_chunks: int) -> Column:
    """Hash a row's id to a zero-based chunk id."""
    return F.pmod(F.xxhash64(KEY), F.lit(n_chunks)).cast("int")


@dataclass(frozen=True)
class Backfill:
    """An in-progress backfill of the flattened source ``records``, split into chunks and waves."""

    warehouse: Warehouse
    entity: Entity
    run_at: datetime
    records: DataFrame
    n_chunks: int
    wave_size: int

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        source: Source,
        run_at: datetime,
        chunk_size: int = CHUNK_SIZE,
        wave_size: int = WAVE_SIZE,
    ) -> Backfill:
        """Hash-partition the source records by id, or resume from a previously saved split.

        All records for an id share a chunk, and every retry sees the same chunks and records.
        """
        entity = source.entity
        source_records = source.live_records
        splits = warehouse.parts(f"{entity.name}_backfill/split")
        label, path = next(iter(splits.finished().items()), (None, None))
        label = (
            label
            or f"{max(MIN_CHUNKS, math.ceil(source_records.count() / chunk_size))}-{wave_size}"
        )
        n_chunks, wave_size = map(int, label.split("-"))
        wave_id = F.floor(get_chunk_id(n_chunks) / wave_size)
        records = flatten(source_records, entity).withColumn("wave", wave_id)
        path = path or splits.add(
            label, records.hint("rebalance", "wave"), partition_by=["wave"]
        )
        staged_records = warehouse.spark.read.schema(records.schema).parquet(path)
        return cls(warehouse, entity, run_at, staged_records, n_chunks, wave_size)

    def finished(self) -> set[int]:
        """Return the loaded chunk ids from the part labels, which are committed with the data."""
        ranges = (map(int, label.split("-")) for label in self._loaded.finished())
        return {
            chunk_id for first, last in ranges for chunk_id in range(first, last + 1)
        }

    def pending(self) -> list[int]:
        """Return the sorted ids of the chunks that have not been loaded."""
        return sorted(set(range(self.n_chunks)) - self.finished())

    def load(self, max_chunks: int | None = None) -> None:
        """Load the pending chunks, up to ``max_chunks`` if given."""
        chunk_ranges: list[list[int]] = []
        for chunk_id in self.pending()[:max_chunks]:
            if (
                chunk_ranges
                and chunk_ranges[-1][-1] == chunk_id - 1
                and chunk_id % self.wave_size
            ):
                chunk_ranges[-1][-1] = chunk_id
            else:
                chunk_ranges.append([chunk_id, chunk_id])
        for first, last in chunk_ranges:
            self._load_run(first, last)

    def _load_run(self, first: int, last: int) -> None:
        """Write a contiguous range of chunks from one wave, with one file per chunk."""
        chunk_id = get_chunk_id(self.n_chunks)
        records = self.records.where(F.col("wave") == first // self.wave_size)
        rows = deduplicate_changes(
            records.where(chunk_id.between(first, last)), self.entity, self.run_at
        )
        self._loaded.add(
            f"{first:010d}-{last:010d}",
            rows.repartitionById(last - first + 1, chunk_id),
        )
        log.info(
            "%s: loaded chunks %d to %d of %d",
            self.entity.name,
            first,
            last,
            self.n_chunks,
        )

    def publish(self) -> SyncReport:
        """Write the loaded chunks to the target table, validate it, then save the watermark.

        Raises:
            SyncError: Chunks are still pending, or the entity already has a watermark, so its table
                may contain newer rows than the backfill.
            CountMismatch: Validation failed. The table and state are still saved.
        """
        if pending := self.pending():
            raise SyncError(
                f"cannot publish before {len(pending)} more chunks are loaded"
            )
        with self.warehouse.one_run():
            return self._publish()

    def _publish(self) -> SyncReport:
        run = start_run(self.warehouse, Source(self.entity), self.run_at)
        if run.mode is not Mode.INITIAL:
            raise SyncError(
                f"cannot publish a backfill: {self.entity.name} is loaded already"
            )
        schema = deduplicate_changes(self.records, self.entity, self.run_at).schema
        report = write_table(self.warehouse, run, self._loaded.read(schema))
        report.source_count = self.records.select(KEY).distinct().count()
        save_state(self.warehouse, report)
        report.raise_on_mismatch()
        return report

    @property
    def _loaded(self) -> AppendOnlyTable:
        return self.warehouse.parts(f"{self.entity.name}_backfill/loaded")
