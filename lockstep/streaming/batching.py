"""Buffer changes into batches that meet a minimum size for syncing."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lockstep.entities import KEY, Entity
from lockstep.functions.times import floor_time
from lockstep.scratch import Scratch, observe_metrics
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.sinks import batch_label, for_each_batch

POLL_INTERVAL = timedelta(minutes=5)

_BATCH_SCHEMA = (
    "batch_no bigint, first_poll timestamp_ntz, last_poll timestamp_ntz, n_records bigint,"
    " n_ids bigint, released boolean"
)
_PENDING_SCHEMA = f"poll timestamp_ntz, {KEY} string, batch_no bigint"


def assign_batch_numbers(records: DataFrame, min_records: int) -> DataFrame:
    """Assign a ``batch_no`` to each ``poll``, closing a batch once it reaches ``min_records``.

    Polls whose records already have a ``batch_no`` come first, and numbering resumes from there.
    Batch boundaries depend on all preceding polls, so a single task processes them sequentially.
    Its input is one count per poll, or 288 rows per day regardless of record volume.
    """

    def assign_batches(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_no, batch_size = 1, 0
        for chunk in arrow_batches:
            batch_nos = []
            for size, existing_no in zip(
                chunk["size"].to_pylist(), chunk["known"].to_pylist()
            ):
                batch_no = existing_no or batch_no
                batch_size = batch_size + size
                batch_nos.append(batch_no)
                if batch_size >= min_records:
                    batch_no, batch_size = batch_no + 1, 0
            yield chunk.select(["poll"]).append_column(
                "batch_no", pa.array(batch_nos, pa.int64())
            )

    polls = records.groupBy("poll").agg(
        F.count("*").alias("size"), F.max("batch_no").alias("known")
    )
    sorted_polls = polls.repartition(1).sortWithinPartitions(F.isnull("known"), "poll")
    return sorted_polls.mapInArrow(
        assign_batches, "poll timestamp_ntz, batch_no bigint"
    )


def batches_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table maintained by ``batch_changes``."""
    return warehouse.table(f"{entity.singular}_batches", key=("batch_no",))


def batch_changes(
    feed: DataFrame, warehouse: Warehouse, entity: Entity, min_records: int = 200
) -> DataStreamWriter:
    """Group a feed that arrives in ``received_at`` order into batches without splitting polls.

    A batch is ``released`` once it reaches ``min_records``. The last batch's records stay pending
    in the warehouse even after release, because a micro-batch may end partway through a poll.
    """
    spark = warehouse.spark
    table = batches_table(warehouse, entity)
    table.ensure(StructType.fromDDL(_BATCH_SCHEMA).fields)
    pending = warehouse.parts(f"{entity.singular}_pending")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = pending.read(_PENDING_SCHEMA, batch_label(batch_id - 1))
        records = pending_df.unionByName(batch_df, allowMissingColumns=True)
        with Scratch(spark) as scratch:
            polls, metrics = observe_metrics(
                assign_batch_numbers(records, min_records), last="max(batch_no)"
            )
            assigned = records.drop("batch_no").join(scratch.keep(polls), "poll")
            batches = assigned.groupBy("batch_no").agg(
                F.min("poll").alias("first_poll"),
                F.max("poll").alias("last_poll"),
                F.count("*").alias("n_records"),
                F.count_distinct(KEY).alias("n_ids"),
            )
            table.patch(
                batches.withColumn("released", F.col("n_records") >= min_records)
            )
            pending.add(
                batch_label(batch_id),
                assigned.where(F.col("batch_no") == metrics.get["last"]),
            )

    poll_records = feed.select(
        floor_time("received_at", POLL_INTERVAL).alias("poll"), KEY
    )
    return for_each_batch(
        poll_records, warehouse, f"{entity.singular}_batches", process_batch
    )
