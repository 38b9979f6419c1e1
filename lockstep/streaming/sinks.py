"""Helpers to configure and run streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lockstep.sources.warehouse import Warehouse

# State grows with the data, so RocksDB keeps it on executor disks instead of the heap. With
# changelog checkpointing, each micro-batch uploads only its changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_KEYS_PER_STORE = 20_000
STATE_STORES_SETTING = "spark.lockstep.stream.stateStores"


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to ``process_batch``.

    A batch may be reprocessed after a crash. The checkpoint is stored in the warehouse, alongside
    the tables it tracks.
    """
    checkpoint_dir = warehouse.folder / "checkpoints" / job_name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir.path)
    return writer.outputMode("update").foreachBatch(process_batch)


def batch_label(batch_id: int) -> str:
    """Return the label of a batch's part in an append-only table. It is stable across retries."""
    return f"{batch_id:010d}"


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch for reuse across several actions, and unpersist it on exit."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. A stream started in the block keeps them for its lifetime."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def configure_state_store(
    spark: SparkSession, keys: int
) -> AbstractContextManager[None]:
    """Return a context manager that configures a new stream for about ``keys`` state keys.

    Every micro-batch commits one state store per partition, and AQE never coalesces them. The
    checkpoint permanently fixes the initial partition count, so if the state will outgrow
    ``keys``, set the count explicitly with ``spark.lockstep.stream.stateStores``.
    """
    default_stores = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        keys // _MIN_KEYS_PER_STORE + 1,
    )
    n_stores = spark.conf.get(STATE_STORES_SETTING, None) or default_stores
    return session_settings(
        spark, {**_ROCKSDB_STATE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING: str(n_stores)}
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
