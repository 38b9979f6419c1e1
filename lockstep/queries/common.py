"""Defaults and setup helpers shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lockstep.entities import KEY, Entity
from lockstep.operators.state import read_watermarks
from lockstep.scratch import is_local_mode
from lockstep.sources.feed_log import FeedLog
from lockstep.sources.inputs import DataFolder
from lockstep.sources.warehouse import Warehouse

# Queries default to a fixed run time and random seed so that results are reproducible.
RUN_AT = datetime(2025, 7, 1)
SEED = 42


def create_warehouse(data: DataFolder, *tables: str, **aliases: str) -> Warehouse:
    """Create a warehouse seeded with the given tables from the data folder, optionally renamed."""
    seeds = data.paths(*tables) | {
        alias: data.path(table) for alias, table in aliases.items()
    }
    return Warehouse(data.spark, is_local_mode(data.spark, "warehouse").path, seeds)


def create_feed_log(data: DataFolder, entity: Entity) -> FeedLog:
    """Create a new, empty feed log."""
    return FeedLog(is_local_mode(data.spark, "log"), entity)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from storage with no in-memory state, as a new process would."""
    return Warehouse(
        warehouse.spark, warehouse.folder.path, warehouse.seeds, warehouse.bucketed
    )


def read_watermark(data: DataFolder, entity: Entity) -> datetime | None:
    """Read the entity's watermark from the data folder's state table."""
    return read_watermarks(data.state(), [entity.name])[entity.name]


def to_typed_rows(changes: DataFrame, entity: Entity) -> DataFrame:
    """Select the arrival sequence, id, payload and both timestamps from flattened records."""
    return changes.select("seq", KEY, *entity.payload, "created_at", "modified_at")
