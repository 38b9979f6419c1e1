"""Streaming monitors for change feeds. None uses a watermark, so late records are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lockstep.entities import KEY, Entity
from lockstep.functions.times import floor_time
from lockstep.operators.records import changed_between, property_value
from lockstep.operators.skew import lookup_join
from lockstep.operators.tombstones import deleted_rows
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.sinks import batch_label, cached, for_each_batch

SYNC_INTERVAL = timedelta(minutes=15)
_WINDOW = ("object_type", "window_start")
_COUNT_SCHEMA = (
    "object_type string, window_start timestamp_ntz, n_records bigint, n_ids bigint"
)
_ALERT_SCHEMA = (
    "seq bigint, id string, modified_at timestamp_ntz, received_at timestamp_ntz,"
    " deleted_at timestamp_ntz"
)

# Detect a group's first occurrence in a streaming aggregation. dropDuplicates would also work, but
# it sends every row of a hot key to one task, whereas partial aggregation runs before the shuffle.
# current_timestamp() is fixed per micro-batch, so a group is new if it has only one batch time.
_BATCH_TIME = "current_timestamp() AS batch_time"
_IS_NEW = "min(batch_time) = max(batch_time) AS is_new"


def feed_state_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``track_feed_state``."""
    return warehouse.table("feed_state", key=("object_type",))


def track_feed_state(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track record counts and progress per ``object_type`` for a stream of flattened changes."""
    totals = changes.groupBy("object_type").agg(
        F.expr("count(*) AS records_seen"),
        F.expr("count_if(modified_at IS NULL) AS bad_versions"),
        F.expr("max(modified_at) AS watermark"),
        F.expr("max(seq) AS last_seq"),
        F.expr("max(received_at) AS last_received_at"),
    )
    table = feed_state_table(warehouse)
    table.ensure(totals.schema.fields)

    def write_state(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df, unique=True)

    return for_each_batch(totals, warehouse, "feed_state", write_state).outputMode(
        "complete"
    )


def change_counts_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``count_changes``."""
    return warehouse.table("change_counts", key=_WINDOW)


def count_changes(
    changes: DataFrame, warehouse: Warehouse, interval: timedelta = SYNC_INTERVAL
) -> DataStreamWriter:
    """Maintain exact record and distinct id counts per ``object_type`` and ``modified_at`` window.

    A late record updates its window's stored row. The state store has one key per window and id,
    so start the stream under ``configure_state_store``.
    """
    table = change_counts_table(warehouse)
    table.ensure(StructType.fromDDL(_COUNT_SCHEMA).fields)
    # Group by window for the running count, and by window and id to detect new ids.
    groups = (
        changed_between(changes)
        .select(
            "object_type",
            floor_time("modified_at", interval).alias("window_start"),
            KEY,
        )
        .selectExpr("*", _BATCH_TIME)
        .groupingSets([[*_WINDOW], [*_WINDOW, KEY]], *_WINDOW, KEY)
        .agg(F.count("*").alias("n_records"), F.expr(_IS_NEW))
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        window_counts = batch_df.groupBy(*_WINDOW).agg(
            F.expr("max(n_records) AS n_records"),
            F.expr(f"count_if({KEY} IS NOT NULL AND is_new) AS new_ids"),
        )
        existing_counts = table.read("_batch_id bigint").drop("n_records")
        already_counted = f"_batch_id <=> {batch_id}"
        table.patch(
            window_counts.join(existing_counts, list(_WINDOW), "left").selectExpr(
                *_WINDOW,
                "n_records",
                f"coalesce(n_ids, 0) + IF({already_counted}, 0, new_ids) AS n_ids",
                f"{batch_id}L AS _batch_id",
            )
        )

    return for_each_batch(groups, warehouse, "change_counts", upsert_counts)


def read_distinct_versions(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the deduplicated records written by ``drop_redeliveries``."""
    schema = ", ".join(
        f"`{name}` string" for name in (KEY, "version_text", *entity.payload)
    )
    return warehouse.parts(f"{entity.singular}_versions").read(schema)


def drop_redeliveries(
    feed: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Append records deduplicated by id, version text and payload, however late duplicates arrive.

    State has one key per distinct record, so start the stream under ``configure_state_store``.
    """
    output = warehouse.parts(f"{entity.singular}_versions")
    version = property_value(entity.version_property).alias("version_text")
    payload = [property_value(name).alias(name) for name in entity.payload]
    with_batch_time = feed.selectExpr("*", _BATCH_TIME)
    versions = with_batch_time.groupBy(KEY, version, *payload).agg(F.expr(_IS_NEW))

    def append_new_versions(batch_df: DataFrame, batch_id: int) -> None:
        output.add(batch_label(batch_id), batch_df.where("is_new").drop("is_new"))

    return for_each_batch(
        versions, warehouse, f"{entity.singular}_versions", append_new_versions
    )


def read_tombstone_alerts(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the alerts written by ``alert_on_tombstones``."""
    return warehouse.parts(f"{entity.singular}_alerts").read(_ALERT_SCHEMA)


def alert_on_tombstones(
    changes: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Append an alert for each flattened change that is newer than its id's tombstone.

    Such an id still exists in the source and would fail the next validation. Tombstones are read
    and aggregated once, when this function is called, and are not refreshed per micro-batch.
    """
    deleted = deleted_rows(warehouse.table(entity.name).read())
    tombstones = warehouse.table(f"{entity.singular}_tombstones")
    tombstones.replace(
        deleted.groupBy(KEY).agg(F.max("deleted_at").alias("deleted_at")), True
    )
    output = warehouse.parts(f"{entity.singular}_alerts")

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            matched = lookup_join(batch_df, tombstones.read(), KEY, "inner")
            alerts = matched.where("deleted_at IS NULL OR modified_at > deleted_at")
            output.add(batch_label(batch_id), alerts)

    valid_changes = changed_between(changes).select(
        "seq", KEY, "modified_at", "received_at"
    )
    return for_each_batch(
        valid_changes, warehouse, f"{entity.singular}_alerts", append_alerts
    )
