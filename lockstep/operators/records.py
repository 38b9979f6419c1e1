"""Convert source records (an ``id`` and a ``properties`` map) to typed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import Entity
from lockstep.functions.times import (
    MILLISECOND,
    timestamp_lit,
    parse_time,
    classify_time_format,
    truncate_to_millis,
)
from lockstep.operators.frames import with_pushdown_barrier

# Change log partition column. Never earlier than the date of the row's version.
LOG_DAY = "log_day"


def flatten(records: DataFrame, entity: Entity) -> DataFrame:
    """Flatten ``properties`` into payload and timestamp columns, preserving all other columns.

    Values are copied unchanged, and missing properties are null. Adds ``created_at``,
    ``modified_at``, ``version_text`` (the raw version string) and ``bad_times`` (the number of
    non-empty timestamps that fail to parse). An existing ``modified_at`` column, as in a change
    log, is reused so that filters on it can be pushed down to the file scan.
    """
    retained = [
        name for name in records.columns if name not in ("properties", "modified_at")
    ]
    extracted = records.withColumns(
        {
            "version_text": property_value(entity.version_property),
            "created_text": property_value(entity.created_property),
        }
    )
    if "modified_at" not in records.columns:
        extracted = with_pushdown_barrier(
            extracted, "modified_at", parse_time("version_text")
        )
    df = extracted.withColumn("created_at", parse_time("created_text"))
    bad_times = F.expr(
        "IF(created_text <> '' AND created_at IS NULL, 1, 0)"
        " + IF(version_text <> '' AND modified_at IS NULL, 1, 0) AS bad_times"
    )
    payload = [property_value(name).alias(name) for name in entity.payload]
    return df.select(
        *retained, *payload, "created_at", "modified_at", "version_text", bad_times
    )


def property_value(name: str) -> Column:
    """Return the value of a record's property, or null if it is missing."""
    return F.try_element_at("properties", F.lit(name))


def changed_between(
    df: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Filter flattened rows to an inclusive ``modified_at`` range, at millisecond precision.

    Rows with a null ``modified_at`` are always dropped. The lower bound is inclusive to avoid
    losing records in the same millisecond as the watermark, at the cost of rereading the latest
    record. For a change log partitioned by ``log_day``, partitions before ``since`` are pruned.
    """
    version = F.col("modified_at")
    in_range = version.isNotNull()
    if since is not None:
        in_range &= version >= timestamp_lit(truncate_to_millis(since))
        if LOG_DAY in df.columns:
            in_range &= F.col(LOG_DAY) >= timestamp_lit(since).cast("date")
    if until is not None:
        in_range &= version < timestamp_lit(truncate_to_millis(until) + MILLISECOND)
    return df.where(in_range)


def with_sync_columns(df: DataFrame, synced_at: Column) -> DataFrame:
    """Add the warehouse ``synced_at`` and soft-delete columns, marking rows as not deleted."""
    return df.withColumns(
        {
            "synced_at": synced_at,
            "is_deleted": F.lit(False),
            "deleted_at": timestamp_lit(None),
        }
    )


def with_width_check(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    """Add ``too_long``, a comma-separated list of the columns that exceed their maximum length."""
    violations = [
        F.when(F.length(name) > limit, name) for name, limit in max_lengths.items()
    ]
    return df.withColumn("too_long", F.concat_ws(",", *violations))


def time_texts(records: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot each record's two timestamp properties into rows of raw text, format and UTC time."""
    time_structs = [
        F.struct(F.lit(name).alias("property"), property_value(name).alias("raw_text"))
        for name in (entity.created_property, entity.version_property)
    ]
    parsed = records.select("seq", F.inline(F.array(*time_structs))).withColumn(
        "utc_time", parse_time("raw_text")
    )
    time_format = classify_time_format("raw_text", "utc_time").alias("form")
    return parsed.select("seq", "property", "raw_text", time_format, "utc_time")
