"""Reconcile ids, counts and values between a full source listing and a warehouse table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.frames import union_all
from lockstep.operators.records import flatten
from lockstep.operators.tombstones import active_rows, is_tombstone
from lockstep.operators.versions import VersionOrder, latest_per_key

# Bit flags for where an id appears, so only one small integer per id is shuffled.
_LISTED = 1
_ACTIVE_ROW = 2
_TOMBSTONE = 4
_IN_BATCH = 8


def source_keys(listing: DataFrame) -> DataFrame:
    """Return the distinct ids that are live in the source."""
    return listing.select(KEY).distinct()


def active_keys(table: DataFrame) -> DataFrame:
    """Return the distinct ids that have an active row."""
    return active_rows(table).select(KEY).distinct()


def compare_keys(
    listing: DataFrame,
    table: DataFrame,
    batch: DataFrame | None = None,
    tombstone_wins: bool = False,
) -> DataFrame:
    """Return ``listed``, ``active`` and ``difference`` for each id on either side.

    The difference is ``missing`` for a listed id without a row, ``returned`` for a listed id that
    is soft-deleted, ``vanished`` for an active id that is not listed, and otherwise null.

    Args:
        listing: All live source records; may contain duplicate ids.
        table: The warehouse table; may contain duplicate ids.
        batch: Rows about to be upserted. Ids not yet in the table are treated as active.
        tombstone_wins: Treat an id with both active rows and tombstones as deleted, as it will be
            after deduplication. By default it is treated as active.
    """

    def has_flag(mask: int) -> Column:
        return F.expr(f"(seen & {mask}) <> 0")

    table_flag = F.when(is_tombstone(), _TOMBSTONE).otherwise(_ACTIVE_ROW)
    flagged_inputs = [(listing, F.lit(_LISTED)), (table, table_flag)]
    if batch is not None:
        flagged_inputs.append((batch, F.lit(_IN_BATCH)))
    id_flags = (
        union_all(df.select(KEY, flag.alias("seen")) for df, flag in flagged_inputs)
        .groupBy(KEY)
        .agg(F.bit_or("seen").alias("seen"))
    )

    is_listed = has_flag(_LISTED)
    is_active = has_flag(_ACTIVE_ROW | _IN_BATCH) & ~has_flag(_TOMBSTONE)
    if not tombstone_wins:
        is_active |= has_flag(_ACTIVE_ROW)
    difference = (
        F.when(is_listed == is_active, None)
        .when(is_active, "vanished")
        .when(has_flag(_TOMBSTONE), "returned")
        .otherwise("missing")
    )
    return id_flags.select(
        KEY,
        is_listed.alias("listed"),
        is_active.alias("active"),
        difference.alias("difference"),
    )


def compare_counts(listing: DataFrame, table: DataFrame) -> DataFrame:
    """Return one row comparing the distinct source id count with the active row count.

    Duplicate rows in the table count toward the difference.
    """
    tagged = source_keys(listing).selectExpr("true AS listed")
    tagged = tagged.union(active_rows(table).selectExpr("false AS listed"))
    return tagged.selectExpr(
        "count_if(listed) AS source_count", "count_if(NOT listed) AS target_count"
    ).selectExpr(
        "*",
        "source_count - target_count AS difference",
        "source_count = target_count AS counts_match",
    )


def value_drift(listing: DataFrame, table: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per mismatched payload value for ids active in both source and warehouse."""
    payload = F.struct(*entity.payload)
    source = latest_per_key(flatten(listing, entity), entity.payload)
    stored = active_rows(collapse_max(table))
    drifted = (
        source.select(KEY, payload.alias("source"))
        .join(stored.select(KEY, payload.alias("stored")), KEY)
        .where("source <> stored")
    )
    pairs = ", ".join(
        f"'{name}', source.`{name}`, stored.`{name}`" for name in entity.payload
    )
    return drifted.selectExpr(
        KEY,
        f"stack({len(entity.payload)}, {pairs}) AS (column_name, source_value, stored_value)",
    ).where("source_value IS DISTINCT FROM stored_value")


def outdated_rows(listing: DataFrame, table: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``seq`` of listed records whose payload changed, unless the stored row is newer.

    ``table`` must have one row per id. Payloads are compared by hash to reduce shuffle size.
    """
    # Hashing the columns directly would skip nulls and miss a value moving to an adjacent column.
    digest = F.xxhash64(F.to_json(F.array(*entity.payload)))
    source = flatten(listing, entity).withColumn("digest", digest)
    latest = latest_per_key(source, ["seq", "digest", "modified_at"], VersionOrder.TIME)
    stored = table.select(
        KEY, digest.alias("stored_digest"), F.expr("modified_at AS stored_at")
    )
    return (
        latest.join(stored, KEY)
        .where(
            "digest <> stored_digest AND (stored_at IS NULL OR modified_at >= stored_at)"
        )
        .select("seq")
    )
