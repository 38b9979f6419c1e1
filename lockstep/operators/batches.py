"""Batching of rows into request bodies for the source's bulk endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import Entity
from lockstep.operators.ordering import with_rank

BATCH_SIZE = 100


def sparse_properties(entity: Entity) -> Column:
    """Return a row's payload as a map, omitting optional columns that are null or empty."""
    properties = F.create_map(
        *(part for name in entity.payload for part in (F.lit(name), name))
    )
    return F.map_filter(
        properties, lambda name, value: name.isin(*entity.required) | (value != "")
    )


def pack_batches(
    drafts: DataFrame, entity: Entity, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split drafts into batches ordered by their unique ``row_no``. Only the last may be partial.

    Returns a 1-based ``batch_no``, the ``row_nos`` in the batch and its request ``body``.
    """
    ranked = with_rank(
        drafts.select("row_no", *entity.payload), F.col("row_no"), "place"
    )
    request_input = F.struct(sparse_properties(entity).alias("properties")).alias(
        "input"
    )
    comparator = "(a, b) -> int(a.row_no > b.row_no) - int(a.row_no < b.row_no)"
    batches = (
        ranked.groupBy(F.expr(f"(place - 1) div {batch_size} + 1").alias("batch_no"))
        .agg(F.collect_list(F.struct("row_no", request_input)).alias("records"))
        .withColumn("records", F.expr(f"array_sort(records, {comparator})"))
    )
    return batches.selectExpr(
        "batch_no",
        "records.row_no AS row_nos",
        "struct(records.input AS inputs) AS body",
    )


def unpack_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into rows: ``batch_no``, 1-based ``position``, ``row_no``, ``properties``."""
    records = batches.selectExpr(
        "batch_no", "posexplode(arrays_zip(row_nos, body.inputs)) AS (index, record)"
    )
    return records.selectExpr(
        "batch_no",
        "index + 1 AS position",
        "record.row_nos AS row_no",
        "record.inputs.properties",
    )


def describe_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's record and property counts, first and last row number, and JSON body."""
    return batches.selectExpr(
        "batch_no",
        "size(body.inputs) AS n_records",
        "array_min(row_nos) AS first_row_no",
        "array_max(row_nos) AS last_row_no",
        "aggregate(body.inputs, 0L, (n, input) -> n + size(input.properties)) AS n_properties",
        "to_json(body) AS body",
    )


def summarise_export(drafts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row counting records ``requested`` and batches, records and properties written."""
    batch_stats = describe_batches(batches).select("n_records", "n_properties")
    combined = batch_stats.unionByName(
        drafts.selectExpr("1 AS draft"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "count(draft) AS requested",
        "count(n_records) AS batches",
        "coalesce(sum(n_records), 0) AS written",
        "coalesce(sum(n_properties), 0) AS properties_written",
    ).withColumn("complete", F.expr("written = requested"))
