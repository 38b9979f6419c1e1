"""Validate raw API response pages and parse them into records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.entities import ENTITIES, KEY, DEFAULT_VERSION_PROPERTY, Entity
from lockstep.operators.frames import with_pushdown_barrier
from lockstep.operators.records import flatten, property_value

PAGE_SCHEMA = (
    "total bigint,"
    " results array<struct<id string, properties map<string,string>>>,"
    " paging struct<next struct<after string>>"
)
PAGE_ORDER = ("page_id", "position")

_STRICT_JSON = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response body into a ``page`` column, which is null for invalid pages.

    A valid page has status 200 and a body of exactly one JSON object matching ``PAGE_SCHEMA``.
    """
    # from_json ignores anything after the first value. To detect trailing content, wrap the body
    # in an array and require a sentinel as the next element. The array and sentinel use a random
    # name, so a body that closes the array early can neither reopen it nor forge the sentinel.
    sentinel = f"pages_{uuid.uuid4().hex}"
    wrapped = F.when(
        F.col("http_status") == 200,
        F.concat(
            F.lit(f'{{"{sentinel}":['), "body", F.lit(f',{{"{sentinel}":true}}]}}')
        ),
    )
    schema = (
        f"{sentinel} array<struct<{PAGE_SCHEMA}, {sentinel} boolean>>, corrupt string"
    )
    parsed = with_pushdown_barrier(
        responses, "json", F.from_json(wrapped, schema, _STRICT_JSON)
    )
    is_valid = F.expr(f"json.corrupt IS NULL AND get(json.{sentinel}, 1).{sentinel}")
    page = F.when(is_valid, F.get(f"json.{sentinel}", 0).dropFields(sentinel))
    return parsed.withColumn("page", page).drop("json")


def page_entries(responses: DataFrame) -> DataFrame:
    """Explode valid pages into records, and keep one row with the ``body`` per invalid page.

    ``status`` is ``record``, ``bad_record`` or ``bad_page``, and ``problem`` is the failure reason.
    ``position`` is the record's 0-based index within its page.
    """
    pages = parse_pages(responses).selectExpr(
        "page_id",
        "scan_id",
        "object_type",
        "fetched_at",
        "page.results",
        "IF(page IS NULL, body, NULL) AS body",
        """CASE
          WHEN page IS NOT NULL THEN NULL
          WHEN http_status IS NULL THEN 'no_response'
          WHEN http_status <> 200 THEN concat('http_', http_status)
          ELSE 'malformed_body'
        END AS page_problem""",
    )
    entries = pages.selectExpr(
        "*", "posexplode_outer(results) AS (position, record)"
    ).where("position IS NOT NULL OR page_problem IS NOT NULL")
    return entries.selectExpr(
        *PAGE_ORDER,
        "scan_id",
        "object_type",
        "fetched_at",
        "record.id",
        "record.properties",
        "body",
        """CASE
          WHEN page_problem IS NOT NULL THEN page_problem
          WHEN record.id IS NULL THEN 'no_id'
          WHEN record.properties IS NULL THEN 'no_properties'
        END AS problem""",
        """CASE
          WHEN problem IS NULL THEN 'record'
          WHEN page_problem IS NULL THEN 'bad_record'
          ELSE 'bad_page'
        END AS status""",
    )


def page_changes(entries: DataFrame, entity: Entity) -> DataFrame:
    """Filter the output of ``page_entries`` to one entity's valid records and flatten them."""
    matches = (F.col("status") == "record") & (F.col("object_type") == entity.name)
    records = entries.where(matches).select(
        *PAGE_ORDER, "scan_id", "fetched_at", KEY, "properties"
    )
    return flatten(records, entity)


def version_text(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return the raw version string, using the version property for each row's ``object_type``."""
    version = property_value(DEFAULT_VERSION_PROPERTY)
    for entity in entities:
        entity_version = property_value(entity.version_property)
        version = F.when(F.col("object_type") == entity.name, entity_version).otherwise(
            version
        )
    return version.alias("version_text")


def sample_versions(responses: DataFrame, size: int = 3) -> DataFrame:
    """Return the non-empty version strings among the first ``size`` records of each search."""
    searches = parse_pages(responses.where("endpoint = 'search'"))
    first_records = searches.selectExpr(
        "scan_id",
        "page_id",
        "object_type",
        f"posexplode(slice(page.results.properties, 1, {size})) AS (position, properties)",
    ).select("scan_id", *PAGE_ORDER, version_text())
    row_num = F.row_number().over(Window.partitionBy("scan_id").orderBy(*PAGE_ORDER))
    return first_records.select(
        "scan_id", row_num.alias("place"), "version_text"
    ).where(f"place <= {size} AND version_text <> ''")


def audit_scans(responses: DataFrame) -> DataFrame:
    """Count the attempts, distinct ids and missing pages of each paginated scan.

    A scan is complete if it has a valid response for its first page, which has no cursor, and for
    every next-page cursor returned by a valid page.
    """
    # Explode each attempt into cursor and id rows, so bodies are parsed only once and a long scan
    # is partitioned by cursor and id instead of being aggregated in a single task.
    exploded = parse_pages(responses).selectExpr(
        "scan_id",
        "page IS NOT NULL AS good",
        "page.total",
        """inline(concat(
          array(named_struct('role', 'asked', 'subject', request_after),
                named_struct('role', 'needed', 'subject', CAST(NULL AS string)),
                named_struct('role', 'needed', 'subject', page.paging.next.after)),
          transform(coalesce(page.results.id, array()),
                    id -> named_struct('role', 'id', 'subject', id))
        ))""",
    )
    partial_stats = (
        exploded.where("subject IS NOT NULL OR role <> 'id'")
        .groupBy("scan_id", F.expr("role = 'id'").alias("is_id"), "subject")
        .agg(
            F.expr("count_if(role = 'asked') AS attempts"),
            F.expr("count_if(role = 'asked' AND good) AS successes"),
            F.expr("bool_or(role = 'needed') AS needed"),
            F.expr("max(total) AS total"),
        )
    )
    return (
        partial_stats.groupBy("scan_id")
        .agg(
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(attempts - successes) AS failed_attempts"),
            F.expr("count_if(is_id) AS n_ids"),
            F.expr("max(total) AS reported_total"),
            F.expr("count_if(needed AND successes = 0) AS missing_pages"),
        )
        .withColumn("complete", F.expr("missing_pages = 0"))
    )
