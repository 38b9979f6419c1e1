"""Record history rebuilt from the change feed, which retains the versions upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.operators.ordering import Timelines
from lockstep.operators.records import changed_between
from lockstep.scratch import Scratch


def _versions(changes: DataFrame, entity: Entity, scratch: Scratch) -> Timelines:
    """Return each version's first-delivered ``payload``, with the previous one in ``before``."""
    versions = (
        changed_between(changes)
        .groupBy(KEY, "modified_at")
        .agg(F.min_by(F.struct(*entity.payload), "seq").alias("payload"))
    )
    timelines = Timelines.of(scratch.keep(versions), KEY, "modified_at")
    return timelines.with_previous("before", "payload")


def version_history(changes: DataFrame, entity: Entity, scratch: Scratch) -> DataFrame:
    """Build SCD Type 2 history, with one row per interval in which an id's payload was unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current payload.
    """
    intervals = (
        _versions(changes, entity, scratch)
        .where(F.expr("payload IS DISTINCT FROM before"))
        .with_position("version_no")
        .with_next("valid_to", "modified_at")
    )
    return intervals.rows.selectExpr(
        KEY, "version_no", "payload.*", "modified_at AS valid_from", "valid_to"
    )


def field_change_counts(
    changes: DataFrame, entity: Entity, scratch: Scratch
) -> DataFrame:
    """Count changes and distinct affected ids per day and payload ``field``.

    A new version that changes no payload column is counted under the field ``none``.
    """
    changed_fields_sql = ", ".join(
        f"IF(payload.`{name}` <=> before.`{name}`, NULL, '{name}')"
        for name in entity.payload
    )
    field_changes = (
        _versions(changes, entity, scratch)
        .rows.where("before IS NOT NULL")
        .selectExpr(
            KEY,
            "CAST(modified_at AS date) AS day",
            f"explode(array({changed_fields_sql}, IF(payload = before, 'none', NULL))) AS field",
        )
        .where("field IS NOT NULL")
    )
    return field_changes.groupBy("day", "field").agg(
        F.count("*").alias("n_changes"), F.count_distinct(KEY).alias("n_ids")
    )
