"""Deduplicate a batch that may contain multiple versions and redeliveries of each key.

Deduplication uses an aggregate instead of a window, so partial aggregation reduces a hot key to
one record per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY

FEED_ORDER = ("seq",)


class VersionOrder(StrEnum):
    """How two versions of a record are compared. Ties are broken by earliest arrival.

    ``TEXT`` compares raw version strings, which is correct as long as the source uses a consistent
    timestamp format. It always keeps the first record to arrive if that record has no version.
    ``TIME`` compares parsed timestamps and ranks missing or invalid versions last.
    """

    TEXT = "text"
    TIME = "time"


def version_sort_key(
    version: Column | str, arrival_cols: Sequence[Column | str]
) -> Column:
    """Build a sort key that is greatest for the latest version, then the earliest arrival."""
    return F.struct(version, *(F.bitwise_not(column) for column in arrival_cols))


def latest_record_agg(
    record: Column, order: VersionOrder, arrival_cols: Sequence[str] = FEED_ORDER
) -> Column:
    """Aggregate flattened rows to the latest ``record`` struct according to ``order``."""
    if order is VersionOrder.TIME:
        return F.max_by(record, version_sort_key("modified_at", arrival_cols))
    unversioned = F.when(F.expr("coalesce(version_text, '') = ''"), record)
    first_if_unversioned = F.min_by(unversioned, F.struct(*arrival_cols))
    return F.coalesce(
        first_if_unversioned,
        F.max_by(record, version_sort_key("version_text", arrival_cols)),
    )


def latest_per_key(
    df: DataFrame,
    columns: Sequence[str],
    order: VersionOrder = VersionOrder.TEXT,
    arrival_cols: Sequence[str] = FEED_ORDER,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate flattened rows by id, returning the latest row's ``columns`` and ``n_records``.

    ``arrival_cols`` names the integer columns that define arrival order.
    ``extras`` are additional aliased aggregates computed per id.
    """
    latest_record = latest_record_agg(F.struct(*columns), order, arrival_cols).alias(
        "winner"
    )
    aggregated = df.groupBy(KEY).agg(
        latest_record, F.count("*").alias("n_records"), *extras
    )
    return aggregated.select(KEY, "winner.*", *aggregated.columns[2:])


def compare_version_orderings(df: DataFrame) -> DataFrame:
    """Compare the records selected by ``TEXT`` and ``TIME`` ordering for each id."""
    return (
        df.groupBy(KEY)
        .agg(
            F.count("*").alias("n_records"),
            latest_record_agg(F.struct("seq", "version_text"), VersionOrder.TEXT).alias(
                "kept"
            ),
            latest_record_agg(F.struct("seq", "modified_at"), VersionOrder.TIME).alias(
                "newest"
            ),
        )
        .selectExpr(
            KEY,
            "n_records",
            "kept.seq AS kept_seq",
            "kept.version_text AS kept_version",
            "newest.seq AS newest_seq",
            "newest.modified_at AS newest_at",
        )
    )
