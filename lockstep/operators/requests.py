"""Build DataFrames of read requests for a fetcher to send to the source API.

Each row is an independent request, so requests can be sent in parallel and retried individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.functions.times import (
    MILLISECOND,
    timestamp_lit,
    epoch_millis,
    floor_time,
    truncate_to_millis,
)
from lockstep.operators.batches import BATCH_SIZE
from lockstep.operators.records import changed_between
from lockstep.operators.skew import lookup_join
from lockstep.operators.slices import SEARCH_CAP, time_slices
from lockstep.scratch import Scratch

PAGE_SIZE = 200
# Target size of the hash buckets used to number ids. Only about one request in 200 is partial.
_IDS_PER_BUCKET = 20_000


def pending_requests(
    changes: DataFrame,
    entity: Entity,
    since: datetime,
    until: datetime,
    scratch: Scratch,
    cap: int = SEARCH_CAP,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build requests for all changes in a time range: ``lo, hi, page, over_cap, endpoint, body``.

    Each time slice is clipped to ``until`` and gets one ``search`` request per page. A search
    returns at most ``cap`` records, so slices that are still ``over_cap`` at the minimum width are
    fetched by id with ``batch_read`` instead. Those requests have a null ``page``.
    """
    pending = scratch.keep(
        changed_between(changes, since, until).select(KEY, "modified_at")
    )
    end = F.least("hi", timestamp_lit(truncate_to_millis(until) + MILLISECOND))
    slices = scratch.keep(
        time_slices(pending, since, until, [cap]).withColumn("hi", end)
    )
    requests = _search_pages(slices.where("NOT over_cap"), entity, page_size)
    if not (over_cap_slices := slices.where("over_cap")).isEmpty():
        bounds = [F.min("lo").alias("lo"), F.max("hi").alias("hi")]
        ids = scratch.keep(
            _join_to_slices(pending, over_cap_slices).groupBy(KEY).agg(*bounds)
        )
        lookups = lookup_requests(ids, entity, extras=bounds)
        requests = requests.unionByName(lookups, allowMissingColumns=True)
    endpoint = "IF(over_cap, 'batch_read', 'search') AS endpoint"
    return requests.selectExpr(
        "lo", "hi", "page", "page IS NULL AS over_cap", endpoint, "body"
    )


def _join_to_slices(changes: DataFrame, narrow_slices: DataFrame) -> DataFrame:
    """Join changes to slices of at most one second on epoch milliseconds, avoiding a range join."""
    millis = F.explode(F.sequence(epoch_millis("lo"), epoch_millis("hi") - 1))
    truncated = changes.withColumn(
        "modified_at", floor_time("modified_at", MILLISECOND)
    )
    keyed = truncated.withColumn("milli", epoch_millis("modified_at"))
    return lookup_join(
        keyed, narrow_slices.withColumn("milli", millis), "milli", "inner"
    )


def _search_pages(slices: DataFrame, entity: Entity, page_size: int) -> DataFrame:
    """Explode ``time_slices`` into one row per ``page``, with its search request ``body``."""

    def build_filter(operator: str, time_col: str) -> Column:
        return F.struct(
            F.lit(entity.version_property).alias("propertyName"),
            F.lit(operator).alias("operator"),
            epoch_millis(time_col).cast("string").alias("value"),
        )

    group = F.struct(
        F.array(build_filter("GTE", "lo"), build_filter("LT", "hi")).alias("filters")
    )
    body = F.struct(
        F.array(group).alias("filterGroups"),
        F.lit(list(entity.properties)).alias("properties"),
        F.lit(page_size).alias("limit"),
        F.expr(f"IF(page > 1, string((page - 1) * {page_size}), NULL)").alias("after"),
    )
    pages = slices.selectExpr(
        "*", f"explode(sequence(1, ceil(n_rows / {page_size}))) AS page"
    )
    return pages.select("lo", "hi", "page", F.to_json(body).alias("body"))


def lookup_requests(
    ids: DataFrame,
    entity: Entity,
    batch_size: int = BATCH_SIZE,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Build batch read requests, each with an id count ``n_ids`` and a JSON ``body``.

    ``ids`` must be distinct. ``extras`` are additional aliased aggregates over each request's rows.
    """
    bucket = F.pmod(F.xxhash64(KEY), F.lit(ids.count() // _IDS_PER_BUCKET + 1))
    row_num = F.row_number().over(Window.partitionBy("bucket").orderBy(KEY))
    batches = (
        ids.withColumn("bucket", bucket)
        .withColumn("batch", F.ceil(row_num / batch_size))
        .groupBy("bucket", "batch")
        .agg(F.sort_array(F.collect_list(F.struct(KEY))).alias("inputs"), *extras)
    )
    body = F.struct("inputs", F.lit(list(entity.properties)).alias("properties"))
    requests = batches.withColumns({"n_ids": F.size("inputs"), "body": F.to_json(body)})
    return requests.drop("bucket", "batch", "inputs")
