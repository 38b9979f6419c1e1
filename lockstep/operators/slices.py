"""Split a time range into slices that each stay below the source's search result limit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.times import MILLISECOND, timestamp_lit, truncate_to_millis
from lockstep.operators.records import changed_between

SEARCH_CAP = 10_000


def time_slices(
    changes: DataFrame,
    start: datetime,
    end: datetime,
    caps: Sequence[int] = (SEARCH_CAP,),
    max_width: timedelta = timedelta(hours=6),
    min_width: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Return, for each cap, the widest slices ``[lo, hi)`` with fewer than ``cap`` changes.

    Slices are aligned to ``start``. Their width begins at ``max_width`` and halves at each
    ``level`` until it is at most ``min_width``. A slice that still reaches the cap at that level is
    flagged ``over_cap``. Empty slices are omitted; every change is in exactly one slice per cap.
    """
    start, width_ms = truncate_to_millis(start), max_width // MILLISECOND
    max_level = next(level for level in count() if max_width <= min_width * 2**level)

    leaf_counts = (
        changed_between(changes, start, end)
        .select((F.col("modified_at") - timestamp_lit(start)).alias("elapsed"))
        .selectExpr(
            f"(elapsed div INTERVAL '0.001' SECOND) * {2**max_level}L div {width_ms} AS finest"
        )
        .groupBy("finest")
        .count()
    )
    cells = leaf_counts.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).withColumn("cell", F.expr(f"shiftright(finest, {max_level} - level)"))
    # Aggregate sibling cells into one row so each gets its parent's count without a join.
    parent_counts = cells.groupBy("level", F.expr("cell div 2").alias("parent")).agg(
        F.expr("sum(IF(cell % 2 = 0, count, 0)) AS early"),
        F.expr("sum(count) AS in_parent"),
    )
    slices = (
        parent_counts.selectExpr(
            "*",
            "stack(2, parent * 2, early, parent * 2 + 1, in_parent - early) AS (cell, n_rows)",
        )
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .where(f"n_rows > 0 AND (n_rows < cap OR level = {max_level})")
        .where("level = 0 OR in_parent >= cap")
    )

    def get_cell_start(cell_expr: str) -> Column:
        ceil_offset_ms = (
            f"shiftright({cell_expr} * {width_ms} + shiftleft(1L, level) - 1, level)"
        )
        return F.timestamp_add(
            "MILLISECOND", F.expr(ceil_offset_ms), timestamp_lit(start)
        )

    return slices.select(
        "cap",
        get_cell_start("cell").alias("lo"),
        get_cell_start("(cell + 1)").alias("hi"),
        "level",
        "n_rows",
        F.expr("n_rows >= cap AS over_cap"),
    )
