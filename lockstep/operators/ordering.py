"""Window operations that avoid moving a whole table or hot key into a single partition.

Both ``with_rank`` and ``Timelines`` range-partition rows into segments by quantile, apply a window
function within each segment, and combine the result with aggregates of the preceding segments.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.times import epoch_micros
from lockstep.operators.frames import shuffle_partitions
from lockstep.operators.skew import HotKeys, row_salt

# Timeline segments are hash-partitioned, so an even distribution needs several per partition.
SEGMENTS_PER_PARTITION = 4
_EXACT_AS_DOUBLE = 2**53


def _quantile_cuts(df: DataFrame, n_segments: int) -> list[float]:
    """Return distinct boundaries that split ``_point`` into segments of roughly equal size."""
    probabilities = [i / n_segments for i in range(n_segments)]
    return sorted(
        set(df.approxQuantile("_point", probabilities, 0.1 / n_segments))
    ) or [0.0]


def _with_segment(df: DataFrame, splits: list[float]) -> DataFrame:
    """Replace ``_point`` with its bucket number, ``_segment``: 0 for nulls, otherwise 1-based."""
    binner = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_point", outputCol="_cut"
    )
    segment = F.expr("coalesce(CAST(_cut AS int) + 1, 0)")
    return binner.transform(df).withColumn("_segment", segment).drop("_point", "_cut")


def with_rank(df: DataFrame, order_by: Column, name: str) -> DataFrame:
    """Add a global rank ordered by the integer expression ``order_by``, nulls first.

    Ties share a rank, so a unique sort key gives consecutive row numbers from 1. ``df`` must be
    deterministic because it is scanned three times, twice for the sort key only.
    """
    n_tasks = shuffle_partitions(df)
    points = df.withColumns({"_order": order_by, "_point": order_by.cast("double")})
    # A very frequent value is always a quantile. Each quantile gets its own segment, whose rows
    # all share a rank and can therefore be salted across any number of tasks. These segments have
    # even numbers, starting at 0 for nulls; the ranges between them have odd numbers.
    splits: list[float] = []
    for value in _quantile_cuts(points, n_tasks):
        if not splits or value > splits[-1]:
            splits += [value, math.nextafter(value, math.inf)]
    segmented = _with_segment(points, splits)

    segment_sizes = dict(segmented.groupBy("_segment").count().collect())
    offsets = accumulate(
        (segment_sizes.get(i, 0) for i in range(len(splits) + 1)), initial=0
    )
    offset = F.get(F.lit(np.fromiter(offsets, np.int64)), "_segment")

    is_tied = F.expr(
        f"_segment % 2 = 0 AND coalesce(abs(double(_order)), 0) < {_EXACT_AS_DOUBLE}"
    )
    partition_id = F.when(is_tied, row_salt(df, n_tasks)).otherwise(
        F.shiftright("_segment", 1)
    )
    segment_window = Window.partitionBy("_task", "_segment").orderBy("_order")
    return (
        segmented.withColumn("_task", partition_id)
        .repartitionById(n_tasks, "_task")
        .select(*df.columns, (offset + F.rank().over(segment_window)).alias(name))
    )


@dataclass(frozen=True)
class Timelines:
    """Skew-aware window operations over rows partitioned by key and ordered by time.

    The ``with_`` methods require at most one row per key and timestamp. Use ``per_time`` to
    deduplicate first if needed.
    """

    rows: DataFrame
    key: str
    time: str

    @classmethod
    def of(cls, df: DataFrame, key_col: str, time_col: str) -> Timelines:
        """Build timelines, splitting hot keys into time segments. Other keys stay in segment 0.

        ``df`` is scanned several times, so it should be backed by files.
        """
        hot_keys = HotKeys.find(df, key_col)
        if not hot_keys:
            return cls(df.withColumn("_segment", F.lit(0)), key_col, time_col)
        point = F.when(hot_keys.include(key_col), epoch_micros(time_col).cast("double"))
        points = df.withColumn("_point", point)
        splits = _quantile_cuts(points, SEGMENTS_PER_PARTITION * shuffle_partitions(df))
        return cls(_with_segment(points, splits), key_col, time_col)

    def per_time(self, *aggregates: Column) -> Timelines:
        """Aggregate to one row per key and timestamp."""
        grouped = self.rows.groupBy(self.key, "_segment", self.time)
        return replace(self, rows=grouped.agg(*aggregates))

    def where(self, condition: Column) -> Timelines:
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, name: str, value: str) -> Timelines:
        """Add the previous non-null ``value`` for the same key."""
        return self._scan(
            name, F.col(value), F.asc, _last_non_null, F.coalesce, F.max_by
        )

    def with_next(self, name: str, value: str) -> Timelines:
        """Add the next non-null ``value`` for the same key."""
        return self._scan(
            name, F.col(value), F.desc, _last_non_null, F.coalesce, F.min_by
        )

    def with_position(self, name: str) -> Timelines:
        """Add a 1-based row number within each key."""
        return self._scan(
            name,
            F.lit(1),
            F.asc,
            F.sum,
            lambda local_count, offset: F.zeroifnull(local_count)
            + F.zeroifnull(offset)
            + 1,
            lambda value, _: F.sum(value),
        )

    def _scan(
        self,
        name: str,
        value: Column,
        sort_order: Callable[[str], Column],
        window_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        segment_agg: Callable[[Column, Column], Column],
    ) -> Timelines:
        """Add the running ``window_agg`` of ``value`` over the preceding rows in ``sort_order``.

        ``segment_agg(value, time)`` computes the same aggregate for a whole segment. ``combine``
        merges the result within a row's segment with the result from the preceding segments.
        """

        def preceding(partition_cols: list[str], order_col: str):
            window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        keys = [self.key, "_segment"]
        non_null_time = F.when(value.isNotNull(), F.col(self.time))
        prefix_agg = window_agg(F.col("_summary")).over(
            preceding([self.key], "_segment")
        )
        segment_prefixes = (
            self.rows.where("_segment > 0")
            .groupBy(*keys)
            .agg(segment_agg(value, non_null_time).alias("_summary"))
            .select(*keys, prefix_agg.alias("_carried"))
        )
        combined = (
            self.rows.withColumn(
                "_inside", window_agg(value).over(preceding(keys, self.time))
            )
            .join(segment_prefixes, keys, "left")
            .withColumn(name, combine(F.col("_inside"), F.col("_carried")))
        )
        return replace(self, rows=combined.drop("_inside", "_carried"))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
