"""Sharding by minimax contiguous partitioning, using only built-in Spark functions.

Rows with the same key form a group that is never split, and each shard holds a contiguous range of
groups in key order. A binary search finds the smallest capacity at which greedy packing fits.

The search runs on a histogram of about a thousand key ranges rather than on individual groups. It
assumes that a range can be split anywhere, so the result is a lower bound on the capacity. Spark
then refines the ranges that contain a cut point. Once every cut point lies between two groups, the
lower bound is achievable and therefore optimal. This takes a few aggregations, each returning at
most 1,024 rows per shard, regardless of input size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.rows import temp_column_name, with_position
from lockstep.scratch import Scratch

_SPLIT_BITS = 10


class _KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high`` and the total size of its groups."""

    low: int
    high: int
    size: int


class _KeyHistogram:
    """A histogram of sorted key ranges. A cut point is an offset into their cumulative size."""

    def __init__(self, ranges: Iterable[_KeyRange]) -> None:
        self.ranges = sorted(ranges)
        self._edges = list(
            accumulate((key_range.size for key_range in self.ranges), initial=0)
        )
        self._total = self._edges[-1]

    def best_cuts(self, n_shards: int) -> list[int]:
        """Return the cut points between shards at the smallest feasible capacity."""
        capacity = bisect_left(
            range(self._total + 1),
            True,
            key=lambda c: len(self._fill(c, n_shards)) < n_shards,
        )
        return self._fill(capacity, n_shards)

    def _fill(self, capacity: int, max_cuts: int) -> list[int]:
        cuts, start = [], 0
        while len(cuts) < max_cuts and start + capacity < self._total:
            end = start + capacity
            boundary_range, offset = self.range_at(end)
            if boundary_range.low == boundary_range.high:
                end -= offset
                if end == start:
                    end += boundary_range.size
            if end < self._total:
                cuts.append(end)
            start = end
        return cuts

    def range_at(self, cut: int) -> tuple[_KeyRange, int]:
        """Return the range that starts at or contains ``cut``, and the offset within it."""
        index = bisect_right(self._edges, cut) - 1
        return self.ranges[index], cut - self._edges[index]


def shard_bounds(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the first key of each shard after shard 0.

    ``groups`` must have a long ``key`` and a positive ``size``. The bounds minimise the largest
    shard over all contiguous partitions. A group that exceeds the capacity gets its own shard
    without raising the capacity of the others, so they stay balanced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    histogram = _KeyHistogram(
        _aggregate_key_ranges(groups, _key_prefix(64 - _SPLIT_BITS))
    )
    while True:
        boundaries = [histogram.range_at(cut) for cut in histogram.best_cuts(n_shards)]
        to_split = {key_range for key_range, offset in boundaries if offset}
        if not to_split:
            return [key_range.low for key_range, _ in boundaries]
        histogram = _KeyHistogram(
            [*set(histogram.ranges) - to_split, *_split_key_ranges(groups, to_split)]
        )


def _key_prefix(bits: int) -> Column:
    """Return the key with its lowest ``bits`` bits cleared."""
    return F.shiftleft(F.shiftright("key", bits), bits)


def _aggregate_key_ranges(groups: DataFrame, bucket: Column) -> list[_KeyRange]:
    buckets = groups.where(bucket.isNotNull()).groupBy(bucket)
    totals = buckets.agg(F.min("key"), F.max("key"), F.sum("size"))
    return [_KeyRange(*row[1:]) for row in totals.collect()]


def _split_key_ranges(
    groups: DataFrame, ranges: Iterable[_KeyRange]
) -> list[_KeyRange]:
    """Split each range on the most significant bits in which its keys differ."""
    prefixes = defaultdict(list)
    for low, high, _ in ranges:
        suffix_bits = (low ^ high).bit_length()
        prefixes[suffix_bits].append(low >> suffix_bits)
    bucket_exprs = [
        F.when(
            F.shiftright("key", bits).isin(values),
            _key_prefix(max(0, bits - _SPLIT_BITS)),
        )
        for bits, values in prefixes.items()
    ]
    return _aggregate_key_ranges(groups, F.coalesce(*bucket_exprs))


def _shard_of(key: Column, bounds: Sequence[int], first_shard: int = 0) -> Column:
    """Build a nested CASE expression that finds the shard for ``key`` by binary search."""
    if not bounds:
        return F.lit(first_shard)
    middle = len(bounds) // 2
    upper_branch = _shard_of(key, bounds[middle + 1 :], first_shard + middle + 1)
    return F.when(
        key < bounds[middle], _shard_of(key, bounds[:middle], first_shard)
    ).otherwise(upper_branch)


def assign_shards(
    docs: DataFrame, scratch: Scratch, n_shards: int = 8, group: Column | None = None
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` and a gapless per-shard ``slot``.

    ``group`` is an integer key that identifies and orders the groups; null is treated as 0. It
    defaults to a hash of the text, so identical texts and duplicate rows share a shard, as do all
    null texts, whose size is 1. Slots follow a deterministic pseudo-random order in which duplicate
    rows are adjacent. With few groups, trailing shards may be empty. Empty input returns no rows.
    """
    key_col = temp_column_name("key")
    order_col = temp_column_name("order")
    group = F.xxhash64("text") if group is None else F.zeroifnull(group.cast("long"))
    size = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    df = docs.withColumns({"size": size, key_col: group}).withColumn(
        order_col, F.xxhash64("doc_id", key_col)
    )
    metadata = scratch.keep(df.select(key_col, "size", order_col))
    shard = _shard_of(
        F.col(key_col),
        shard_bounds(metadata.withColumnRenamed(key_col, "key"), n_shards),
    )
    df = df.withColumn("shard", shard)
    metadata = metadata.withColumn("shard", shard)
    return with_position(df, "slot", "shard", n_shards, order_col, metadata).drop(
        key_col, order_col
    )


def write_shards(sharded: DataFrame, path: str, rows_per_task: int = 100_000) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, each file sorted by slot."""
    slot_bucket = F.expr(f"slot DIV {rows_per_task}")
    sorted_df = sharded.repartition("shard", slot_bucket).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
