"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Most lookups here are aggregates, which AQE skips, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.operators.frames import shuffle_partitions
from lockstep.scratch import Scratch, observe_metrics

MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 2_000
SKETCH_SIZE = 10_000


def most_frequent(value: Column, k: int) -> Column:
    """Aggregate the approximate top ``k`` values into an array of ``(item, count)``.

    Uses a fixed-size sketch. The count error is less than 0.03% of the total row count.
    """
    sketch_size = max(SKETCH_SIZE, k)
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(sketch_size))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count at the cluster's configured parallelism, without a shuffle.

    A single task merges the partial sketches, so their number must not grow with the input.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, shuffle_partitions(df)))


def _hot_threshold(df: DataFrame, total_rows: int) -> int:
    """Return the hot key threshold: half an average shuffle partition, minimum ``MIN_HOT_ROWS``."""
    return max(MIN_HOT_ROWS, total_rows // (2 * shuffle_partitions(df)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot key values, which may include the null key.

    These only affect partitioning. An incorrect or missing hash never changes a result.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, *key_cols: Column | str) -> HotKeys:
        """Detect hot keys with a single-pass sketch, without shuffling the input rows."""
        hashes = coalesce_for_sketch(df.select(F.xxhash64(*key_cols).alias("hash")))
        total, top_k = hashes.agg(
            F.count("*"), most_frequent(F.col("hash"), MAX_HOT_KEYS)
        ).first()
        threshold = _hot_threshold(df, total)
        return cls(
            tuple(sorted(key_hash for key_hash, count in top_k if count >= threshold))
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, *key_cols: Column | str) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*key_cols).isin(*self.hashes)


# Skips hot key detection for tables known to have one row per key.
NO_HOT_KEYS = HotKeys()


def materialize_with_hot_keys(
    df: DataFrame, key: str, total_rows: int, scratch: Scratch, condition: str = "true"
) -> tuple[DataFrame, HotKeys]:
    """Materialize the rows matching ``condition`` and collect hot keys during the same write.

    ``df`` must be aggregated by ``key``, with each key's row count in a ``size`` column.
    ``total_rows`` is the row count before aggregation.
    """
    is_hot = f"size >= {_hot_threshold(df, total_rows)}"
    df, metrics = observe_metrics(
        df, hot=f"collect_list(IF({is_hot}, xxhash64(`{key}`), NULL))"
    )
    materialized = scratch.keep(df.where(condition).drop("size"))
    return materialized, HotKeys(tuple(sorted(metrics.get["hot"])))


def row_salt(df: DataFrame, n_salts: int) -> Column:
    """Return an evenly distributed salt in ``[0, n_salts)`` that is stable across task retries.

    The partition id is included in the hash so that exact duplicates are also distributed.
    """
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.lit(n_salts))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, salting hot keys.

    Rows with a hot key are distributed across all partitions, and their lookup rows are replicated
    for each salt. If ``hot`` is not provided, detecting hot keys costs an extra scan of the join
    keys in ``df``.
    """
    on = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = HotKeys.find(df, *on)
    if hot:
        n_salts = shuffle_partitions(df)
        is_hot = hot.include(*on)
        max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
        df = df.withColumn("_salt", F.when(is_hot, row_salt(df, n_salts)).otherwise(0))
        lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
        on.append("_salt")
    joined = df.join(lookup, on, how)
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns])).drop("_salt")
