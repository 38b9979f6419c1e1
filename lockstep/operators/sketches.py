"""Approximate checks that are cheap enough to run between reconciliations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY
from lockstep.functions.times import MILLISECOND, epoch_millis, floor_time
from lockstep.operators.records import changed_between
from lockstep.operators.skew import coalesce_for_sketch, most_frequent
from lockstep.operators.tombstones import active_rows

# 2^17 registers give a standard error of 0.3%.
_HLL_PRECISION = 17


def _union_ids(listing: DataFrame, table: DataFrame) -> DataFrame:
    """Union the source ids with the table's active ids, flagging source rows as ``listed``."""
    source_ids = listing.selectExpr(KEY, "true AS listed")
    return source_ids.union(active_rows(table).selectExpr(KEY, "false AS listed"))


def approx_id_counts(listing: DataFrame, table: DataFrame) -> DataFrame:
    """Return one row of HyperLogLog distinct counts for source ids, active ids and their union.

    ``either_ids - active_ids`` estimates the ids missing from the table, and
    ``either_ids - source_ids`` those missing from the source. Only the fixed-size sketches are
    shuffled.
    """
    sketch = f"hll_sketch_agg(xxhash64({KEY}), {_HLL_PRECISION})"
    sketches = coalesce_for_sketch(_union_ids(listing, table)).selectExpr(
        f"{sketch} FILTER (WHERE listed) AS source",
        f"{sketch} FILTER (WHERE NOT listed) AS active",
    )
    return sketches.selectExpr(
        "hll_sketch_estimate(source) AS source_ids",
        "hll_sketch_estimate(active) AS active_ids",
        "hll_sketch_estimate(hll_union(source, active)) AS either_ids",
    )


def approx_lag_percentiles(
    changes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate delivery lag percentiles in milliseconds, with a rank error of at most 0.01%."""
    truncated = {
        name: floor_time(name, MILLISECOND) for name in ("received_at", "modified_at")
    }
    lag = epoch_millis("received_at") - epoch_millis("modified_at")
    summary = (
        coalesce_for_sketch(changed_between(changes))
        .withColumns(truncated)
        .agg(
            F.count("*").alias("n_records"),
            F.percentile_approx(lag, [p / 100 for p in percentiles]).alias("lag_ms"),
        )
        .withColumn("percent", F.lit(list(percentiles)))
    )
    exploded = summary.select("n_records", F.inline(F.arrays_zip("percent", "lag_ms")))
    return exploded.select("percent", "n_records", "lag_ms")


def approx_hot_records(feed: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find the ids that account for at least ``min_fraction`` of the feed.

    The result may include ids slightly below the threshold. The sketch resolves fractions down to
    about 0.001.
    """
    cutoff = 0.75 * min_fraction
    summary = coalesce_for_sketch(feed).agg(
        F.count("*").alias("feed_records"),
        most_frequent(F.col(KEY), int(1 / cutoff) + 1).alias("top"),
    )
    top_ids = summary.selectExpr(f"inline(top) AS ({KEY}, n_records)", "feed_records")
    return top_ids.where(F.col("n_records") >= F.col("feed_records") * cutoff)
