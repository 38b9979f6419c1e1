"""Frame helpers for the corpus operators, all made of built-in functions."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.operators.skew import lookup_join
from lockstep.scratch import Scratch, observe_metrics

MAX_BROADCAST_BYTES = 32 << 20
_SAMPLE_BUCKETS = 1 << 14
_HASH_RANGE = 1 << 52


def nest_row(rows: DataFrame) -> DataFrame:
    """Put each row into the struct ``row``, where no working column can clash with its fields."""
    return rows.select(F.struct("*").alias("row"))


def unnest_row(rows: DataFrame, *results: str) -> DataFrame:
    """The fields of ``row``, then the ``results`` columns, which replace fields of their names."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *results)


def temp_column_name(purpose: str) -> str:
    """A name for a working column that no input has."""
    return f"{purpose}_{uuid.uuid4().int}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if a lambda uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LookupTable:
    """A stored table whose size was measured, so that joins to it can be planned safely."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def keep(cls, rows: DataFrame, scratch: Scratch) -> LookupTable:
        """Store ``rows``, measuring them as JSON, which unlike the files is not compressed."""
        rows, tally = observe_metrics(
            rows, n_bytes="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        )
        return cls(scratch.keep(rows), tally.get["n_bytes"])

    def join_to(self, rows: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
        """Join by broadcast up to ``MAX_BROADCAST_BYTES``, and beyond it by a salted shuffle."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), on, how)
        return lookup_join(rows, self.rows, on, how)


def hash_sample(docs: DataFrame, share: Column, limit: int) -> DataFrame:
    """A repeatable sample of about that ``share`` of the documents, and ``limit`` at most."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    return docs.where(draw < share).orderBy(draw / share).limit(limit)


def with_position(
    rows: DataFrame,
    name: str,
    group: str,
    n_groups: int,
    order: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each of a few large groups from 0, by the 64-bit hash in ``order``.

    The hash's leading bits cut a group into lanes that are numbered apart, so no task holds a whole
    group. The lanes' offsets are broadcast: 16,384 rows, or two per group if that is more. They are
    counted on ``census``, a cheaper frame with the same ``group`` and ``order``, if there is one.
    """
    lane = temp_column_name("lane")
    before = temp_column_name("before")
    bits = max(1, (_SAMPLE_BUCKETS // n_groups).bit_length() - 1)
    lane_of_row = F.shiftright(order, 64 - bits).alias(lane)
    earlier = (
        Window.partitionBy(group)
        .orderBy(lane)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        (rows if census is None else census)
        .groupBy(group, lane_of_row)
        .count()
        .select(group, lane, F.zeroifnull(F.sum("count").over(earlier)).alias(before))
    )
    in_lane = F.row_number().over(Window.partitionBy(group, lane).orderBy(order))
    return (
        rows.withColumn(lane, lane_of_row)
        .withColumn(name, in_lane)
        .join(F.broadcast(offsets), [group, lane])
        .withColumn(name, F.col(before) + F.col(name) - 1)
        .drop(lane, before)
    )
