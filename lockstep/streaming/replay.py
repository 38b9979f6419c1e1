"""Replay a stored table as a stream, to run a streaming job over historical data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockstep.functions.times import EPOCH, timestamp_lit
from lockstep.scratch import is_local_mode
from lockstep.streaming.sinks import catch_up

NUM_MICRO_BATCHES = 3


class Replay:
    """Splits a table's unmodified rows by ``arrival`` time into micro-batches for ``stream``."""

    def __init__(
        self, rows: DataFrame, arrival: str, instalments: int = NUM_MICRO_BATCHES
    ) -> None:
        ts = F.col(arrival)
        quantiles = [i / instalments for i in range(instalments)]
        self.n_rows, starts = rows.select(
            F.count("*"), F.percentile_approx(ts, quantiles)
        ).first()
        bounds = [
            timestamp_lit(start) for start in (starts or [EPOCH] * instalments)[1:]
        ]
        start_filters = [
            F.lit(True),
            *(ts.isNotNull() & (ts >= bound) for bound in bounds),
            F.lit(False),
        ]
        self.instalments = [
            rows.where(cond & ~next_cond) for cond, next_cond in pairwise(start_filters)
        ]

        self._inbox = is_local_mode(rows.sparkSession, "inbox")
        self._inbox.create()
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self._inbox.path
        )

    def deliver(self, batch_index: int) -> None:
        """Append one micro-batch to the source directory of ``stream``."""
        self.instalments[batch_index].write.parquet(self._inbox.path, mode="append")


def run_replay(writer: DataStreamWriter, *replays: Replay) -> None:
    """Replay the micro-batches in order, restarting the query from its checkpoint for each one."""
    for batch_index in range(len(replays[0].instalments)):
        for replay in replays:
            replay.deliver(batch_index)
        catch_up(writer)
