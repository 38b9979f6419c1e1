"""File ingestion and retention for the feed logs that syncs read instead of the raw feeds."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from lockstep.functions.times import truncate_to_millis
from lockstep.operators.state import read_watermarks
from lockstep.sources.feed_log import FeedLog
from lockstep.sources.inputs import DataFolder

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


def land_new_files(data: DataFolder, feed_log: FeedLog) -> None:
    """Ingest feed files added since the last call. The checkpoint tracks processed files."""
    writer = data.feed_stream(feed_log.entity).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(lambda batch_df, _: feed_log.land(batch_df))
    writer.start(
        checkpointLocation=(feed_log.folder / "_files_seen").path
    ).awaitTermination()


@dataclass(frozen=True)
class CompactionReport:
    """Record counts of a feed log before and after compaction."""

    object_type: str
    records_before: int
    records_after: int


def compact_log(
    feed_log: FeedLog, state: DataFrame, retention: timedelta = RETENTION
) -> CompactionReport:
    """Remove superseded versions older than the watermark minus ``retention``.

    Syncs with a lookback of at most ``retention`` never reread them, and every id keeps its latest
    version. Nothing is removed if there is no watermark.
    """
    name = feed_log.entity.name
    records_before = feed_log.read().count()
    if watermark := read_watermarks(state, [name])[name]:
        feed_log.compact(truncate_to_millis(watermark) - retention)
    report = CompactionReport(name, records_before, feed_log.read().count())
    log.info("%s", report)
    return report
