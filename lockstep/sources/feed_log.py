"""A persistent change feed log that lets a run read only the records past its watermark.

A raw feed stores versions inside a map column, so every run must parse its full history. The log
stores the records unchanged plus a parsed version column, with one part per ingestion, partitioned
by day. Each part's name encodes its maximum version, so older parts are pruned without listing them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY, Entity
from lockstep.files import Folder
from lockstep.functions.times import EPOCH, MILLISECOND, timestamp_lit, parse_time
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.records import LOG_DAY, property_value
from lockstep.operators.versions import FEED_ORDER, version_sort_key
from lockstep.sources.parts import AppendOnlyTable

_RECORD_COLUMNS = ("seq", KEY, "properties", "received_at")
_SCHEMA = (
    "seq bigint, id string, properties map<string,string>, received_at timestamp_ntz,"
    f" modified_at timestamp_ntz, {LOG_DAY} date"
)
# Parts use Hive-style partition names so that Spark can read any number of them in one scan.
_PREFIX = "landing="
_NEW, _ALL = "new", "all"


class _PartLabel(NamedTuple):
    """A part's number, kind (incremental or compacted), and upper bounds on ``seq`` and version."""

    number: int
    kind: str
    last_seq: int
    newest_milli: int

    @classmethod
    def parse(cls, text: str) -> _PartLabel:
        number, kind, last_seq, max_version_ms = text.removeprefix(_PREFIX).split("_")
        return cls(int(number), kind, int(last_seq), int(max_version_ms))

    def __str__(self) -> str:
        return f"{_PREFIX}{self.number:010d}_{self.kind}_{self.last_seq}_{self.newest_milli}"


def _to_epoch_millis(timestamp: datetime | None) -> int:
    return ((timestamp or datetime.min) - EPOCH) // MILLISECOND


class FeedLog:
    """A single-writer log of one entity's feed in ``folder``, deduplicated by ``seq``."""

    def __init__(self, folder: Folder, entity: Entity) -> None:
        self.folder = folder
        self.entity = entity
        self._parts = AppendOnlyTable(folder)

    def exists(self) -> bool:
        """Return whether the folder contains any log parts."""
        return any(name.startswith(_PREFIX) for name in self.folder.names())

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the log. If ``since`` is set, skip parts with no version at or after it."""
        return self._read(self._current(newest_milli=_to_epoch_millis(since)))

    def land(self, records: DataFrame) -> None:
        """Append raw records that are not yet in the log. An interrupted write adds nothing."""
        version = property_value(self.entity.version_property).alias("version_text")
        parsed = records.select("*", version).select(
            *_RECORD_COLUMNS, parse_time("version_text").alias("modified_at")
        )
        min_seq, max_seq, max_version = parsed.selectExpr(
            "min(seq)", "max(seq)", "max(modified_at)"
        ).first()
        if min_seq is None:
            return
        existing = self._read(self._current(last_seq=min_seq)).where(
            F.col("seq").between(min_seq, max_seq)
        )
        new_df = parsed.dropDuplicates(["seq"]).join(
            existing.select("seq"), "seq", "left_anti"
        )
        # Partition late records by arrival date to avoid creating small files.
        day = F.greatest("modified_at", "received_at").cast("date")
        self._add(
            _NEW,
            max_seq,
            _to_epoch_millis(max_version),
            new_df.withColumn(LOG_DAY, day),
        )

    def compact(self, horizon: datetime) -> None:
        """Compact records with a version before ``horizon`` to the latest one per id.

        The log is rewritten as a single part, after which all earlier parts are ``superseded``.
        """
        active_parts = list(self._current())
        if not active_parts:
            return
        records = self._read(active_parts)
        is_old = F.coalesce(F.col("modified_at") < timestamp_lit(horizon), F.lit(False))
        latest = F.max_by(
            F.struct(*records.columns), version_sort_key("modified_at", FEED_ORDER)
        )
        # Compacted records go into at most two daily partitions, however many years they span.
        day = F.greatest(
            "modified_at", timestamp_lit(horizon - timedelta(days=1))
        ).cast("date")
        compacted = (
            records.where(is_old)
            .groupBy(KEY)
            .agg(latest.alias("kept"))
            .select("kept.*")
        )
        self._add(
            _ALL,
            max(label.last_seq for label, _ in active_parts),
            max(label.newest_milli for label, _ in active_parts),
            records.where(~is_old).unionByName(compacted.withColumn(LOG_DAY, day)),
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete parts. The log's owner is responsible for deleting them."""
        active_paths = {path for _, path in self._current()}
        return [
            path for path in self._parts.finished().values() if path not in active_paths
        ]

    def _current(self, **lower_bounds: int) -> Iterator[tuple[_PartLabel, str]]:
        """Yield parts whose labels meet the bounds, from the newest back to the last compaction."""
        for text, path in self._parts.attempts():
            label = _PartLabel.parse(text)
            in_range = all(
                getattr(label, name) >= bound for name, bound in lower_bounds.items()
            )
            if (in_range or label.kind == _ALL) and self._parts.is_complete(path):
                if in_range:
                    yield label, path
                if label.kind == _ALL:
                    return

    def _read(self, parts: Iterable[tuple[_PartLabel, str]]) -> DataFrame:
        spark = self.folder.spark
        paths = [path for _, path in parts]
        if not paths:
            return create_small_dataframe(spark, [], _SCHEMA)
        reader = spark.read.schema(_SCHEMA).option("basePath", self.folder.uri)
        return reader.parquet(*paths).select(*_RECORD_COLUMNS, "modified_at", LOG_DAY)

    def _add(
        self, kind: str, last_seq: int, max_version_ms: int, records: DataFrame
    ) -> None:
        number = (
            next(
                (_PartLabel.parse(text).number for text, _ in self._parts.attempts()), 0
            )
            + 1
        )
        label = _PartLabel(number, kind, last_seq, max_version_ms)
        self._parts.add(
            str(label), records.hint("rebalance", LOG_DAY), partition_by=[LOG_DAY]
        )
