"""Input datasets from the source system and the folder layout used to store them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lockstep.entities import KEY, Entity
from lockstep.errors import UnknownFeed
from lockstep.files import Folder
from lockstep.operators.records import changed_between, flatten
from lockstep.operators.state import STATE_SCHEMA
from lockstep.sources.feed_log import FeedLog
from lockstep.sources.responses import RESPONSE_SCHEMA
from lockstep.sources.warehouse import STATE_TABLE

LISTING_SCHEMA = "seq bigint, id string, properties map<string,string>"
FEED_SCHEMA = f"{LISTING_SCHEMA}, received_at timestamp_ntz"


@dataclass(frozen=True)
class Source:
    """Source records for one entity. Each record's ``seq`` gives its arrival order.

    Attributes:
        entity: The entity that the records belong to.
        feed: Changed records, either with a ``properties`` map or already flattened. It never
            includes deletions and is not read by an initial load. May be a callable, such as
            ``FeedLog.read``, that takes a timestamp or None and may skip earlier versions.
        listing: All live records, with a ``properties`` map. A missing id has been deleted.
            Not read by incremental runs.
    """

    entity: Entity
    feed: DataFrame | Callable[[datetime | None], DataFrame] | None = None
    listing: DataFrame | None = None

    @property
    def changes(self) -> DataFrame:
        """The full change feed, flattened."""
        return self._flat_feed(None)

    def changed_between(
        self, since: datetime | None, until: datetime | None = None
    ) -> DataFrame:
        """Return the flattened changes with a version between ``since`` and ``until``."""
        return changed_between(self._flat_feed(since), since, until)

    def _flat_feed(self, since: datetime | None) -> DataFrame:
        if self.feed is None:
            raise FileNotFoundError(
                f"this job needs a change feed of {self.entity.name}"
            )
        feed = self.feed if isinstance(self.feed, DataFrame) else self.feed(since)
        if {"seq", KEY, "properties"} <= set(feed.columns):
            return flatten(feed, self.entity)
        if {"seq", KEY, "modified_at", "version_text", *self.entity.payload} <= set(
            feed.columns
        ):
            return feed
        raise UnknownFeed(self.entity.name, feed.columns)

    @property
    def live_records(self) -> DataFrame:
        """The full listing. Raises ``ValueError`` if none was provided."""
        if self.listing is None:
            raise ValueError(f"this job needs a complete listing of {self.entity.name}")
        return self.listing


class DataFolder:
    """A folder with one ``<name>.parquet`` file or directory per input table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (self._folder / f"{name}.parquet").path

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return Folder(self.spark, self.path(name)).exists()

    def paths(self, *names: str) -> dict[str, str]:
        """Map table names to their paths, skipping tables that do not exist."""
        return {name: self.path(name) for name in names if self.has(name)}

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the named table, optionally with an explicit schema."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def feed_log(self, entity: Entity) -> FeedLog:
        """Return the log at the entity's feed path. The log may not exist yet."""
        return FeedLog(Folder(self.spark, self.path(f"{entity.singular}_feed")), entity)

    def _stored_feed(self, entity: Entity, since: datetime | None = None) -> DataFrame:
        feed_log = self.feed_log(entity)
        return (
            feed_log.read(since)
            if feed_log.exists()
            else self.read(f"{entity.singular}_feed")
        )

    def feed(self, entity: Entity) -> DataFrame:
        """Read the change feed from raw files or a log. ``seq`` gives the delivery order."""
        df = self._stored_feed(entity)
        required_columns = ["seq", KEY, "properties", "received_at"]
        if not set(required_columns) <= set(df.columns):
            raise UnknownFeed(entity.name, df.columns)
        return df.select(*required_columns)

    def feed_stream(self, entity: Entity) -> DataFrame:
        """Read the raw feed files as a stream."""
        if self.feed_log(entity).exists():
            raise ValueError(
                f"the feed of {entity.name} is a log; stream the raw files instead"
            )
        # Use a glob pattern so that the path can be either a directory or a single file.
        pattern = (self._folder / f"{{{entity.singular}_feed.parquet}}").path
        return self.spark.readStream.schema(self.feed(entity).schema).parquet(pattern)

    def changes(self, entity: Entity) -> DataFrame:
        """Read and flatten the change feed."""
        return Source(entity, self._stored_feed(entity)).changes

    def listing(self, entity: Entity) -> DataFrame:
        """Read all live records."""
        return self.read(f"{entity.singular}_listing", LISTING_SCHEMA)

    def source(self, entity: Entity) -> Source:
        """Build a ``Source`` from the entity's feed and listing, either of which may be missing."""
        return Source(
            entity,
            (
                partial(self._stored_feed, entity)
                if self.has(f"{entity.singular}_feed")
                else None
            ),
            self.listing(entity) if self.has(f"{entity.singular}_listing") else None,
        )

    def responses(self) -> DataFrame:
        """Read the raw API responses, one per request attempt."""
        return self.read("api_pages", RESPONSE_SCHEMA)

    def drafts(self, entity: Entity) -> DataFrame:
        """Read the rows pending creation in the source. ``row_no`` gives their order."""
        payload_ddl = ", ".join(f"`{name}` string" for name in entity.payload)
        return self.read(f"{entity.singular}_drafts", f"row_no bigint, {payload_ddl}")

    def table(self, entity: Entity) -> DataFrame:
        """Read the snapshot of a warehouse table taken when the folder was created."""
        return self.read(entity.name, entity.schema)

    def state(self) -> DataFrame:
        """Read the sync state for the folder's table snapshots."""
        return self.read(STATE_TABLE, STATE_SCHEMA)
