"""A file-based warehouse of entity tables and their sync state."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lockstep.entities import KEY, Entity
from lockstep.files import Folder
from lockstep.operators.state import STATE_SCHEMA
from lockstep.sources.parts import AppendOnlyTable
from lockstep.sources.table import Table

STATE_TABLE = "sync_state"


class Warehouse:
    """The tables under ``root``, which store all state that persists between job runs.

    ``seeds`` maps table names to existing Parquet tables to use as initial data. They are not
    copied: each is read in place until a job first writes that table.

    Use ``bucketed`` when batches are too large to broadcast; see ``Table``. It can be enabled or
    disabled at any time, and takes effect with each table's next snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, str] | None = None,
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.seeds = dict(seeds or {})
        self.bucketed = bucketed
        self._tables: dict[tuple[str, ...], Table] = {}
        self._in_run = False

    def table(self, name: str, key: tuple[str, ...] = (KEY,)) -> Table:
        """Return the named table, which may not exist yet."""
        if (name, *key) not in self._tables:
            seed = self.seeds.get(name)
            bucketed = self.bucketed and name != STATE_TABLE
            self._tables[name, *key] = Table(self.folder / name, key, seed, bucketed)
            self._tables[name, *key].remember_layout(self._in_run)
        return self._tables[name, *key]

    @contextmanager
    def one_run(self) -> Iterator[None]:
        """Cache layouts so each table is listed at most once. Assumes no concurrent writers."""
        was_in_run = self._in_run
        self._set_in_run(True)
        try:
            yield
        finally:
            self._set_in_run(was_in_run)

    def _set_in_run(self, in_run: bool) -> None:
        if in_run != self._in_run:
            self._in_run = in_run
            for table in self._tables.values():
                table.remember_layout(in_run)

    @property
    def state(self) -> Table:
        """The sync state table."""
        return self.table(STATE_TABLE, key=("object_type",))

    def parts(self, name: str) -> AppendOnlyTable:
        """Return the named append-only table, such as an archive or quarantine table."""
        return AppendOnlyTable(self.folder / name)

    def prepare(self, *entities: Entity) -> None:
        """Create the entity and state tables if they do not exist, and add any missing columns."""
        for entity in entities:
            self.table(entity.name).ensure(entity.schema.fields)
        self.state.ensure(STATE_SCHEMA.fields)
