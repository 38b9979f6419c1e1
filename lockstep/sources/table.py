"""A keyed, merge-on-read Parquet table that can be updated while it is being read.

Overwriting a Parquet folder deletes it before the new rows are written. Instead, every write
creates a new numbered part: either a full snapshot or a patch containing only the changed rows.
Reads merge the latest committed snapshot with all subsequent patches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lockstep.entities import KEY
from lockstep.files import Folder
from lockstep.operators.frames import (
    add_missing_columns,
    shuffle_partitions,
    create_small_dataframe,
    union_all,
)
from lockstep.operators.merge import exclude_keys
from lockstep.sources.buckets import BucketSpec
from lockstep.sources.parts import AppendOnlyTable

MAX_PATCHES = 16
# Rewrite the snapshot only once the patches reach this fraction of its size.
REWRITE_SHARE = 0.1

_ROWS = "snapshot"
_UNIQUE_ROWS = "unique_snapshot"
_PATCH = "patch"
_ALL_PATCHES = "all_patches"


@dataclass(frozen=True)
class _TableSnapshot:
    """The base snapshot and patch paths that make up a table at a given version."""

    snapshot: str | None
    unique: bool = False
    buckets: int = 0
    patches: tuple[str, ...] = ()
    version: int = 0

    def after(self, label: str, path: str) -> _TableSnapshot:
        """Return the layout after the given part is committed."""
        version, kind, *buckets = label.split("-")
        if kind in (_PATCH, _ALL_PATCHES):
            prior_patches = self.patches if kind == _PATCH else ()
            return replace(self, patches=(*prior_patches, path), version=int(version))
        return _TableSnapshot(
            path, kind == _UNIQUE_ROWS, *map(int, buckets), version=int(version)
        )


class Table:
    """A versioned warehouse table.

    Columns prefixed with an underscore hold metadata from the job that wrote the rows. They are
    returned only when explicitly requested, and any later write may drop them.

    Args:
        folder: The folder that stores the table's parts.
        key: The key columns that patches upsert on.
        seed: An existing Parquet table that is read until the first snapshot. It is never modified.
        bucketed: Write unique snapshots with one bucket per shuffle partition, so that joins with
            patches or batches of any size do not shuffle the snapshot. Requires a writable catalog.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (KEY,),
        seed: str | None = None,
        bucketed: bool = False,
    ) -> None:
        self.spark = folder.spark
        self.key = tuple(key)
        self._parts = AppendOnlyTable(folder)
        self._seed = seed
        self._bucketed = bucketed
        self._schemas: dict[str, StructType] = {}
        self._remembers = False
        self._remembered: _TableSnapshot | None = None

    def remember_layout(self, enabled: bool) -> None:
        """Enable or disable layout caching. While enabled, other writers' changes are not seen."""
        self._remembers, self._remembered = enabled, None

    @property
    def exists(self) -> bool:
        """Whether the table has a snapshot or seed to read."""
        return self._layout().snapshot is not None

    @property
    def is_unique(self) -> bool:
        """Whether keys are known to be unique, so that jobs can skip checking for duplicates."""
        return self._layout().unique

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._layout().version

    def read(self, metadata_schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        ``metadata_schema`` lists metadata columns to append. They are null where never written.
        """
        layout = self._layout()
        if layout.snapshot is None:
            raise FileNotFoundError(f"no table at {self._parts.folder.path}")
        if isinstance(metadata_schema, str):
            metadata_schema = StructType.fromDDL(metadata_schema)
        schema = StructType([*self._schema(layout.snapshot), *(metadata_schema or ())])
        reader = self.spark.read.schema(schema)
        if layout.buckets:
            snapshot = BucketSpec(self.spark, layout.buckets, self.key).read(
                layout.snapshot, schema
            )
        else:
            snapshot = reader.parquet(layout.snapshot)
        if not layout.patches:
            return snapshot
        patches = [reader.parquet(path) for path in layout.patches]
        unpatched = exclude_keys(snapshot, union_all(patches), self.key)
        return unpatched.unionByName(self._newest_rows(patches))

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition unique rows by key if bucketed, so that ``replace`` needs no shuffle."""
        return (
            rows.repartition(shuffle_partitions(rows), *self.key)
            if self._bucketed
            else rows
        )

    def replace(self, rows: DataFrame, unique: bool = False) -> None:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        if unique and self._bucketed:
            buckets = BucketSpec(self.spark, shuffle_partitions(rows), self.key)
            path = self._add(
                f"{_UNIQUE_ROWS}-{buckets.count}", self.arranged(rows), buckets
            )
        else:
            path = self._add(_UNIQUE_ROWS if unique else _ROWS, rows)
        self._schemas[path] = _get_data_schema(rows.schema)

    def patch(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key, without rewriting the rest of the table.

        Each patch adds read overhead. Once there are ``MAX_PATCHES``, they are compacted into a
        single patch, or into a new snapshot if they are large enough to justify a rewrite.
        """
        self._add(_PATCH, rows)
        layout = self._layout()
        if len(layout.patches) < MAX_PATCHES:
            return
        current = self.read(get_metadata_schema(rows.schema))
        if sum(map(self._size, layout.patches)) >= REWRITE_SHARE * self._size(
            layout.snapshot
        ):
            self.replace(current, layout.unique)
        else:
            reader = self.spark.read.schema(current.schema)
            self._add(
                _ALL_PATCHES, self._newest_rows([*map(reader.parquet, layout.patches)])
            )

    def ensure(self, fields: Sequence[StructField]) -> None:
        """Create the table if it does not exist, or add any missing columns. Idempotent."""
        if not self.exists:
            self.replace(
                create_small_dataframe(self.spark, [], StructType(list(fields))),
                unique=True,
            )
            return
        current = self.read()
        evolved = add_missing_columns(current, fields)
        if evolved.columns != current.columns:
            self.replace(evolved, self.is_unique)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete parts. The table owner is responsible for deleting them."""
        layout = self._layout()
        active_paths = {layout.snapshot, *layout.patches}
        return [
            path for path in self._parts.finished().values() if path not in active_paths
        ]

    def _layout(self) -> _TableSnapshot:
        if not (self._remembers and self._remembered):
            self._remembered = self._find_layout()
        return self._remembered

    def _find_layout(self) -> _TableSnapshot:
        """Resolve the layout by scanning back to the latest snapshot, skipping superseded parts."""
        active_parts: dict[str, str] = {}
        is_compacted = False
        for label, path in self._parts.attempts():
            kind = label.split("-")[1]
            is_snapshot = kind in (_ROWS, _UNIQUE_ROWS)
            if (is_snapshot or not is_compacted) and self._parts.is_complete(path):
                active_parts.setdefault(label, path)
                is_compacted = kind == _ALL_PATCHES
                if is_snapshot:
                    break
        layout = _TableSnapshot(self._seed)
        for label, path in reversed(active_parts.items()):
            layout = layout.after(label, path)
        return layout

    def _add(
        self, kind: str, rows: DataFrame, buckets: BucketSpec | None = None
    ) -> str:
        layout = self._layout()
        label = f"{layout.version + 1:010d}-{kind}"
        path = self._parts.add(label, rows, buckets=buckets)
        self._remembered = layout.after(label, path)
        return path

    def _size(self, path: str) -> int:
        return Folder(self.spark, path).size()

    def _schema(self, path: str) -> StructType:
        if path not in self._schemas:
            self._schemas[path] = _get_data_schema(self.spark.read.parquet(path).schema)
        return self._schemas[path]

    def _newest_rows(self, patches: list[DataFrame]) -> DataFrame:
        """Return each key's row from the latest patch that contains it."""
        if len(patches) == 1:
            return patches[0]
        indexed_patches = (
            df.withColumn("_patch", F.lit(i)) for i, df in enumerate(patches)
        )
        # Aggregate each column separately so that unused columns are pruned before the shuffle.
        value_columns = (name for name in patches[0].columns if name not in self.key)
        latest_exprs = (
            F.expr(f"max_by(`{name}`, _patch) AS `{name}`") for name in value_columns
        )
        return union_all(indexed_patches).groupBy(*self.key).agg(*latest_exprs)


def get_metadata_schema(schema: StructType) -> StructType:
    """Return the schema's metadata columns, which are prefixed with an underscore."""
    return StructType([column for column in schema if column.name.startswith("_")])


def _get_data_schema(schema: StructType) -> StructType:
    return StructType([column for column in schema if not column.name.startswith("_")])
