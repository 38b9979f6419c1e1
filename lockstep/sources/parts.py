"""An append-only table of labelled Parquet parts, each committed atomically."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lockstep.files import Folder
from lockstep.operators.frames import create_small_dataframe
from lockstep.sources.buckets import BucketSpec

_SUCCESS_MARKER = "_SUCCESS"


class AppendOnlyTable:
    """A table of immutable parts. A retried step reuses its label, so writes are idempotent.

    Each attempt writes to its own folder, ``<label>.<attempt>``, and becomes visible only once
    Spark writes the success marker. Nothing is overwritten, renamed or deleted, so this is also
    safe on object stores. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def finished(self, label: str = "*") -> dict[str, str]:
        """Return the paths of committed parts matching ``label``, keyed and sorted by label."""
        markers = self.folder.glob(f"{label}.*/{_SUCCESS_MARKER}")
        paths = [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
        return {path.rpartition("/")[2].rpartition(".")[0]: path for path in paths}

    def attempts(self) -> list[tuple[str, str]]:
        """List each attempt's label and path by descending label, without checking its contents."""
        root = self.folder.uri
        names = reversed(self.folder.names())
        visible_names = (name for name in names if not name.startswith(("_", ".")))
        return [(name.rpartition(".")[0], f"{root}/{name}") for name in visible_names]

    def is_complete(self, path: str) -> bool:
        """Return whether the write attempt at ``path`` has a success marker."""
        return (Folder(self.folder.spark, path) / _SUCCESS_MARKER).exists()

    def next_label(self) -> str:
        """Return the next sequential label. All existing labels must be numeric."""
        return f"{max((int(label) for label, _ in self.attempts()), default=0) + 1:06d}"

    def add(
        self,
        label: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> str:
        """Write a part and return its path. If several parts share a label, only one is read."""
        path = (self.folder / f"{label}.{uuid.uuid4().hex[:12]}").uri
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if buckets:
            buckets.write(writer, path)
        else:
            writer.parquet(path, partitionBy=list(partition_by) or None)
        return path

    def read(self, schema: StructType | str, label: str = "*") -> DataFrame:
        """Read the committed parts matching ``label``. Partition columns are not read."""
        paths = self.finished(label).values()
        if not paths:
            return create_small_dataframe(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
