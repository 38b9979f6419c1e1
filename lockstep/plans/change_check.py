"""Change detection: a lightweight check of the change feeds to decide whether a sync is needed."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lockstep.entities import KEY
from lockstep.files import Folder
from lockstep.functions.times import MILLISECOND, as_utc
from lockstep.operators.state import Mode, read_watermarks
from lockstep.plans.run import DEFAULT_OPTIONS, SyncOptions, SyncReport
from lockstep.plans.sync import save_state, start_run, write_table
from lockstep.sources.inputs import Source
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_READ_ERRORS = (FileNotFoundError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class ChangeCheckResult:
    """The number of changed ids for each object type since its watermark.

    A type that cannot be counted, e.g. before its initial load, is listed in ``unknown`` and
    reports a count of 1, so a sync runs as a precaution.
    """

    checked_at: datetime
    changed: dict[str, int]
    unknown: frozenset[str] = frozenset()

    def needs_sync(self, min_changes: int = 1) -> bool:
        """Return whether any type is unknown or has at least ``min_changes`` changed ids."""
        return bool(self.unknown) or any(
            n_changed >= min_changes for n_changed in self.changed.values()
        )

    def summary(self) -> dict[str, Any]:
        """Return the result as a flat dictionary."""
        counts = {
            f"{name}_changed": n_changed for name, n_changed in self.changed.items()
        }
        return {
            "has_changes": self.needs_sync(),
            **counts,
            "checked_at": self.checked_at,
        }

    def to_json(self) -> str:
        """Serialize the summary to JSON."""
        return json.dumps(self.summary(), default=datetime.isoformat)

    def publish(self, folder: Folder) -> str:
        """Write the summary to a new file and return its path. Names sort by time, then attempt."""
        stem = f"change_check-{self.checked_at:%Y%m%dT%H%M%S%f}"
        candidates = (f"{stem}-{attempt:03d}.json" for attempt in count(1))
        filename = next(name for name in candidates if not (folder / name).exists())
        return folder.write_text(filename, self.to_json() + "\n")


def check_changes(
    warehouse: Warehouse,
    sources: Sequence[Source],
    checked_at: datetime,
    inclusive: bool = True,
) -> ChangeCheckResult:
    """Count changed ids for each source independently. No entity table is read or written.

    Deletions are not detected. Records at the watermark are counted because a sync would refetch
    them. If ``inclusive`` is false, counting starts one millisecond after the watermark.
    """
    object_types = [source.entity.name for source in sources]
    try:
        watermarks = read_watermarks(warehouse.state.read(), object_types)
    except _READ_ERRORS as error:
        log.warning("assuming changes, because the state is unreadable: %s", error)
        watermarks = {}
    offset = timedelta(0) if inclusive else MILLISECOND
    known_counts = {}
    for name, source in zip(object_types, sources):
        try:
            if watermark := watermarks.get(name):
                known_counts[name] = (
                    source.changed_between(watermark + offset)
                    .select(KEY)
                    .distinct()
                    .count()
                )
        except _READ_ERRORS as error:
            log.warning(
                "assuming changes, because the feed of %s is unreadable: %s",
                name,
                error,
            )
    change_counts = {name: known_counts.get(name, 1) for name in object_types}
    return ChangeCheckResult(
        as_utc(checked_at),
        change_counts,
        frozenset(object_types).difference(known_counts),
    )


def sync_if_changed(
    warehouse: Warehouse,
    sources: Sequence[Source],
    run_at: datetime,
    min_changes: int = 1,
    mode: Mode | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
) -> tuple[ChangeCheckResult, list[SyncReport]]:
    """Sync all sources if the change check shows a sync is needed; otherwise write nothing.

    Returns the check result and the list of run reports, which is empty if the sync was skipped.
    As in ``sync_all``, the first validation failure skips the remaining sources.
    """
    reports: list[SyncReport] = []
    with warehouse.one_run():
        check = check_changes(warehouse, sources, run_at)
        if not check.needs_sync(min_changes):
            log.info("no sync needed: %s", check.to_json())
            return check, reports
        for source in sources:
            run = start_run(warehouse, source, run_at, mode, options)
            reports.append(write_table(warehouse, run))
            if reports[-1].status != "ok":
                break
        save_state(warehouse, *reports)
    for report in reports:
        report.raise_on_mismatch()
    return check, reports
