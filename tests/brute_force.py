"""Naive pure-Python reference implementation of the sync, used to verify sequences of runs."""

import re
from datetime import datetime
from itertools import groupby
from operator import itemgetter

from lockstep.functions.times import EPOCH, MILLISECOND, as_utc, truncate_to_millis
from tests.folders import read_table


def parse(text):
    try:
        if re.fullmatch("[0-9]+", text):
            return EPOCH + int(text) * MILLISECOND
        return as_utc(datetime.fromisoformat(text))
    except (TypeError, ValueError, OverflowError):
        return None


def group_by_id(rows):
    sorted_rows = sorted(rows, key=itemgetter("id"))
    return {key: list(group) for key, group in groupby(sorted_rows, itemgetter("id"))}


def max_non_null(values):
    return max((value for value in values if value is not None), default=None)


class BruteForceSync:
    """In-memory model of one entity's table and sync state, initialized from a data directory."""

    def __init__(self, data_dir, entity):
        self.entity = entity
        self.feed = self._records(data_dir, "feed")
        self.listing = self._records(data_dir, "listing")
        self.rows = read_table(data_dir, entity.name)
        states = {row["object_type"]: row for row in read_table(data_dir, "sync_state")}
        initial_state = {
            "watermark": None,
            "source_count": None,
            "target_count": None,
            "skipped_runs": 0,
        }
        self.state = states.get(entity.name, initial_state)

    def _records(self, data_dir, source):
        records = sorted(
            read_table(data_dir, f"{self.entity.singular}_{source}"),
            key=itemgetter("seq"),
        )
        for record in records:
            record["text"] = (
                record["properties"].get(self.entity.version_property) or ""
            )
            record["time"] = parse(record["text"])
        return records

    def pending(self, until=datetime.max):
        since = truncate_to_millis(self.state["watermark"] or datetime.min)
        return [
            r
            for r in self.feed
            if r["time"] and since <= truncate_to_millis(r["time"]) <= until
        ]

    def mode(self, frequency):
        state = self.state
        if not state["watermark"]:
            return "initial"
        if (
            state["source_count"] is None
            or state["source_count"] != state["target_count"]
        ):
            return "reconcile"
        return (
            "incremental" if (state["skipped_runs"] or 0) < frequency else "reconcile"
        )

    def _winners(self, records, now):
        def build_latest_row(group):
            latest = (
                max(group, key=itemgetter("text")) if group[0]["text"] else group[0]
            )
            payload = {
                name: latest["properties"].get(name) for name in self.entity.payload
            }
            created_at = parse(latest["properties"].get("createdate"))
            return dict(
                payload,
                created_at=created_at,
                modified_at=latest["time"],
                synced_at=now,
            )

        return {
            key: build_latest_row(group) for key, group in group_by_id(records).items()
        }

    def run(self, now, mode, batch=None):
        """Run one sync and return its status."""
        if batch is None:
            batch = self.listing if mode == "initial" else self.pending(now)
        updates = self._winners(batch, now)
        target = group_by_id(self.rows)
        fetched = list(updates.values())

        def make_default_rows(key):
            return [{"id": key, "is_deleted": False, "deleted_at": None}]

        for key, update in updates.items():
            target[key] = [
                row | update for row in target.get(key, make_default_rows(key))
            ]

        source = self._winners(self.listing, now)
        if mode == "reconcile":
            active_ids = {
                key
                for key, rows in target.items()
                if not all(r["is_deleted"] for r in rows)
            }
            for key in source.keys() - active_ids:
                fetched.append(source[key])
                target.setdefault(key, [make_default_rows(key)[0] | source[key]])
            for key in active_ids - source.keys():
                target[key] = [
                    row | {"is_deleted": True, "deleted_at": now} for row in target[key]
                ]

        self.rows = [
            {
                name: max_non_null(row[name] for row in rows)
                for name in self.entity.columns
            }
            for rows in target.values()
        ]
        state = self.state
        state["watermark"] = (
            max_non_null(row["modified_at"] for row in fetched) or state["watermark"]
        )
        state["records_synced"] = len(fetched)
        if mode == "incremental":
            state["skipped_runs"] = (state["skipped_runs"] or 0) + 1
            return "ok"
        if mode == "reconcile":
            state["skipped_runs"] = 0
        state["source_count"] = len(source)
        state["target_count"] = sum(not row["is_deleted"] for row in self.rows)
        return "ok" if state["source_count"] == state["target_count"] else "mismatch"
