"""Helpers for test data directories. All names, addresses and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lockstep.entities import CONTACTS, ENTITIES
from lockstep.functions.times import EPOCH, MICROSECOND, MILLISECOND
from lockstep.operators.state import STATE_SCHEMA

RUN_AT = datetime(2025, 7, 1)
WATERMARK = datetime(2025, 6, 24, 9, 41, 7, 250_700)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_RECORD = {"seq": _LONG, "id": _TEXT, "properties": pa.map_(_TEXT, _TEXT)}
SCHEMAS = {
    "sync_state": to_arrow_schema(STATE_SCHEMA),
    "legacy_contacts": to_arrow_schema(CONTACTS.schema[:-2]),
    "api_pages": pa.schema(
        {"page_id": _LONG, "scan_id": _LONG, "object_type": _TEXT, "endpoint": _TEXT}
        | {
            "request_after": _TEXT,
            "http_status": pa.int32(),
            "fetched_at": _TIME,
            "body": _TEXT,
        }
    ),
    "events": pa.schema(
        {
            "event_id": _LONG,
            "ts": _TIME,
            "user_id": _LONG,
            "event_type": _TEXT,
            "props": _TEXT,
        }
    ),
}
for _entity in ENTITIES:
    SCHEMAS |= {
        _entity.name: to_arrow_schema(_entity.schema),
        f"{_entity.singular}_feed": pa.schema(_RECORD | {"received_at": _TIME}),
        f"{_entity.singular}_listing": pa.schema(_RECORD),
        f"{_entity.singular}_drafts": pa.schema(
            {"row_no": _LONG} | dict.fromkeys(_entity.payload, _TEXT)
        ),
    }

_BLANKS = [None, None, "", " "]
_NAMES = ["Ash", "ash ", "Oak, Inc.", "Ωmega", "😀", "￮", 'two\n"lines" \\', "x" * 256]
_DOMAINS = [
    "ash.example",
    " ASH.example ",
    "oak.example",
    "www.oak.example",
    "elm.example",
]
_VALUES = {
    "email": ["nobody", "a@", "a@b@Oak.example"]
    + [f"{name}@{domain}" for name in "abcdef" for domain in _DOMAINS],
    "phone": ["000-000-0000", "123456", "٣٣٣٣٣٣٣", "9" * 51]
    + [f"+999 {number}{sep}000" for number in range(12) for sep in " -"],
    "domain": _DOMAINS,
}
_BAD_TIMES = [
    None,
    "",
    "now",
    "2025-06",
    "2025-02-30",
    " 2025-06-30",
    "2025-06-30\n",
    "9" * 20,
]
_BOUNDARY_TIMES = [
    WATERMARK,
    RUN_AT,
    RUN_AT + timedelta(minutes=15),
    datetime(2025, 6, 26),
]


def write_folder(data_dir, tables):
    """Write every table as Parquet, empty if not in ``tables``, and return the directory path."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir, name):
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


class _TestDataGenerator(random.Random):
    """Generates low-cardinality data so that ties, duplicates and boundary cases are common."""

    def id(self):
        return self.choice(["", "1 ", "01", "é", *map(str, range(60))])

    def time(self):
        if self.random() < 0.3:
            return (
                self.choice(_BOUNDARY_TIMES)
                + self.choice([-701, -1, 0, 999, 1000]) * MICROSECOND
            )
        if self.random() < 0.1:
            # One pre-epoch timestamp, and one in the DST gap of the test session's time zone.
            return self.choice(
                [datetime(1969, 12, 31, 23, 59, 58, 1), datetime(2025, 3, 9, 2, 30)]
            )
        return datetime(2025, 6, 1) + timedelta(hours=self.randrange(724))

    def time_text(self):
        ts = self.time()
        representations = [
            f"{ts.isoformat()}Z",
            ts.isoformat(" "),
            ts.date().isoformat(),
            str((ts - EPOCH) // MILLISECOND),
            f"{(ts - timedelta(hours=3, minutes=30)).isoformat()}-03:30",
        ]
        return self.choice(_BAD_TIMES if self.random() < 0.15 else representations)

    def payload(self, entity):
        values = {name: _VALUES.get(name, _NAMES) for name in entity.payload}
        if self.random() < 0.3:
            return {name: options[0] for name, options in values.items()}
        return {
            name: self.choice(options + _BLANKS) for name, options in values.items()
        }

    def record(self, entity):
        timestamp_fields = ["createdate", "lastmodifieddate", "hs_lastmodifieddate"]
        properties = self.payload(entity) | {
            name: self.time_text() for name in timestamp_fields
        }
        properties["lead_stage"] = self.choice(["new", "won", *_BLANKS])
        sampled_props = {
            name: value for name, value in properties.items() if self.random() < 0.95
        }
        return {
            "id": self.choice([self.id(), self.id(), "7"]),
            "properties": sampled_props,
        }

    def row(self, entity):
        timestamp_fields = ["created_at", "modified_at", "synced_at"]
        old_deleted_at = datetime(2024, 7, 1) - timedelta(
            microseconds=self.randrange(2)
        )
        return {
            "id": self.id(),
            **self.payload(entity),
            **{
                name: self.choice([None, self.time(), self.time()])
                for name in timestamp_fields
            },
            "is_deleted": self.choice([None, False, False, True]),
            "deleted_at": self.choice([None, None, old_deleted_at, self.time()]),
        }

    def page(self):
        entity = self.choice(ENTITIES)
        records = [self.record(entity) for _ in range(self.randrange(5))]
        records += self.sample([{"id": "5"}, {"properties": {}}, {}], self.randrange(2))
        cursor = {"next": {"after": self.choice([None, "", "1", "2"])}}
        fields = {
            "total": self.randrange(9),
            "results": records,
            "paging": cursor,
            "other": [1],
        }
        page = {name: value for name, value in fields.items() if self.random() < 0.85}
        body = json.dumps(
            page, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "<html>",
            body[:-1],
            f"{body} x",
            f"[{body}]",
            body * 2,
        ]
        return {
            "scan_id": self.randrange(25),
            "object_type": self.choice([entity.name] * 9 + ["deals"]),
            "endpoint": self.choice(["search", "search", "batch_read"]),
            "request_after": self.choice([None, None, "", "1", "2"]),
            "http_status": self.choice([200] * 8 + [None, 500]),
            "fetched_at": self.time(),
            "body": self.choice(malformed_bodies) if self.random() < 0.2 else body,
        }

    def event(self):
        near_cutoff = datetime(2024, 1, 30, 12) + timedelta(
            microseconds=self.choice([-900, -1, 0, 5])
        )
        return {
            "event_id": self.randrange(3),
            "ts": self.choice(
                [None, near_cutoff, datetime(2024, 1, 2), datetime(2024, 1, 2)]
            ),
            "user_id": self.choice([None, *range(30)]),
            "event_type": self.choice([None, "click", "view"]),
            "props": self.choice([None, "", "{}"]),
        }

    def numbered(self, id_column, rows):
        row_ids = self.sample(range(-50, 10**4), len(rows))
        return [{id_column: row_id, **row} for row_id, row in zip(row_ids, rows)]


def generate_edge_case_tables(seed, state_overrides=None):
    """Generate small tables with many nulls, ties, duplicates and malformed values.

    ``state_overrides`` maps an entity name to overrides for its state row, or to None to omit it.
    """
    gen = _TestDataGenerator(seed)
    base_state = {
        "watermark": WATERMARK,
        "source_count": 5,
        "target_count": 5,
        "skipped_runs": 4,
    }
    default_overrides = {
        "contacts": {},
        "companies": {"skipped_runs": 10},
        "deals": {"skipped_runs": None},
    }
    tables = {
        "sync_state": [
            {"object_type": name, **base_state, **overrides}
            for name, overrides in (default_overrides | (state_overrides or {})).items()
            if overrides is not None
        ],
        "legacy_contacts": [gen.row(CONTACTS) for _ in range(10)] * 2,
        "api_pages": gen.numbered("page_id", [gen.page() for _ in range(90)]),
        "events": [gen.event() for _ in range(150)],
    }
    for entity in ENTITIES:
        rows = [gen.row(entity) for _ in range(70)]
        feed = [{**gen.record(entity), "received_at": gen.time()} for _ in range(450)]
        listing = [gen.record(entity) for _ in range(130)]
        drafts = [gen.payload(entity) for _ in range(230)]
        tables |= {
            entity.name: rows + rows[:5],
            f"{entity.singular}_feed": gen.numbered("seq", feed),
            f"{entity.singular}_listing": gen.numbered("seq", listing),
            f"{entity.singular}_drafts": gen.numbered("row_no", drafts),
        }
    return tables
