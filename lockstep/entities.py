"""Definitions of the source object types to sync and their warehouse table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id"
KEY_WIDTH = 50
TEXT_WIDTH = 255

# The version property for every object type except contacts.
DEFAULT_VERSION_PROPERTY = "hs_lastmodifieddate"

DELETE_FIELDS = (
    StructField("is_deleted", BooleanType()),
    StructField("deleted_at", TimestampNTZType()),
)
DELETE_COLUMNS = tuple(column.name for column in DELETE_FIELDS)

# Defaults for existing rows when one of these columns is added. Other columns default to null.
COLUMN_DEFAULTS = {"is_deleted": False, "skipped_runs": 0}


@dataclass(frozen=True)
class Entity:
    """An object type in the source system.

    Attributes:
        name: Object type name, also used as the warehouse table name and the state row key.
        singular: Prefix for input table names, as in ``contact_feed``.
        payload: Properties copied to string columns of the same name.
        version_property: Property containing a record's last-modified timestamp.
        created_property: Property containing a record's creation timestamp.
        required: Payload columns included in exports even when blank.
        widths: Declared widths of payload columns that differ from ``TEXT_WIDTH``.
    """

    name: str
    singular: str
    payload: tuple[str, ...]
    version_property: str = DEFAULT_VERSION_PROPERTY
    created_property: str = "createdate"
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict, hash=False)

    @property
    def schema(self) -> StructType:
        """Schema of the warehouse table."""
        string_fields = [
            StructField(name, StringType()) for name in (KEY, *self.payload)
        ]
        timestamp_fields = [
            StructField(name, TimestampNTZType())
            for name in ("created_at", "modified_at", "synced_at")
        ]
        return StructType([*string_fields, *timestamp_fields, *DELETE_FIELDS])

    @property
    def columns(self) -> list[str]:
        """Column names of the warehouse table, in schema order."""
        return self.schema.fieldNames()

    @property
    def properties(self) -> tuple[str, ...]:
        """All source properties read during a sync."""
        return (*self.payload, self.created_property, self.version_property)

    @property
    def text_widths(self) -> dict[str, int]:
        """Declared widths of the key and payload columns, in code points."""
        return {KEY: KEY_WIDTH} | {
            name: self.widths.get(name, TEXT_WIDTH) for name in self.payload
        }


CONTACTS = Entity(
    name="contacts",
    singular="contact",
    payload=("email", "firstname", "lastname", "phone", "jobtitle", "company"),
    version_property="lastmodifieddate",
    required=("email", "firstname", "lastname"),
    widths={"phone": 50},
)

COMPANIES = Entity(
    name="companies",
    singular="company",
    payload=("name", "domain", "industry", "city", "country"),
    required=("name",),
)

ENTITIES = (CONTACTS, COMPANIES)
