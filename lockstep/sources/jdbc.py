"""JDBC access to an external database: distributed bulk reads and writes, and short transactions.

Timestamps are read and written as strings. JDBC timestamps would be shifted by the time zone of
each machine that handles them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from lockstep.errors import SyncError
from lockstep.scratch import is_single_process, is_local_mode

URL_SETTING = "spark.lockstep.jdbc.url"
_JDBC_BATCH_SIZE = "5000"
_UPLOAD_ATTEMPTS = 3


def quoted(name: str) -> str:
    """Quote and escape a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def format_column_list(names: Iterable[str]) -> str:
    """Format a column list so that an ``INSERT`` does not depend on the table's column order."""
    return f"({', '.join(map(quoted, names))})"


def to_sql_literal(value: str | int | bool | datetime | None) -> str:
    """Convert a Python value to a SQL literal."""
    if isinstance(value, datetime):
        return f"CAST({to_sql_literal(value.isoformat(' '))} AS TIMESTAMP)"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value).upper()


def _is_timestamp_ntz(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)


def staged_column_exprs(schema: StructType, table: str) -> dict[str, str]:
    """Map each column of a table created by ``staged`` to a SQL expression of its original type."""

    def column_expr(column: StructField) -> str:
        col_ref = f"{table}.{quoted(column.name)}"
        return (
            f"CAST(CAST({col_ref} AS VARCHAR(32)) AS TIMESTAMP)"
            if _is_timestamp_ntz(column)
            else col_ref
        )

    return {column.name: column_expr(column) for column in schema}


class Transaction:
    """Executes statements on a single open JDBC connection."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows."""
        self._connection.createStatement().executeUpdate(statement)

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows in ``table`` that match the SQL ``condition``."""
        query = f"SELECT COUNT(*) FROM {quoted(table)} WHERE {condition}"
        result = self._connection.createStatement().executeQuery(query)
        result.next()
        return result.getLong(1)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        metadata = self._connection.getMetaData()
        schema = self._connection.getSchema()
        return metadata.getTables(None, schema, name, None).next()

    def columns(self, table: str) -> list[str]:
        """Return the table's column names."""
        query = f"SELECT * FROM {quoted(table)} WHERE 1 = 0"
        result = self._connection.createStatement().executeQuery(query)
        metadata = result.getMetaData()
        names = [
            metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
        ]
        result.close()
        return names


@dataclass(frozen=True)
class Database:
    """A database supporting standard SQL with ``MERGE``. Its JDBC driver must be on the classpath.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties, such as ``user`` and ``password``.
        connections: The maximum number of concurrent read or write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.lockstep.jdbc.url``.

        If it is unset, a local session falls back to a new embedded Derby database for development.
        No server is started, so only the current process can access it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        location = urlparse(is_local_mode(spark, "database").path)
        if not is_single_process(spark) or location.scheme not in ("", "file"):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        path = Path(location.path).resolve()
        path.mkdir(parents=True)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        return cls(spark, f"jdbc:derby:{path}/warehouse;create=true")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""
        with self.transaction() as txn:
            return txn.has_table(name)

    def create(self, name: str, df: DataFrame, key: str) -> None:
        """Write ``df`` to a new table in parallel. The string column ``key`` becomes a VARCHAR."""
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "createTableColumnTypes": f"{key} VARCHAR(64)",
        }
        writer = df.coalesce(self.connections).write
        writer.jdbc(self.url, quoted(name), properties={**self.properties, **options})

    @contextmanager
    def staged(self, df: DataFrame, key: str) -> Iterator[str]:
        """Upload a file-backed DataFrame to a temporary staging table and yield its quoted name.

        A task lost just after its commit is retried and inserts duplicate rows. A row count check
        detects this and retries the upload. The table is dropped when the block exits.
        """
        expected_count = df.count()
        timestamp_columns = [
            column.name for column in df.schema if _is_timestamp_ntz(column)
        ]
        df = df.withColumns(
            {name: df[name].cast("string") for name in timestamp_columns}
        )
        for _ in range(_UPLOAD_ATTEMPTS):
            name = f"staging_{uuid.uuid4().hex[:12]}"
            try:
                self.create(name, df, key)
                with self.transaction() as txn:
                    count_matches = txn.count(name) == expected_count
                if count_matches:
                    yield quoted(name)
                    return
            finally:
                if self.has_table(name):
                    with self.transaction() as txn:
                        txn.execute(f"DROP TABLE {quoted(name)}")
        raise SyncError(
            f"could not upload exactly {expected_count} rows in {_UPLOAD_ATTEMPTS} attempts"
        )

    def read(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, optionally range-partitioned on ``partition_column``, a hex hash."""
        predicates = None
        if partition_column:
            column = quoted(partition_column)
            num_partitions = self.connections
            bounds = [
                f"'{i * 0x10000 // num_partitions:04x}'" for i in range(num_partitions)
            ]
            predicates = [
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ]
            predicates.append(f"{column} >= {bounds[-1]}")
        select_list = ", ".join(
            (
                "CAST({0} AS VARCHAR(32)) AS {0}" if _is_timestamp_ntz(col) else "{0}"
            ).format(quoted(col.name))
            for col in schema
        )
        query = f"(SELECT {select_list} FROM {quoted(name)}) stored"
        options = {**self.properties, "fetchsize": _JDBC_BATCH_SIZE}
        df = self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=options
        )
        return df.select(*(df[col.name].cast(col.dataType) for col in schema))
