"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from lockstep.entities import CONTACTS
from lockstep.operators.frames import create_small_dataframe
from lockstep.sources.inputs import FEED_SCHEMA


def day(day_of_month, hour=0):
    """Return a datetime for the given day and hour in January 2025."""
    return datetime(2025, 1, day_of_month, hour)


def record(record_id, version, **properties):
    """Build a contact record with `version` (a datetime or raw string) as its lastmodifieddate."""
    last_modified = (
        f"{version.isoformat()}Z" if isinstance(version, datetime) else version
    )
    return {
        "id": record_id,
        "properties": {"lastmodifieddate": last_modified, **properties},
    }


def records(spark, *items):
    """Build a feed or listing DataFrame, assigning sequence numbers in argument order."""
    rows = [
        {"seq": seq, "received_at": day(1), **item} for seq, item in enumerate(items)
    ]
    return create_small_dataframe(spark, rows, FEED_SCHEMA)


def table(spark, *rows, entity=CONTACTS):
    """Build a DataFrame with the entity's warehouse schema; missing columns are null."""
    return create_small_dataframe(spark, rows, entity.schema)


def values(df, *columns):
    """Collect rows into a Counter for order-independent comparison, counting duplicates."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def collect_by_id(df, column):
    """Collect a column into a dict keyed by id, asserting that ids are unique."""
    rows = df.select("id", column).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    # Select every column so the optimizer cannot prune the step under test.
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the columns and rows DuckDB returns for `sql` over `data_dir`."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = _split_floats(df.collect())
    expected = _split_floats(cursor.fetchall())
    assert [non_floats for non_floats, _ in actual] == [
        non_floats for non_floats, _ in expected
    ]
    for (_, actual_floats), (_, expected_floats) in zip(actual, expected):
        assert all(
            abs(a - b) <= 1e-9 * max(1, abs(b))
            for a, b in zip(actual_floats, expected_floats)
        )


def _split_floats(rows):
    def split_row(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(split_row, rows))
