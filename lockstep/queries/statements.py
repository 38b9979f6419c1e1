"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are written for clarity and share no code with the queries, so tests can compare the results
of the two. Each expects the tables of a data folder to be registered as views with the same names.
"""

from __future__ import annotations

from importlib.resources import files

_FOLDER = files(__package__) / "sql"
_SHARED = "_shared.sql"


def names() -> list[str]:
    """List the queries that have a reference SQL statement."""
    filenames = (file.name for file in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in filenames if name != _SHARED)


def load_statement(name: str) -> str:
    """Load a query's SQL statement and prepend the shared definitions."""
    shared, query = (
        (_FOLDER / file).read_text("utf-8") for file in (_SHARED, f"{name}.sql")
    )
    return f"{shared}\nSELECT * FROM (\n{query})"
