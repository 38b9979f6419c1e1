"""Spark session setup for the command line. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A sync is a series of short Spark jobs, so planning overhead matters. These two settings
    # cache the generated code for all steps and stop PySpark from tracing every Column call.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName("lockstep").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
