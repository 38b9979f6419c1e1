"""Apply a Python function to a text column on the executors using an Arrow UDF."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lockstep.scratch import is_local_mode

_ARCHIVE = "lockstep-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the library so executors can import it without installing it. Idempotent."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_file = is_local_mode(spark, "sources") / _ARCHIVE
    fs, hadoop_path = archive_file.locate()
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(archive_file.uri)


def with_analysis(
    df: DataFrame,
    analyze_fn: Callable[..., tuple[Any, ...]],
    schema: str,
    text_col: str,
    *extra_cols: Column,
) -> DataFrame:
    """Apply ``analyze_fn`` to ``text_col`` and add the result columns defined by ``schema``.

    ``analyze_fn`` receives each text as UTF-8 bytes (empty for null), followed by the values of
    ``extra_cols``. It is broadcast so that each worker loads its model only once; the caller must
    ensure the model is small enough to broadcast. No other columns are serialized to Python.
    """
    ship_library(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(analyze_fn)
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def analyze_batch(*columns: pa.Array) -> pa.Array:
        results = [
            broadcast_fn.value(*(value.as_py() for value in row))
            for row in zip(*columns)
        ]
        return pa.array(results, arrow_type)

    # Marked non-deterministic only to stop the optimizer from duplicating it in downstream filters.
    analysis_udf = F.arrow_udf(analyze_batch, result_schema).asNondeterministic()
    analyzed_df = df.withColumn(
        "analysis",
        analysis_udf(
            F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"),
            *extra_cols,
        ),
    )
    result_cols = {name: F.col("analysis")[name] for name in result_schema.names}
    return analyzed_df.withColumns(result_cols).drop("analysis")
