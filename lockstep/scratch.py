"""Scratch space for intermediate results, on storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lockstep.files import Folder


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session uses a local master, which runs all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def is_local_mode(spark: SparkSession, purpose: str) -> Folder:
    """An unused folder below ``spark.checkpoint.dir``, which all machines of the cluster share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lockstep-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"lockstep-{purpose}-{uuid.uuid4().hex}"


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are computed while ``rows`` is written, avoiding a second pass.

    Do not shuffle between this call and the write. Spark counts final-stage tasks exactly once,
    but may double-count tasks from earlier stages when they are rerun after executor loss.
    """
    observation = Observation()
    columns = [F.expr(f"{metric} AS `{name}`") for name, metric in metrics.items()]
    return rows.observe(observation, *columns), observation


class Scratch:
    """A private folder for a job's intermediate tables.

    Materializing a result truncates its lineage, avoids recomputation across steps, and gives the
    optimizer accurate size statistics. As a context manager it deletes its folder on exit, so a
    caller that returns a lazy DataFrame backed by these files must leave it open.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = is_local_mode(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        fs, path = self._folder.locate()
        fs.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = (self._folder / uuid.uuid4().hex).path
        rows.write.parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)
