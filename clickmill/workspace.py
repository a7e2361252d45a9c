"""Scratch space in the cluster's shared directory, used for one-off run outputs and for truncating lineage."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmill.session import is_local
from clickmill.storage import Location


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only if the setting is absent and Spark runs on one machine does a temporary folder stand in, until Python exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="clickmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


class Workspace:
    """A unique working directory for a single run, located under the shared directory."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.name = f"{label}_{uuid.uuid4().hex[:12]}"
        self.root = f"{get_shared_dir(spark)}/{self.name}"
        self._saved = itertools.count()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and read them back, so they are computed once and survive executor loss."""
        path = self.path(f"step-{next(self._saved)}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_counted(
        self, rows: DataFrame, /, **conditions: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like `save`, but also count the rows matching each SQL condition in the same pass."""
        observation = Observation()
        counts = (
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
        return self.save(rows.observe(observation, *counts)), observation.get

    def discard(self) -> None:
        """Delete the directory. DataFrames saved in it can no longer be read."""
        Location(self.spark, self.root).remove()


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted when the `with` block exits."""
    workspace = Workspace(spark, label)
    try:
        yield workspace
    finally:
        workspace.discard()


@contextmanager
def saved(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` materialized to files that are deleted on exit. Unlike cached rows, they are never recomputed."""
    with scratch(rows.sparkSession, "saved") as workspace:
        yield workspace.save(rows)
