"""Intermediate results materialised to the cluster's shared storage.

A staged result survives executor loss and truncates the lineage of iterative jobs. Storing it as
Parquet also gives the planner accurate size statistics and enables column pruning downstream.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    folder = (
        f"{_shared_folder(spark).rstrip('/')}/ledgerloom-{label}-{uuid.uuid4().hex}"
    )
    filesystem.make_temporary_folder(spark, folder)
    return folder


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


class StagedFrame:
    """A DataFrame materialised to Parquet. As a context manager, it deletes its files on exit.

    Args:
        compression: The Parquet codec. Defaults to the session's.

    Attributes:
        rows: A DataFrame that reads the staged data.
        count: The row count.
        metrics: The values of the aggregates passed by keyword, observed during the write.
    """

    def __init__(
        self, df: DataFrame, compression: str | None = None, **metrics: Column
    ) -> None:
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "stage")
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        observed = df.observe(observation, F.expr("count(*) AS _count"), *metric_exprs)
        observed.write.mode("append").parquet(self._folder, compression=compression)
        self.rows: DataFrame = self._spark.read.schema(df.schema).parquet(self._folder)
        self.metrics: dict[str, Any] = dict(observation.get)
        self.count: int = self.metrics.pop("_count")

    def advance(self, df: DataFrame, **metrics: Column) -> StagedFrame:
        """Stage the next state of an iteration, then discard this one."""
        next_state = StagedFrame(df, **metrics)
        self.discard()
        return next_state

    def discard(self) -> None:
        """Delete this instance's staging folder."""
        filesystem.remove_temporary_folder(self._spark, self._folder)

    def __enter__(self) -> StagedFrame:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
