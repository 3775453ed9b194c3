"""Utilities for materializing intermediate results so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``, which must be on storage shared by all nodes.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cohortlens-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage without creating the directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/cohortlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, preserving partitions. Best for small or array-heavy tables."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Best for tables with many rows and repeated scans."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def release_shuffle_files(frame: DataFrame) -> None:
    """Delete a checkpointed DataFrame's shuffle files without waiting for garbage collection."""
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def measure(
    materialize: Callable[[DataFrame], DataFrame], frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply ``materialize`` to ``frame`` and observe aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materialize(frame.observe(observation, *aliased_metrics)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
