"""Partitioning helpers that balance load when row size is a poor proxy for compute cost."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(
    value: Column | str, n_values: Column | int, bucket_size: int
) -> Column:
    """Hash ``n_values`` distinct values into 0-based buckets of about ``bucket_size`` each."""
    return F.pmod(F.xxhash64(value), n_buckets(n_values, bucket_size))


def n_buckets(n_values: Column | int, bucket_size: int) -> Column:
    """Return the number of buckets that ``hash_bucket`` uses."""
    return F.greatest(F.ceil(F.lit(n_values) / bucket_size), F.lit(1))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, n_values: int, per_task: int) -> int:
    """Return the task count for ``per_task`` values per task, with at least one task per core."""
    return max(
        math.ceil(n_values / per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows across all shuffle partitions.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by a nearly unique ``key`` to parallelize parsing across all cores.

    An input with more splits than the cluster has cores is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, key)
