"""Parsing of user requests for the top ``k`` clusters or a single cluster's report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import plain_integer


def parse_top_k_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``argument`` and ``k``, which is null for a non-integer argument.

    ``k`` is a double so that an integer of any length compares correctly with a rank.
    """
    k = plain_integer(F.col("argument")).cast("double").alias("k")
    return requests.where(F.col("kind") == "top_k").select("request_id", "argument", k)


def parse_cluster_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and ``cluster_id``: the normalized integer argument, else null."""
    cluster_id = plain_integer(F.col("argument")).alias("cluster_id")
    return requests.where(F.col("kind") == "cluster").select("request_id", cluster_id)
