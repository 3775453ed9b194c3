"""Exact medians of arbitrarily large columns.

Spark's ``median`` holds all of a group's distinct values in one task's memory. Here each pass
builds a histogram with a bounded number of buckets and narrows the search to the bucket containing
the median. Two passes suffice for most data, and each extra pass handles 4,096 times more values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal

BUCKETS = 4096
BUCKETS_PER_DOUBLING = 16


class _MedianSearchRange(NamedTuple):
    """A closed range of ``size`` values, with the 0-based ranks of the two middle values in it."""

    low: float
    high: float
    size: int
    lower_rank: int
    upper_rank: int


def column_medians(df: DataFrame) -> dict[int, float]:
    """Return the median of the finite ``value`` entries for each ``column`` index that has any.

    ``df`` is scanned once per pass, so it should be cheap to read. The number of column indices
    must be bounded. For an even count the median is the mean of the two middle values.
    """
    value, medians = F.col("value"), {}
    log_bucket = (
        F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING)
        + 1100 * BUCKETS_PER_DOUBLING
    )
    bucket = F.when(value == 0, 0.0).otherwise(F.signum(value) * log_bucket)
    count = F.sum("n").over(Window.partitionBy("column"))
    ranks = F.shiftright(count - 1, 1), F.shiftright(count, 1)
    ranges = _refine_search_ranges(df.where(value.isNotNull()), bucket, *ranks, medians)

    while ranges:
        state = [
            ranges[c]._asdict() if c in ranges else None for c in range(max(ranges) + 1)
        ]
        schema = "array<struct<low double, high double, size long, lower_rank long, upper_rank long>>"
        bounds = F.get(typed_literal(state, schema), "column")
        linear_bucket = F.floor(
            (value - bounds.low) / (bounds.high - bounds.low) * BUCKETS
        )
        bucket = F.when(bounds["size"] <= BUCKETS, value).otherwise(linear_bucket)
        candidates = df.where(value.between(bounds.low, bounds.high))
        ranges = _refine_search_ranges(
            candidates, bucket, bounds.lower_rank, bounds.upper_rank, medians
        )
    return medians


def compute_median(df: DataFrame, value: Column) -> float | None:
    """Return the median of ``value`` over a materialized DataFrame, or None if it is all null."""
    return column_medians(
        df.select(F.lit(0).alias("column"), value.alias("value"))
    ).get(0)


def _refine_search_ranges(
    df: DataFrame, bucket: Column, lower_rank: Column, upper_rank: Column, medians: dict
) -> dict[int, _MedianSearchRange]:
    """Run one histogram pass, update ``medians`` in place and return the unresolved ranges."""
    histogram = df.groupBy("column", bucket.alias("bucket")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    offset = F.sum("n").over(Window.partitionBy("column").orderBy("bucket")) - F.col(
        "n"
    )
    ranked = histogram.withColumns(
        {"lower": lower_rank - offset, "upper": upper_rank - offset}
    )
    ranges = {}
    for row in ranked.where(
        (F.col("upper") >= 0) & (F.col("lower") < F.col("n"))
    ).collect():
        if row.lower < 0 or row.upper >= row.n:
            # The middle values are the last of one bucket and the first of the next.
            half = (row.low if row.lower < 0 else row.high) / 2
            medians[row.column] = medians.get(row.column, 0.0) + half
        elif row.low == row.high:
            medians[row.column] = row.low
        else:
            ranges[row.column] = _MedianSearchRange(
                row.low, row.high, row.n, row.lower, row.upper
            )
    return ranges
