"""Distributed row numbering and ordering that never moves a whole table or group to one task.

The table is range-partitioned into *slices*: contiguous ranges of rows, one per task. Only a
summary of each slice is collected to the driver, where it is used to compute per-slice offsets.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import local_table
from cohortlens.workspace import checkpoint

SLICE, SERIAL = "_slice", "_serial"


class NumberedRows(NamedTuple):
    """Numbered rows and the row count of each group, keyed by a tuple of group values."""

    rows: DataFrame
    sizes: Counter


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``SLICE``. Ties share a slice.

    Range boundaries are sampled, so checkpoint the result before using it more than once.
    """
    return df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> NumberedRows:
    """Add 1-based row numbers by ``order`` within each group of the low-cardinality keys ``by``."""
    sort_cols = [*by, *order]
    sliced = assign_range_slices(df, sort_cols).sortWithinPartitions(*sort_cols)
    return number_sliced_rows(
        checkpoint(sliced.withColumn(SERIAL, F.monotonically_increasing_id())),
        output_col,
        by,
    )


def number_sliced_rows(
    sliced: DataFrame, output_col: str, by: Sequence[str] = ()
) -> NumberedRows:
    """Number materialized rows by a sortable ``SLICE`` and a ``SERIAL`` consecutive within it."""
    keys = [*by, SLICE]
    slice_stats = sliced.groupBy(*keys).agg(F.count("*"), F.min(SERIAL)).collect()
    sizes, offsets = Counter(), []
    for *group, slice_id, count, first_serial in sorted(
        slice_stats, key=lambda row: row[SLICE]
    ):
        offsets.append((*group, slice_id, sizes[tuple(group)] + 1 - first_serial))
        sizes[tuple(group)] += count
    schema = f"{sliced.select(*keys).schema.toNullable().toDDL()}, _shift bigint"
    joined = sliced.join(
        F.broadcast(local_table(sliced.sparkSession, offsets, schema)), keys
    )
    data_cols = [column for column in sliced.columns if column not in (SLICE, SERIAL)]
    return NumberedRows(
        joined.select((F.col(SERIAL) + F.col("_shift")).alias(output_col), *data_cols),
        sizes,
    )


def number_in_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers by ``order`` within each group, for any number and size of groups.

    A large group spans several slices. Only the last group of a slice can continue into the next,
    so one offset per slice is enough. The group keys must not be null.
    """
    sliced = checkpoint(assign_range_slices(df, [*by, *order]))
    last_groups = (
        sliced.groupBy(SLICE, *by)
        .count()
        .groupBy(SLICE)
        .agg(F.max(F.struct(*by, "count")))
    )
    running_counts, offsets = Counter(), []
    for (_, (*group, count)), (next_slice_id, _) in pairwise(
        sorted(last_groups.collect())
    ):
        running_counts[tuple(group)] += count
        offsets.append((next_slice_id, *group, running_counts[tuple(group)]))
    schema = f"{sliced.select(SLICE, *by).schema.toNullable().toDDL()}, _earlier bigint"
    offsets_df = local_table(df.sparkSession, offsets, schema)
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE, *by).orderBy(*order)
    )
    return (
        sliced.join(F.broadcast(offsets_df), [SLICE, *by], "left")
        .withColumn(output_col, local_row_number + F.coalesce("_earlier", F.lit(0)))
        .select(*df.columns, output_col)
    )


def running_minimum(
    df: DataFrame, order: Sequence[Column | str], value: str, output_col: str
) -> DataFrame:
    """Add the cumulative minimum of the double column ``value``, including the current row."""
    sliced = checkpoint(assign_range_slices(df, order))
    minima = sorted(sliced.groupBy(SLICE).agg(F.min(value)).collect())
    prefix_mins = zip(
        [slice_id for slice_id, _ in minima[1:]],
        accumulate((m for _, m in minima), min),
    )
    prefix_mins_df = local_table(
        df.sparkSession, prefix_mins, f"{SLICE} int, _earlier double"
    )
    local_min = F.min(value).over(Window.partitionBy(SLICE).orderBy(*order))
    return (
        sliced.join(F.broadcast(prefix_mins_df), SLICE, "left")
        .withColumn(output_col, F.least(local_min, "_earlier"))
        .drop(SLICE, "_earlier")
    )


def head_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], position: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with an optional 1-based ``position`` column.

    Each task keeps only its top ``n`` rows, which avoids a full sort and shuffle.
    """
    head = df.orderBy(*order_by).limit(max(n, 0))
    if position is None:
        return head
    # A top-n result is a single sorted partition, so the generated ids are consecutive from 0.
    sorted_df = head.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.select((F.monotonically_increasing_id() + 1).alias(position), "*")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    n: int,
    order_by: Sequence[Column | str],
    position: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark pushes a small limit below the shuffle, so a skewed group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(position, row_number).where(F.col(position) <= n)


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``recency``. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*key, *recency)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*recency, *other_cols)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*df.columns)
