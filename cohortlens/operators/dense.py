"""Linear algebra on fixed-length array columns, using NumPy inside Spark tasks.

Spark SQL has no matrix product, and a join-based one would shuffle a row per multiplication.
Instead, each task processes its rows in size-bounded Arrow batches. Array columns become 2-D
arrays with NaN for null, and all other columns become 1-D arrays.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import ARROW_BATCH_BYTES, bound_arrow_batches

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 64


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column to a 1-D array, or to a 2-D array if it holds lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // len(column))


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to an Arrow column, or a 2-D array to a list column. NaN becomes null."""
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, flat)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of a few megabytes, regardless of the session batch size.

    NumPy's intermediate arrays use many times the memory of the input batch.
    """
    for batch in batches:
        n_slices = max(round(batch.nbytes / ARROW_BATCH_BYTES), 1)
        length = max(math.ceil(batch.num_rows / n_slices), 1)
        yield from (
            batch.slice(start, length) for start in range(0, batch.num_rows, length)
        )


def map_rows(
    batch_fn: Callable[..., np.ndarray],
    *columns: Column | str,
    of: DataFrame | None = None
) -> Column:
    """Apply ``batch_fn`` to each batch and return its output matrix rows as arrays of doubles.

    ``of`` is the DataFrame the columns belong to. The Arrow batch size limit is set on its session,
    which may differ from the active session used by default.
    """
    bound_arrow_batches(SparkSession.active() if of is None else of.sparkSession)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): column for i, column in enumerate(arrays)})
        results = [
            batch_fn(*map(to_numpy, chunk.columns)) for chunk in slice_batches([batch])
        ]
        return to_arrow(np.concatenate(results, dtype=float))

    return F.arrow_udf(process_batch, "array<double>")(*columns)


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[np.ndarray]],
    *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    """Sum the arrays returned by ``batch_fn`` over all batches of a materialized DataFrame.

    ``batch_fn`` takes one argument per column and returns one array per shape in ``shapes``.
    Partial sums are merged by tree aggregation, so the data collected to the driver stays bounded.
    """
    bound_arrow_batches(df.sparkSession)

    def make_reducer(map_batch: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(map_batch, slice_batches(batches)))
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def compute_partial_sum(batch: pa.RecordBatch) -> np.ndarray:
        arrays = batch_fn(*map(to_numpy, batch.columns))
        return np.concatenate([np.ravel(array) for array in arrays], dtype=float)

    def merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(np.frombuffer, batch["total"].to_pylist()))

    partial_sums, n_partitions = (
        df.mapInArrow(make_reducer(compute_partial_sum), "total binary"),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            make_reducer(merge_partial_sums), "total binary"
        )
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    flat = sum(
        (np.frombuffer(row.total) for row in partial_sums.collect()),
        np.zeros(end_offsets[-1]),
    )
    return [
        chunk.reshape(shape)
        for chunk, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
    ]


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float = 0.0
) -> np.ndarray:
    """Divide element-wise, returning ``default`` where the denominator is not positive."""
    result = np.full(np.broadcast(numerator, denominator).shape, default)
    return np.divide(
        numerator, denominator, out=result, where=np.asarray(denominator) > 0
    )


def mean_over_ties(values: np.ndarray, values_by_rank: np.ndarray) -> np.ndarray:
    """Map each value to the ``values_by_rank`` entry for its rank in the row, averaging over ties.

    NaN values are excluded from the ranking and remain NaN.
    """
    order = np.argsort(values, axis=1)
    sorted_values = np.take_along_axis(values, order, axis=1)
    is_run_start = np.ones(values.shape, dtype=bool)
    is_run_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    run_ids = np.cumsum(is_run_start) - 1
    means = np.bincount(run_ids, np.tile(values_by_rank, len(values))) / np.bincount(
        run_ids
    )
    result = np.empty(values.shape)
    np.put_along_axis(result, order, means[run_ids].reshape(values.shape), axis=1)
    return np.where(np.isnan(values), np.nan, result)
