"""Shuffle large volumes of integer tuples as compressed blocks.

A shuffled row costs tens of bytes, while an n-gram's payload is about five. Tasks therefore store
tuples as the columns of an integer matrix and emit one row per destination. With many destinations
each row would hold too few tuples, so the shuffle is split into multiple hops.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import Batches, run_starts
from cohortlens.operators.partitioning import get_shuffle_partitions

BLOCK_SCHEMA = "route bigint, block binary"
# Approximate number of tuples a task processes per batch.
TUPLES_IN_MEMORY = 1 << 19
# Maximum number of blocks a batch is split into.
MAX_FAN_OUT = 1024

RoutedBlocks = Iterator[tuple[int, Iterator[np.ndarray]]]


def rebatch(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into non-empty batches of about ``TUPLES_IN_MEMORY`` tuples."""
    buffer, n_buffered = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_buffered += matrix.shape[1]
        if n_buffered >= TUPLES_IN_MEMORY:
            batch = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.hstack(buffer)


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a non-empty batch of tuples, with row 0 as the primary key."""
    if len(keys) == 1:
        return np.argsort(keys[0])
    radices = [int(row_max) + 1 for row_max in keys.max(axis=1)]
    if keys.min() < 0 or max(radices) * keys.shape[1] >= 1 << 63:
        return np.lexsort(keys[::-1])
    # A single packed key sorts several times faster. Reduce it to dense ranks if it would overflow.
    packed = keys[0].astype(np.int64)
    for row, radix in zip(keys[1:], radices[1:]):
        if (int(packed.max()) + 1) * radix >= 1 << 63:
            _, packed = np.unique(packed, return_inverse=True)
        packed = packed * radix + row
    return np.argsort(packed)


def sum_by_key(matrix: np.ndarray) -> np.ndarray:
    """Sum the last row, using the other rows as the grouping key. The result is sorted by key."""
    matrix = matrix.take(sort_order(matrix[:-1]), axis=1)
    starts = run_starts(*matrix[:-1])
    totals = matrix.take(starts, axis=1)
    totals[-1] = np.add.reduceat(matrix[-1], starts)
    return totals


def stream_sum_by_key(
    matrices: Iterable[np.ndarray], most: float = math.inf
) -> Iterator[np.ndarray]:
    """Apply ``sum_by_key`` to a stream, flushing partial sums once they exceed ``most`` tuples."""
    buffer = []
    for matrix in rebatch(matrices):
        buffer = [sum_by_key(np.hstack([*buffer, matrix]))]
        if buffer[0].shape[1] > most:
            yield buffer.pop()
    yield from buffer


def count_keys(
    df: DataFrame, extract_keys: Callable[..., Iterable[np.ndarray]]
) -> DataFrame:
    """Return ``key`` and ``count`` for the 64-bit keys extracted from each task's batches."""

    def count_partition(batches: Batches) -> Batches:
        signed_keys = (keys.view(np.int64) for keys in extract_keys(batches))
        key_counts = (np.vstack([keys, np.ones_like(keys)]) for keys in signed_keys)
        for totals in stream_sum_by_key(key_counts, TUPLES_IN_MEMORY):
            yield pa.record_batch(list(totals), ["key", "count"])

    partial_counts = df.mapInArrow(count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").sum("count").toDF("key", "count")


def _compress_block(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode non-decreasing rows, then compress each row's byte planes separately."""
    deltas = np.diff(matrix, prepend=0)
    is_delta = (deltas >= 0).all(axis=1)
    unsigned = np.where(is_delta[:, None], deltas, matrix).view(np.uint64)
    widths = [
        max(math.ceil(int(row_max).bit_length() / 8), 1)
        for row_max in unsigned.max(axis=1)
    ]
    stream = compressor.compressobj(sum(widths) * matrix.shape[1])
    parts = [bytes([len(widths), *widths, *is_delta.tolist()])]
    for row, width in zip(unsigned, widths):
        for plane in row.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_block(block: bytes) -> np.ndarray:
    n_rows = block[0]
    widths = block[1 : 1 + n_rows]
    is_delta = np.frombuffer(block, bool, n_rows, 1 + n_rows)
    planes = np.frombuffer(zstandard.decompress(block[1 + 2 * n_rows :]), np.uint8)
    planes = planes.reshape(sum(widths), -1)
    matrix_bytes = np.zeros((n_rows, planes.shape[1], 8), dtype=np.uint8)
    plane_indices = (
        (row, byte) for row, width in enumerate(widths) for byte in range(width)
    )
    for (row, byte), plane in zip(plane_indices, planes):
        matrix_bytes[row, :, byte] = plane
    matrix = matrix_bytes.view(np.int64)[:, :, 0]
    matrix[is_delta] = matrix[is_delta].cumsum(axis=1)
    return matrix


def _partition_into_blocks(
    matrix: np.ndarray, buckets: np.ndarray, base_route: int
) -> pa.RecordBatch:
    """Partition tuples into ``BLOCK_SCHEMA`` rows, routed to ``base_route`` plus their bucket."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    starts = run_starts(buckets[order])
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    blocks = [
        _compress_block(matrix.take(order[start:end], axis=1), compressor)
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {"route": base_route + buckets[order[starts]], "block": blocks}
    )


def _shuffle_and_map(
    blocks: DataFrame, handler: Callable[[RoutedBlocks], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(batch["route"].to_pylist(), batch["block"])
        )
        yield from handler(
            (route, (_decompress_block(block.as_py()) for _, block in route_rows))
            for route, route_rows in groupby(rows, itemgetter(0))
        )

    n_partitions = get_shuffle_partitions(blocks)
    shuffled_df = blocks.repartitionById(
        n_partitions, (F.col("route") % n_partitions).cast("int")
    )
    return shuffled_df.sortWithinPartitions("route").mapInArrow(
        process_partition, schema
    )


class Exchange:
    """A multi-hop shuffle that routes tuples by one digit of their 0-based destination per hop.

    Each hop merges tuples from a larger group of source tasks. The destination must be a
    deterministic function of the tuple alone, so that a retried task routes every tuple
    identically even if its input order changes.
    """

    def __init__(self, n_destinations: int):
        self.n_destinations = n_destinations
        self._n_hops = max(math.ceil(math.log(n_destinations, MAX_FAN_OUT)), 1)
        self._base = int(n_destinations ** (1 / self._n_hops)) + 1

    def send(self, matrix: np.ndarray, destinations: np.ndarray) -> pa.RecordBatch:
        """Encode tuples as ``BLOCK_SCHEMA`` rows for the first hop. Must run inside a task."""
        partition_id = TaskContext.get().partitionId()
        return self._hop(
            matrix, destinations.astype(np.int64), 0, partition_id, self._n_hops
        )

    def receive(
        self, blocks: DataFrame, handler: Callable[[RoutedBlocks], Batches], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and call ``handler`` on each task's (destination, tuples) pairs."""
        for hops_left in range(self._n_hops - 1, 0, -1):
            blocks = _shuffle_and_map(
                blocks, partial(self._relay, hops_left), BLOCK_SCHEMA
            )
        return _shuffle_and_map(blocks, handler, schema)

    def _hop(
        self,
        matrix: np.ndarray,
        suffixes: np.ndarray,
        prefix: int,
        group: int,
        hops_left: int,
    ) -> pa.RecordBatch:
        if hops_left == 1:
            return _partition_into_blocks(matrix, suffixes, prefix * self._base)
        buckets, next_suffixes = np.divmod(suffixes, self._base ** (hops_left - 1))
        base_route = group // self._base * self.n_destinations + prefix * self._base
        return _partition_into_blocks(
            np.vstack([matrix, next_suffixes]), buckets, base_route
        )

    def _relay(self, hops_left: int, routed_blocks: RoutedBlocks) -> Batches:
        for route, matrices in routed_blocks:
            group, prefix = divmod(route, self.n_destinations)
            for matrix in rebatch(matrices):
                yield self._hop(matrix[:-1], matrix[-1], prefix, group, hops_left)
