"""Pearson correlations between gene columns, using pairwise-complete observations.

The gene-by-gene matrix is split into square tiles. Each task computes a tile's partial moments
with a few matrix products, and the results are merged in two stages. Value pairs are never
exploded into rows, and each task holds at most one tile in memory.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import array_sum, evaluate_once, struct_array_literal
from cohortlens.operators.dense import slice_batches, safe_divide, to_arrow, to_numpy
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix
from cohortlens.session import bound_arrow_batches

MIN_SHARED_ROWS = 3
TILE_WIDTH = 512
# The first stage merges partial moments from this many adjacent partitions.
MERGE_FAN_IN = 256
# Relative tolerances below which squared deviations count as rounding error in a constant column.
_CANCELLATION, _ROUNDING = 1e-12, 1e-26

_TILE_KEY = ("label", "top", "left")
_MOMENTS_SCHEMA = "label string, top int, left int, moments binary"
_N_MOMENTS = 6
_STRIP_SCHEMA = "label string, column int, left int, n_rows array<bigint>, correlations array<double>"

_Key = tuple[pa.Scalar, ...]
_Batches = Iterator[pa.RecordBatch]


def _tile_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute moments for every pair of columns from ``a`` and ``b``.

    Returns the count, both means, both sums of squared deviations (M2) and the co-moment.
    """

    def centre_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_finite = np.isfinite(values)
        centre = safe_divide(np.nansum(values, axis=0), is_finite.sum(axis=0))
        return (
            np.where(is_finite, values - centre, 0.0),
            is_finite.astype(float),
            centre,
        )

    (a, mask_a, centre_a), (b, mask_b, centre_b) = centre_columns(a), centre_columns(b)
    n = mask_a.T @ mask_b
    mean_a = safe_divide(a.T @ mask_b, n)
    mean_b = safe_divide(mask_a.T @ b, n)

    def compute_m2(sum_sq: np.ndarray, mean: np.ndarray) -> np.ndarray:
        m2 = sum_sq - n * mean**2
        return np.where(m2 > _CANCELLATION * sum_sq, m2, 0.0)

    m2_pair = compute_m2((a * a).T @ mask_b, mean_a), compute_m2(
        mask_a.T @ (b * b), mean_b
    )
    co_moment = a.T @ b - n * mean_a * mean_b
    return np.stack(
        [n, mean_a + centre_a[:, None], mean_b + centre_b, *m2_pair, co_moment]
    )


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the tile moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    merged = first + second
    weight = safe_divide(second[0], merged[0])
    delta = second[1:3] - first[1:3]
    merged[1:3] = first[1:3] + delta * weight
    merged[3:] += (
        first[0]
        * weight
        * np.stack([delta[0] ** 2, delta[1] ** 2, delta[0] * delta[1]])
    )
    return merged


def _moments_batch(key: Sequence, moments: np.ndarray) -> pa.RecordBatch:
    label, top, left = key
    offsets = {"top": pa.array([top], pa.int32()), "left": pa.array([left], pa.int32())}
    return pa.record_batch(
        {"label": [label], **offsets, "moments": [moments.tobytes()]}
    )


def _compute_partial_moments(batches: _Batches) -> _Batches:
    """Yield partial moments for each tile in this partition."""
    tiles = {}
    for batch in slice_batches(batches):
        groups = batch.select(_TILE_KEY).to_pandas().groupby(list(_TILE_KEY)).indices
        for (label, top, left), indices in groups.items():
            a = to_numpy(batch["a"].take(indices))
            moments = _tile_moments(
                a, a if top == left else to_numpy(batch["b"].take(indices))
            )
            # Rows are sorted by tile, so all other tiles are complete and can be flushed.
            for completed_key in [key for key in tiles if key[1:] != (top, left)]:
                yield _moments_batch(completed_key, tiles.pop(completed_key))
            key = (label, top, left)
            tiles[key] = (
                _merge_moments(tiles[key], moments) if key in tiles else moments
            )
    yield from (_moments_batch(key, moments) for key, moments in tiles.items())


def _reduce_moment_batches(batches: _Batches) -> np.ndarray:
    buffers = (scalar.as_py() for batch in batches for scalar in batch["moments"])
    return reduce(
        _merge_moments, (np.frombuffer(buf).reshape(_N_MOMENTS, -1) for buf in buffers)
    )


def _merge_partial_moments(key: _Key, batches: _Batches) -> _Batches:
    yield _moments_batch(
        [field.as_py() for field in key[: len(_TILE_KEY)]],
        _reduce_moment_batches(batches),
    )


def _tile_to_strips(
    label: str, top: int, left: int, moments: np.ndarray
) -> pa.RecordBatch:
    """Convert a tile's merged moments into one strip of correlations per gene column."""
    n, mean_a, mean_b, m2_a, m2_b, co_moment = moments
    columns = np.arange(top, top + len(n), dtype=np.int32)
    is_defined = (n >= MIN_SHARED_ROWS) & (
        columns[:, None] < left + np.arange(n.shape[1])
    )
    for m2, mean in ((m2_a, mean_a), (m2_b, mean_b)):
        is_defined &= m2 > _ROUNDING * n * (1 + mean**2)
    correlations = safe_divide(co_moment, np.sqrt(m2_a * m2_b) * is_defined, np.nan)
    return pa.record_batch(
        {
            "label": [label] * len(columns),
            "column": columns,
            "left": np.full_like(columns, left),
            "n_rows": to_arrow(n.astype(np.int64)),
            "correlations": to_arrow(correlations.clip(-1, 1)),
        }
    )


def correlation_strips(matrix: Matrix, label: str | None = None) -> DataFrame:
    """Compute correlations of log values, optionally grouped by a low-cardinality ``label`` column.

    Each output row is a strip (one row of a tile): ``label``, a gene ``column``, and the ``n_rows``
    and ``correlations`` arrays for consecutive paired columns starting at index ``left``. A
    correlation is null unless the pair is above the diagonal, at least three rows have both values,
    and both columns have non-zero variance over those rows.
    """
    bound_arrow_batches(matrix.rows.sparkSession)
    width, tile_width = matrix.width, TILE_WIDTH
    top, left = F.col("top"), F.col("left")
    tile_offsets = list(combinations_with_replacement(range(0, width, tile_width), 2))
    df = matrix.rows.select(
        "row_id",
        (F.col(label) if label else F.lit("")).alias("label"),
        matrix.log_values().alias("logs"),
    )
    tile_inputs = df.select(
        "*", F.inline(struct_array_literal(tile_offsets, "top int, left int"))
    ).select(
        "row_id",
        *_TILE_KEY,
        F.slice("logs", top + 1, tile_width).alias("a"),
        F.when(left > top, F.slice("logs", left + 1, tile_width)).alias("b"),
    )
    if len(tile_offsets) > 1:
        tile_inputs = tile_inputs.repartitionByRange(
            top, left, "row_id"
        ).sortWithinPartitions(top, left)

    def finalize_tile(key: _Key, batches: _Batches) -> _Batches:
        label_value, row_offset, col_offset = (field.as_py() for field in key)
        moments = _reduce_moment_batches(batches).reshape(
            _N_MOMENTS, min(tile_width, width - row_offset), -1
        )
        yield _tile_to_strips(label_value, row_offset, col_offset, moments)

    return (
        tile_inputs.drop("row_id")
        .mapInArrow(_compute_partial_moments, _MOMENTS_SCHEMA)
        .withColumn("neighbours", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .groupBy(*_TILE_KEY, "neighbours")
        .applyInArrow(_merge_partial_moments, _MOMENTS_SCHEMA)
        .groupBy(*_TILE_KEY)
        .applyInArrow(finalize_tile, _STRIP_SCHEMA)
    )


def correlated_pairs(
    strips: DataFrame, threshold: float, signed: bool = False
) -> DataFrame:
    """Return the column pairs whose correlation is at least ``threshold``.

    The output has ``column_a``, ``column_b``, ``n_rows`` and ``correlation``. The comparison rounds
    to six decimal places and uses the absolute value unless ``signed`` is true.
    """
    zipped = F.posexplode(F.arrays_zip("n_rows", "correlations")).alias(
        "offset", "pair"
    )
    pairs = strips.select("column", "left", zipped).select(
        F.col("column").alias("column_a"),
        (F.col("left") + F.col("offset")).alias("column_b"),
        "pair.n_rows",
        F.col("pair.correlations").alias("correlation"),
    )
    strength = F.col("correlation") if signed else F.abs("correlation")
    return pairs.where(F.round(strength, 6) >= threshold)


def summarize_within_clusters(
    strips: DataFrame, cluster_columns: DataFrame
) -> DataFrame:
    """Compute ``n_pairs``, ``mean_correlation`` and ``min_correlation`` per cluster and ``label``.

    Correlations are looked up by index in each member's strip to avoid exploding pairs into rows.
    """
    clusters = cluster_columns.groupBy("cluster_id").agg(
        F.collect_set("column").alias("partners")
    )
    members = clusters.where(F.size("partners") > 1).withColumn(
        "column", F.explode("partners")
    )
    joined = Lookup(strips.drop("n_rows")).join(
        members, ["column"], spread_by=["cluster_id"]
    )
    correlations = F.transform(
        "partners", lambda col_idx: F.get("correlations", col_idx - F.col("left"))
    )

    def summarize(values: Column) -> Column:
        return F.array(F.struct(F.size(values), array_sum(values), F.array_min(values)))

    member_stats = F.inline(
        evaluate_once(F.array_compact(correlations), summarize)
    ).alias("n", "total", "least")
    return (
        joined.select("cluster_id", "label", member_stats)
        .where(F.col("n") > 0)
        .groupBy("cluster_id", "label")
        .agg(
            F.sum("n").alias("n_pairs"),
            (F.sum("total") / F.sum("n")).alias("mean_correlation"),
            F.min("least").alias("min_correlation"),
        )
    )
