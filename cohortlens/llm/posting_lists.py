"""Approximate nearest neighbour search with balanced posting lists (Chen et al., 2021).

Only the centroids and their graph are held in memory. Each vector is assigned to the posting list
of its nearest centroid, and boundary vectors are replicated to neighbouring lists. A query probes
only the lists whose centroids are within a given ratio of the distance to its nearest one. Long
lists are split into parts of bounded size, all of which are searched, so dense regions are
distributed across many tasks.

Vectors are written once, at their original precision, along with their list ids. Replicas are
materialized only in the single shuffle that co-locates them with their queries.
"""

import math
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    pair_distances,
    squared_distances,
)
from cohortlens.llm.corpus import sample_by_hash
from cohortlens.llm.words import (
    Batches,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
)
from cohortlens.operators.dense import to_arrow, to_numpy
from cohortlens.operators.partitioning import (
    repartition_for_compute,
    n_buckets,
    get_shuffle_partitions,
)
from cohortlens.workspace import checkpoint, stage

# Queries are replicated to each part they probe, so larger parts mean a smaller shuffle. Parts grow
# beyond this size as long as they fit in memory and every task still gets several.
VECTORS_PER_PART = 2048
MAX_VALUES_PER_PART = 1 << 22
MIN_PARTS_PER_TASK = 4
VECTORS_PER_BATCH = 512
CALIBRATION_QUERIES = 256

_PART_KEY = ("list", "part")
_NEIGHBOURS_SCHEMA = "query_id bigint, found array<struct<score double, vec_id bigint>>"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select non-null ``vec_id`` and float or double ``embedding`` for finite, non-zero vectors."""
    ((_, dtype),) = vectors.select("embedding").dtypes
    embedding = F.col("embedding").cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), embedding).toDF(
        "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _extract_ids_and_vectors(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and double-precision vectors of ``rows`` as NumPy arrays."""
    return to_numpy(rows["vec_id"]), to_numpy(rows["embedding"]).astype(
        float, copy=False
    )


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_PER_BATCH):
            yield batch.slice(start, VECTORS_PER_BATCH)


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbours, excluding self-matches.

    Candidates are selected with a matrix product, then reranked by exact distance.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        approx_distances = squared_distances(queries, vectors)
        is_self = query_ids[:, None] == ids
        approx_distances[is_self] = np.inf
        kth = min(k, len(ids)) - 1
        tolerance = 1e-12 * (
            np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        thresholds = np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance
        rows, columns = np.nonzero(~(approx_distances > thresholds[:, None]) & ~is_self)
        scores = pair_distances(queries, rows, vectors, columns)
    counts = np.bincount(rows, minlength=len(queries))
    top_k = np.lexsort((ids[columns], scores, rows))[positions_in_runs(counts) < k]
    pairs = pa.StructArray.from_arrays(
        [scores[top_k], ids[columns[top_k]]], ["score", "vec_id"]
    )
    neighbours = pa.ListArray.from_arrays(
        sizes_to_offsets(np.minimum(counts, k)), pairs
    )
    return pa.record_batch({"query_id": query_ids, "found": neighbours})


def _split_batches_by_part(batches: Batches) -> Batches:
    """Yield slices that each hold either postings or ``queries`` blocks from a single part."""
    for batch in batches:
        keys = map(
            to_numpy, (*batch.select(_PART_KEY).columns, batch["queries"].is_valid())
        )
        for start, end in pairwise([*run_starts(*keys), batch.num_rows]):
            yield batch.slice(start, end - start)


def _deduplicate_and_chunk(
    postings: list[pa.RecordBatch],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Deduplicate a part's (id, vector) pairs and chunk them to keep matrix products small."""
    ids, vectors = _extract_ids_and_vectors(pa.Table.from_batches(postings))
    bits = np.column_stack([ids, vectors.view(np.int64)])
    _, unique_indices = np.unique(bits.view(f"V{bits[0].nbytes}"), return_index=True)
    chunks = np.array_split(
        unique_indices, math.ceil(len(unique_indices) / VECTORS_PER_PART)
    )
    return [(ids[rows], vectors[rows]) for rows in chunks]


def _scan_parts(batches: Batches, k: int) -> Batches:
    """Search each part, buffering its postings in memory and streaming its ``queries``."""
    for _, runs in groupby(
        _split_batches_by_part(batches),
        lambda run: [run[name][0] for name in _PART_KEY],
    ):
        postings, chunks = [], []
        for run in runs:
            if run["queries"].null_count:
                postings.append(run)
            elif postings:
                chunks = chunks or _deduplicate_and_chunk(postings)
                for block in run["queries"]:
                    queries = _extract_ids_and_vectors(
                        pa.RecordBatch.from_struct_array(block.values)
                    )
                    yield from (
                        _find_nearest_neighbours(*queries, *chunk, k)
                        for chunk in chunks
                    )


def _fit_graph(sample: np.ndarray, n_lists: int, least_size: int) -> CentroidGraph:
    """Fit a graph of balanced centroids to ``sample``, pruning clusters below ``least_size``.

    If every cluster is below that size, only the largest are kept.
    """
    centroids = np.unique(balanced_centroids(sample, n_lists), axis=0)
    chunks = np.array_split(sample, math.ceil(len(sample) / VECTORS_PER_BATCH))
    assignments = [
        squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks
    ]
    sizes = np.bincount(np.concatenate(assignments), minlength=len(centroids))
    return CentroidGraph(centroids[sizes >= min(least_size, sizes.max())])


class NeighbourIndex:
    """Approximate ``k``-nearest-neighbour index over ``vectors`` (``vec_id``, ``embedding``).

    The centroids, one per ``list_size`` vectors, are fitted on at most ``max_sample`` vectors. Each
    centroid needs ``3 * k`` samples, so increase ``max_sample`` as the corpus grows. A vector is
    stored in up to ``max_replicas`` lists whose centroids are within ``boundary_ratio`` of the
    distance to its nearest one. ``probe_ratio`` is then calibrated on the sample to reach the
    target ``recall`` against brute-force search.

    Rows with a null id are excluded, as are vectors that are null, empty or zero, contain a null or
    non-finite value, or differ from the most common dimension. Duplicate rows count once, other
    columns are ignored, and an empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        list_size: int = 128,
        boundary_ratio: float = 1.1,
        max_replicas: int = 4,
        max_sample: int = 1 << 16,
    ):
        self.k = k
        self._closure = (boundary_ratio, max_replicas)
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        self.length, n_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not n_vectors:
            return
        valid_df = valid_df.where(F.size("embedding") == self.length)
        sample_df = sample_by_hash(valid_df, "vec_id", max_sample).dropDuplicates(
            ["vec_id"]
        )
        _, sample = _extract_ids_and_vectors(sample_df.toArrow().sort_by("vec_id"))
        n_lists = min(n_vectors // list_size, len(sample) // (3 * k))
        self.graph = _fit_graph(sample, max(n_lists, 1), least_size=2 * k)
        self.probe_ratio = self._calibrate(sample, recall)
        self._store(valid_df, n_vectors)

    def _calibrate(self, sample: np.ndarray, recall: float) -> float:
        """Return the probe ratio that reaches the target ``recall`` for queries from ``sample``."""
        required_ratios = [self._closure[0]]
        for row in range(0, len(sample), math.ceil(len(sample) / CALIBRATION_QUERIES)):
            query = sample[row : row + 1]
            nearest = np.argpartition(
                squared_distances(query, sample)[0], min(self.k, len(sample) - 1)
            )[: self.k + 1]
            assignments = self.graph.assign(sample[nearest], *self._closure)
            distances = np.linalg.norm(self.graph.centroids - query, axis=1)
            probe_radii = np.minimum.reduceat(
                distances[assignments.centroids], run_starts(assignments.rows)
            )
            if 0 < distances.min() < math.inf:
                required_ratios.extend(probe_radii[nearest != row] / distances.min())
        return max(float(np.quantile(required_ratios, recall, method="higher")), 1.0)

    def _store(self, valid_df: DataFrame, n_vectors: int) -> None:
        """Build ``postings``, with one row per vector in each ``part`` of each ``list``."""
        graph, closure = self.graph, self._closure

        def assign_lists(batches: Batches) -> Batches:
            for batch in _slice_batches(batches):
                assignments = graph.assign(_extract_ids_and_vectors(batch)[1], *closure)
                offsets = sizes_to_offsets(np.bincount(assignments.rows))
                yield batch.append_column(
                    "lists", pa.ListArray.from_arrays(offsets, assignments.centroids)
                )

        assigned = stage(
            valid_df.mapInArrow(
                assign_lists, f"{valid_df.schema.toDDL()}, lists array<bigint>"
            )
        )
        replicas = assigned.select(F.explode("lists").alias("list"), *valid_df.columns)
        balanced_size = n_vectors // (
            MIN_PARTS_PER_TASK * get_shuffle_partitions(valid_df)
        )
        part_size = max(
            VECTORS_PER_PART, min(balanced_size, MAX_VALUES_PER_PART // self.length)
        )
        n_parts = n_buckets(F.count("*"), part_size).alias("n_parts")
        self._parts = F.broadcast(checkpoint(replicas.groupBy("list").agg(n_parts)))
        part = F.pmod(F.xxhash64("vec_id"), "n_parts").alias("part")
        self.postings = replicas.join(self._parts, "list").select(
            "list", part, *valid_df.columns
        )

    def _probes(self, queries: DataFrame, ratio: float) -> DataFrame:
        """Route blocks of queries to every ``part`` of each ``list`` they probe."""
        graph = self.graph

        def route_queries(batches: Batches) -> Batches:
            for batch in _slice_batches(batches):
                matches = graph.search(_extract_ids_and_vectors(batch)[1], ratio)
                order = np.argsort(matches.centroids)
                list_ids = matches.centroids[order]
                rows = matches.rows[order]
                for start, end in pairwise([*run_starts(list_ids), len(list_ids)]):
                    list_queries = batch.take(rows[start:end]).to_struct_array()
                    block = pa.ListArray.from_arrays([0, end - start], list_queries)
                    yield pa.record_batch(
                        {"list": to_arrow(list_ids[[start]]), "queries": block}
                    )

        schema = f"list bigint, queries array<{queries.schema.simpleString()}>"
        blocks = queries.mapInArrow(route_queries, schema).join(self._parts, "list")
        part = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        return blocks.select("list", part.alias("part"), "queries")

    def search(self, queries: DataFrame, probe_ratio: float | None = None) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score`` per neighbour.

        ``queries`` have the same schema and validation as the indexed vectors. A query never
        matches its own id, and ties are broken by the smaller id. An infinite ``probe_ratio`` gives
        an exact search.
        """
        if self.length:
            valid_df = _filter_valid_vectors(queries).where(
                F.size("embedding") == self.length
            )
            probes = self._probes(valid_df, probe_ratio or self.probe_ratio)
            combined = probes.unionByName(self.postings, allowMissingColumns=True)
            sorted_df = repartition_for_compute(
                combined, *_PART_KEY
            ).sortWithinPartitions(*_PART_KEY, F.isnotnull("queries"))
            neighbours = sorted_df.mapInArrow(
                partial(_scan_parts, k=self.k), _NEIGHBOURS_SCHEMA
            )
        else:
            neighbours = queries.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        # Replicas of a vector share a dense rank, and Spark applies the rank limit before the shuffle.
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return (
            neighbours.select("query_id", F.inline("found"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= self.k)
            .distinct()
        )

    def measure_recall(self, queries: DataFrame) -> float:
        """Return recall@k for ``queries``, measured against an exhaustive search."""
        retrieved = self.search(queries).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self.search(queries, math.inf).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        n_hits, n_expected = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return n_hits / n_expected if n_expected else 1.0
