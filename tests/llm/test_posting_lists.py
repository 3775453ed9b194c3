"""Tests for approximate nearest-neighbour search over balanced posting lists."""

import math

import numpy as np
import pytest

from cohortlens.llm import posting_lists
from cohortlens.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from cohortlens.llm.jobs import search_neighbours
from cohortlens.llm.posting_lists import NeighbourIndex
from cohortlens.operators.joins import local_table
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import setting, collect_sorted_tuples


def make_vectors_df(spark, rows):
    return local_table(spark, rows, "vec_id bigint, embedding array<double>")


def compute_recall(result_df, vectors, query_ids):
    """Validate ranks and scores, and return recall@10 against brute-force search."""
    rows, hits = collect_sorted_tuples(result_df), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        retrieved = [
            (score, vec_id) for *_, vec_id, score in rows[10 * i : 10 * i + 10]
        ]
        assert retrieved == sorted(set(retrieved))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for score, vec_id in retrieved
        )
        true_neighbours = np.argsort(distances, kind="stable")[:10]
        hits += sum(vec_id in true_neighbours for _, vec_id in retrieved)
    return hits / len(rows)


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            search_neighbours(spark, sample_dir), vectors, range(0, len(rows), 100)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "n_blobs, length, most_probed", [(1, 48, 0.9), (1, 4, 0.2), (25, 32, 0.2)]
)
def test_posting_list_pruning_maintains_recall(spark, n_blobs, length, most_probed):
    rng = np.random.default_rng(length)
    centres = 4 * rng.normal(size=(n_blobs, length))
    vectors = centres[rng.integers(n_blobs, size=8000)] + rng.normal(
        size=(8000, length)
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex(vectors_df, max_sample=3000)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    recall = compute_recall(index.search(queries_df), vectors, range(0, 8000, 100))
    assert index.measure_recall(queries_df) == recall >= 0.93
    probes = index.graph.search(vectors[::100], index.probe_ratio)
    assert len(probes.rows) < most_probed * 80 * len(index.graph.centroids)
    indexed_ids = index.postings.select("vec_id").collect()
    assert len(set(indexed_ids)) == 8000 < len(indexed_ids)


def test_graph_search_finds_nearest_centroid_and_clusters_are_balanced():
    points = np.random.default_rng(0).normal(size=(6000, 8))
    graph = CentroidGraph(balanced_centroids(points, 150))
    nearest_centroids = squared_distances(points, graph.centroids).argmin(axis=1)
    assert (graph.search(points, 1).centroids == nearest_centroids).mean() > 0.99
    assert np.bincount(nearest_centroids).max() < 2 * 6000 / 150


def test_splits_skewed_posting_list_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "VECTORS_PER_PART", 50)
    vectors = np.random.default_rng(0).normal(size=(900, 6))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex(vectors_df)
    assert (
        max(
            size
            for *_, size in index.postings.groupBy("list", "part").count().collect()
        )
        < 100
    )
    assert (
        compute_recall(
            index.search(vectors_df.where("vec_id % 300 = 0")), vectors, [0, 300, 600]
        )
        == 1
    )


def test_exhaustive_search_is_exact_when_float32_parts_span_arrow_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(posting_lists, "VECTORS_PER_PART", 10)
    vectors = (1000 + np.random.default_rng(0).normal(size=(3000, 5))).astype(
        np.float32
    )
    rows = [*enumerate(vectors.tolist())] * 2
    vectors_df = local_table(spark, rows, "vec_id bigint, embedding array<float>")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        index = NeighbourIndex(vectors_df, list_size=1000)
        neighbours_df = index.search(vectors_df.where("vec_id % 500 = 0"), math.inf)
        assert (
            compute_recall(neighbours_df, vectors.astype(float), range(0, 3000, 500))
            == 1
        )
    assert dict(index.postings.dtypes)["embedding"] == "array<float>"
    assert (
        max(
            size
            for *_, size in index.postings.groupBy("list", "part").count().collect()
        )
        > 100
    )


def test_handles_invalid_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [4.0, 4.0])] * 2 + [
        (None, [1.0, 1.0])
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 3)]), "list score"
    )
    neighbours_df = NeighbourIndex(vectors_df).search(
        vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_tuples(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert NeighbourIndex(vectors_df).search(vectors_df).count() == 0
