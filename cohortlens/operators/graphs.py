"""Node totals, connected components and diffusion on edge lists with skewed degrees."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import index_array
from cohortlens.functions.cells import null_to_zero
from cohortlens.operators.joins import Lookup
from cohortlens.workspace import checkpoint, measure, stage

# A node with more edges than this has them split into shards of about this size.
EDGES_PER_SHARD = 100_000
DIFFUSION_STEPS_PER_CHECKPOINT = 5


def endpoint_totals(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Sum ``weight`` per edge endpoint, returning ``node``, ``total`` and count ``n_credits``."""
    endpoints = edges.select(F.explode(F.array(src, dst)).alias("node"), "weight")
    return (
        endpoints.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            null_to_zero(F.sum("weight")).alias("total"),
            F.count("*").alias("n_credits"),
        )
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every ``src``, ``dst`` edge and its reverse in a single scan."""
    endpoints = F.inline(
        F.expr("array(struct(src, dst), struct(dst AS src, src AS dst))")
    )
    return edges.select(
        endpoints, *(c for c in edges.columns if c not in ("src", "dst"))
    )


def _flatten_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to reduce each batch of edges to star graphs with the same connectivity."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], batch.schema
        )


def _find_root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    Each task first runs union-find locally. The large-star and small-star steps of Kiveris et al.
    (2014) then alternate; they never increase the edge count, and flatten any chain in a
    logarithmic number of steps. Edges always point from the larger node id to the smaller.
    """
    src, dst = F.col("src"), F.col("dst")
    edges = edges.select(src, dst).distinct()
    edges = edges.mapInArrow(_flatten_locally, edges.schema)
    while True:
        edges = stage(edges)
        nodes = (
            symmetrize_edges(edges)
            .groupBy("src")
            .agg(F.min(F.least(src, dst)).alias("least"), F.count("*").alias("degree"))
        )
        # Converged once the graph is a star forest, where every non-centre node has degree 1.
        n_unconverged = F.count_if((F.col("least") < src) & (F.col("degree") > 1))
        nodes, metrics = measure(stage, nodes, unsettled=n_unconverged)
        if metrics["unsettled"] == 0:
            return nodes.select(src.alias("node"), F.col("least").alias("component"))
        min_neighbours = Lookup(nodes.select(src.alias("dst"), "least"))
        large_star = min_neighbours.join(edges, ["dst"], spread_by=["src"])
        edges = _small_star(
            large_star.select("src", F.col("least").alias("dst"))
        ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = Lookup(edges.groupBy("src").agg(F.min("dst").alias("least")))
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    joined = min_neighbours.join(edges, ["src"], spread_by=["dst"])
    return joined.select(new_src, "least").toDF("src", "dst")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to distinct ``node`` rows.

    An isolated node forms its own component.
    """
    components = connected_components(edges)
    sizes = Lookup(
        components.groupBy("component").agg(F.count("*").alias("component_size"))
    )
    return (
        nodes.join(
            sizes.join(components, ["component"], spread_by=["node"]), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .fillna(1, "component_size")
    )


def random_walk_with_restart(
    edges: DataFrame, seeds: DataFrame, steps: int, restart_prob: float
) -> DataFrame:
    """Return ``node`` and ``heat`` after ``steps`` iterations of a random walk with restart.

    ``edges`` are undirected, with a positive ``weight``. ``seeds`` holds the initial ``heat`` of
    the seed nodes. In each step a node receives ``restart_prob`` times its initial heat, and sends
    ``1 - restart_prob`` of its current heat to its neighbours in proportion to edge weight. To
    limit skew, a hub's edges are sharded and its heat is replicated to each shard.
    """
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    adjacency = stage(symmetrize_edges(edges).groupBy("src", "dst").agg(weight))
    degrees = adjacency.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards"),
    )
    nodes = stage(degrees.join(seeds, "node", "left").fillna(0.0, "heat"))
    hubs = Lookup(
        nodes.where(F.col("shards") > 1).select(F.col("node").alias("src"), "shards")
    )
    shard = null_to_zero(F.pmod(F.xxhash64("dst"), "shards"))
    sharded_edges = hubs.join(adjacency, ["src"], spread_by=["dst"], how="left").select(
        F.col("src").alias("node"), shard.alias("shard"), "dst", "weight"
    )

    state = nodes
    restarts = nodes.withColumn("heat", restart_prob * F.col("heat"))
    for step in range(1, steps + 1):
        senders = state.where(F.col("heat") != 0).select(
            "node",
            F.explode(index_array(F.col("shards"))).alias("shard"),
            ((1 - restart_prob) * F.col("heat") / F.col("strength")).alias(
                "per_weight"
            ),
        )
        messages = sharded_edges.join(senders, ["node", "shard"]).select(
            F.col("dst").alias("node"),
            (F.col("per_weight") * F.col("weight")).alias("heat"),
        )
        state = (
            messages.unionByName(restarts, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("strength").alias("strength"),
                F.max("shards").alias("shards"),
                F.sum("heat").alias("heat"),
            )
        )
        if step % DIFFUSION_STEPS_PER_CHECKPOINT == 0 and step < steps:
            state = checkpoint(state)
    return state.select("node", "heat")
