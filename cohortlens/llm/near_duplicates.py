"""Near-duplicate detection using min-max hash LSH with exact Jaccard verification.

LSH buckets are neither truncated nor expanded into all of their pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot. This takes linear time and connects
   a cluster of near-identical documents of any size.
3. If a bucket still spans several components, members outside the largest one are compared with
   all members, in tiles of bounded size. Each task emits only the edges that merge components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import index_array
from cohortlens.llm.corpus import select_texts_with_id, limit_arrow_batch_size, text_key
from cohortlens.llm.minmax_hash import SIGNATURE_TYPE, Banding, ShingleSets
from cohortlens.llm.skew import salted_join
from cohortlens.llm.words import Batches, sizes_to_offsets, iter_text_chunks
from cohortlens.operators.graphs import connected_components
from cohortlens.operators.joins import Lookup
from cohortlens.operators.partitioning import hash_bucket, n_buckets
from cohortlens.workspace import stage

DOCUMENTS_PER_BLOCK = 256

_TILE_KEY = ("bucket", "left_block", "right_block")


def _compute_sketches(batches: Batches, width: int, banding: Banding) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingle_sets = ShingleSets.of(chunk["text"], width)
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"],
                "n_shingles": shingle_sets.sizes,
                "digest": [row.tobytes() for row in shingle_sets.digests()],
                "signature": [
                    row.tobytes()
                    for row in shingle_sets.signatures(banding.n_permutations)
                ],
            }
        )


def _compute_shingles(batches: Batches, width: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingle_sets = ShingleSets.of(chunk["text"], width)
        shingles = pa.ListArray.from_arrays(shingle_sets.bounds, shingle_sets.values)
        yield pa.record_batch({"set_id": chunk["set_id"], "shingles": shingles})


def _classes(sketches: DataFrame) -> DataFrame:
    """Return one representative per non-empty shingle set, with its ``doc_id`` and ``set_id``.

    ``set_id`` is the set's smallest ``doc_id``, or a hash of its digest if that id is not unique.
    """
    min_exprs = (
        F.min(name).alias(name) for name in ("text_key", "n_shingles", "signature")
    )
    distinct = stage(sketches.where("n_shingles > 0").groupBy("digest").agg(*min_exprs))
    representatives = distinct.select("text_key.doc_id", "*")
    duplicate_ids = Lookup(
        representatives.groupBy("doc_id").count().where(F.col("count") > 1)
    )
    set_id = F.when(F.col("count").isNull(), F.col("doc_id")).otherwise(
        F.xxhash64("digest")
    )
    flagged = duplicate_ids.join(
        representatives, ["doc_id"], spread_by=["digest"], how="left"
    )
    return flagged.withColumn("set_id", set_id).drop("count")


def _find_shared_buckets(representatives: DataFrame, banding: Banding) -> DataFrame:
    """Return ``bucket``, ``band``, ``set_id`` and ``pivot`` for members of non-singleton buckets."""
    band = F.col("band")
    n_bytes = banding.band_size * SIGNATURE_TYPE.itemsize
    band_bytes = F.substring("signature", band * n_bytes + 1, n_bytes)
    members = representatives.withColumn(
        "band", F.explode(index_array(banding.n_bands))
    ).select(F.xxhash64(band, band_bytes).alias("bucket"), band, "set_id")
    buckets = members.groupBy("bucket").agg(
        F.min("set_id").alias("pivot"), F.count("*").alias("count")
    )
    shared = stage(buckets.where(F.col("count") > 1))
    return salted_join(members, shared.drop("count"), "bucket", "set_id", sizes=shared)


def _find_pivot_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the edges from ``members`` to their pivots that meet the Jaccard threshold."""
    pairs = stage(members.select("set_id", "pivot").distinct())
    joined = salted_join(
        pairs.join(shingle_sets, "set_id"),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        key="pivot",
        spread_by="set_id",
        sizes=pairs.groupBy("pivot").count(),
    )
    n_shared = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("pivot_shingles")
    matches = joined.where((100 + percent) * n_shared >= percent * total_size)
    return matches.select(F.col("set_id").alias("src"), F.col("pivot").alias("dst"))


def _tile_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Partition multi-component buckets into tiles, which are block pairs keyed by ``_TILE_KEY``.

    Members outside a bucket's largest component go in its first blocks, and only those blocks
    are used as a ``left_block``.
    """
    set_id = F.col("set_id")
    n_inside = F.col("largest.count")
    n_outside = F.col("n_outside")
    unresolved = stage(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("count"),
        )
        .withColumn("n_outside", F.col("count") - n_inside)
        .where(n_outside > 0)
    )
    is_outside = F.col("component") != F.col("largest.component")
    n_left_blocks = n_buckets(n_outside, DOCUMENTS_PER_BLOCK)
    n_blocks = n_left_blocks + n_buckets(n_inside, DOCUMENTS_PER_BLOCK)
    block = F.when(
        is_outside, hash_bucket(set_id, n_outside, DOCUMENTS_PER_BLOCK)
    ).otherwise(n_left_blocks + hash_bucket(set_id, n_inside, DOCUMENTS_PER_BLOCK))
    return (
        salted_join(members, unresolved, "bucket", "set_id", sizes=unresolved)
        .withColumn("block", block)
        .withColumn(
            "other",
            F.explode(
                index_array(F.when(is_outside, n_blocks).otherwise(n_left_blocks))
            ),
        )
        .withColumn("left_block", F.least("block", "other"))
        .withColumn("right_block", F.greatest("block", "other"))
        .select(*_TILE_KEY, "block", "band", "set_id", "component")
    )


def _find_candidate_pairs(tile: pa.Table, banding: Banding, percent: int) -> pa.Table:
    """Return a tile's candidate documents, listing each pair in one side's ``partners``.

    A pair is emitted only for its first matching band, so it is verified once.
    """
    ids, components, sizes, blocks = (
        tile[name].to_numpy() for name in ("set_id", "component", "n_shingles", "block")
    )
    band, left, right = (
        tile[name][0].as_py() for name in ("band", "left_block", "right_block")
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_numpy()), SIGNATURE_TYPE)
    signatures = signatures.reshape(len(ids), -1)
    partners = [ids[:0]] * len(ids)
    is_candidate = np.zeros(len(ids), dtype=bool)
    for row in np.flatnonzero(blocks == left):
        pair_mask = ids > ids[row] if left == right else blocks == right
        size_mask = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(
            sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            pair_mask & size_mask & (components != components[row])
        )
        matches = signatures[candidates] == signatures[row]
        is_similar = np.count_nonzero(matches, axis=1) >= banding.least_agreement
        if is_similar.any():
            shared_bands = (
                matches[is_similar]
                .reshape(-1, banding.n_bands, banding.band_size)
                .all(axis=2)
            )
            candidates = candidates[is_similar][shared_bands.argmax(axis=1) == band]
            partners[row], is_candidate[candidates] = ids[candidates], True
            is_candidate[row] |= len(candidates) > 0
    partner_ids = pa.array(partners, pa.list_(pa.int64()))
    keys = tile.select([*_TILE_KEY, "set_id", "component"])
    return keys.append_column("partners", partner_ids).filter(is_candidate)


def _verify_candidate_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Check a tile's candidates by exact Jaccard similarity and return edges between components."""
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    shingle_sets = tile["shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    sizes = np.array([len(s) for s in shingle_sets])
    edges = []
    for row, partners in enumerate(tile["partners"].to_numpy()):
        candidates = np.searchsorted(ids, partners)
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        shingles = np.concatenate(shingle_sets[candidates])
        is_shared = (
            shingle_sets[row].take(
                np.searchsorted(shingle_sets[row], shingles), mode="clip"
            )
            == shingles
        )
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = 100 * n_shared >= percent * (
            sizes[row] + sizes[candidates] - n_shared
        )
        to_merge = np.unique(components[candidates[is_match]])
        edges += [(components[row], other) for other in to_merge]
        components[np.isin(components, to_merge)] = components[row]
    return pa.table(
        list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), ["src", "dst"]
    )


def _find_remaining_links(
    members: DataFrame,
    representatives: DataFrame,
    shingle_sets: DataFrame,
    banding: Banding,
    percent: int,
) -> DataFrame:
    """Return the edges between components of ``members`` that the pivot comparisons missed."""
    key_schema = ", ".join(
        f"{name} bigint" for name in (*_TILE_KEY, "set_id", "component")
    )
    return (
        _tile_unresolved_buckets(members)
        .join(representatives.select("set_id", "n_shingles", "signature"), "set_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _find_candidate_pairs(tile, banding, percent),
            f"{key_schema}, partners array<bigint>",
        )
        .join(shingle_sets, "set_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, percent),
            "src bigint, dst bigint",
        )
    )


def _merge_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the smallest one reachable through ``edges``."""
    min_labels = connected_components(edges).toDF("component", "least")
    joined = salted_join(labelled, min_labels, "component", "set_id", how="left")
    return joined.withColumn("component", F.coalesce("least", "component")).drop(
        "least"
    )


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    banding: Banding,
    percent: int,
    width: int,
) -> DataFrame:
    """Map each ``digest`` to a ``component_id``, the smallest ``doc_id`` in its component."""
    members = stage(_find_shared_buckets(representatives, banding))
    candidate_ids = members.select("set_id").distinct()
    candidate_keys = Lookup(
        representatives.select("set_id", "text_key").join(candidate_ids, "set_id")
    )
    candidates = candidate_keys.join(texts, ["text_key"]).select("set_id", "text")
    shingle_sets = stage(
        candidates.dropDuplicates(["set_id"]).mapInArrow(
            partial(_compute_shingles, width=width),
            "set_id bigint, shingles array<bigint>",
        )
    )

    non_pivots = members.where(F.col("set_id") != F.col("pivot"))
    labels = representatives.select(
        "digest", "doc_id", "set_id", F.col("set_id").alias("component")
    )
    labels = stage(
        _merge_components(labels, _find_pivot_links(non_pivots, shingle_sets, percent))
    )
    labelled = stage(
        non_pivots.drop("pivot").join(labels.select("set_id", "component"), "set_id")
    )
    labels = stage(
        _merge_components(
            labels,
            _find_remaining_links(
                labelled, representatives, shingle_sets, banding, percent
            ),
        )
    )

    agg_exprs = F.min("doc_id").alias("least"), F.count("*").alias("count")
    merged = Lookup(
        labels.groupBy("component").agg(*agg_exprs).where(F.col("count") > 1)
    )
    joined = merged.join(labels, ["component"], spread_by=["set_id"], how="left")
    return joined.select("digest", F.coalesce("least", "doc_id").alias("component_id"))


def _group_texts(
    docs: DataFrame, percent: int, width: int, miss_rate: float
) -> DataFrame:
    """Compute the output of ``near_duplicate_groups``, including each row's ``text_key``."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be from 1 to 100 percent, not {percent}."
        )
    banding = Banding.for_similarity(percent / 100, miss_rate)
    texts = select_texts_with_id(docs).select(text_key(), "text")
    key_schema = texts.select("text_key").schema.toDDL()
    sketches = stage(
        limit_arrow_batch_size(texts).mapInArrow(
            partial(_compute_sketches, width=width, banding=banding),
            f"{key_schema}, n_shingles bigint, digest binary, signature binary",
        )
    )
    components = _find_components(_classes(sketches), texts, banding, percent, width)
    labelled = salted_join(
        sketches.drop("signature"), components, "digest", "text_key", how="left"
    )
    doc_id = F.col("text_key.doc_id")
    component = F.coalesce("component_id", doc_id)
    is_kept = (component == doc_id).alias("kept")
    return labelled.select(
        "text_key", doc_id, "n_shingles", component.alias("component_id"), is_kept
    )


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. Each connected component is labelled with its smallest id, and that document
    is kept. There are no false positives, and a pair exactly at the threshold is missed with a
    probability of about ``miss_rate``.

    Null or blank texts have no shingles and never match. A text with fewer than ``width`` words is
    a single shingle, and long texts are not truncated. Duplicate rows get the same result, while
    different texts sharing an id are separate documents. Rows with a null id are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    return _group_texts(docs, percent, width, miss_rate).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Drop the duplicates flagged by ``near_duplicate_groups``, leaving other rows unchanged."""
    grouped = _group_texts(docs, percent, width, miss_rate)
    duplicates = Lookup(grouped.where(~F.col("kept")).select("text_key"))
    keyed_docs = docs.select(text_key(), F.struct("*").alias("document"))
    return duplicates.join(keyed_docs, ["text_key"], how="anti").select("document.*")
