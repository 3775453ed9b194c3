"""Pack document pieces into training sequences using non-negative least squares.

Only the length histogram is collected to the driver. Its packing strategies are expanded into a
slot table whose size depends only on the context window, and each piece is assigned a slot by its
rank within its length class.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.packing_recipes import solve_strategy_counts
from cohortlens.llm.token_ids import ID_TYPE
from cohortlens.operators.joins import local_table
from cohortlens.operators.ordering import number_rows
from cohortlens.workspace import stage

# Lengths are rounded up into this many classes, wasting half a class width per piece on average.
LENGTH_CLASSES = 256

_SLOT_SCHEMA = (
    "class bigint, first_rank bigint, repeats bigint, first_sequence bigint, seat int"
)


def _iter_slots(strategy_counts: Counter) -> Iterator[tuple[int, ...]]:
    """Yield a row for each slot of each strategy, with its rank range in its length class."""
    n_assigned, first_sequence = Counter(), 0
    for strategy, repeats in sorted(strategy_counts.items(), reverse=True):
        for slot, length_class in enumerate(strategy):
            yield length_class, n_assigned[
                length_class
            ] + 1, repeats, first_sequence, slot
            n_assigned[length_class] += repeats
        first_sequence += repeats


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int, depth: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; others pass through. ``depth`` is the
    maximum number of pieces in a least-squares strategy; greedy strategies may exceed it.

    Pieces in a length class are assigned in hash order, so the result does not depend on
    partitioning. Duplicate rows each get their own slot. Empty input produces empty output.
    """
    n_classes = min(window, LENGTH_CLASSES)
    length = F.col("piece.length")
    rank = F.col("rank")
    with_ids = pieces.select(F.monotonically_increasing_id(), F.struct("*"))
    staged = stage(with_ids.toDF("id", "piece"))
    binned = staged.select(
        "id",
        length.cast("bigint").alias("length"),
        F.ceil(length * n_classes / window).alias("class"),
        F.xxhash64("piece.doc_id", "piece.start", length).alias("draw"),
    )
    ranked, sizes = number_rows(binned, ["draw", "id"], "rank", by=["class"])
    if not all(
        0 < (length_class or math.inf) <= n_classes for (length_class,) in sizes
    ):
        raise ValueError(f"Every piece must have a length from 1 to {window}.")
    histogram = np.array(
        [sizes[(length_class,)] for length_class in range(n_classes + 1)]
    )
    slots = local_table(
        pieces.sparkSession,
        _iter_slots(solve_strategy_counts(histogram, depth)),
        _SLOT_SCHEMA,
    )

    repeat_index = rank - F.col("first_rank")
    slot_order = Window.partitionBy("sequence_id").orderBy("seat")
    assignments = (
        ranked.join(F.broadcast(slots), "class")
        .where((repeat_index >= 0) & (repeat_index < F.col("repeats")))
        .withColumn("sequence_id", F.col("first_sequence") + repeat_index)
        .select(
            "id",
            "sequence_id",
            (F.sum("length").over(slot_order) - F.col("length")).alias("at"),
        )
    )
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    assigned_piece = piece.withField("offset", F.col("at")).alias("piece")
    return staged.join(assignments, "id").select(assigned_piece).select("piece.*")


def assemble_sequences(
    assigned_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, padded ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    pieces = F.col("pieces")
    n_tokens = F.col("n_tokens")
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        n_tokens,
        F.rpad(ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
