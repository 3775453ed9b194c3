"""Tests for how batch correction partitions its work."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.models import batch_effects
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix


def test_limits_batches_per_task_and_splits_large_batches(spark, monkeypatch):
    cells = np.random.default_rng(0).uniform(1, 99, (800, 4)).astype(str).tolist()
    rows = [
        (i, max(i // 20, 19), "nci", row_cells) for i, row_cells in enumerate(cells)
    ]
    schema = "row_id bigint, batch_id bigint, cohort string, cells array<string>"
    matrix = Matrix.from_fields(
        local_table(spark, rows, schema).repartition(2, "row_id"), "abcd"
    )
    original_group_stats = batch_effects.group_stats
    task_stats = []

    def spy_group_stats(cells, *args):
        by_task = cells.withColumn("task", F.spark_partition_id()).groupBy("task")
        task_stats.extend(
            by_task.agg(F.count("*"), F.count_distinct("batch_id")).collect()
        )
        return original_group_stats(cells, *args)

    monkeypatch.setattr(batch_effects, "group_stats", spy_group_stats)
    monkeypatch.setattr(batch_effects, "CELLS_PER_TASK", 200, raising=False)
    assert batch_effects.correct_batches(matrix)[0].count() == 800
    _, max_cells, max_batches = np.max(task_stats, axis=0)
    assert max_cells <= 400
    assert max_batches <= 5
