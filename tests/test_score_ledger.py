"""Test how the score ledger partitions incremental merges."""

from pyspark.sql import functions as F

from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.scoring import ClusterIndex
from cohortlens.sources.outputs import Output
from cohortlens.sources.score_ledger import ScoreLedger
from tests.support import setting, collect_sorted_tuples


def test_oversized_bucket_is_merged_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    samples_df = spark.range(50).selectExpr(
        "id AS row_id",
        "string(id) AS patient_id",
        "'4' AS diagnosis",
        "array('3') AS cells",
    )
    weights = [(str(cluster), 0, 1) for cluster in range(40)]
    index = ClusterIndex(
        local_table(spark, weights, "cluster_id string, column int, weight int")
    )
    ledger = ScoreLedger(
        Output(spark, str(tmp_path)), Matrix.from_fields(samples_df, ["g"]), index
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        ledger.add("0", samples_df, after=None)
    original_write_totals = ScoreLedger._write_totals
    partition_sizes = []

    def write_totals_spy(ledger, totals_df, entry):
        partition_counts_df = (
            totals_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in partition_counts_df.collect())
        return original_write_totals(ledger, totals_df, entry)

    monkeypatch.setattr(ScoreLedger, "_write_totals", write_totals_spy)
    monkeypatch.setattr(
        "cohortlens.sources.score_ledger.SCORES_PER_TASK", 500, raising=False
    )
    ledger.add("1", samples_df, after="0")
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) <= 500
    assert (
        collect_sorted_tuples(ledger.report("1"), "n_case", "mean_case")
        == [(50, 6.0)] * 40
    )
