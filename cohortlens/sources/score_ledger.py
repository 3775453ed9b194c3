"""Cluster statistics that are updated incrementally, without rescoring earlier rows.

Subjects are hashed into buckets. Each increment rewrites the score totals of the affected buckets
and recomputes their moments, and the report pools the moments of all buckets. Nothing is ever
subtracted, so the report matches a full recomputation. An increment reads a single version of each
affected bucket, regardless of how many increments preceded it.
"""

import hashlib
import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import ARMS
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import group_stats, pool_moments, t_score
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.partitioning import (
    get_shuffle_partitions,
    estimate_task_count,
)
from cohortlens.operators.scoring import (
    ARM_SUBJECT_KEY,
    SUBJECT_KEY,
    ClusterIndex,
    score_sets,
)
from cohortlens.sources.filesystem import escape_glob, glob
from cohortlens.sources.outputs import Output
from cohortlens.workspace import checkpoint, run_concurrently, measure

# Target number of scores, existing and new, to merge per task.
SCORES_PER_TASK = 1 << 19

_MOMENTS_SCHEMA = ", ".join(
    f"n_{arm} bigint, mean_{arm} double, var_{arm} double" for arm in ARMS
)
# Table schemas for a ledger entry. ``buckets`` maps each bucket to its latest totals directory.
_SCHEMAS = {
    "state": "scoring_digest string, n_buckets int, buckets map<int, string>",
    "totals": "cluster_id string, patient_id string, diagnosis string, arm string, score double",
    "moments": f"bucket int, cluster_id string, {_MOMENTS_SCHEMA}",
    "report": f"cluster_id string, {_MOMENTS_SCHEMA}, t_score double",
}


def _aggregate_subject_totals(
    scores_df: DataFrame, n_scores: int, n_buckets: int
) -> DataFrame:
    """Sum scores per cluster and subject, given ``n_scores`` rows in ``n_buckets`` buckets.

    The bucket count stays fixed as a ledger grows, so buckets are split into task-sized partitions.
    Few subjects repeat, so partial aggregation before the shuffle would only waste task memory.
    """
    parts_per_bucket = (
        math.ceil(n_scores / n_buckets / SCORES_PER_TASK) if n_scores else 1
    )
    partition_id = F.col("bucket") * parts_per_bucket + F.pmod(
        F.hash("cluster_id"), parts_per_bucket
    )
    return (
        scores_df.withColumn("part", partition_id)
        .repartitionById(
            estimate_task_count(scores_df, n_scores, SCORES_PER_TASK), "part"
        )
        .groupBy("part", "bucket", "cluster_id", *ARM_SUBJECT_KEY)
        .agg(F.sum("score").alias("score"))
        .drop("part")
    )


class ScoreLedger:
    """Persistent scoring state for one catalog and header, with a labeled entry per increment."""

    def __init__(self, output: Output, header: Matrix, index: ClusterIndex):
        self.output = output
        self.header = header
        self.index = index

    def add(self, label: str, rows_df: DataFrame, after: str | None) -> None:
        """Build entry ``label`` from entry ``after`` and ``rows_df``, unless already committed."""
        spark = self.output.spark
        entries = self._entries()
        previous_dirs = [entries[after]] if after else []
        if label in entries:
            self._state([entries[label]])
            return
        n_buckets, bucket_dirs = self._state(previous_dirs)
        bucket = F.pmod(F.xxhash64(*SUBJECT_KEY), n_buckets).cast("int").alias("bucket")
        totals_df = score_sets(
            self.header.with_rows(select_arms(rows_df)), self.index, ARM_SUBJECT_KEY
        )
        if bucket_dirs:
            new_df, metrics = measure(
                checkpoint, totals_df, touched=F.collect_set(bucket), n=F.count("*")
            )
            existing_df = self._totals(
                {b: bucket_dirs[b] for b in bucket_dirs.keys() & metrics["touched"]}
            )
            scores_df = existing_df.unionByName(new_df).select("*", bucket)
            totals_df = _aggregate_subject_totals(
                scores_df, existing_df.count() + metrics["n"], len(metrics["touched"])
            )
        else:
            totals_df = totals_df.select("*", bucket).hint("rebalance", "bucket")

        with self.output.new_version(label) as entry_dir:
            updated_buckets = self._write_totals(totals_df, entry_dir)
            stored_df = self._totals(updated_buckets).select("*", bucket)
            unchanged_df = self._read("moments", previous_dirs).where(
                ~F.col("bucket").isin(list(updated_buckets))
            )
            moments_df = group_stats(stored_df, ["bucket", "cluster_id"], "arm", ARMS)
            moments_df.unionByName(unchanged_df).hint("rebalance").write.parquet(
                f"{entry_dir}/moments"
            )
            pooled_df = pool_moments(
                self._read("moments", [entry_dir]), ["cluster_id"], ARMS
            )
            state_row = self._scoring_digest, n_buckets, bucket_dirs | updated_buckets
            state_df = local_table(spark, [state_row], _SCHEMAS["state"])
            run_concurrently(
                spark,
                lambda: pooled_df.select("*", t_score()).write.parquet(
                    f"{entry_dir}/report"
                ),
                lambda: state_df.write.parquet(f"{entry_dir}/state"),
            )

    def report(self, label: str | None) -> DataFrame:
        """Return both arms' moments and ``t_score`` per cluster as of ``label`` (empty if None)."""
        return self._read("report", [self._entries()[label]] if label else [])

    def _entries(self) -> dict[str, str]:
        return {version.label: version.path for version in self.output.versions()}

    def _read(self, table_name: str, entry_dirs: list[str]) -> DataFrame:
        paths = (f"{entry_dir}/{table_name}" for entry_dir in entry_dirs)
        return self.output.spark.read.schema(_SCHEMAS[table_name]).parquet(*paths)

    def _totals(self, bucket_dirs: dict[int, str]) -> DataFrame:
        paths = (
            f"{self.output.path}/{bucket_dir}" for bucket_dir in bucket_dirs.values()
        )
        return self.output.spark.read.schema(_SCHEMAS["totals"]).parquet(*paths)

    def _write_totals(self, totals_df: DataFrame, entry_dir: str) -> dict[int, str]:
        """Write totals partitioned by ``bucket`` and return each bucket's ledger-relative path."""
        totals_df.write.partitionBy("bucket").parquet(f"{entry_dir}/totals")
        paths = glob(self.output.spark, f"{escape_glob(entry_dir)}/totals/bucket=*")
        return {
            int(path.rpartition("=")[2]): "/".join(path.split("/")[-3:])
            for path in paths
        }

    @cached_property
    def _scoring_digest(self) -> str:
        """Hash of the weights and header; changes if the same cells would score differently."""
        weights_hash = self.index.weights.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
        scoring_inputs = weights_hash, self.header.positions, self.header.genes
        return hashlib.sha256(repr(scoring_inputs).encode()).hexdigest()

    def _state(self, entry_dirs: list[str]) -> tuple[int, dict[int, str]]:
        """Validate an entry and return its bucket count and directories, or defaults if none."""
        if not entry_dirs:
            return get_shuffle_partitions(self.index.weights), {}
        scoring_digest, n_buckets, bucket_dirs = self._read("state", entry_dirs).first()
        if scoring_digest != self._scoring_digest:
            raise ValueError(
                f"The scores in {self.output.path} are those of another catalogue or header; "
                "use a new output folder."
            )
        return n_buckets, bucket_dirs
