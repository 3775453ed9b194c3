"""Data quality checks for genes and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models.profiles import LogProfiles
from cohortlens.operators import quality
from cohortlens.operators.joins import Lookup
from cohortlens.operators.neighbours import find_correlated_samples
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.workspace import run_concurrently


def gene_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each gene column's missing values, zeros, dispersion and exact median."""
    return quality.profile_genes(Study(spark, data_dir).matrix)


def row_quality_outliers(
    spark: SparkSession,
    data_dir: str,
    max_z: float = 3.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag samples with too many missing values or an outlying mean log value.

    Full rows are written to the ``sound`` table if they pass and to ``flagged`` otherwise.
    """
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "row_quality_outliers")
    qc_results = quality.classify_row_quality(study.matrix, max_z)
    flagged = Lookup(qc_results.where(F.col("verdict") != "ok"))
    run_concurrently(
        spark,
        lambda: (output / "sound").write(
            flagged.join(study.rows, ["row_id"], how="anti")
        ),
        lambda: (output / "flagged").write(flagged.join(study.rows, ["row_id"])),
    )
    return qc_results


def repeated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with multiple rows, which the ranking either sums or counts in both arms."""
    return quality.summarize_patients(Study(spark, data_dir).rows).where(
        F.col("n_rows") > 1
    )


def replicate_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concordance of log values between each patient's consecutive replicates."""
    study = Study(spark, data_dir)
    return quality.compare_reruns(study.matrix_of(study.table("expression_rows")))


def find_sample_mixups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    recall: float = 0.98,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate samples with different patient IDs.

    Non-sparse samples are compared by the correlation of their centered log profiles. A pair at
    the threshold is found with probability ``recall``, which increases for higher correlations.
    """
    profiles = LogProfiles.of(
        Study(spark, data_dir).matrix, keep=["row_id", "patient_id"]
    )
    dense_rows = profiles.rows.where(
        ~quality.is_sparse(F.size(F.array_compact("logs")), profiles.width)
    )
    samples = dense_rows.select(
        "row_id", "patient_id", profiles.centred().alias("profile")
    )
    return find_correlated_samples(samples, threshold, recall, seed)
