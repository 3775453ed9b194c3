"""Supervised learning jobs for case-control classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.codes import CASE, CONTROL, STAGE_CODES
from cohortlens.models.markers import learn_signature
from cohortlens.models.profiles import LogProfiles
from cohortlens.models.risk import RiskModel, cross_validate, train_risk_model
from cohortlens.operators.cohorts import label_cohorts, select_arms, select_cohort
from cohortlens.operators.hypotheses import rank_sum_test
from cohortlens.operators.joins import local_table
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study


def diagnosis_classifier(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify each case and control sample from its cluster scores, cross-validated by patient.

    The AUC of the held-out predictions is written to the ``performance`` table.
    """
    study = Study(spark, data_dir)
    predictions = cross_validate(
        study.matrix.transform(select_arms), study.index, folds, seed
    )
    scores = predictions.select(
        F.lit("model").alias("cluster_id"),
        F.when(F.col("label") == 1, CASE).otherwise(CONTROL).alias("arm"),
        F.col("probability").alias("score"),
    )
    output = Output.of_job(spark, output_dir, "diagnosis_classifier")
    (output / "performance").write(
        rank_sum_test(scores).select("n_case", "n_control", "auc")
    )
    return predictions


def mci_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each sample's disease risk with a model trained without the MCI cohort.

    The model is saved to ``model`` with its clusters and their scaling, then reloaded for scoring.
    """
    study = Study(spark, data_dir)
    model_output = Output.of_job(spark, output_dir, "mci_risk_scores") / "model"
    train_risk_model(study.matrix.transform(select_arms), study.index).save(
        model_output
    )
    labeled_matrix = study.matrix.transform(select_cohort, STAGE_CODES).transform(
        label_cohorts
    )
    return RiskModel.load(model_output).apply(labeled_matrix, keep=["cohort"])


def sparse_marker_genes(
    spark: SparkSession, data_dir: str, size: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Fit a sparse, weighted gene signature for a low-cost targeted assay.

    The output includes the mean and standard deviation used to z-score each column's log values.
    """
    matrix = Study(spark, data_dir).matrix.transform(select_arms)
    profiles = LogProfiles.of(matrix, keep=["arm"])
    scaler = profiles.scale
    markers = [
        (
            matrix.positions[i],
            matrix.genes[i],
            weight,
            scaler.means[i],
            scaler.deviations[i],
        )
        for i, weight in learn_signature(profiles, size).items()
    ]
    schema = "pos bigint, gene_id string, weight double, mean double, deviation double"
    written_df = Output.of_job(spark, output_dir, "sparse_marker_genes").write(
        local_table(spark, markers, schema)
    )
    return written_df.select("pos", "gene_id", "weight")
