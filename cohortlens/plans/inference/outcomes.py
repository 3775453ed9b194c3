"""Cross-lab meta-analysis and survival analysis of patient follow-up data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.functions.codes import (
    CASE_CODES,
    COHORT_CODES,
    CONTROL_CODES,
    STAGE_CODES,
)
from cohortlens.functions.times import utc_day
from cohortlens.models.hazards import fit_hazards
from cohortlens.operators.cohorts import select_arms, select_cohort
from cohortlens.operators.contrasts import arm_stats
from cohortlens.operators.joins import Lookup
from cohortlens.operators.members import explode_members, join_members
from cohortlens.operators.meta_analysis import hedges_g, pool_random_effects
from cohortlens.operators.scoring import ARM_SUBJECT_KEY, score_sets
from cohortlens.plans.loading.matrix_files import parse_lab_cells
from cohortlens.sources.catalog_file import parse_catalog
from cohortlens.sources.study import Study


def lab_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random-effects meta-analysis of each cluster's case-control effect across lab files.

    Measurement scales differ between labs, so effects are standardized (Hedges' g) before pooling.
    ``q_stat`` and ``tau_sq`` measure heterogeneity between files.
    """
    study = Study(spark, data_dir)
    subject_key = ["file_name", *ARM_SUBJECT_KEY]
    cells = select_arms(parse_lab_cells(study.spread_table("lab_lines", "line_id")))
    members = explode_members(parse_catalog(study.lines("cluster_lines")))
    scores = (
        join_members(cells.select(*subject_key, "gene_id", "value"), members)
        .groupBy("cluster_id", *subject_key)
        .agg(null_to_zero(F.sum("value")).alias("score"))
    )
    effects = hedges_g(arm_stats(scores, ["cluster_id", "file_name"]))
    return pool_random_effects(effects).withColumnRenamed("n_studies", "n_files")


def compute_follow_up(samples: DataFrame, updates: DataFrame) -> DataFrame:
    """Return time-to-event data for patients who were disease-free at baseline and had follow-up.

    The baseline is the patient's first ``row_id``. ``days`` counts from that sample to the first
    later visit with a case diagnosis (``event`` is true), or is censored at the last visit.
    """
    first_sample = F.min(F.struct("row_id", "diagnosis", "measured_at")).alias("first")
    baselines = (
        samples.groupBy("patient_id").agg(first_sample).select("patient_id", "first.*")
    )
    at_risk = select_cohort(baselines, CONTROL_CODES + COHORT_CODES["mci"]).drop(
        "diagnosis"
    )
    valid_updates = select_cohort(updates, STAGE_CODES)
    visits = Lookup(at_risk).join(
        valid_updates, ["patient_id"], spread_by=["update_id"]
    )
    onset = F.min(F.when(F.col("diagnosis").isin(*CASE_CODES), F.col("visit_at")))
    days = F.datediff(
        utc_day(F.coalesce(onset, F.max("visit_at"))), utc_day(F.col("measured_at"))
    )
    return (
        visits.where(F.col("visit_at") > F.col("measured_at"))
        .groupBy("row_id", "measured_at")
        .agg(days.alias("days"), onset.isNotNull().alias("event"))
        .drop("measured_at")
    )


def cluster_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hazard ratio for diagnosis associated with each cluster's baseline score."""
    study = Study(spark, data_dir)
    follow_up = Lookup(
        compute_follow_up(
            study.table("expression_rows"), study.table("diagnosis_updates")
        )
    )
    baseline_matrix = study.matrix.transform(follow_up.join, ["row_id"])
    scores = score_sets(baseline_matrix, study.index, ["row_id", "days", "event"])
    return fit_hazards(scores.withColumn("score", F.round("score", 6)))
