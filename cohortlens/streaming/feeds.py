"""Streaming jobs for gene readings and diagnosis updates.

These jobs accept arbitrarily late data, so they use no watermark and deduplication keys are never
evicted from state. That is why ``build_session`` selects Spark's RocksDB state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import log_value
from cohortlens.functions.codes import CONTROL_CODES
from cohortlens.functions.moments import Moments
from cohortlens.functions.times import utc_day
from cohortlens.operators.cohorts import label_cohorts, select_cohort
from cohortlens.operators.contrasts import pool_moments
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix, melt_numbers
from cohortlens.operators.members import explode_members
from cohortlens.operators.readings import current_diagnoses, with_parsed_values
from cohortlens.sources.outputs import Output
from cohortlens.sources.study import Study
from cohortlens.streaming.sinks import (
    StreamJob,
    append_to_table,
    create_checkpointed_writer,
    upsert_into_table,
)
from cohortlens.workspace import checkpoint, stage

# A reading is late if the delay between measurement and receipt exceeds this threshold.
MAX_DELAY = timedelta(hours=24)

_CLUSTER_STATS_SCHEMA = "cluster_id string, cohort string, n_readings bigint, mean_value double, std_value double"


def maintain_cluster_stats(
    readings: DataFrame, catalog: DataFrame, output: Output
) -> StreamJob:
    """Maintain the count, mean and standard deviation per cluster and cohort in ``table``.

    The stream aggregates numeric readings per gene, and each micro-batch rolls the results up to
    clusters. Each reading is therefore processed once, even if its gene belongs to many clusters.
    """
    numeric_readings = label_cohorts(
        with_parsed_values(readings).dropna(subset=["gene_id", "value"])
    )
    gene_moments = (
        numeric_readings.select("reading_id", "gene_id", "cohort", "value")
        .dropDuplicates(["reading_id"])
        .groupBy("gene_id", "cohort")
        .agg(*Moments.of(F.col("value")).columns())
    )
    members = stage(explode_members(catalog).select("cluster_id", "gene_id").distinct())
    table = output / "table"

    def write_cluster_stats(batch_df: DataFrame, batch_id: int) -> None:
        member_moments = checkpoint(
            Lookup(batch_df).join(members, ["gene_id"], spread_by=["cluster_id"])
        )
        stats = pool_moments(member_moments, ["cluster_id", "cohort"]).selectExpr(
            "cluster_id",
            "cohort",
            "n AS n_readings",
            "mean AS mean_value",
            "sqrt(var) AS std_value",
        )
        table.write(stats, label=f"batch-{batch_id}")

    writer = (
        create_checkpointed_writer(gene_moments, output)
        .outputMode("complete")
        .foreachBatch(write_cluster_stats)
    )
    return StreamJob(writer, lambda: table.read(_CLUSTER_STATS_SCHEMA))


def stream_cluster_reading_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute running statistics per cluster and cohort from the deduplicated readings stream."""
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "stream_cluster_reading_stats")
    return maintain_cluster_stats(
        study.stream("gene_readings", files_per_batch), study.catalog, output
    ).drain()


def maintain_daily_stats(readings: DataFrame, output: Output) -> StreamJob:
    """Upsert counts and means per gene and UTC day. Late readings count only toward ``n_late``."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("measured_at")
    dated_readings = with_parsed_values(
        readings.dropna(subset=["gene_id", "measured_at"])
    ).select(
        "reading_id",
        utc_day(F.col("measured_at")).alias("day"),
        "gene_id",
        "value",
        (delay_micros <= MAX_DELAY // timedelta(microseconds=1)).alias("on_time"),
    )
    on_time, value = F.col("on_time"), F.col("value")
    daily_stats = (
        dated_readings.dropDuplicates(["reading_id"])
        .groupBy("day", "gene_id")
        .agg(
            F.count_if(on_time).alias("n_readings"),
            F.count_if(on_time & value.isNull()).alias("n_missing"),
            F.count_if(~on_time).alias("n_late"),
            F.avg(F.when(on_time, value)).alias("mean_value"),
        )
    )
    return upsert_into_table(daily_stats, output, key=["day", "gene_id"])


def stream_daily_gene_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily volume, missing values and mean per gene, counting late readings separately."""
    readings = Study(spark, data_dir).stream("gene_readings", files_per_batch)
    return maintain_daily_stats(
        readings, Output.of_job(spark, output_dir, "stream_daily_gene_stats")
    ).drain()


def emit_outlier_alerts(
    readings: DataFrame, matrix: Matrix, max_z: float, output: Output
) -> StreamJob:
    """Append readings whose absolute log-scale z-score against the controls exceeds ``max_z``."""
    control_cells = melt_numbers(matrix.transform(select_cohort, CONTROL_CODES))
    baselines = control_cells.groupBy(matrix.gene_id()).agg(
        *Moments.of(log_value(F.col("value"))).columns()
    )
    baseline = Moments.read()
    z_score = F.try_divide(log_value(F.col("value")) - baseline.mean, baseline.std)
    alerts = (
        Lookup(baselines)
        .join(with_parsed_values(readings), ["gene_id"], spread_by=["reading_id"])
        .select(
            "reading_id", "patient_id", "gene_id", "value", z_score.alias("z_score")
        )
        .where(F.abs("z_score") > max_z)
    )
    # Deduplicate after filtering so that the state store only tracks alerts.
    return append_to_table(alerts.dropDuplicates(["reading_id"]), output)


def stream_outlier_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_z: float = 4.0,
) -> DataFrame:
    """Emit an alert for each incoming reading that is an outlier relative to the control cohort."""
    study = Study(spark, data_dir)
    readings = study.stream("gene_readings", files_per_batch)
    output = Output.of_job(spark, output_dir, "stream_outlier_readings")
    return emit_outlier_alerts(readings, study.matrix, max_z, output).drain()


def maintain_diagnoses(updates: DataFrame, output: Output) -> StreamJob:
    """Upsert each patient's latest visit, cohort and first visit as a case."""
    patients = label_cohorts(current_diagnoses(updates)).select(
        "patient_id", "update_id", "diagnosis", "cohort", "visit_at", "first_case_at"
    )
    return upsert_into_table(patients, output, key=["patient_id"])


def stream_current_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each patient's current diagnosis from a stream of out-of-order updates."""
    updates = Study(spark, data_dir).stream("diagnosis_updates", files_per_batch)
    return maintain_diagnoses(
        updates, Output.of_job(spark, output_dir, "stream_current_diagnosis")
    ).drain()
