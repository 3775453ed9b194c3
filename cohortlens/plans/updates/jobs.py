"""Jobs that merge new input into stored state. Reruns against the same directory are idempotent."""

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.times import utc_month
from cohortlens.operators.cohorts import select_arms
from cohortlens.operators.contrasts import t_scores
from cohortlens.operators.joins import Lookup
from cohortlens.operators.members import member_list, aggregate_members
from cohortlens.operators.readings import current_diagnoses, with_parsed_values
from cohortlens.operators.scoring import ARM_SUBJECT_KEY, score_sets
from cohortlens.sources.catalog_file import find_malformed_lines, parse_catalog
from cohortlens.sources.keyed_table import upsert
from cohortlens.sources.outputs import Output
from cohortlens.sources.score_ledger import ScoreLedger
from cohortlens.sources.study import Study
from cohortlens.workspace import checkpoint, run_concurrently


class MonthPartition(NamedTuple):
    """A non-empty UTC month, with a digest of its row ids and a filter for predicate pushdown."""

    name: str
    digest: int
    condition: Column


def list_month_partitions(
    df: DataFrame, timestamp_col: str, id_col: str
) -> list[MonthPartition]:
    """List the UTC months present in a timestamp column, oldest first."""
    timestamp = F.col(timestamp_col)
    by_month = df.where(timestamp.isNotNull()).groupBy(utc_month(timestamp))
    micros = F.unix_micros(timestamp)
    month_stats = by_month.agg(
        F.min(micros), F.max(micros), F.bit_xor(F.xxhash64(id_col))
    )
    return [
        MonthPartition(
            name,
            digest,
            timestamp.between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds)),
        )
        for name, *bounds, digest in sorted(
            month_stats.collect(), key=lambda row: row[1]
        )
    ]


def compare_releases(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Merge two tables of ``cluster_id`` and sorted ``members``, and classify each change."""
    old, new = F.col("old"), F.col("new")
    existing = stored.selectExpr("cluster_id", "members AS old")
    joined = existing.join(
        release.selectExpr("cluster_id", "members AS new"), "cluster_id", "full"
    )
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "kept")
        .when(old == new, "same")
    )
    merged_members = F.coalesce(new, old)

    def count_set_difference(left: Column, right: Column) -> Column:
        genes = F.array_except(member_list(left), member_list(right))
        return F.size(F.array_remove(genes, "")).cast("bigint")

    return joined.select(
        "cluster_id",
        change.otherwise("changed").alias("change"),
        merged_members.alias("members"),
        count_set_difference(merged_members, old).alias("n_gained"),
        count_set_difference(old, merged_members).alias("n_lost"),
    )


def upsert_catalog_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new catalogue release into the ``catalog`` table and report each cluster's change.

    The first run seeds the table, one row per cluster, from the study's stored catalogue.
    Malformed release lines are written to ``quarantine``. Reapplying a release is idempotent.
    """
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "upsert_catalog_release")
    table = output / "catalog"
    release = study.lines("cluster_lines")

    def read_or_seed_catalog() -> DataFrame:
        if table.versions():
            return table.read()
        return table.write(
            aggregate_members(study.catalog).select("cluster_id", "members")
        )

    stored, release_entries, _ = run_concurrently(
        spark,
        read_or_seed_catalog,
        lambda: checkpoint(aggregate_members(parse_catalog(release))),
        lambda: (output / "quarantine").write(find_malformed_lines(release)),
    )
    changes = checkpoint(compare_releases(stored, release_entries))
    table.write(changes.select("cluster_id", "members"))
    return changes


def upsert_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest numeric reading per patient and gene into ``latest``, month by month.

    Readings are batched by ``received_at`` and deduplicated by latest ``measured_at``, so
    late-arriving data never overwrites a newer measurement. Invalid readings are written to
    ``quarantine``.
    """
    output = Output.of_job(spark, output_dir, "upsert_latest_readings")
    study = Study(spark, data_dir)
    readings = with_parsed_values(study.spread_table("gene_readings", "reading_id"))
    key = ["patient_id", "gene_id"]
    reject_reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"no {name}") for name in [*key, "value"])
    )
    valid = readings.where(reject_reason.isNull()).select(
        *key, "reading_id", "diagnosis", "value", "measured_at", "received_at"
    )
    table = output / "latest"

    def upsert_by_month() -> None:
        for month in list_month_partitions(
            study.table("gene_readings"), "received_at", "reading_id"
        ):
            increment = valid.where(month.condition).drop("received_at")
            upsert(table, increment, key, recency=["measured_at", "reading_id"])

    invalid = (
        readings.withColumn("reason", reject_reason)
        .dropna(subset="reason")
        .drop("value")
    )
    run_concurrently(
        spark, upsert_by_month, lambda: (output / "quarantine").write(invalid)
    )
    return table.read(valid.drop("received_at").schema)


def apply_diagnoses(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Set the diagnosis on all rows of each updated patient to their current diagnosis."""
    current = current_diagnoses(updates).select(
        "patient_id", F.col("diagnosis").alias("current")
    )
    joined = Lookup(current).join(
        rows, ["patient_id"], spread_by=["row_id"], how="left"
    )
    return joined.withColumn("diagnosis", F.coalesce("current", "diagnosis")).select(
        *rows.columns
    )


def t_scores_after_rediagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply follow-up diagnoses to a copy of the matrix and compare t-scores before and after.

    The copy is written to the ``matrix`` table. Updates for null or unknown patients are written
    to the ``unmatched_updates`` table.
    """
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "t_scores_after_rediagnosis")
    updates = study.table("diagnosis_updates")

    def write_unmatched_updates() -> None:
        patients = Lookup(
            study.table("expression_rows").select("patient_id").distinct()
        )
        unmatched = patients.join(
            updates, ["patient_id"], spread_by=["update_id"], how="anti"
        )
        (output / "unmatched_updates").write(unmatched)

    updated_rows, index, _ = run_concurrently(
        spark,
        lambda: (output / "matrix").write(apply_diagnoses(study.rows, updates)),
        lambda: study.index,
        write_unmatched_updates,
    )
    scores_before, scores_after = (
        t_scores(score_sets(study.matrix_of(select_arms(rows)), index, ARM_SUBJECT_KEY))
        for rows in (study.rows, updated_rows)
    )
    return (
        scores_before.select("cluster_id", F.col("t_score").alias("t_before"))
        .join(
            scores_after.withColumnRenamed("t_score", "t_after"), "cluster_id", "full"
        )
        .fillna(0, ["n_case", "n_control"])
    )


def incremental_cluster_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the samples into ``ledger`` in monthly increments, with a cluster report after each.

    Each increment scores only that month's rows. Months already completed in ``output_dir`` are
    skipped, so a rerun resumes where the last one stopped. If rows have since been added to or
    removed from a completed month, the reports are recomputed from that month on. Rows with a null
    ``measured_at`` are written to ``quarantine``.
    """
    study = Study(spark, data_dir)
    output = Output.of_job(spark, output_dir, "incremental_cluster_report")
    rows = study.table("expression_rows")
    months, index, _ = run_concurrently(
        spark,
        lambda: list_month_partitions(rows, "measured_at", "row_id"),
        lambda: study.index,
        lambda: (output / "quarantine").write(
            rows.where(F.col("measured_at").isNull())
        ),
    )
    ledger = ScoreLedger(output / "ledger", study.matrix, index)

    def read_report(month: str | None, label: str | None) -> DataFrame:
        load_month = F.lit(month).cast("string").alias("load_month")
        report = ledger.report(label)
        return report.select(load_month, "cluster_id", "n_case", "n_control", "t_score")

    reports, label, cumulative_hash = [read_report(None, None)], None, hashlib.sha256()
    for month in months:
        cumulative_hash.update(f"{month.name} {month.digest} ".encode())
        previous_label, label = (
            label,
            f"{month.name}_{cumulative_hash.hexdigest()[:16]}",
        )
        ledger.add(
            label, study.matrix.rows.where(month.condition), after=previous_label
        )
        reports.append(read_report(month.name, label))
    return reduce(DataFrame.union, reports)
