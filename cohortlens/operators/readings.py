"""Transformations for long-format readings and diagnosis updates from follow-up visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import number, strip
from cohortlens.functions.codes import CASE_CODES
from cohortlens.operators.joins import local_table

NOT_AVAILABLE = "NA"


def with_parsed_values(readings: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into a numeric ``value`` column, which is null if parsing fails."""
    return readings.withColumn("value", number(F.col("raw_value")))


def pivot_readings(readings: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Pivot readings to one row per patient with ``diagnosis``, ``cell_text`` and ``n_filled``.

    Each field is the text of the gene's latest numeric reading, or ``NA`` if there is none.
    Readings are first deduplicated by patient and gene, so no array exceeds the header length.
    """

    def latest_non_null(text: Column) -> Column:
        timestamped = F.struct("measured_at", "reading_id", text.alias("text"))
        return F.max(F.when(text.isNotNull(), timestamped))

    raw = F.col("raw_value")
    header = local_table(
        readings.sparkSession, enumerate(genes), "column int, gene_id string"
    )
    per_cell = (
        readings.where(F.col("patient_id").isNotNull())
        .join(F.broadcast(header), "gene_id", "left")
        .withColumn("cell", F.when(number(raw).isNotNull(), strip(raw)))
        .groupBy("patient_id", "column")
        .agg(
            latest_non_null(F.col("cell")).text.alias("text"),
            latest_non_null(F.col("diagnosis")).alias("code"),
        )
    )
    is_filled = F.col("column").isNotNull() & F.col("text").isNotNull()
    per_patient = per_cell.groupBy("patient_id").agg(
        F.coalesce(F.max("code").text, F.lit(NOT_AVAILABLE)).alias("diagnosis"),
        F.sort_array(
            F.collect_list(F.when(is_filled, F.struct("column", "text")))
        ).alias("filled"),
    )

    def na_padding(previous_idx: Column, end_column: Column) -> Column:
        start_column = F.coalesce(F.get("filled", previous_idx).column + 1, F.lit(0))
        return F.array_repeat(F.lit(NOT_AVAILABLE), end_column - start_column)

    segments = F.transform(
        "filled",
        lambda cell, i: F.array_append(na_padding(i - 1, cell.column), cell.text),
    )
    fields = F.concat(
        F.flatten(segments), na_padding(F.size("filled") - 1, F.lit(len(genes)))
    )
    return per_patient.select(
        "patient_id",
        "diagnosis",
        F.array_join(fields, ",").alias("cell_text"),
        F.size("filled").cast("bigint").alias("n_filled"),
    )


def current_diagnoses(updates: DataFrame) -> DataFrame:
    """Return each patient's latest diagnosis and ``first_case_at``, their first visit as a case.

    Both are min/max aggregates, so this supports streaming and out-of-order or duplicate events.
    """
    case_visit_at = F.when(F.col("diagnosis").isin(*CASE_CODES), F.col("visit_at"))
    return (
        updates.dropna(subset=["patient_id", "diagnosis"])
        .groupBy("patient_id")
        .agg(
            F.max(F.struct("visit_at", "update_id", "diagnosis")).alias("latest"),
            F.min(case_visit_at).alias("first_case_at"),
        )
        .select("patient_id", "latest.*", "first_case_at")
    )
