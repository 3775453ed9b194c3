"""Data quality metrics for gene columns, samples and patient reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import array_sum, evaluate_once, typed_literal
from cohortlens.functions.cells import cast_cells, finite, log_number
from cohortlens.functions.codes import CASE_CODES, CONTROL_CODES
from cohortlens.functions.moments import Moments
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix, melt
from cohortlens.operators.medians import column_medians, compute_median
from cohortlens.operators.ordering import number_rows
from cohortlens.workspace import checkpoint, measure

# A row is sparse if less than this percentage of its gene columns hold numeric values.
MIN_FILLED_PERCENT = 90
# Scales the median absolute deviation to estimate the standard deviation of normal data.
MAD_TO_STD = 1.4826


def is_sparse(n_numbers: Column, width: int) -> Column:
    """Check whether a row has too few numeric values to be reliable."""
    return 100 * n_numbers < MIN_FILLED_PERCENT * width


def profile_genes(matrix: Matrix) -> DataFrame:
    """Compute numeric, missing, absent and zero counts and summary statistics per gene column."""
    parsed = matrix.rows.select(cast_cells(F.col("cells")).alias("cells"))
    rows, metrics = measure(checkpoint, parsed, n_rows=F.count("*"))
    value = F.col("value")
    cells = melt(rows, "cells").withColumn("value", finite(value))
    medians = list(map(column_medians(cells).get, range(matrix.width)))
    moments = Moments.of(value)
    summary = cells.groupBy("column").agg(
        moments.n.alias("n_numbers"),
        F.count_if(value.isNull()).alias("n_missing"),
        (metrics["n_rows"] - F.count("*")).alias("n_absent"),
        F.count_if(value == 0).alias("n_zero"),
        F.min(value).alias("min_value"),
        F.get(typed_literal(medians, "array<double>"), "column").alias("median_value"),
        F.max(value).alias("max_value"),
        moments.mean.alias("mean_value"),
        moments.std.alias("std_value"),
    )
    default_counts = {
        "n_numbers": 0,
        "n_missing": 0,
        "n_absent": metrics["n_rows"],
        "n_zero": 0,
    }
    return (
        matrix.columns()
        .join(summary, "column", "left")
        .drop("column")
        .fillna(default_counts)
    )


def classify_row_quality(matrix: Matrix, max_z: float) -> DataFrame:
    """Return ``row_id``, ``n_numbers``, ``level`` (mean log value), ``robust_z`` and ``verdict``.

    ``robust_z`` standardizes the level by the median and median absolute deviation of all levels.
    The verdict is ``sparse``, else ``outlier`` if ``abs(robust_z) > max_z``, else ``ok``.
    """

    def summarize(logs: Column) -> Column:
        n_numbers = F.size(logs).cast("bigint").alias("n_numbers")
        return F.array(
            F.struct(n_numbers, F.try_divide(array_sum(logs), n_numbers).alias("level"))
        )

    log_values = F.array_compact(F.transform("cells", log_number))
    levels = checkpoint(
        matrix.rows.select("row_id", F.inline(evaluate_once(log_values, summarize)))
    )
    deviation = F.col("level") - F.lit(compute_median(levels, F.col("level")))
    robust_z = F.try_divide(
        deviation, MAD_TO_STD * F.lit(compute_median(levels, F.abs(deviation)))
    )
    verdict = (
        F.when(is_sparse(F.col("n_numbers"), matrix.width), "sparse")
        .when(F.abs(robust_z) > max_z, "outlier")
        .otherwise("ok")
    )
    return levels.withColumns({"robust_z": robust_z, "verdict": verdict})


def summarize_patients(df: DataFrame) -> DataFrame:
    """Count rows and distinct cell arrays, diagnoses and batches per patient."""
    diagnosis = F.col("diagnosis")
    n_case, n_control = (
        F.count_if(diagnosis.isin(*c)) for c in (CASE_CODES, CONTROL_CODES)
    )
    # Shuffle only a digest of the cells. JSON encoding preserves nulls and element boundaries.
    digests = df.withColumn("cells", F.sha2(F.to_json("cells"), 256))
    return digests.groupBy("patient_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("cells").alias("n_profiles"),
        F.count_distinct(F.struct(diagnosis)).alias("n_diagnoses"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("row_id").alias("first_row_id"),
        ((n_case > 0) & (n_control > 0)).alias("in_both_arms"),
    )


def find_previous_runs(df: DataFrame) -> DataFrame:
    """Return ``row_id``, ``patient_id`` and ``previous_row_id`` for all but a patient's first row.

    A window partitioned by patient would send all runs of a pooled control sample to one task. To
    avoid that skew, rows are numbered globally and self-joined on consecutive row numbers.
    """
    runs = number_rows(
        df.select("row_id", "patient_id"), ["patient_id", "row_id"], "nth"
    ).rows
    previous = runs.selectExpr(
        "nth + 1 AS nth", "patient_id", "row_id AS previous_row_id"
    )
    joined = runs.join(previous, ["nth", "patient_id"])
    return joined.select("row_id", "patient_id", "previous_row_id")


def compare_reruns(matrix: Matrix) -> DataFrame:
    """Add log-scale ``n_shared``, ``correlation`` and ``mean_abs_diff`` to ``find_previous_runs``."""
    reruns = Lookup(find_previous_runs(matrix.rows))
    cells = matrix.rows.select("row_id", "cells")
    key_cols = reruns.frame.columns
    current = reruns.join(cells.toDF("row_id", "x"), ["row_id"])
    previous = reruns.join(cells.toDF("previous_row_id", "y"), ["previous_row_id"])
    log_pairs = (
        current.join(previous.select("row_id", "y").hint("merge"), "row_id")
        .select(*key_cols, F.inline_outer(F.arrays_zip("x", "y")))
        .withColumns({"x": log_number(F.col("x")), "y": log_number(F.col("y"))})
    )
    difference = F.col("x") - F.col("y")
    x, y = (
        Moments.of(F.when(difference.isNotNull(), F.col(name))) for name in ("x", "y")
    )
    return log_pairs.groupBy(*key_cols).agg(
        x.n.alias("n_shared"),
        F.when(x.n >= 3, F.try_divide(F.covar_pop("x", "y"), x.std * y.std)).alias(
            "correlation"
        ),
        F.avg(F.abs(difference)).alias("mean_abs_diff"),
    )
