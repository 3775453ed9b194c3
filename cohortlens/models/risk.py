"""Case/control classification with logistic regression on cluster scores.

No feature selection is applied. Each cluster's penalty is inversely proportional to its squared
correlation with the training labels, so the many uninformative clusters add little noise. Clusters
with identical genes and weights are deduplicated into one feature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal
from cohortlens.functions.cells import finite, null_to_zero
from cohortlens.functions.codes import CASE
from cohortlens.models.logistic import fit_logistic, probability
from cohortlens.models.profiles import ColumnScale
from cohortlens.operators.dense import map_rows, safe_divide, sum_batches
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.matrix import Matrix
from cohortlens.operators.ordering import number_rows
from cohortlens.operators.scoring import ClusterIndex, score_sets
from cohortlens.sources.outputs import Output
from cohortlens.workspace import checkpoint

# Base regularization strength, divided by each feature's squared correlation with the label.
PENALTY = 1.0
# Patients are hashed into this many buckets, which are then distributed evenly across folds.
_HASH_BUCKETS = 1024
# Features with a standard deviation below this threshold are treated as constant.
_MIN_DEVIATION = 1e-6
_MIN_CORRELATION = 1e-3
# Sentinel fold for rows that are never held out.
_NO_FOLD = -1


def _signed_log(score: Column) -> Column:
    """Apply a sign-preserving log transform (asinh), mapping null and non-finite scores to 0."""
    return null_to_zero(finite(F.asinh(score)))


@dataclass(frozen=True)
class RiskModel:
    """Logistic model that references genes by ID, so it applies to any matrix with those genes.

    ``features`` has one row per cluster: ``genes`` (measured gene ID to occurrence count), the
    ``mean`` and standard ``deviation`` of its signed-log score, and its ``coefficient``.
    """

    intercept: float
    features: DataFrame

    def apply(self, matrix: Matrix, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``row_id``, the ``keep`` columns and ``risk`` (case probability) for each row."""
        key_cols = ["row_id", *keep]
        slope = F.col("coefficient") / F.col("deviation")
        gene_weights = self.features.select(
            "cluster_id", F.explode("genes").alias("gene_id", "weight")
        )
        index = ClusterIndex(
            gene_weights.join(F.broadcast(matrix.columns()), "gene_id")
        )
        (mean_offset,) = self.features.agg(
            null_to_zero(F.sum(slope * F.col("mean")))
        ).first()
        scores = Lookup(self.features.drop("genes")).join(
            score_sets(matrix, index, key_cols), ["cluster_id"], spread_by=["row_id"]
        )
        terms = scores.select(
            *key_cols, (slope * _signed_log(F.col("score"))).alias("term")
        ).union(matrix.rows.select(*key_cols, F.lit(self.intercept - mean_offset)))
        # Decimal addition is exact, so rows with equal scores get identical risks.
        log_odds = F.sum(F.col("term").cast("decimal(27, 12)")).cast("double")
        return terms.groupBy(*key_cols).agg((1 / (1 + F.exp(-log_odds))).alias("risk"))

    def save(self, output: Output) -> None:
        """Write the model as a table, with the intercept in a row whose ``cluster_id`` is null."""
        intercept = local_table(output.spark, [[self.intercept]], "coefficient double")
        output.write(self.features.unionByName(intercept, allowMissingColumns=True))

    @classmethod
    def load(cls, output: Output) -> "RiskModel":
        """Load a model written by ``save``."""
        table = output.read()
        is_intercept = F.col("cluster_id").isNull()
        return cls(
            table.where(is_intercept).first().coefficient, table.where(~is_intercept)
        )


class _FittedModel(NamedTuple):
    """Feature scaling parameters and fitted coefficients, with the intercept first."""

    scale: ColumnScale
    coefficients: np.ndarray


def train_risk_model(matrix: Matrix, index: ClusterIndex) -> RiskModel:
    """Fit a single model on all rows of a matrix with an ``arm`` column."""
    training_df = matrix.rows.withColumns({"fold": F.lit(_NO_FOLD), "n_runs": F.lit(1)})
    distinct_index = index.distinct()
    ((scale, coefficients),) = _fit_fold_models(
        _with_feature_values(matrix.with_rows(training_df), distinct_index), n_models=1
    )
    gene_weights = F.collect_set(F.struct(matrix.gene_id(), "weight"))
    genes = distinct_index.weights.groupBy("cluster_id").agg(
        F.map_from_entries(gene_weights).alias("genes")
    )
    feature_params = local_table(
        matrix.rows.sparkSession,
        zip(
            range(1, len(coefficients)), scale.means, scale.deviations, coefficients[1:]
        ),
        "nth bigint, mean double, deviation double, coefficient double",
    )
    features = (
        number_rows(genes, ["cluster_id"], "nth")
        .rows.join(feature_params, "nth")
        .drop("nth")
    )
    return RiskModel(float(coefficients[0]), features.where("deviation > 0"))


def cross_validate(
    matrix: Matrix, index: ClusterIndex, n_folds: int, seed: int
) -> DataFrame:
    """Return ``row_id``, ``patient_id``, ``label``, ``fold`` and the out-of-fold ``probability``.

    Penalties and feature scaling are also fitted without the held-out fold. Patients have equal
    training weight regardless of row count. Otherwise, a patient with many rows would bias all
    models but one, and probabilities would not be comparable across folds.
    """
    patients = checkpoint(
        matrix.rows.groupBy("patient_id").agg(F.count("*").alias("n_runs"))
    )
    multi_run_patients = Lookup(patients.where("n_runs > 1"))
    df = multi_run_patients.join(
        matrix.rows, ["patient_id"], spread_by=["row_id"], how="left"
    )
    training_df = df.fillna(1, "n_runs").withColumn(
        "fold", assign_patient_folds(patients, n_folds, seed)
    )
    examples = _with_feature_values(matrix.with_rows(training_df), index.distinct())
    models = _fit_fold_models(examples, n_folds)

    def predict_out_of_fold(folds: np.ndarray, values: np.ndarray) -> np.ndarray:
        probabilities = [
            probability(scale.standardized(values), coefficients)
            for scale, coefficients in models
        ]
        return np.take_along_axis(np.transpose(probabilities), folds[:, None], axis=1)

    prediction = map_rows(predict_out_of_fold, "fold", "values", of=examples)[0]
    return examples.withColumn("probability", prediction).drop("n_runs", "values")


def assign_patient_folds(patients: DataFrame, n_folds: int, seed: int) -> Column:
    """Return a fold column keyed on ``patient_id``, balancing the distinct ``patients``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "patient_id"), F.lit(_HASH_BUCKETS)).cast(
        "int"
    )
    bucket_sizes = dict(patients.groupBy(bucket).count().collect())
    *bucket_offsets, total = accumulate(
        (bucket_sizes.get(i, 0) for i in range(_HASH_BUCKETS)), initial=0
    )
    folds = [offset * n_folds // max(total, 1) for offset in bucket_offsets]
    return F.get(typed_literal(folds, "array<int>"), bucket)


def _with_feature_values(matrix: Matrix, index: ClusterIndex) -> DataFrame:
    """Return checkpointed examples with signed-log scores in ``values``, ordered by cluster ID."""
    labelled_df = matrix.padded().rows.withColumn(
        "label", (F.col("arm") == CASE).cast("int")
    )
    scores = index.score_arrays(
        labelled_df, ["row_id", "patient_id", "label", "fold", "n_runs"], "values"
    )
    return checkpoint(scores.withColumn("values", F.transform("values", _signed_log)))


def _fit_fold_models(examples: DataFrame, n_models: int) -> list[_FittedModel]:
    """Fit one model per held-out ``fold``, weighting each example by 1 / ``n_runs``."""
    df = examples.select("label", "fold", "n_runs", "values")
    (n_features,) = df.select(F.size("values")).first() or (0,)

    def compute_weights(folds: np.ndarray, n_runs: np.ndarray) -> np.ndarray:
        return (folds != np.arange(n_models)[:, None]) / n_runs

    def compute_weighted_sums(
        y: np.ndarray, folds: np.ndarray, n_runs: np.ndarray, x: np.ndarray
    ) -> list:
        y = y[:, None]
        return [
            compute_weights(folds, n_runs) @ term
            for term in (np.ones_like(y), y, x, x * x, x * y)
        ]

    n, *sums = sum_batches(
        df, compute_weighted_sums, *[(n_models, 1)] * 2, *[(n_models, n_features)] * 3
    )
    y, x, xx, xy = (safe_divide(total, n) for total in sums)
    deviations = np.sqrt(np.where(xx - x * x > _MIN_DEVIATION**2, xx - x * x, 0))
    correlations = safe_divide(
        np.abs(xy - x * y), deviations * np.sqrt(np.abs(y * (1 - y)))
    )
    scales = list(map(ColumnScale, x, deviations))

    def iter_training_data(
        y: np.ndarray, folds: np.ndarray, n_runs: np.ndarray, x: np.ndarray
    ) -> Iterator:
        for scale, weights in zip(scales, compute_weights(folds, n_runs)):
            yield scale.standardized(x[weights > 0]), y[weights > 0], weights[
                weights > 0
            ]

    penalties = PENALTY / np.maximum(correlations, _MIN_CORRELATION) ** 2
    return list(
        map(_FittedModel, scales, fit_logistic(df, iter_training_data, penalties))
    )
