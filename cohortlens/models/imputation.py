"""Missing value imputation with probabilistic PCA (Tipping and Bishop, 1999)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, double_array_literal
from cohortlens.functions.cells import log_value
from cohortlens.models.profiles import ColumnScale, LogProfiles
from cohortlens.models.spectrum import compute_truncated_svd
from cohortlens.operators.dense import map_rows
from cohortlens.operators.matrix import Matrix, melt, drop_all_missing_rows
from cohortlens.workspace import checkpoint

# Initial number of SVD components, doubled while all of them exceed the noise threshold.
_INITIAL_DIRECTIONS = 32
_MIN_NOISE = 1e-6


def _estimate_signal_rank(
    eigvals: np.ndarray, total: float, n_rows: int, width: int
) -> int:
    """Count the leading ``eigvals`` above the noise remaining after the preceding components.

    Uses the optimal hard threshold for singular values (Gavish and Donoho, 2014).
    """
    ranks = np.arange(len(eigvals))
    min_dim = min(n_rows, width) - ranks
    max_dim = max(n_rows, width) - ranks
    aspect = min_dim / max_dim
    factor = 2 * (aspect + 1) + 8 * aspect / (
        aspect + 1 + np.sqrt(aspect**2 + 14 * aspect + 1)
    )
    rss = total - np.cumsum(eigvals) + eigvals
    return int(np.cumprod(eigvals > factor * rss / min_dim).sum())


@dataclass(frozen=True)
class FactorModel:
    """Models z-scores as ``loadings`` times standard normal factors, plus ``noise`` variance."""

    scale: ColumnScale
    loadings: np.ndarray
    noise: float

    @classmethod
    def fit(cls, profiles: LogProfiles, rank: int | None = None) -> "FactorModel":
        """Fit the model to ``profiles``, estimating ``rank`` from the data if it is not given."""
        scale = profiles.scale
        n_rows = max(profiles.n_rows, 1)
        width = profiles.width
        logs = profiles.rows.select("logs")
        k = _INITIAL_DIRECTIONS if rank is None else rank
        while True:
            components, eigvals, total = compute_truncated_svd(
                logs, scale.standardized, width, k
            )
            n_factors = (
                _estimate_signal_rank(eigvals, total, n_rows, width)
                if rank is None
                else rank
            )
            if rank is not None or n_factors < k:
                break
            k *= 2
        components = components[:, :n_factors]
        eigvals = eigvals[:n_factors]
        noise = max(
            (total - eigvals.sum()) / n_rows / max(width - len(eigvals), 1), _MIN_NOISE
        )
        return cls(
            scale, components * np.sqrt(np.maximum(eigvals / n_rows - noise, 0)), noise
        )

    def predict(self, logs: np.ndarray) -> np.ndarray:
        """Return the expected log value of every cell, given its row's observed values."""
        full_precision = self.loadings.T @ self.loadings + self.noise * np.eye(
            self.loadings.shape[1]
        )
        missing_loadings = (self.loadings[np.isnan(row)] for row in logs)
        projections = self.scale.standardized(logs) @ self.loadings
        # Each row has its own factor-by-factor precision matrix, which can be far larger than the row.
        precisions = (
            full_precision - missing.T @ missing for missing in missing_loadings
        )
        factors = np.array(list(map(np.linalg.solve, precisions, projections)))
        return np.maximum(
            self.scale.means + factors @ self.loadings.T * self.scale.deviations, 0
        )


class Imputation:
    """Predictions for every cell of the rows with at least one observed value.

    A value is held out from the model for validation if ``row_id + pos`` is divisible by
    ``hold_out_every``.
    """

    def __init__(self, matrix: Matrix, hold_out_every: int, rank: int | None = None):
        remainders = typed_literal(
            [-pos % hold_out_every for pos in matrix.positions], "array<int>"
        )

        def mask_and_log(value: Column, remainder: Column) -> Column:
            return F.when(
                F.pmod("row_id", F.lit(hold_out_every)) != remainder, log_value(value)
            )

        parsed = matrix.rows.withColumns(
            {"n_cells": F.size("cells"), "values": matrix.numbers()}
        )
        masked = parsed.withColumn(
            "logs", F.zip_with("values", remainders, mask_and_log)
        ).drop("cells")
        profiles = LogProfiles.measure(
            drop_all_missing_rows(checkpoint(masked), "values"), matrix.width
        )
        self._matrix = matrix
        self._model = FactorModel.fit(profiles, rank)
        predicted = map_rows(self._model.predict, "logs", of=profiles.rows)
        self._rows = checkpoint(profiles.rows.withColumn("predicted", predicted))

    def unseen_cells(self) -> DataFrame:
        """Return the held-out, missing and absent cells.

        Columns are ``row_id``, ``pos``, ``kind``, and the ``actual`` and ``predicted`` log values.
        """
        kind = (
            F.when(F.col("actual").isNotNull(), "held_out")
            .when(F.col("column") < F.col("n_cells"), "missing")
            .otherwise("absent")
            .alias("kind")
        )
        return self._unseen().select(
            "row_id", self._matrix.pos(), kind, "actual", "predicted"
        )

    def held_out_error(self) -> DataFrame:
        """Return ``n_held_out`` and the holdout RMSE of the model and of a column-mean baseline."""
        actual = F.col("actual")
        mean = F.get(double_array_literal(self._model.scale.means), "column")
        return self._unseen().agg(
            F.count(actual).alias("n_held_out"),
            F.sqrt(F.avg((actual - F.col("predicted")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((actual - mean) ** 2)).alias("rmse_of_means"),
        )

    def completed(self) -> DataFrame:
        """Return the rows with missing ``values`` imputed on the original scale."""

        def impute(observed: Column, predicted: Column) -> Column:
            return F.coalesce(observed, F.pow(2, predicted) - 1)

        imputed = self._rows.withColumn(
            "values", F.zip_with("values", "predicted", impute)
        )
        return imputed.drop("n_cells", "logs", "predicted")

    def _unseen(self) -> DataFrame:
        zipped = F.arrays_zip("values", "logs", "predicted")
        cells = melt(self._rows, zipped, ["row_id", "n_cells"], "cell").select(
            "*", "cell.*"
        )
        return cells.where(F.col("logs").isNull()).withColumn(
            "actual", log_value(F.col("values"))
        )
