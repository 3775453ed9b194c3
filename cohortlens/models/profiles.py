"""Log-transformed matrix rows, parsed once and checkpointed for iterative model fitting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.moments import Moments
from cohortlens.operators.dense import map_rows, safe_divide
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import Matrix, melt, drop_all_missing_rows
from cohortlens.workspace import checkpoint


@dataclass(frozen=True)
class ColumnScale:
    """Per-column mean and population standard deviation; both 0 for an all-null column."""

    means: np.ndarray
    deviations: np.ndarray

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Subtract the column means, filling missing values with 0."""
        return np.nan_to_num(values - self.means) * (self.deviations > 0)

    def standardized(self, values: np.ndarray) -> np.ndarray:
        """Return z-scores, with 0 for missing values and constant columns."""
        return safe_divide(self.centred(values), self.deviations)


@dataclass(frozen=True)
class LogProfiles:
    """Materialized rows with a ``logs`` array holding one nullable log value per gene column."""

    rows: DataFrame
    n_rows: int
    scale: ColumnScale

    @classmethod
    def of(
        cls, matrix: Matrix, keep: Sequence[str] = ("row_id",), skip_empty: bool = False
    ) -> "LogProfiles":
        """Checkpoint the log values and ``keep`` columns, optionally dropping all-missing rows."""
        df = checkpoint(matrix.rows.select(*keep, matrix.log_values().alias("logs")))
        return cls.measure(
            drop_all_missing_rows(df, "logs") if skip_empty else df, matrix.width
        )

    @classmethod
    def measure(cls, df: DataFrame, width: int) -> "LogProfiles":
        """Compute column statistics for materialized rows that already have ``logs``."""
        moments = Moments.of(F.col("value"))
        column_stats = (
            melt(df, "logs")
            .groupBy("column")
            .agg(F.count("*"), moments.mean, moments.std)
        )
        summary = np.zeros((width, 3))
        for column, *statistics in column_stats.collect():
            summary[column] = [statistic or 0 for statistic in statistics]
        counts, means, deviations = summary.T
        return cls(df, int(counts.max(initial=0)), ColumnScale(means, deviations))

    @property
    def width(self) -> int:
        """The number of gene columns."""
        return len(self.scale.means)

    def centred(self) -> Column:
        """Return each row's log values minus the column means, with 0 for missing values."""
        return map_rows(self.scale.centred, "logs", of=self.rows)


def per_gene_table(matrix: Matrix, **parameters: np.ndarray) -> DataFrame:
    """Build a table of ``pos``, ``gene_id`` and one scalar or array column per parameter."""
    fields = [
        f"{name} {'double' if values.ndim == 1 else 'array<double>'}"
        for name, values in parameters.items()
    ]
    rows = zip(
        matrix.positions,
        matrix.genes,
        *(values.tolist() for values in parameters.values()),
    )
    return local_table(
        matrix.rows.sparkSession,
        rows,
        ", ".join(["pos bigint, gene_id string", *fields]),
    )
