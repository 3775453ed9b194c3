"""The expression matrix: one row per sample, with all of its measurements in one array.

An array keeps the plan the same size for 20 genes or 20,000, where a column per gene would
overwhelm the optimizer. A gene column has two indices: ``column`` is its index in the array, and
``pos`` is its field position in the matrix file, where the patient and the diagnosis come first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, resize_array
from cohortlens.functions.cells import log_number, number, null_to_zero
from cohortlens.operators.joins import local_table

ID_FIELDS = ("PATIENT_ID", "DIAGNOSIS")
FIRST_GENE_POS = len(ID_FIELDS)
# Caps the size of the header and of all per-column data, so both are safe to broadcast.
MAX_WIDTH = 250_000

MissingPolicy = Literal["zero", "propagate"]


def check_width(n_genes: int) -> None:
    """Raise ``ValueError`` if the header is too wide, rather than truncating it."""
    if n_genes > MAX_WIDTH:
        raise ValueError(f"A matrix can have at most {MAX_WIDTH} gene columns.")


@dataclass(frozen=True)
class Matrix:
    """Sample rows, with the gene id and field position of each element of ``cells``.

    ``cells`` is never longer than ``genes``. If it is shorter, the trailing cells are *absent*.
    This is distinct from *missing* cells, which are present but not numeric.
    """

    rows: DataFrame
    genes: tuple[str, ...]
    positions: tuple[int, ...]
    id_fields: tuple[str, ...] = ID_FIELDS

    @classmethod
    def from_fields(
        cls,
        df: DataFrame,
        genes: Sequence[str],
        positions: Sequence[int] | None = None,
        id_fields: Sequence[str] = ID_FIELDS,
    ) -> "Matrix":
        """Build a matrix from the fields in ``df.cells`` that map to a gene column.

        ``positions`` must be ascending; by default they are contiguous after the two id fields.
        """
        check_width(len(genes))
        contiguous = tuple(range(FIRST_GENE_POS, FIRST_GENE_POS + len(genes)))
        positions = contiguous if positions is None else tuple(positions)
        if positions == contiguous:
            cells = F.slice("cells", 1, len(genes))
        else:
            indices = typed_literal(
                [pos - FIRST_GENE_POS for pos in positions], "array<bigint>"
            )
            valid_indices = F.filter(indices, lambda index: index < F.size("cells"))
            cells = F.transform(
                valid_indices, lambda index: F.get("cells", index.cast("int"))
            )
        return cls(
            df.withColumn("cells", cells), tuple(genes), positions, tuple(id_fields)
        )

    @property
    def width(self) -> int:
        """The number of gene columns."""
        return len(self.genes)

    @property
    def header(self) -> tuple[str, ...]:
        """The names of the id fields and the genes."""
        return (*self.id_fields, *self.genes)

    def with_rows(self, df: DataFrame) -> "Matrix":
        """Return a matrix with the same gene columns and ``df`` as its rows."""
        return replace(self, rows=df)

    def transform(
        self, operator: Callable[..., DataFrame], *args, **kwargs
    ) -> "Matrix":
        """Apply a DataFrame operator to the rows."""
        return self.with_rows(operator(self.rows, *args, **kwargs))

    def padded(self) -> "Matrix":
        """Pad ``cells`` to the full width, so that absent cells become missing cells."""
        return self.with_rows(
            self.rows.withColumn("cells", resize_array(F.col("cells"), self.width))
        )

    def columns(self) -> DataFrame:
        """Return the header as a DataFrame of ``column``, ``pos`` and ``gene_id``."""
        header = zip(range(self.width), self.positions, self.genes)
        return local_table(
            self.rows.sparkSession, header, "column int, pos bigint, gene_id string"
        )

    def pos(self, index_col: str = "column") -> Column:
        """Look up the field position for the gene column index in ``index_col``."""
        return F.get(
            typed_literal(self.positions, "array<bigint>"), F.col(index_col)
        ).alias("pos")

    def gene_id(self, index_col: str = "column") -> Column:
        """Look up the gene id for the gene column index in ``index_col``."""
        return F.get(
            typed_literal(self.genes, "array<string>"), F.col(index_col)
        ).alias("gene_id")

    def numbers(self) -> Column:
        """Parse ``cells`` to a full-width numeric array; missing or absent cells are null."""
        return resize_array(F.transform("cells", number), self.width)

    def log_values(self) -> Column:
        """Parse ``cells`` to a full-width array of log values; missing or absent cells are null."""
        return resize_array(F.transform("cells", log_number), self.width)


def drop_all_missing_rows(df: DataFrame, array_col: str) -> DataFrame:
    """Drop the rows of a materialized DataFrame whose parsed values are all null."""
    return df.where(F.array_max(array_col).isNotNull())


def melt(
    df: DataFrame,
    array_col: Column | str,
    id_cols: Sequence[Column | str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Explode an array into rows of ``id_cols``, the element index ``column`` and ``value_col``."""
    # A non-outer explode would add a non-empty filter that evaluates the array a second time.
    exploded = df.select(
        *id_cols, F.posexplode_outer(array_col).alias("column", value_col)
    )
    return exploded.where(F.col("column").isNotNull())


def melt_matrix(matrix: Matrix) -> DataFrame:
    """Unpivot to one row per cell: the sample columns, ``pos``, ``gene_id`` and ``raw_value``."""
    sample_cols = [column for column in matrix.rows.columns if column != "cells"]
    cells = melt(matrix.rows, "cells", sample_cols, "raw_value")
    return cells.select(*sample_cols, matrix.pos(), matrix.gene_id(), "raw_value")


def melt_numbers(matrix: Matrix, id_cols: Sequence[Column | str] = ()) -> DataFrame:
    """Unpivot to one row per cell with its ``column`` and numeric ``value`` (null if missing)."""
    return melt(matrix.rows, "cells", id_cols).withColumn(
        "value", number(F.col("value"))
    )


def check_missing_policy(missing: str) -> None:
    """Raise ``ValueError`` if ``missing`` is not a supported missing-value policy."""
    if missing not in ("zero", "propagate"):
        raise ValueError(f"missing must be 'zero' or 'propagate', not {missing!r}.")


def clean_values(cells: DataFrame, missing: MissingPolicy = "zero") -> DataFrame:
    """Parse ``raw_value`` into a numeric ``value`` and add an ``is_missing`` flag.

    Missing values are filled with 0, or left null under ``missing='propagate'``.
    """
    check_missing_policy(missing)
    value = F.col("value")
    return cells.withColumn("value", number(F.col("raw_value"))).withColumns(
        {
            "value": null_to_zero(value) if missing == "zero" else value,
            "is_missing": value.isNull(),
        }
    )
