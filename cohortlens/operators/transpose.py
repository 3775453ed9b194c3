"""Matrix transposition that preserves sample order.

A gene-major row has one item per sample, so it grows with the study. It is therefore stored in
*blocks*: bounded ranges of consecutive samples, each transposed within one row in one task. A
gene's row is the concatenation of its blocks. Individual cells are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.arrays import typed_literal, index_array
from cohortlens.functions.csv_fields import split_fields
from cohortlens.operators.joins import Lookup
from cohortlens.operators.matrix import Matrix, melt
from cohortlens.operators.ordering import top_n_per_group, number_rows

MAX_CELLS_PER_BLOCK = 1 << 17


def all_fields() -> Column:
    """Return a matrix row's fields in file order: patient id, diagnosis and cells."""
    return F.concat(F.array("patient_id", "diagnosis"), "cells")


def tag_cells(rows: DataFrame) -> DataFrame:
    """Convert each of the ``cells`` to a struct of its text (``item``) and diagnosis (``tag``)."""

    def tag_cell(cell: Column) -> Column:
        return F.struct(cell.alias("item"), F.col("diagnosis").alias("tag"))

    return rows.withColumn("cells", F.transform("cells", tag_cell))


def rows_per_block(width: int) -> int:
    """Return the number of rows per block, a power of two, for rows of ``width`` items."""
    return 1 << (max(MAX_CELLS_PER_BLOCK // max(width, 1), 1).bit_length() - 1)


def transpose_nested_array(block: Column, width: Column | int) -> Column:
    """Transpose an array of arrays, padding inner arrays shorter than ``width`` with nulls."""
    return F.transform(
        index_array(width), lambda i: F.transform(block, lambda row: F.get(row, i))
    )


def with_block_ids(rows: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``block`` id, non-decreasing in ``row_id`` and shared by a bounded number of rows.

    Line ids from a text file are sequential within each split, so dropping their low bits is
    enough. Stored ids may be sparse, so those rows are first numbered within each ``by`` group.
    """
    shift_bits = rows_per_block(width).bit_length() - 1
    row_id = F.col("row_id")
    id_type = rows.schema["row_id"].dataType
    if isinstance(id_type, StructType):
        last_field = id_type.names[-1]
        return rows.withColumn(
            "block",
            row_id.withField(last_field, F.shiftright(row_id[last_field], shift_bits)),
        )
    numbered = number_rows(rows.select(*by, row_id), [row_id], "nth", by).rows
    block_ids = numbered.select(
        row_id, F.shiftright(F.col("nth") - 1, shift_bits).alias("block")
    )
    return Lookup(block_ids).join(rows, ["row_id"])


def transpose_blocks(
    rows: DataFrame,
    items: Column,
    width: int,
    by: Sequence[str],
    sep: str | None = None,
) -> DataFrame:
    """Transpose each block into ``by``, ``block``, ``column`` and ``items`` in ``row_id`` order.

    ``rows`` must come from ``with_block_ids``. ``items`` is an array or, if ``sep`` is given, a
    delimited string, which cuts the shuffle size to a third. Rows shorter than ``width`` are padded
    with nulls, so a given index always refers to the same sample.
    """
    samples = F.sort_array(F.collect_list(F.struct("row_id", items.alias("items"))))[
        "items"
    ]
    if sep is not None:
        samples = F.transform(samples, lambda text: split_fields(text, sep))
    blocks = rows.groupBy(*by, "block").agg(samples.alias("samples"))
    return melt(
        blocks, transpose_nested_array(F.col("samples"), width), [*by, "block"], "items"
    )


def transpose_matrix(matrix: Matrix, groups: DataFrame | None = None) -> DataFrame:
    """Transpose the whole file into ``pos``, ``name``, ``block`` and ``items``.

    ``pos`` 0 holds the patient ids and ``pos`` 1 the diagnoses; ``name`` is the header field. Given
    a small ``groups`` DataFrame, the rows are grouped by its columns and transposed per group. An
    empty group keeps its header names, each with one empty block.
    """
    header = matrix.header
    by = [] if groups is None else groups.columns
    rows = with_block_ids(matrix.rows, len(header), by)
    blocks = transpose_blocks(rows, all_fields(), len(header), by)
    if groups is not None:
        empty_blocks = groups.join(
            matrix.rows.select(*by).distinct(), by, "anti"
        ).withColumns(
            {
                "column": F.explode(index_array(len(header))),
                "items": typed_literal([], "array<string>"),
            }
        )
        blocks = blocks.unionByName(empty_blocks, allowMissingColumns=True)
    name = F.get(typed_literal(header, "array<string>"), "column").alias("name")
    return blocks.select(*by, _field_position(matrix), name, "block", "items")


def _field_position(matrix: Matrix) -> Column:
    """Map ``column``, an index into ``all_fields``, to its field position in the file."""
    positions = (*range(len(matrix.id_fields)), *matrix.positions)
    return F.get(typed_literal(positions, "array<bigint>"), "column").alias("pos")


def concat_blocks(items_col: str) -> Column:
    """Aggregate a gene-major row's blocks into an ordered list. The row must fit in memory."""
    return F.sort_array(F.collect_list(F.struct("block", items_col)))[items_col]


def slice_matrix(
    matrix: Matrix, by: Sequence[str], n_rows: int = 3, n_cols: int = 10
) -> DataFrame:
    """Return the top-left slice of each group's transposed file, without a full transpose.

    The output has ``by``, ``diagnosis``, ``pos``, ``slot`` and ``item``. ``n_rows`` includes the
    two id rows. ``n_cols`` includes slot 0, reserved for header names, so output slots start at 1.
    """
    n_fields = min(n_rows, len(matrix.id_fields) + matrix.width)
    sliced = matrix.rows.select(
        *by, "row_id", "diagnosis", F.slice(all_fields(), 1, n_fields).alias("fields")
    )
    first_samples = top_n_per_group(sliced, by, n_cols - 1, ["row_id"], "slot")
    cells = first_samples.withColumn("column", F.explode(index_array(n_fields)))
    item = F.get("fields", "column").alias("item")
    return cells.select(*by, "diagnosis", _field_position(matrix), "slot", item)
