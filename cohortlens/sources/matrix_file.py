"""Matrix file I/O. The default format is an unquoted CSV of patient ID, diagnosis and cells.

Spark's CSV reader is limited to 20,480 columns and slows down well before that, so each line is
read as text and split into a single array column.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import WHITE_SPACE
from cohortlens.functions.csv_fields import (
    escape_field,
    escape_name,
    find_columns,
    parse_header,
    is_well_quoted,
    split_quoted_fields,
    split_fields,
    unquote,
)
from cohortlens.operators.joins import local_table
from cohortlens.operators.matrix import FIRST_GENE_POS, ID_FIELDS, Matrix
from cohortlens.sources.text import LinesWithHeader, read_lines, write_lines


class MatrixLayout(NamedTuple):
    """CSV layout: whether fields may be quoted, and the ID columns by header name or position."""

    quoted: bool = False
    patient: str | int = 0
    diagnosis: str | int = 1


def has_id_fields(line: Column) -> Column:
    """Check whether a line has at least the patient and diagnosis fields."""
    return line.contains(",")


def id_fields(line: Column, strip_last: bool = False) -> tuple[Column, Column]:
    """Extract the leading patient and diagnosis fields without splitting the entire line."""
    leading_fields = split_fields(
        F.substring_index(line, ",", FIRST_GENE_POS + 1), strip_last=strip_last
    )
    return F.get(leading_fields, 0), F.get(leading_fields, 1)


def gene_fields(line: Column, strip_last: bool = False) -> Column:
    """Extract the fields that follow a line's two ID fields."""
    return F.slice(
        split_fields(line, strip_last=strip_last),
        FIRST_GENE_POS + 1,
        F.octet_length(line),
    )


def parse_matrix(file: LinesWithHeader, strip_last: bool = False) -> Matrix:
    """Parse data lines into a matrix, with ``line_id`` as ``row_id`` and genes from the header.

    Repeated headers and lines with fewer than two fields are skipped. With ``strip_last``,
    whitespace is trimmed from the last field of the header and of each line.
    """
    names = parse_header(file.header, quoted=False)
    if strip_last and names:
        names[-1] = names[-1].strip(WHITE_SPACE)
    line = F.col("line")
    patient_id, diagnosis = id_fields(line, strip_last)
    rows_df = (
        file.body()
        .where(has_id_fields(line))
        .select(
            F.col("line_id").alias("row_id"),
            patient_id.alias("patient_id"),
            diagnosis.alias("diagnosis"),
            gene_fields(line, strip_last).alias("cells"),
        )
    )
    return Matrix.from_fields(
        rows_df, names[FIRST_GENE_POS:], id_fields=names[:FIRST_GENE_POS]
    )


def _parse_by_layout(file: LinesWithHeader, layout: MatrixLayout) -> Matrix:
    """Parse lines with both ID fields and valid quoting, treating all other columns as genes."""
    names = parse_header(file.header, layout.quoted)
    line = F.col("line")
    id_positions = find_columns(names, [layout.patient, layout.diagnosis])
    lines_df, fields = file.body(), split_fields(line)
    if layout.quoted:
        lines_df = lines_df.where(is_well_quoted(line))
        fields = F.transform(split_quoted_fields(line), unquote)
    # The explode stops pushed-down filters on individual fields from each re-splitting the line.
    split_df = lines_df.select("line_id", F.explode(F.array(fields)).alias("fields"))
    rows_df = split_df.where(F.size("fields") > max(id_positions)).select(
        F.col("line_id").alias("row_id"),
        F.get("fields", id_positions[0]).alias("patient_id"),
        F.get("fields", id_positions[1]).alias("diagnosis"),
        F.filter("fields", lambda _, pos: ~pos.isin(id_positions)).alias("cells"),
    )
    return Matrix.from_fields(
        rows_df, [name for pos, name in enumerate(names) if pos not in id_positions]
    )


def read_matrix(
    spark: SparkSession,
    path: str,
    strip_last: bool = False,
    layout: MatrixLayout = MatrixLayout(),
) -> Matrix:
    """Read a matrix file, taking the gene names from its header.

    ``strip_last`` applies to the default ``layout``, whose ID fields are read without a full split.
    """
    file = read_lines(spark, path)
    if layout == MatrixLayout() or file.header is None:
        return parse_matrix(file, strip_last)
    return _parse_by_layout(file, layout)


def escape_text_fields(matrix: Matrix) -> Matrix:
    """Escape the matrix's IDs, cells and gene names for writing to an unquoted CSV."""
    escaped_ids = {
        name: escape_field(F.col(name)) for name in ("patient_id", "diagnosis")
    }
    escaped_df = matrix.rows.withColumns(
        {**escaped_ids, "cells": F.transform("cells", escape_field)}
    )
    return replace(matrix, rows=escaped_df, genes=tuple(map(escape_name, matrix.genes)))


def write_matrix(df: DataFrame, genes: tuple[str, ...], path: str) -> None:
    """Write the header and a line of ``patient_id``, ``diagnosis`` and ``cell_text`` per row."""
    header = [(*ID_FIELDS, ",".join(map(escape_name, genes)), False)]
    schema = "patient_id string, diagnosis string, cell_text string, is_data boolean"
    data_df = df.select(
        "patient_id", "diagnosis", "cell_text", F.lit(True).alias("is_data")
    )
    escaped_ids = (escape_field(F.col(name)) for name in ("patient_id", "diagnosis"))
    line = F.concat_ws(",", *escaped_ids, *(["cell_text"] if genes else []))
    lines_df = local_table(df.sparkSession, header, schema).unionByName(data_df)
    write_lines(
        lines_df.select("is_data", "patient_id", line.alias("line")),
        path,
        ["is_data", "patient_id"],
    )
