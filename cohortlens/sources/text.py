"""Text file I/O using DataFrames of ``line_id`` and ``line``, with IDs increasing in file order.

A path refers to a single file or to a directory of part files that form one logical file. Parts
are ordered by the number in names such as ``part-00012``, and otherwise by name.
"""

import re
from collections.abc import Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.csv_fields import split_fields
from cohortlens.operators.ordering import (
    SERIAL,
    SLICE,
    NumberedRows,
    number_sliced_rows,
)
from cohortlens.sources.filesystem import escape_glob
from cohortlens.sources.outputs import Output
from cohortlens.workspace import checkpoint

# Spark pads part numbers to only five digits, so lexicographic order is wrong for larger numbers.
_PART_NUMBER_PATTERN = r"^part-(\d+)"


class LinesWithHeader(NamedTuple):
    """A file's header line (None if the file is empty) and a DataFrame of all its lines."""

    header: str | None
    lines: DataFrame

    def body(self) -> DataFrame:
        """Return the data lines, excluding the header and any repeats of it."""
        return self.lines.where(F.col("line") != F.lit(self.header))


def with_line_ids(text_df: DataFrame) -> DataFrame:
    """Convert a text scan to lines with a ``line_id`` of file split and position in the split.

    These IDs sort like line numbers but need no extra pass over the data.
    """
    part_number = F.regexp_extract("_metadata.file_name", _PART_NUMBER_PATTERN, 1)
    offset = F.col("_metadata.file_block_start").cast("string")
    split_key = F.concat_ws(
        " ",
        F.lpad(part_number, 10, "0"),
        "_metadata.file_path",
        F.lpad(offset, 19, "0"),
    )
    line_id = F.struct(
        split_key.alias("split"), F.monotonically_increasing_id().alias("serial")
    )
    return text_df.select(line_id.alias("line_id"), "*").withColumnRenamed(
        "value", "line"
    )


def number_lines(lines_df: DataFrame, group_cols: Sequence[str] = ()) -> NumberedRows:
    """Replace the IDs from ``with_line_ids`` with 1-based line numbers within each group."""
    sliced_df = lines_df.withColumns(
        {SLICE: F.col("line_id.split"), SERIAL: F.col("line_id.serial")}
    )
    # Checkpoint because a rescan could produce different splits if executors are added or removed.
    return number_sliced_rows(
        checkpoint(sliced_df.drop("line_id")), "line_id", group_cols
    )


def _first_line(text_df: DataFrame) -> str | None:
    """Return the first line of a text scan, reading only the start of one part file."""

    def part_sort_key(uri: str) -> tuple[int, str]:
        match = re.match(_PART_NUMBER_PATTERN, uri.rpartition("/")[2])
        return int(match[1]) if match else 0, uri

    for uri in sorted(text_df.inputFiles(), key=part_sort_key):
        part_df = text_df.sparkSession.read.text(escape_glob(unquote(uri)))
        if first_row := part_df.where(F.col("_metadata.file_block_start") == 0).first():
            return first_row.value
    return None


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False
) -> LinesWithHeader:
    """Read a text file, or the current version of a job's text output.

    With ``numbered=True`` the IDs are actual line numbers, at the cost of an extra pass.
    """
    text_df = spark.read.text(Output(spark, path).current())
    lines_df = with_line_ids(text_df).select("line_id", "line")
    return LinesWithHeader(
        _first_line(text_df), number_lines(lines_df).rows if numbered else lines_df
    )


def split_header(lines_df: DataFrame) -> LinesWithHeader:
    """Use the line with the lowest ``line_id`` as the header of a stored line table."""
    first_row = lines_df.orderBy("line_id").select("line").first()
    return LinesWithHeader(first_row.line if first_row else None, lines_df)


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", strip_last: bool = False
) -> DataFrame:
    """Read every line, including the header, as its line number (``line_id``) and ``fields``."""
    fields = split_fields(F.col("line"), sep, strip_last).alias("fields")
    return read_lines(spark, path, numbered=True).lines.select("line_id", fields)


def write_lines(
    lines_df: DataFrame,
    path: str,
    order_by: Sequence[str] = ("line_id",),
    parts: int | None = None,
) -> None:
    """Write the ``line`` column to a new directory as globally sorted part files."""
    partitioned_df = (
        lines_df.repartitionByRange(parts, *order_by)
        if parts
        else lines_df.repartitionByRange(*order_by)
    )
    partitioned_df.sortWithinPartitions(*order_by).select("line").write.text(path)


def write_rows(
    df: DataFrame, path: str, file_format: Literal["text", "json", "parquet"] = "text"
) -> None:
    """Write rows of ``fields`` to a directory, failing if it already exists.

    ``text`` rejoins the fields with commas, in line order. ``json`` (JSON Lines) and ``parquet``
    keep the fields separate and include ``line_id``, so they need no sort.
    """
    if file_format == "text":
        write_lines(df.withColumn("line", F.array_join("fields", ",", "")), path)
    else:
        df.write.format(file_format).mode("errorifexists").save(path)
