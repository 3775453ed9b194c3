"""Reader for the catalog file, a quoted CSV whose fifth field lists a cluster's genes.

Spark's CSV reader silently repairs invalid quoting, which can shift a member list into the wrong
field. Lines are therefore validated and split here, so that malformed ones can be quarantined.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.csv_fields import (
    find_columns,
    parse_header,
    is_well_quoted,
    split_quoted_fields,
    unquote,
)
from cohortlens.sources.text import LinesWithHeader, read_lines

CATALOG_FIELDS = ("cluster_id", "cluster_name", "synonyms", "organism", "members")
DEFAULT_COLUMNS = {field: position for position, field in enumerate(CATALOG_FIELDS)}

# Maps each output field to its source column, given by header name or position.
ColumnMapping = Mapping[str, str | int]


def parse_catalog(
    file: LinesWithHeader, columns: ColumnMapping = DEFAULT_COLUMNS
) -> DataFrame:
    """Parse entries into ``line_id`` and the given ``columns``, unquoted but otherwise raw."""
    line = F.col("line")
    source_cols = list(columns.values())
    positions = find_columns(
        source_cols if file.header is None else parse_header(file.header), source_cols
    )
    valid_df = file.body().where(is_well_quoted(line, max(positions) + 1))
    # The explode stops pushed-down filters on individual fields from each re-splitting the line.
    split_df = valid_df.select(
        "line_id", F.explode(F.array(split_quoted_fields(line))).alias("fields")
    )
    fields = (
        unquote(F.get("fields", pos)).alias(name)
        for name, pos in zip(columns, positions)
    )
    return split_df.select("line_id", *fields)


def find_malformed_lines(file: LinesWithHeader) -> DataFrame:
    """Return the lines with invalid quoting or too few fields."""
    return file.body().where(~is_well_quoted(F.col("line"), len(CATALOG_FIELDS)))


def read_catalog(
    spark: SparkSession, path: str, columns: ColumnMapping = DEFAULT_COLUMNS
) -> DataFrame:
    """Read the entries of a catalog file, skipping repeated headers and malformed lines."""
    return parse_catalog(read_lines(spark, path), columns)
