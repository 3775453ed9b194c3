"""Wide tables with one typed column per field, for panels of up to a few thousand genes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.cells import number
from cohortlens.operators.matrix import MAX_WIDTH, Matrix, melt
from cohortlens.operators.transpose import all_fields

# Missing-value tokens, which do not cause a column to be inferred as string.
NULL_TOKENS = ("", "NA", "nan", "NaN")
# Matches integers that are guaranteed to fit in a bigint.
BIGINT_PATTERN = r"\A\s*+[+-]?+\d{1,18}+\s*+\z"
# Type widening order: each type can hold the values of those before it.
WIDENING_TYPES = ("bigint", "double", "string")


class ColumnProfile(NamedTuple):
    """A column's inferred type and its null and non-null counts, from a full scan of the file."""

    pos: int
    column_name: str
    inferred_type: str
    n_null: int
    n_filled: int


PROFILE_SCHEMA = "pos bigint, column_name string, inferred_type string, n_null bigint, n_filled bigint"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read quoted CSV files that each start with a header, treating ``NA`` as null.

    Without a schema, the types are inferred in an extra pass over all values.
    """
    options = {
        "header": True,
        "nullValue": "NA",
        "escape": '"',
        "maxColumns": MAX_WIDTH,
    }
    return spark.read.csv(path, schema=schema, inferSchema=schema is None, **options)


def write_table(df: DataFrame, path: str) -> None:
    """Write CSV files for ``read_table``, preserving row order and surrounding whitespace."""
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.csv(path, header=True, nullValue="NA", escape='"', **options)


def _nullify_missing_tokens(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def profile_columns(matrix: Matrix) -> list[ColumnProfile]:
    """Infer the narrowest type and count the nulls of each column, including the two ID columns."""
    field = _nullify_missing_tokens(F.col("value"))
    type_rank = F.when(field.rlike(BIGINT_PATTERN), 0).when(
        number(field).isNotNull(), 1
    )
    type_rank = type_rank.when(field.isNotNull(), 2)
    grouped = melt(matrix.rows, all_fields()).groupBy("column")
    stats_by_pos = {
        row.column: row
        for row in grouped.agg(
            F.count("*").alias("n"),
            F.count(field).alias("n_filled"),
            F.max(type_rank).alias("type"),
        ).collect()
    }
    n_rows = stats_by_pos[0].n if stats_by_pos else 0
    profiles = []
    for pos, name in enumerate(matrix.header):
        n_filled = stats_by_pos[pos].n_filled if pos in stats_by_pos else 0
        inferred_type = WIDENING_TYPES[stats_by_pos[pos].type] if n_filled else "double"
        profiles.append(
            ColumnProfile(pos, name, inferred_type, n_rows - n_filled, n_filled)
        )
    return profiles


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique, ignoring case: a duplicate ``x`` becomes ``x_2`` and so on."""
    original_names = {name.lower() for name in names}
    used_names, result = {""}, []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result


def build_typed_table(matrix: Matrix, profiles: Sequence[ColumnProfile]) -> DataFrame:
    """Convert a matrix to a wide table, casting each header field's column to its profiled type."""
    fields_df = matrix.rows.select(
        F.transform(all_fields(), _nullify_missing_tokens).alias("fields")
    )
    cast_exprs = (
        f"try_cast(get(fields, {p.pos}) AS {p.inferred_type})" for p in profiles
    )
    return fields_df.selectExpr(*cast_exprs).toDF(
        *deduplicate_column_names([p.column_name for p in profiles])
    )
