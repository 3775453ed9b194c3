"""Expressions for parsing measurements and user input from text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"
# Valid number and integer formats. Stricter than Spark's casts, which accept "1d" and "0x1p3".
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; plain ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating ``value`` once.
    return F.nanvl(value % math.inf, F.lit(None))


def number(cell: Column) -> Column:
    """Parse a cell as a finite decimal number, returning null if it is missing or invalid."""
    # Fast path: the regex costs more than the cast, and nearly all cells are plain decimals. These
    # are exactly the strings that start with a sign, point or digit and cast with "e0" appended.
    decimal = F.when(
        cell.between("+", ":"), F.concat(cell, F.lit("e0")).try_cast("double")
    )
    return finite(
        F.coalesce(decimal, F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double")))
    )


def cast_cells(cells: Column) -> Column:
    """Cast an array of cells to doubles. Missing cells become null, NaN or infinite.

    The array cast uses codegen and is several times faster than a per-cell lambda. Rows with
    characters that could make the cast accept invalid numbers fall back to per-cell parsing.
    """
    needs_fallback = F.array_join(cells, ",").rlike(r"[dDfFxX\x00-\x08\x0e-\x1f]")
    return F.when(needs_fallback, F.transform(cells, number)).otherwise(
        cells.try_cast("array<double>")
    )


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def log_value(value: Column) -> Column:
    """Compute ``log2(1 + max(value, 0))``, preserving nulls."""
    # ``greatest`` skips nulls, so use NaN as a sentinel: Spark orders it above all other doubles.
    clamped = F.greatest(F.coalesce(value, F.lit(math.nan)), F.lit(0.0))
    return F.nanvl(F.log2(clamped + 1), F.lit(None))


def log_number(cell: Column) -> Column:
    """Parse and log-transform a cell, returning null if it is missing or invalid."""
    return log_value(number(cell))


def plain_integer(text: Column) -> Column:
    """Strip padding, ``+`` and leading zeros from an integer of any length; null if invalid."""
    digits = F.regexp_extract(text, r"[1-9]\d*", 0)
    sign = F.when(text.contains("-"), "-").otherwise("")
    normalized = F.when(digits == "", "0").otherwise(F.concat(sign, digits))
    return F.when(text.rlike(INTEGER_PATTERN), normalized)
