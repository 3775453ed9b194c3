"""Expressions over array columns."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def typed_literal(value: Any, data_type: str) -> Column:
    """Build one literal from a nested Python value, avoiding ``F.lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def struct_array_literal(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from rows of Python values."""
    names = StructType.fromDDL(schema).names
    return typed_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{schema}>>"
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return typed_literal([float(value) for value in values], "array<double>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a column into the lambdas that use it, so it is recomputed for every array
    element. Binding it to a lambda variable prevents this, as those are never inlined.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 if it is empty and null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def resize_array(values: Column, length: int) -> Column:
    """Truncate or null-pad an array to exactly ``length`` elements."""
    return F.slice(F.concat(values, F.array_repeat(F.lit(None), length)), 1, length)


def index_array(length: Column | int) -> Column:
    """Return the array 0, 1, ..., ``length`` - 1, or an empty array if ``length`` is 0."""
    return F.slice(F.sequence(F.lit(0), F.lit(length)), 1, length)
