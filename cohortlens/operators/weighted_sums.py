"""Compute many weighted sums over the elements of an array column, per group of rows.

Exploding the array would hash and shuffle the group key once per element, collecting a group's
arrays would fail on a hot key, and Spark interprets array lambdas instead of compiling them.
Instead, the sums are batched into *stripes* of ordinary ``sum`` columns. Each row is expanded into
one step per stripe and addend, which holds the next element index and weight for each sum in the
stripe. This uses codegen throughout, and partial aggregation leaves one row per group and stripe
to shuffle.

For the sums ``v[0] + 2 * v[3]`` and ``v[1]``, the steps of their stripe are::

    at_0  weight_0  at_1  weight_1
    0     1         1     1
    3     2         null  null

When every group is a single row, an aggregate would shuffle all of the sums without reducing them.
Such rows can be summed map-side with NumPy; array lambdas would cost more than the shuffle.
"""

from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import chain, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import typed_literal, struct_array_literal
from cohortlens.operators.dense import map_rows

# Wider stripes need fewer group lookups, but waste more work padding to their longest sum.
SUMS_PER_STRIPE = 8
# Stripes repartitioned by group are shuffled twice, and wider ones repeat the group key less often.
SUMS_PER_GATHERED_STRIPE = 32
# Maximum totals per input value on the NumPy path, so the output size is bounded by the batch size.
MAX_TOTALS_PER_VALUE = 4

# The (element index, weight) pairs of one sum.
Weights = Sequence[tuple[int, float]]
_NO_ADDEND = (None, None)


class Term(Enum):
    """An element's contribution to a sum, as a pair of SQL templates: (if finite, otherwise)."""

    VALUE_OR_ZERO = ("{value}", "0D")
    VALUE_OR_NAN = ("{value}", "double('NaN')")
    COUNT_ALL = ("1D", "1D")
    COUNT_NUMBERS = ("1D", "0D")
    COUNT_MISSING = ("0D", "1D")

    def of(self, value: str, exists: str = "true") -> str:
        """Build the term's SQL for the expression ``value``; null unless the element ``exists``."""
        if_number, if_missing = (
            template.format(value=value) for template in self.value
        )
        is_missing = f"isnan(coalesce({value} * 0, double('NaN')))"
        return f"if({is_missing}, if({exists}, {if_missing}, NULL), {if_number})"

    def of_batch(self, values: np.ndarray) -> np.ndarray:
        """Evaluate the term element-wise on ``values``, assuming that every element exists."""
        sql_to_numpy = {
            "{value}": values,
            "0D": 0.0,
            "1D": 1.0,
            "double('NaN')": np.nan,
        }
        if_number, if_missing = (sql_to_numpy[template] for template in self.value)
        return np.where(np.isfinite(values), if_number, if_missing)


def _sum_stripes(
    rows: DataFrame,
    by: Sequence[str],
    values: Column,
    sum_specs: Sequence[Weights],
    terms: Mapping[str, Term],
    stripe_size: int = SUMS_PER_STRIPE,
) -> DataFrame:
    """Return an array of sums per group, stripe and term, beginning at sum index ``start``."""
    offsets = range(stripe_size)
    steps = struct_array_literal(
        (
            (start, *chain.from_iterable(addends))
            for start in range(0, len(sum_specs), stripe_size)
            for addends in zip_longest(
                *sum_specs[start : start + stripe_size], fillvalue=_NO_ADDEND
            )
        ),
        ", ".join(["start int", *(f"at_{i} int, weight_{i} double" for i in offsets)]),
    )

    def aggregate_stripe(term: Term) -> Column:
        addends = (
            term.of(f"get(_values, at_{i})", f"at_{i} < size(_values)") for i in offsets
        )
        sum_exprs = (f"sum(weight_{i} * {addend})" for i, addend in enumerate(addends))
        return F.expr(f"array({', '.join(sum_exprs)})")

    return (
        rows.select(*by, values.alias("_values"))
        .select("*", F.inline(steps))
        .groupBy(*by, "start")
        .agg(*(aggregate_stripe(term).alias(name) for name, term in terms.items()))
    )


def _is_unique_key(rows: DataFrame, by: Sequence[str]) -> bool:
    """Check whether ``by`` is a unique key, scanning only those columns."""
    key_counts = rows.groupBy(*by).agg(F.count("*").alias("_size"))
    return key_counts.where(F.col("_size") > 1).isEmpty()


def _sum_each_row(
    rows: DataFrame,
    by: Sequence[str],
    values: Column,
    sum_specs: Sequence[Weights],
    terms: Mapping[str, Term],
    length: int,
) -> DataFrame:
    """Compute ``weighted_sums`` without a shuffle, for single-row groups with ``length`` values."""
    sparse_weights = {}
    for sum_idx, pairs in enumerate(sum_specs):
        if valid_pairs := [(idx, weight) for idx, weight in pairs if idx < length]:
            sparse_weights[sum_idx] = tuple(map(np.array, zip(*valid_pairs)))

    def sum_batch(batch: np.ndarray) -> np.ndarray:
        addends = np.zeros((length, len(terms), len(batch)))
        for term_idx, term in enumerate(terms.values()):
            addends[: batch.shape[1], term_idx] = term.of_batch(batch).T
        totals = np.empty((len(sparse_weights), len(terms), len(batch)))
        for offset, (indices, weights) in enumerate(sparse_weights.values()):
            # NumPy sums sequentially along the slowest axis, so rounding matches Spark's aggregate.
            totals[offset] = (weights[:, None, None] * addends[indices]).sum(axis=0)
        return totals.reshape(-1, len(batch)).T

    def get_total(term_idx: int) -> Column:
        # NaN comes back from NumPy as null.
        return F.coalesce(
            F.get("_totals", F.col("offset") * len(terms) + term_idx), F.lit(np.nan)
        )

    return (
        rows.select(*by, map_rows(sum_batch, values, of=rows).alias("_totals"))
        .select(
            "*",
            F.posexplode(typed_literal(list(sparse_weights), "array<int>")).alias(
                "offset", "index"
            ),
        )
        .select(
            *by, "index", *(get_total(i).alias(name) for i, name in enumerate(terms))
        )
    )


def weighted_sums(
    rows: DataFrame,
    by: Sequence[str],
    values: Column,
    sum_specs: Sequence[Weights],
    terms: Mapping[str, Term],
    n_partitions: int | None = None,
    length: int | None = None,
) -> DataFrame:
    """Return the weighted sum of each term, one row per group and ``index`` into ``sum_specs``.

    Indices beyond the end of a row's ``values`` are skipped, and a sum with no elements produces
    no row. This is most efficient when adjacent sums have a similar number of elements.

    With ``n_partitions``, the output is repartitioned by group into that many partitions. The
    stripes are aggregated first, so a group with many rows does not cause skew.

    Pass ``length`` if all rows have exactly that many ``values`` and ``by`` is expected to be
    unique. If a scan of ``by`` confirms uniqueness, the sums are computed without a shuffle.
    """
    first_term, *other_terms = terms
    if n_partitions:
        stripes = _sum_stripes(
            rows, by, values, sum_specs, terms, SUMS_PER_GATHERED_STRIPE
        )
        stripes = stripes.repartition(n_partitions, *by)
    elif (
        length
        and len(sum_specs) * len(terms) <= MAX_TOTALS_PER_VALUE * length
        and _is_unique_key(rows, by)
    ):
        return _sum_each_row(rows, by, values, sum_specs, terms, length)
    else:
        stripes = _sum_stripes(rows, by, values, sum_specs, terms)
    totals = stripes.select(
        *by, "start", *other_terms, F.posexplode(first_term).alias("offset", first_term)
    )
    return totals.where(F.col(first_term).isNotNull()).select(
        *by,
        (F.col("start") + F.col("offset")).alias("index"),
        first_term,
        *(F.get(name, "offset").alias(name) for name in other_terms),
    )


def weighted_sum_arrays(
    rows: DataFrame,
    by: Sequence[str],
    values: Column,
    sum_specs: Sequence[Weights],
    output_col: str,
) -> DataFrame:
    """Return each group's weighted sums of finite values as one array; an empty sum is null."""
    # Pad empty sums: a stripe with no steps yields no row, dropping array elements or the group.
    padded_specs = [pairs or [_NO_ADDEND] for pairs in sum_specs or [()]]
    stripes = _sum_stripes(
        rows, by, values, padded_specs, {output_col: Term.VALUE_OR_ZERO}
    )
    ordered = F.flatten(
        F.sort_array(F.collect_list(F.struct("start", output_col)))[output_col]
    )
    return stripes.groupBy(*by).agg(
        F.slice(ordered, 1, len(sum_specs)).alias(output_col)
    )
