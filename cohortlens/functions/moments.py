"""Counts, means and population variances, and the two-sample t statistic derived from them."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.cells import finite, null_to_zero

# Relative differences this small are floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-14


def zero_within_tolerance(value: Column, tolerance: Column) -> Column:
    """Replace a non-negative ``value`` with 0 if it does not exceed ``tolerance``."""
    return F.when(value <= tolerance, 0.0).otherwise(value)


def stabilize_variance(variance: Column, magnitude: Column) -> Column:
    """Zero out rounding error so constant values have variance 0 regardless of partitioning."""
    return zero_within_tolerance(variance, F.pow(magnitude * ROUNDING_TOLERANCE, 2))


@dataclass(frozen=True)
class Moments:
    """The count, mean and population variance of a group (0, null, null if it is empty)."""

    n: Column
    mean: Column
    var: Column

    @classmethod
    def of(cls, value: Column) -> "Moments":
        """Aggregate the non-null values, avoiding the unstable raw sum-of-squares formula."""
        mean = F.avg(value)
        return cls(F.count(value), mean, stabilize_variance(F.var_pop(value), mean))

    @classmethod
    def read(cls, group: str | None = None) -> "Moments":
        """Reference the columns produced by ``columns(group)``."""
        return cls(*map(F.col, cls.names(group)))

    @staticmethod
    def names(group: str | None = None) -> list[str]:
        """Return the names ``n``, ``mean`` and ``var``, with an optional ``_<group>`` suffix."""
        return [f"{name}_{group}" if group else name for name in ("n", "mean", "var")]

    def columns(self, group: str | None = None) -> list[Column]:
        """Return the three expressions aliased to ``names(group)``."""
        return [
            c.alias(name)
            for c, name in zip((self.n, self.mean, self.var), self.names(group))
        ]

    @property
    def std(self) -> Column:
        """The population standard deviation."""
        return F.sqrt(self.var)

    @property
    def scatter(self) -> Column:
        """The sum of squared deviations from the mean; 0 for an empty group."""
        return null_to_zero(self.n * self.var)

    def removed(self) -> "Moments":
        """Return a copy with a negated count, so ``combine_moments`` subtracts this group."""
        return Moments(-self.n, self.mean, self.var)


def combine_moments(*groups: Moments) -> Moments:
    """Merge the moments of disjoint groups stored in columns of the same row."""
    n = reduce(add, (null_to_zero(group.n) for group in groups))
    mean = F.try_divide(
        reduce(add, (null_to_zero(group.n * group.mean) for group in groups)), n
    )
    terms = [
        null_to_zero(group.n * (group.var + F.pow(group.mean - mean, 2)))
        for group in groups
    ]
    scatter = zero_within_tolerance(
        reduce(add, terms), reduce(add, map(F.abs, terms)) * ROUNDING_TOLERANCE
    )
    return Moments(n, mean, stabilize_variance(F.try_divide(scatter, n), mean))


def t_statistic(case: Moments, control: Moments) -> Column:
    """Compute the unpooled two-sample t statistic using population variances.

    If either arm is empty or both have zero variance, the result is null rather than an error,
    NaN or infinity.
    """
    std_error = F.sqrt(
        F.try_divide(case.var, case.n) + F.try_divide(control.var, control.n)
    )
    return finite(F.try_divide(case.mean - control.mean, std_error))
