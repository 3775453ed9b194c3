"""Tail probabilities and special functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bernoulli numbers B2, B4, ..., B12, used in the asymptotic series for digamma and trigamma.
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730)
# Shifting the argument by this amount makes the series accurate to double precision.
_SHIFT = 10


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Spark's bundled Commons Math."""
    beta_class = F.lit("org.apache.commons.math3.special.Beta")
    return F.reflect(beta_class, F.lit("regularizedBeta"), x, a, b).cast("double")


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of ``t`` under Student's t-distribution."""
    t_squared, half = t * t, F.lit(0.5)
    # Switch formulas at |t| = 1 to preserve precision.
    centre = _regularized_beta(t_squared / (dof + t_squared), half, dof / 2)
    tails = _regularized_beta(dof / (dof + t_squared), dof / 2, half)
    return F.when(
        dof > 0, F.when(t_squared < 1, 1 - centre).when(t_squared >= 1, tails)
    )


def hypergeometric_tail(
    hits: Column, draws: Column, successes: int, population: int
) -> Column:
    """Compute the probability of at least ``hits`` successes in ``draws`` without replacement.

    The probability masses above and below ``hits`` are summed relative to the mass at ``hits``,
    which avoids factorials and preserves precision for very small probabilities.
    """

    def ratio(k: Column) -> Column:
        """Return P(k + 1) / P(k)."""
        return (
            (successes - k)
            * (draws - k)
            / ((k + 1) * (population - successes - draws + k + 1))
        )

    k_min = F.greatest(F.lit(0), draws - (population - successes))
    k_max = F.least(draws, F.lit(successes))
    lower = F.aggregate(
        F.sequence(k_min, hits - 1), F.lit(0.0), lambda s, k: (s + 1) / ratio(k)
    )
    upper = F.aggregate(
        F.sequence(k_max - 1, hits), F.lit(1.0), lambda s, k: 1 + s * ratio(k)
    )
    odds = F.when(hits > k_min, lower).otherwise(0.0) / F.when(
        hits < k_max, upper
    ).otherwise(1.0)
    return 1 / (1 + odds)


def digamma(x: Column | float, log: Callable = F.log) -> Column | float:
    """Evaluate the digamma function on a positive column, or on a float with ``log=math.log``."""
    shifted = x + _SHIFT
    series = sum(
        b / (2 * k) / shifted ** (2 * k) for k, b in enumerate(_BERNOULLI, start=1)
    )
    return (
        log(shifted) - 0.5 / shifted - series - sum(1 / (x + i) for i in range(_SHIFT))
    )


def trigamma(x: Column | float) -> Column | float:
    """Evaluate the trigamma function on a positive column or float."""
    shifted = x + _SHIFT
    series = sum(b / shifted ** (2 * k + 1) for k, b in enumerate(_BERNOULLI, start=1))
    return (
        1 / shifted
        + 0.5 / shifted**2
        + series
        + sum((x + i) ** -2 for i in range(_SHIFT))
    )
