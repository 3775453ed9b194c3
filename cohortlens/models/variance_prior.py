"""Empirical Bayes shrinkage of gene variances (Smyth, 2004)."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import ARMS
from cohortlens.functions.distributions import digamma, trigamma
from cohortlens.functions.moments import Moments
from cohortlens.workspace import checkpoint, measure


class VariancePrior(NamedTuple):
    """A scaled inverse chi-squared prior; infinite ``dof`` means all genes share the variance."""

    variance: float | None
    dof: float


def inverse_trigamma(target: float) -> float:
    """Solve trigamma(x) = ``target`` for x > 0 by bisection.

    Trigamma is decreasing and lies between 1/x and 1/x + 1/x^2, which brackets the root.
    """
    low = 1 / target
    high = (1 + math.sqrt(1 + 4 * target)) / (2 * target)
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if trigamma(middle) > target else (low, middle)
    return low


def fit_prior(centre: float | None, excess: float | None) -> VariancePrior:
    """Fit the prior from the moments of the log variances.

    ``centre`` is their mean, and ``excess`` is their variance minus the sampling variance.
    """
    if excess is None or excess <= 0:
        return VariancePrior(None if centre is None else math.exp(centre), math.inf)
    half_dof = inverse_trigamma(excess)
    return VariancePrior(
        math.exp(centre + digamma(half_dof, math.log) - math.log(half_dof)),
        2 * half_dof,
    )


def moderate_t_statistics(stats: DataFrame) -> tuple[DataFrame, VariancePrior]:
    """Add ``shrunk_var`` and ``moderated_t`` to ``arm_stats`` output and return it with the prior.

    Only rows with at least two values per arm and a positive pooled variance are kept.
    """
    case, control = map(Moments.read, ARMS)
    dof, pooled_var = F.col("dof"), F.col("pooled")
    testable_df = (
        stats.withColumn("dof", case.n + control.n - 2)
        .withColumn("pooled", F.try_divide(case.scatter + control.scatter, dof))
        .where((F.least(case.n, control.n) >= 2) & (pooled_var > 0))
    )
    unbiased_log_var = F.log(pooled_var) - digamma(dof / 2) + F.log(dof / 2)
    excess_var = F.var_samp(unbiased_log_var) - F.avg(trigamma(dof / 2))
    checkpointed_df, summary = measure(
        checkpoint, testable_df, centre=F.avg(unbiased_log_var), excess=excess_var
    )
    prior = fit_prior(**summary)

    prior_var = F.lit(prior.variance).cast("double")
    shrunk_var = prior_var + (pooled_var - prior_var) * dof / (dof + prior.dof)
    moderated_t = (case.mean - control.mean) / F.sqrt(
        shrunk_var * (1 / case.n + 1 / control.n)
    )
    return (
        checkpointed_df.withColumns(
            {"shrunk_var": shrunk_var, "moderated_t": moderated_t}
        ),
        prior,
    )
