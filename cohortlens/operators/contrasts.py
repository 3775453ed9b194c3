"""Per-arm and between-arm statistics for a ``score`` column.

Both arms are aggregated in one pass with conditional aggregates, which avoids a self-join and
shuffles one row per cluster from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.functions.codes import ARMS, CASE, CONTROL
from cohortlens.functions.moments import Moments, stabilize_variance, t_statistic
from cohortlens.operators.joins import Lookup

CLUSTER_KEY = ("cluster_id",)
REPORT_COLUMNS = (
    "t_score",
    "mean_case",
    "mean_control",
    "n_case",
    "n_control",
    "std_case",
    "std_control",
)


def value_in_arm(arm: str, value: Column | str = "score") -> Column:
    """Return ``value`` for rows in the given arm, and null otherwise."""
    return F.when(
        F.col("arm") == arm, F.col(value) if isinstance(value, str) else value
    )


def t_aggregate(value: Column | str = "score") -> Column:
    """Return an aggregate expression for the case-versus-control t statistic, ignoring nulls."""
    return t_statistic(
        Moments.of(value_in_arm(CASE, value)), Moments.of(value_in_arm(CONTROL, value))
    )


def t_score() -> Column:
    """Compute the t statistic from the columns produced by ``arm_stats``."""
    return t_statistic(Moments.read(CASE), Moments.read(CONTROL)).alias("t_score")


def group_stats(
    scores: DataFrame,
    by: Sequence[str],
    label: str,
    groups: Sequence[str],
    value: str = "score",
) -> DataFrame:
    """Compute ``n_<group>``, ``mean_<group>`` and ``var_<group>`` per listed ``label`` value."""
    moments = {g: Moments.of(F.when(F.col(label) == g, F.col(value))) for g in groups}
    return scores.groupBy(*by).agg(*(c for g in groups for c in moments[g].columns(g)))


def arm_stats(
    scores: DataFrame, by: Sequence[str] = CLUSTER_KEY, value: str = "score"
) -> DataFrame:
    """Compute each arm's count, mean, population variance and standard deviation in wide format."""
    std_cols = {f"std_{arm}": Moments.read(arm).std for arm in ARMS}
    return group_stats(scores, by, "arm", ARMS, value).withColumns(std_cols)


def t_scores(
    scores: DataFrame, by: Sequence[str] = CLUSTER_KEY, value: str = "score"
) -> DataFrame:
    """Return ``t_score`` (cases minus controls) and the arm sizes ``n_case`` and ``n_control``."""
    return arm_stats(scores, by, value).select(*by, t_score(), "n_case", "n_control")


def t_report(
    scores: DataFrame, by: Sequence[str] = CLUSTER_KEY, value: str = "score"
) -> DataFrame:
    """Return ``REPORT_COLUMNS``: the t statistic and per-arm mean, count and standard deviation."""
    return arm_stats(scores, by, value).select(*by, t_score(), *REPORT_COLUMNS[1:])


def raw_moments(arm: str) -> list[Column]:
    """Return the ``n_<arm>``, ``sum_<arm>`` and ``sumsq_<arm>`` aggregates (0 for an empty arm)."""
    score = value_in_arm(arm)
    return [
        F.count(score).alias(f"n_{arm}"),
        null_to_zero(F.sum(score)).alias(f"sum_{arm}"),
        null_to_zero(F.sum(score * score)).alias(f"sumsq_{arm}"),
    ]


def arm_moments(scores: DataFrame) -> DataFrame:
    """Compute per-arm count, sum and sum of squares, which are additive across disjoint studies."""
    return scores.groupBy("cluster_id").agg(*raw_moments(CONTROL), *raw_moments(CASE))


def long_moments(scores: DataFrame, label: str = "arm") -> DataFrame:
    """Compute ``n``, ``total`` and ``total_sq``, with one row per cluster and ``label`` value."""
    score = F.col("score")
    return scores.groupBy("cluster_id", label).agg(
        F.count(score).alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("total_sq"),
    )


def describe_scores(scores: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean`` and ``mean_sq`` per cluster and arm, ignoring null scores."""
    score = F.col("score")
    return scores.groupBy("cluster_id", "arm").agg(
        F.count(score).alias("n"),
        F.avg(score).alias("mean"),
        F.avg(score * score).alias("mean_sq"),
    )


def pool_moments(
    partials_df: DataFrame, by: Sequence[str], groups: Sequence[str | None] = (None,)
) -> DataFrame:
    """Merge partial moments from disjoint subsets, one subset per row, into one row per key.

    For numerical stability, the pooled means are computed first and squared deviations are then
    summed around them. ``partials_df`` is therefore read twice and should be materialized.
    """
    moments = {group: Moments.read(group) for group in groups}
    pooled_means = partials_df.groupBy(*by).agg(
        *(
            F.try_divide(F.sum(m.n * m.mean), F.sum(m.n)).alias(f"_{g}")
            for g, m in moments.items()
        )
    )
    agg_exprs = []
    for group, partial in moments.items():
        pooled_mean = F.col(f"_{group}")
        n, mean = F.sum(partial.n), F.max(pooled_mean)
        sum_sq_dev = F.sum(
            partial.n * (partial.var + F.pow(partial.mean - pooled_mean, 2))
        )
        agg_exprs += Moments(
            n, mean, stabilize_variance(F.try_divide(sum_sq_dev, n), mean)
        ).columns(group)
    return (
        Lookup(pooled_means)
        .join(partials_df, by, spread_by=partials_df.columns)
        .groupBy(*by)
        .agg(*agg_exprs)
    )
