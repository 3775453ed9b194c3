"""Classical hypothesis tests on cluster scores, computed from mergeable aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cells import finite
from cohortlens.functions.codes import ARMS, CASE, CONTROL
from cohortlens.functions.distributions import student_t_two_sided_p_value
from cohortlens.functions.moments import (
    ROUNDING_TOLERANCE,
    Moments,
    combine_moments,
    zero_within_tolerance,
)
from cohortlens.operators.contrasts import arm_stats, group_stats, value_in_arm
from cohortlens.operators.ordering import (
    SLICE,
    number_rows,
    running_minimum,
    assign_range_slices,
)
from cohortlens.operators.ranking import RANK_DECIMALS


def welch_test(scores: DataFrame) -> DataFrame:
    """Run Welch's t-test per cluster, returning ``welch_t``, ``dof`` and a two-sided ``p_value``.

    Clusters need at least two scores per arm and a non-zero standard error.
    """
    case, control = map(Moments.read, ARMS)
    se_sq_case, se_sq_control = (
        F.try_divide(arm.var, arm.n - 1) for arm in (case, control)
    )
    share = F.try_divide(se_sq_case, se_sq_case + se_sq_control)
    welch_t = F.try_divide(case.mean - control.mean, F.sqrt(se_sq_case + se_sq_control))
    dof = 1 / (
        F.try_divide(share**2, case.n - 1)
        + F.try_divide((1 - share) ** 2, control.n - 1)
    )
    results = arm_stats(scores).select(
        "cluster_id", finite(welch_t).alias("welch_t"), finite(dof).alias("dof")
    )
    return results.dropna().withColumn(
        "p_value", student_t_two_sided_p_value(F.col("welch_t"), F.col("dof"))
    )


def false_discovery_rates(tests: DataFrame) -> DataFrame:
    """Add ``q_value``: the Benjamini-Hochberg adjustment of ``p_value`` over all rows."""
    ranked, sizes = number_rows(tests, ["p_value", "cluster_id"], "rank")
    scaled = ranked.withColumn(
        "scaled", F.col("p_value") * sizes.total() / F.col("rank")
    )
    adjusted = running_minimum(scaled, [F.desc("rank")], "scaled", "q_value")
    return adjusted.select(
        *tests.columns, F.least("q_value", F.lit(1.0)).alias("q_value")
    )


def one_way_anova(
    scores: DataFrame, label_col: str, groups: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``n_cohorts`` with scores, ``f_score`` and ``eta_squared`` per cluster."""
    moments = [Moments.read(group) for group in groups]
    between_moments = combine_moments(
        *(Moments(m.n, m.mean, F.lit(0.0)) for m in moments)
    )
    sums = group_stats(scores, ["cluster_id"], label_col, groups).select(
        "cluster_id",
        between_moments.n.alias("n"),
        reduce(add, ((m.n > 0).cast("int") for m in moments)).alias("n_cohorts"),
        between_moments.scatter.alias("between"),
        reduce(add, (m.scatter for m in moments)).alias("within"),
    )
    n, k, ss_between, ss_within = map(F.col, ("n", "n_cohorts", "between", "within"))
    f_score = F.try_divide(
        F.try_divide(ss_between, k - 1), F.try_divide(ss_within, n - k)
    )
    eta_squared = F.try_divide(ss_between, ss_between + ss_within)
    return sums.select(
        "cluster_id", n, k, f_score.alias("f_score"), eta_squared.alias("eta_squared")
    )


def rank_sum_test(scores: DataFrame) -> DataFrame:
    """Return the Mann-Whitney ``u_stat``, ``auc`` and tie-corrected ``z_score`` per cluster.

    Clusters need scores in both arms. To avoid sorting a cluster in a single task, ties are
    counted first and the distinct scores are range-partitioned into slices. U is the sum of the
    contributions from pairs within each slice and from pairs whose control is in a lower slice.
    """
    n_case = F.col("n_case")
    n_control = F.col("n_control")
    n = (n_case + n_control).cast("double")

    def count_controls_below(*partition_by: str, order_by: str) -> Column:
        running_total = F.sum(n_control).over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        return (running_total - n_control).cast("double")

    def sum_stats(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(c).alias(c) for c in ("n_case", "n_control", "u_stat", "ties"))
        )

    score_counts = scores.groupBy(
        "cluster_id", F.round("score", RANK_DECIMALS).alias("level")
    ).agg(
        F.count(value_in_arm(CASE)).alias("n_case"),
        F.count(value_in_arm(CONTROL)).alias("n_control"),
    )
    u_within = n_case * (
        count_controls_below("cluster_id", SLICE, order_by="level") + n_control / 2
    )
    sliced = assign_range_slices(score_counts, ["cluster_id", "level"]).withColumns(
        {"u_stat": u_within, "ties": n**3 - n}
    )
    u_across = n_case * count_controls_below("cluster_id", order_by=SLICE)
    slice_totals = sum_stats(sliced, "cluster_id", SLICE).withColumn(
        "u_stat", F.col("u_stat") + u_across
    )

    u_stat = F.col("u_stat")
    n_pairs = n_case.cast("double") * n_control
    variance = n_pairs / 12 * (n + 1) * (1 - F.col("ties") / (n**3 - n))
    return (
        sum_stats(slice_totals, "cluster_id")
        .where(n_pairs > 0)
        .select(
            "cluster_id",
            n_case,
            n_control,
            u_stat,
            (u_stat / n_pairs).alias("auc"),
            F.try_divide(u_stat - n_pairs / 2, F.sqrt(variance)).alias("z_score"),
        )
    )


def within_batch_effects(scores: DataFrame) -> DataFrame:
    """Estimate the case-control ``effect`` and its ``std_error`` with batch fixed effects.

    No design matrix is built: the least-squares coefficient is the mean of the per-batch
    differences, weighted by ``n_case * n_control / n``. Clusters need a batch with both arms.
    """
    case, control = map(Moments.read, ARMS)
    weight = case.n / (case.n + control.n) * control.n
    mean_diff = case.mean - control.mean
    sums = (
        arm_stats(scores, ["cluster_id", "batch_id"])
        .groupBy("cluster_id")
        .agg(
            F.sum(case.n + control.n).alias("n"),
            F.count("*").alias("n_batches"),
            F.sum(weight).alias("weight"),
            F.try_divide(F.sum(weight * mean_diff), F.sum(weight)).alias("effect"),
            F.sum(weight * mean_diff * mean_diff).alias("gaps"),
            F.sum(case.scatter + control.scatter).alias("within"),
        )
    )
    ss_diff = F.col("gaps")
    effect = F.col("effect")
    total_weight = F.col("weight")
    ss_residual = F.col("within") + zero_within_tolerance(
        ss_diff - total_weight * effect**2, ss_diff * ROUNDING_TOLERANCE
    )
    variance = (
        F.try_divide(ss_residual, F.col("n") - F.col("n_batches") - 1) / total_weight
    )
    return sums.where(total_weight > 0).select(
        "cluster_id", "n", "n_batches", effect, F.sqrt(variance).alias("std_error")
    )
