"""Random-effects meta-analysis of cluster effect sizes across studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import ARMS
from cohortlens.functions.moments import Moments
from cohortlens.operators.joins import Lookup
from cohortlens.workspace import checkpoint

# A study's effect size is undefined if its pooled standard deviation is at or below this value.
MIN_DEVIATION = 1e-6


def hedges_g(arm_stats: DataFrame) -> DataFrame:
    """Add Hedges' ``g`` and its ``variance``, which require at least two scores in each arm."""
    case, control = map(Moments.read, ARMS)
    n = case.n + control.n
    pooled_std = F.sqrt(F.try_divide(case.scatter + control.scatter, n - 2))
    is_valid = (F.least(case.n, control.n) >= 2) & (pooled_std > MIN_DEVIATION)
    g = F.when(
        is_valid, (1 - 3 / (4 * n - 9)) * (case.mean - control.mean) / pooled_std
    )
    variance = F.try_divide(n, case.n * control.n) + F.try_divide(
        F.col("g") ** 2, 2 * n
    )
    return arm_stats.withColumn("g", g).withColumn("variance", variance)


def pool_random_effects(effects: DataFrame) -> DataFrame:
    """Pool the non-null ``g`` of each cluster by the method of DerSimonian and Laird (1986).

    Returns ``n_studies``, the pooled ``effect`` and its ``std_error``, Cochran's ``q_stat`` and the
    between-study variance ``tau_sq``. The last four are null when ``n_studies`` is 0.
    """
    effects = checkpoint(effects.select("cluster_id", "g", "variance"))

    def join_to_effects(cluster_stats: DataFrame) -> DataFrame:
        return Lookup(cluster_stats).join(effects, ["cluster_id"], spread_by=["g"])

    g = F.col("g")
    weight = 1 / F.col("variance")
    n_studies = F.count("g")
    fixed_effects = effects.groupBy("cluster_id").agg(
        (F.sum(weight * g) / F.sum(weight)).alias("common")
    )
    q_stat = F.sum(weight * (g - F.col("common")) ** 2) * (n_studies > 1).cast("int")
    raw_tau_sq = F.try_divide(
        q_stat - n_studies + 1, F.sum(weight) - F.sum(weight**2) / F.sum(weight)
    )
    tau_sq = F.when(n_studies > 0, F.greatest(raw_tau_sq, F.lit(0.0)))
    by_cluster = join_to_effects(fixed_effects).groupBy("cluster_id")
    heterogeneity = by_cluster.agg(q_stat.alias("q_stat"), tau_sq.alias("tau_sq"))

    random_effects_weight = 1 / (F.col("variance") + F.col("tau_sq"))
    return (
        join_to_effects(heterogeneity)
        .groupBy("cluster_id")
        .agg(
            n_studies.alias("n_studies"),
            (F.sum(random_effects_weight * g) / F.sum(random_effects_weight)).alias(
                "effect"
            ),
            F.pow(F.sum(random_effects_weight), -0.5).alias("std_error"),
            *(F.max(name).alias(name) for name in ("q_stat", "tau_sq")),
        )
    )
