"""Cox's proportional hazards model with one covariate, fitted for all clusters in the same passes.

A pass condenses the patients of each cluster into a row per day of follow-up, and the risk sets
are accumulated over those days. Weights stay relative to each day's extreme score and are merged
on the log scale, so outlying scores overflow nothing.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.functions.moments import Moments
from cohortlens.models.convergence import steps
from cohortlens.operators.joins import Lookup
from cohortlens.workspace import checkpoint, measure, stage

MAX_PASSES = 200
TOLERANCE = 1e-8

_DAY_KEY = ["cluster_id", "days"]


def fit_hazards(scores: DataFrame) -> DataFrame:
    """Per cluster: ``n_patients``, ``n_events``, ``log_hazard_ratio`` and its ``std_error``.

    ``scores`` has a patient's ``score``, the ``days`` of follow-up, and whether an ``event`` ended
    them. The ratio is per deviation of the scores, with Breslow's ties. It is null where the
    partial likelihood has no unique finite maximum.
    """
    scores = stage(scores.select(*_DAY_KEY, "event", "score"))
    moments = Moments.of(F.col("score"))
    clusters = Lookup(
        scores.groupBy("cluster_id").agg(
            F.count_if("event").alias("n_events"), *moments.columns()
        )
    )
    z_score = F.try_divide(F.col("score") - F.col("mean"), Moments.read().std).alias(
        "z"
    )
    patients = clusters.join(scores, ["cluster_id"], ["score"]).select(
        *_DAY_KEY, "event", z_score
    )
    of_events = F.when(F.col("event"), F.col("z"))
    days = Lookup(
        patients.groupBy(*_DAY_KEY).agg(
            F.min("z").alias("lowest"),
            F.max("z").alias("highest"),
            F.min(of_events).alias("lowest_event"),
            F.max(of_events).alias("highest_event"),
        )
    )
    fits = _maximise_partial_likelihood(
        days.join(patients, _DAY_KEY, ["z"]), _filter_estimable_clusters(days.frame)
    )
    return clusters.frame.join(fits, "cluster_id", "left").select(
        "cluster_id",
        F.col("n").alias("n_patients"),
        "n_events",
        "log_hazard_ratio",
        "std_error",
    )


def _filter_estimable_clusters(days: DataFrame) -> DataFrame:
    """The clusters with an event below the top of its risk set, and one above the bottom."""
    at_risk = Window.partitionBy("cluster_id").orderBy(F.desc("days"))
    inside = days.select(
        "cluster_id",
        (F.col("lowest_event") < F.max("highest").over(at_risk)).alias("below_top"),
        (F.col("highest_event") > F.min("lowest").over(at_risk)).alias("above_bottom"),
    )
    finite = (F.bool_or("below_top") & F.bool_or("above_bottom")).alias("finite")
    return inside.groupBy("cluster_id").agg(finite).where("finite").select("cluster_id")


def _maximise_partial_likelihood(patients: DataFrame, clusters: DataFrame) -> DataFrame:
    """Newton's method, which bisects when a step leaves the interval that holds the maximum."""
    beta = F.col("beta")
    slope = F.col("slope")
    information = F.col("information")
    low = F.when(slope > 0, beta).otherwise(F.col("low"))
    high = F.when(slope < 0, beta).otherwise(F.col("high"))
    reach = 1 + F.abs(beta)
    newton = beta + F.signum(slope) * F.least(
        F.abs(F.try_divide(slope, information)), reach
    )
    done = F.abs(newton - beta) <= TOLERANCE * reach
    moved = F.when(done | ((low < newton) & (newton < high)), newton).otherwise(
        (low + high) / 2
    )

    start = {"beta": F.lit(0.0), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    unfinished = clusters.withColumns(start)
    finished = []
    for _ in steps(MAX_PASSES, "The hazard model"):
        trial = _likelihood_derivatives(
            Lookup(unfinished).join(patients, ["cluster_id"], ["days", "z"])
        )
        stepped = trial.withColumns(
            {"beta": moved, "low": low, "high": high, "done": done}
        )
        stepped, left = measure(checkpoint, stepped, n=F.count_if(~F.col("done")))
        finished.append(stepped.where("done"))
        if not left["n"]:
            break
        unfinished = stepped.where("NOT done").select("cluster_id", *start)
    return reduce(DataFrame.union, finished).select(
        "cluster_id",
        beta.alias("log_hazard_ratio"),
        F.pow(information, -0.5).alias("std_error"),
    )


def _likelihood_derivatives(patients: DataFrame) -> DataFrame:
    """The ``slope`` of each cluster's log partial likelihood at ``beta``, and ``information``."""
    search = ["cluster_id", "beta", "low", "high"]
    beta = F.col("beta")
    anchor = F.when(beta < 0, F.col("lowest")).otherwise(F.col("highest"))
    offset = F.col("z") - anchor
    weight = F.exp(beta * offset)
    shift = F.sum(weight * offset) / F.sum(weight)
    day = F.struct(
        "days",
        (beta * F.max(anchor) + F.log(F.sum(weight))).alias("log_weight"),
        (F.max(anchor) + shift).alias("mean"),
        (F.sum(weight * offset * offset) / F.sum(weight) - shift * shift).alias("var"),
        F.count_if("event").alias("n_events"),
        null_to_zero(F.sum(F.when(F.col("event"), F.col("z")))).alias("event_total"),
    )

    def add_earlier(risk: Column, own: Column) -> Column:
        excess = own["log_weight"] - risk["log_weight"]
        gap = own["mean"] - risk["mean"]
        share = 1 / (1 + F.exp(-excess))
        rest = 1 / (1 + F.exp(excess))
        mean = rest * risk["mean"] + share * own["mean"]
        var = rest * risk["var"] + share * own["var"] + share * rest * gap * gap
        greater = F.greatest(own["log_weight"], risk["log_weight"])
        return F.struct(
            (greater + F.log1p(F.exp(-F.abs(excess)))).alias("log_weight"),
            mean.alias("mean"),
            var.alias("var"),
            (risk["slope"] + own["event_total"] - own["n_events"] * mean).alias(
                "slope"
            ),
            (risk["information"] + own["n_events"] * var).alias("information"),
        )

    zeros = (F.lit(0.0).alias(name) for name in ("mean", "var", "slope", "information"))
    nobody = F.struct(F.lit(-math.inf).alias("log_weight"), *zeros)
    latest_first = F.sort_array(F.collect_list("day"), asc=False)
    return (
        patients.groupBy(*search, "days")
        .agg(day.alias("day"))
        .groupBy(*search)
        .agg(F.aggregate(latest_first, nobody, add_earlier).alias("total"))
        .select(*search, "total.slope", "total.information")
    )
