"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Each of a document's ``max_copies`` possible copies is either sampled or not. Among all
distributions that meet every source's target word count in expectation, the maximum-entropy one
tilts the odds of a copy by ``exp(tilt * size)``. The per-source tilts minimise the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  tilt * target.

Long documents therefore deviate most from the baseline sampling rate, which meets the targets
while changing the sampling outcome of few documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.arrays import double_array_literal, index_array
from cohortlens.llm.corpus import WORD_PATTERN, text_or_empty
from cohortlens.operators.joins import Lookup
from cohortlens.operators.ordering import number_rows
from cohortlens.operators.partitioning import hash_bucket
from cohortlens.workspace import checkpoint, measure

MAX_NEWTON_STEPS = 100
# Newton's method stops within half a word of each target, or within this relative tolerance.
TOLERANCE = 1e-6
# Each source's rates are rounded in independent hash buckets of about this many documents.
DOCUMENTS_PER_LOT = 500
ROUNDING_TRIALS = 64
# Rates are rounded in fixed point so the result does not depend on summation order.
RATE_UNIT = 1 << 20


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts sources by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, DataFrame):
        by_source = weights.groupBy(_source_key(F.col("source")).alias("key"))
        source_weights = by_source.agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        return sources.join(source_weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    numbered = number_rows(sources, ["key"], "place").rows
    return numbered.withColumn(
        "weight", F.get(double_array_literal(weights), weight_idx)
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate ``budget`` x total words by weight, redistributing any excess over capacity."""
    sources, totals = measure(checkpoint, sources, words=F.sum("source_size"))
    weight = F.col("weight")
    capacity = max_copies * F.col("source_size")
    scale, prev_n_capped = 0.0, None
    while True:
        capped = weight * scale > capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(capped),
            F.sum(F.when(capped, capacity)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * scale, capacity.cast("double"))
            )
        prev_n_capped = n_capped
        scale = max(
            scale, (budget * totals["words"] - (capped_words or 0)) / uncapped_weight
        )


def _copy_probability(max_copies: int) -> Column:
    """Return each copy's probability, special-casing targets that would need an infinite tilt."""
    return (
        F.when(F.col("target") <= 0, 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), 1.0)
        .otherwise(1 / (1 + F.exp(-F.col("tilt") * F.col("size"))))
    )


def _fit_tilts(histogram: DataFrame, sources: DataFrame, max_copies: int) -> Lookup:
    """Fit each source's ``tilt`` with Newton's method, aggregating over the size histogram.

    The dual's curvature is greatest at a tilt of 0, so steps from there never overshoot.
    """
    probability = _copy_probability(max_copies)
    size = F.col("size")
    capacity = max_copies * F.col("n_alike") * size
    gradient = F.sum(capacity * probability) - F.col("target")
    curvature = F.sum(capacity * probability * (1 - probability) * size)
    not_converged = F.abs(gradient) > F.greatest(
        F.lit(0.5), TOLERANCE * F.col("target")
    )
    step = F.when(not_converged, gradient / curvature).otherwise(0.0)
    tilts = Lookup(sources.withColumn("tilt", F.lit(0.0)))
    for _ in range(MAX_NEWTON_STEPS):
        tilts = Lookup(
            tilts.join(histogram, ["key"], spread_by=["size"])
            .groupBy(*sources.columns, "tilt")
            .agg(step.alias("step"))
            .withColumn("tilt", F.col("tilt") - F.col("step"))
        )
        if tilts.frame.where(F.col("step") != 0).isEmpty():
            return tilts
    raise ArithmeticError(
        f"The mix did not reach its targets in {MAX_NEWTON_STEPS} Newton steps."
    )


def _round_rates(doc_rates: DataFrame) -> DataFrame:
    """Round each ``rate`` to ``copies``, approximately preserving each bucket's word count.

    Every trial applies unbiased stochastic rounding to each rate. Each bucket uses the trial
    closest to its expected word count.
    """
    bucket = Window.partitionBy(
        "key", hash_bucket("draw", F.col("n_documents"), DOCUMENTS_PER_LOT)
    )
    fixed_point_rate = F.round(F.col("rate") * RATE_UNIT).cast("bigint")

    def sample_copies(trial: Column) -> Column:
        return F.floor(
            (F.col("units") + F.pmod(F.xxhash64("draw", trial), RATE_UNIT)) / RATE_UNIT
        )

    def compute_rounding_error(trial: Column) -> Column:
        return (sample_copies(trial) * RATE_UNIT - F.col("units")) * F.col("size")

    totals = (
        F.sum(F.col("excesses")[trial]).over(bucket) for trial in range(ROUNDING_TRIALS)
    )
    best_trial = F.array_position("errors", F.array_min("errors")).cast("int") - 1
    return (
        doc_rates.withColumn("units", fixed_point_rate)
        .withColumn(
            "excesses",
            F.transform(index_array(ROUNDING_TRIALS), compute_rounding_error),
        )
        .withColumn("errors", F.array(*map(F.abs, totals)))
        .withColumn("copies", sample_copies(best_trial))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 2,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute per-row copy counts that give each source its share of ``budget`` x total words.

    ``weights`` is a DataFrame of ``source`` and ``weight``, where missing sources get weight 0,
    or a list cycled over the sources in code point order. The result nests each row's ``keep``
    columns in a ``document`` struct to avoid name collisions, alongside its ``size`` in words,
    its source's ``source_size`` and ``target``, its sampling ``rate`` and its number of ``copies``.

    Null texts have size 0, a null source is treated as a separate source and sorts last, and ids
    may be null. Duplicate rows are each counted. Sampling is seeded by a hash of the id and text,
    so results are deterministic regardless of partitioning. Empty input produces an empty plan.
    """
    doc_sizes = docs.select(
        F.struct(*keep).alias("document"),
        _source_key(F.col("source")).alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    histogram = checkpoint(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_alike"))
    )
    sources = histogram.groupBy("key").agg(
        F.sum("n_alike").alias("n_documents"),
        F.sum(F.col("n_alike") * F.col("size")).alias("source_size"),
    )
    targets = _with_targets(_with_weights(sources, weights), budget, max_copies)
    tilted = _fit_tilts(histogram, targets, max_copies).join(
        doc_sizes, ["key"], spread_by=["draw"]
    )
    rounded = _round_rates(
        tilted.withColumn("rate", max_copies * _copy_probability(max_copies))
    )
    return rounded.select("document", "size", "source_size", "target", "rate", "copies")


def replicate_documents(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per copy, with each document's original columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("document", repeats).select("document.*")
