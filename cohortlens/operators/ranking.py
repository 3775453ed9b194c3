"""Ranking of clusters by signed t score, in descending order with nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import Lookup
from cohortlens.operators.ordering import head_rows, number_rows

# Statistics are compared at this precision so that floating-point error never breaks a tie.
RANK_DECIMALS = 6
# Largest k for which the top rows are merged in one task; a larger k uses a distributed sort.
MAX_MERGED_TOP = 100_000


def rank_order(
    value: Column | str = "t_score", tie_break: str = "cluster_id"
) -> list[Column]:
    """Return the sort keys: the rounded value descending with nulls last, then ``tie_break``."""
    return [F.round(value, RANK_DECIMALS).desc_nulls_last(), F.col(tie_break).asc()]


def sort_by_t(report: DataFrame) -> DataFrame:
    """Sort the report in rank order."""
    return report.orderBy(*rank_order())


def rank_by_t(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` without gaps or ties, grouped by the low-cardinality keys ``by``."""
    return number_rows(report, rank_order(), "rank", by).rows


def top_k(report: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top rows with their ``rank``, or no rows if ``k <= 0``."""
    if k <= MAX_MERGED_TOP:
        return head_rows(report, k, rank_order(), position="rank")
    return rank_by_t(report).where(F.col("rank") <= min(k, 2**62))


def top_k_many(report: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top ``k`` rows for each row of ``requests``, ranking the report only once.

    Joining on ``rank <= k`` alone would be a nested-loop join. Ranks are instead grouped into log2
    buckets and each request is equi-joined to the buckets it spans, so at most half of the joined
    rows are filtered out and no request spans more than 64 buckets.
    """

    def log2_bucket(rank: Column) -> Column:
        return F.floor(F.log2(F.least(rank.cast("double"), F.lit(2.0**63))))

    ranking = Lookup(rank_by_t(report).withColumn("_tier", log2_bucket(F.col("rank"))))
    buckets = F.explode(F.sequence(F.lit(0).cast("bigint"), log2_bucket(F.col("k"))))
    exploded_requests = requests.where(F.col("k") >= 1).withColumn("_tier", buckets)
    joined = ranking.join(exploded_requests, ["_tier"], spread_by=requests.columns)
    return joined.where(F.col("rank") <= F.col("k")).drop("_tier")
