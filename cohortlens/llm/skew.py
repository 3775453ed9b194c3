"""A salted shuffle join for tables with skewed join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.partitioning import get_shuffle_partitions

ROWS_PER_SALT = 500
# Any remaining key has under 0.1% of the rows and is left to adaptive query execution.
MAX_SALTED_KEYS = 1000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``facts`` to ``lookup``, salting hot keys to spread them across tasks.

    ``spread_by`` is a column of ``facts`` that varies within a key. ``sizes`` holds the ``count``
    of fact rows per key; pass it if it is already materialised to avoid an extra scan of ``facts``.
    """
    sizes = facts.groupBy(key).count() if sizes is None else sizes
    hot_keys = sizes.where(F.col("count") > ROWS_PER_SALT).orderBy(F.desc("count"))
    hot_counts = dict(hot_keys.select(F.xxhash64(key), "count").take(MAX_SALTED_KEYS))
    if not hot_counts:
        return facts.join(lookup, key, how)
    max_salts = get_shuffle_partitions(facts)
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_counts)
    n_salts_sql = ", ".join(
        str(min(math.ceil(n / ROWS_PER_SALT), max_salts)) for n in hot_counts.values()
    )
    n_salts = F.expr(
        f"if(xxhash64({key}) IN ({hashes_sql}), "
        f"map_from_arrays(array({hashes_sql}), array({n_salts_sql}))[xxhash64({key})], 1)"
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
