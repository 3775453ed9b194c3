"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortlens.functions.arrays import index_array
from cohortlens.functions.cells import null_to_zero
from cohortlens.operators.partitioning import hash_bucket, n_buckets
from cohortlens.workspace import checkpoint, measure

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# A key is hot if it holds this share of the rows, so there are at most 1 / share hot keys.
HOT_KEY_SHARE = 0.002
SALTS_PER_HOT_KEY = 256
# A stream's hot keys cannot be detected in advance, so every key gets this many salts.
SALTS_PER_STREAMED_KEY = 16
# Target number of rows per salt bucket for each key in a many-to-many join.
ROWS_PER_PART = 1000


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's memory footprint in a hash table, erring on the high side."""
    if isinstance(kind, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        n_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("bigint")
        element_type = kind.elementType
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        n_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    else:
        n_bytes = F.lit(0)
    return null_to_zero(n_bytes).cast("bigint") + 16


class Lookup:
    """A checkpointed lookup table with a size estimate, for joining to much larger tables.

    It is broadcast if it fits the broadcast threshold. Otherwise the join shuffles, with hot keys
    salted to distribute their rows across tasks.
    """

    def __init__(self, df: DataFrame):
        row_bytes = 16 + _estimate_value_bytes(F.struct(*df.columns), df.schema)
        self.frame, metrics = measure(
            checkpoint, df, rows=F.count("*"), bytes=null_to_zero(F.sum(row_bytes))
        )
        self.n_rows: int = metrics["rows"]
        self.is_small: bool = metrics["bytes"] <= MAX_BROADCAST_BYTES

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join ``facts`` to this table with an inner, left, semi or anti join.

        ``spread_by`` names the columns of ``facts`` hashed to derive the salt. They should vary
        within a join key. Omit it if the join key is unique in ``facts``.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.frame), list(on), how)
        if not spread_by:
            return facts.join(self.frame.hint("merge"), list(on), how)
        n_salts = _salts_per_key(facts, on)
        salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), n_salts))
        replicated = self.frame.withColumn("_salt", F.explode(index_array(n_salts)))
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _salts_per_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Return the salt count for each join key, detecting hot keys in one approximate pass."""
    if facts.isStreaming:
        return F.lit(SALTS_PER_STREAMED_KEY)
    key_hash = F.xxhash64(*on)
    hot_keys = (
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return F.when(key_hash.isin(sorted(hot_keys)), SALTS_PER_HOT_KEY).otherwise(1)


def salted_join_by_size(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its known ``size``.

    The cost is driven by the join's output size, which adaptive query execution cannot see. Both
    sides must have the ``size`` column. Each key's ``left`` rows are hashed into salt buckets, and
    its ``right`` rows are replicated to every bucket.
    """
    salted = left.withColumn(
        "_part", hash_bucket(spread_by, F.col(size), ROWS_PER_PART)
    )
    replicated = right.withColumn(
        "_part", F.explode(index_array(n_buckets(F.col(size), ROWS_PER_PART)))
    )
    return salted.join(replicated.drop(size), [*on, "_part"]).drop("_part")
