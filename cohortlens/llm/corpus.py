"""Corpus table access and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import bound_arrow_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_RANGE = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with ``""``."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.where(doc_id.isNotNull()).select(doc_id, text_or_empty().alias("text"))


def text_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash (``version``), shared only by duplicates.

    The struct is never null, so it also joins rows whose id is null or shared by different texts.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("version")).alias(
        "text_key"
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless the user configured one, and return ``df``."""
    bound_arrow_batches(df.sparkSession)
    return df


def fold(n_folds: int) -> Column:
    """Return a document's 0-based fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the rows for up to ``size`` values of ``key``, choosing the smallest hashes.

    The sample is independent of partitioning. Only about ``2 * size`` hashes are sorted, and the
    input rows are not shuffled.
    """
    key_hash = F.pmod(F.xxhash64(key), _HASH_RANGE)
    is_candidate = key_hash < _HASH_RANGE * (2 * size + 100) / max(df.count(), 1)
    bottom_k_df = (
        df.where(is_candidate)
        .select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(size)
    )
    return df.where(key_hash <= F.lit(bottom_k_df.agg(F.max("draw")).first()[0]))


def sample_training_docs(docs: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for a deduplicated hash sample of up to ``size`` documents."""
    sampled_df = sample_by_hash(select_texts_with_id(docs), "doc_id", size)
    return sampled_df.groupBy("doc_id").agg(F.min("text").alias("text"))
