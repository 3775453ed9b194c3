"""Pipeline that converts raw documents into packed training sequences.

Quality filtering runs first so that deduplication never keeps a passage's first occurrence in a
low-quality document. Line deduplication and near-duplicate removal follow, so that source mixing
counts only words worth training on. The mixed corpus is then packed.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and drops input columns outside ``DOCUMENT_COLUMNS``, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_table
from cohortlens.llm.jobs import END_ID, MIX_BUDGET, SOURCE_WEIGHTS, TOKENIZER, WINDOW
from cohortlens.llm.mixing import plan_mix, replicate_documents
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.packing import assign_pieces_to_sequences
from cohortlens.llm.repeated_lines import remove_repeated_lines
from cohortlens.llm.token_ids import tokenize_and_split, tokenizer_path
from cohortlens.llm.weak_labels import QualityModel
from cohortlens.workspace import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier.

    Null and blank texts are rejected. Nulls in other columns pass through, and duplicate rows get
    the same result.
    """
    return QualityModel.fit(docs).score(docs).where("kept").select(*DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that lose all their lines.

    Each run is kept in the document with the lowest id, including that document's duplicate rows.
    Null texts and texts with a null id are unchanged, and ``n_chars`` is recomputed.
    """
    cleaned_docs = remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    all_lines_removed = (F.size("removed_lines") == F.col("n_lines")) & (
        F.col("n_lines") > 0
    )
    return cleaned_docs.where(~all_lines_removed).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each group.

    The threshold is 80% Jaccard similarity over five-word shingles. Rows with a null id or no words
    are kept, and duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep the original id.

    A null source is treated as a separate source, a null text has zero words, and duplicate rows
    are counted individually.
    """
    return replicate_documents(
        plan_mix(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS, MIX_BUDGET)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into pieces and assign each a ``sequence_id`` and ``offset``.

    A null text yields only the end token. Duplicate rows and rows with a null id are all packed.
    """
    return assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer_path(TOKENIZER), END_ID, WINDOW), WINDOW
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
