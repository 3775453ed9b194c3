"""Jobs that run each corpus operator on the full tables in a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import fold, read_table, text_key
from cohortlens.llm.credentials import DETECTORS, find_credentials
from cohortlens.llm.language_model import TrigramModel
from cohortlens.llm.mixing import plan_mix
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.packing import assign_pieces_to_sequences
from cohortlens.llm.paragraph_sketch import compare_versions
from cohortlens.llm.posting_lists import NeighbourIndex
from cohortlens.llm.repeated_lines import remove_repeated_lines
from cohortlens.llm.token_ids import tokenize_and_split, tokenizer_path
from cohortlens.llm.toxicity import ToxicityModel
from cohortlens.llm.weak_labels import QualityModel
from cohortlens.operators.joins import Lookup
from cohortlens.operators.partitioning import repartition_small_input

# Training defaults: source weights (cycled), mix size relative to the corpus, and tokenization.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5
TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def scan_secrets(spark: SparkSession, data_dir: str, reach: int = 200) -> DataFrame:
    """List the secrets in each document, including weak credential matches linked by proximity.

    ``spans`` concatenates all matches as kind:start:end. Strong (standalone) matches are counted
    by kind and hashed into ``base_sha256``; ``n_linked`` counts the rest.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in DETECTORS if detector.strong_from]
    precedence = F.when(F.col("strong"), F.array_position(F.lit(kinds), F.col("kind")))
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    span = F.struct(
        "start", precedence.otherwise(len(kinds) + 1), "kind", "strong", label
    )
    grouped_matches = find_credentials(docs, reach).groupBy("text_key")
    spans_by_text = grouped_matches.agg(
        F.sort_array(F.collect_list(span)).alias("found")
    )
    spans = F.coalesce("found", F.array())
    strong_spans = F.filter(spans, lambda span: span["strong"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    return (
        docs.select("doc_id", text_key())
        .join(spans_by_text, "text_key", "left")
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
            F.sha2(F.array_join(strong_spans["label"], ","), 256).alias("base_sha256"),
            F.array_join(spans["label"], ",").alias("spans"),
            (F.size(spans) - F.size(strong_spans)).cast("bigint").alias("n_linked"),
        )
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_copies: int = 2,
) -> DataFrame:
    """Compute how many words each document contributes to a mix with the given source weights."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, weights, budget, max_copies, keep=["doc_id", "source"])
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    detail_cols = "document.source", "rate", "copies"
    return plan.select(
        "document.doc_id", "size", "source_size", "target", n_sampled, *detail_cols
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds of the corpus."""
    held_out = fold(7) == 2
    model = TrigramModel(_read_documents(spark, data_dir), held_out=held_out)
    return model.score().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    window: int = WINDOW,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences; return each piece's position and token checksum."""
    tokenizer = tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer, END_ID, window
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), window
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and keep one per group."""
    return near_duplicate_groups(_read_documents(spark, data_dir), percent)


def search_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = NeighbourIndex(repartition_small_input(vectors, "vec_id"), k)
    return index.search(vectors.where(F.col("vec_id") % query_step == 0))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for paragraph-level change detection."""
    docs = read_table(spark, data_dir, "documents")
    return compare_versions(docs).select("doc_id", "fingerprint")


def deduplicate_lines(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Remove runs of lines that already occurred earlier in the corpus from each document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"), width)
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "text", "n_lines", n_removed)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labelled positives in four of five folds.

    Negative labels are used only to estimate the class prior.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = fold(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    is_toxic = F.col("toxic") == 1
    n_toxic, n_labelled = labels.agg(F.count_if(is_toxic), F.count("toxic")).first()
    positives = Lookup(labels.where(is_toxic).select("doc_id")).join(
        docs, ["doc_id"], how="semi"
    )
    model = ToxicityModel.fit(
        positives, docs.where(~held_out), (n_toxic + 0.5) / (n_labelled + 2)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's text quality with a classifier trained only on heuristic labels."""
    docs = _read_documents(spark, data_dir)
    return QualityModel.fit(docs).score(docs).select("doc_id", "score", "kept")
