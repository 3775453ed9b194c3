"""Deduplicate spans of lines across a corpus, using only built-in Spark functions.

Single lines often repeat by chance, but several consecutive lines rarely do. Each sliding window
of lines is hashed, and a line is removed if any window containing it occurred earlier. Finding the
duplicates shuffles only hashes and positions; the texts are shuffled once, to remove the lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import evaluate_once, index_array
from cohortlens.llm.corpus import WORD_PATTERN, select_texts_with_id, text_key
from cohortlens.llm.skew import salted_join
from cohortlens.workspace import stage


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return ``text_key``, start ``line`` and 128-bit ``window`` hash for windows with a word."""

    def hash_windows(lines: Column) -> Column:
        def hash_span(span: Column) -> Column:
            halves = F.xxhash64(span).alias("high"), F.xxhash64(F.lit(1), span).alias(
                "low"
            )
            return F.when(
                F.exists(span, lambda line: line.rlike(WORD_PATTERN)), F.struct(*halves)
            )

        starts = index_array(F.greatest(F.size(lines) - width + 1, F.lit(0)))
        return F.transform(
            starts,
            lambda start: evaluate_once(F.slice(lines, start + 1, width), hash_span),
        )

    windows = F.posexplode(evaluate_once(F.split("text", "\n"), hash_windows)).alias(
        "line", "window"
    )
    texts = select_texts_with_id(docs).select(text_key(), "text")
    return texts.select("text_key", windows).where(F.col("window").isNotNull())


def repeated_line_numbers(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``text_key`` and sorted, 0-based ``removed_lines`` for each affected document."""
    windows = stage(_hash_line_windows(docs, width))
    position = F.struct("text_key.*", "line")
    agg_exprs = F.min(position).alias("first"), F.count("*").alias("count")
    duplicates = stage(
        windows.groupBy("window").agg(*agg_exprs).where(F.col("count") > 1)
    )
    occurrences = salted_join(
        windows, duplicates, "window", spread_by="text_key", sizes=duplicates
    )
    line_ranges = F.transform(
        F.collect_set("line"), lambda line: F.sequence(line, line + width - 1)
    )
    return (
        occurrences.where(position != F.col("first"))
        .groupBy("text_key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(line_ranges))).alias(
                "removed_lines"
            )
        )
    )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each span of ``width`` consecutive lines.

    Lines are split on line feeds and matched exactly. Occurrences are ordered by ``doc_id``, then
    by line number. ``text`` is replaced, ``n_lines`` holds the original line count, and
    ``removed_lines`` lists the removed line numbers. Input columns with those two names are
    overwritten; all others pass through.

    Null text stays null and has no lines. Rows with a null id, texts with fewer than ``width``
    lines and windows of blank lines are not deduplicated. A text with every line removed becomes
    an empty string. Duplicate rows get the same result. Different texts sharing an id are separate
    documents, ordered by hash. Empty input produces empty output.
    """
    keyed_docs = docs.select(text_key(), F.struct("*").alias("document"))
    joined = keyed_docs.join(repeated_line_numbers(docs, width), "text_key", "left")
    text = F.col("document.text")
    removed = F.col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(index_array(F.size(lines)), removed)
        return F.array_join(F.transform(kept_indices, lambda i: F.get(lines, i)), "\n")

    lines = F.split(text, "\n")
    cleaned = (
        F.col("document")
        .withField(
            "text",
            F.when(removed.isNull(), text).otherwise(
                evaluate_once(lines, rebuild_text)
            ),
        )
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"))
        .withField("removed_lines", F.coalesce(removed, F.array()))
    )
    return joined.select(cleaned.alias("document")).select("document.*")
