"""Synthetic documents and pure Python reference implementations for the corpus operator tests."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ÉCOLE École ECOLE école \U0001f600 a\x00b c",
    "x" * 30_000,
    "a b c d e f\r\n\r\nA B C D E F\n",
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa ze lo mi ne".split()
_SHORT_WORDS = "the of and to a in is it on as by at for with was are be or".split()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic prose with up to three sentences per line."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 10):
        words = [
            (
                rng.choice(_SHORT_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(min(10, n_words - start))
        ]
        sentences.append(
            " ".join(words).capitalize() + (".\n" if start % 30 == 20 else ". ")
        )
    return "".join(sentences).strip()


def make_texts_df(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` from a mapping or an iterable of pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    return local_table(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column for each of the space-separated ``column_names`` to test collisions."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def extract_shingles(text: str | None) -> set[tuple]:
    """Return the set of five-word shingles in a text."""
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], threshold_pct: int
) -> dict[int, int]:
    """Map each document to its connected component's lowest id, by all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    adjacency = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                adjacency[left_id].add(right_id)
                adjacency[right_id].add(left_id)
    groups = {}
    for root_id in sorted(texts):
        frontier = {root_id} - groups.keys()
        while frontier:
            groups.update(dict.fromkeys(frontier, root_id))
            frontier = (
                set().union(*(adjacency[doc_id] for doc_id in frontier)) - groups.keys()
            )
    return groups
