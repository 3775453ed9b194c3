"""Secret scanning that links the parts of a credential, using only Spark built-in functions.

Some secrets can be identified by format alone. A short password, username or host is usually
sensitive only near the other parts of a credential. These weak candidates are reported if an
interval join finds a complementary part nearby in the same scope.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.arrays import evaluate_once
from cohortlens.llm.corpus import text_key, text_or_empty
from cohortlens.workspace import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A Java regex for one kind of credential part, with the value in capture group ``group``.

    A match is strong, and reported on its own, if its value has at least ``strong_from``
    characters. Otherwise it is a weak candidate if the value has at least ``weak_from``
    characters, and is reported as ``linked_<kind>`` when linked to another part.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    strong_from: int | None = None
    weak_from: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        strong_from=12,
        weak_from=4,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong_from=18),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", strong_from=16),
    Detector(
        "key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{32,}={0,2}",
    ),
    Detector("login", SECRET, r"://[\w.%-]++:[^\s/@:]++@"),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
    ),
    Detector("url", ENDPOINT, r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]+"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:-]{{3,}}+(?!/)",
    ),
    Detector(
        "address",
        ENDPOINT,
        rf"(?=\d)(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d)(?::\d+)?",
    ),
)
BLANK_LINE = r"\n\s*\n"


def _find_matches(detector: Detector) -> Column:
    """Find the leftmost matches in ``text``. ``step`` is the distance between successive ends."""
    pattern = F.lit(detector.pattern)

    def to_struct(gap: Column, match: Column) -> Column:
        group = detector.group
        value_len = F.length(
            F.regexp_extract(match, detector.pattern, group) if group else match
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            (F.length(gap) + F.length(match)).alias("step"),
            F.length(match).alias("length"),
            F.coalesce(value_len >= F.lit(detector.strong_from), F.lit(False)).alias(
                "strong"
            ),
            (value_len >= detector.weak_from).alias("plausible"),
        )

    def build_match_structs(hits: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(hits))
        return F.when(F.size(hits) > 0, F.zip_with(gaps, hits, to_struct)).otherwise(
            F.array()
        )

    return evaluate_once(F.regexp_extract_all("text", pattern, 0), build_match_structs)


def _find_candidate_parts(
    docs: DataFrame, detectors: Sequence[Detector], scope_break: str
) -> DataFrame:
    """Find candidate parts with their offsets and ``scope``. The text itself is never shuffled."""
    breaks = _find_matches(Detector("scope_break", "scope_break", scope_break))
    matches = evaluate_once(
        F.concat(*map(_find_matches, detectors)),
        lambda parts: F.when(F.size(parts) > 0, F.concat(parts, breaks)),
    )
    texts_df = docs.select(text_key(), text_or_empty().alias("text"))
    matches_df = texts_df.select(
        "text_key", F.posexplode(matches).alias("serial", "match")
    )
    by_document = Window.partitionBy("text_key")
    by_kind = Window.partitionBy("text_key", "kind")
    is_break = F.col("role") == "scope_break"
    return (
        matches_df.select("text_key", "serial", "match.*")
        .distinct()
        .withColumn("end", F.sum("step").over(by_kind.orderBy("serial")))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_break).over(by_document.orderBy("start")))
        .where(~is_break & F.col("plausible"))
        .select("text_key", "scope", "kind", "role", "start", "end", "strong")
    )


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_roles``, the roles of complementary parts within ``reach`` characters.

    The interval join bins parts by character offset. Matches of the same kind never overlap, so
    the number of parts per bin is bounded even in dense documents.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )

    left_df = parts.withColumn("stretch", explode_bins(reach)).alias("own")
    right_df = parts.withColumn("stretch", explode_bins(0)).alias("other")
    gap = F.expr("greatest(own.start, other.start) - least(own.end, other.end)")
    is_complementary = (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET)
    is_covered = F.expr(
        "other.strong AND other.start <= own.start AND own.end <= other.end"
    )
    roles = F.sort_array(F.collect_set(F.when(is_complementary, F.col("other.role"))))
    # Every part matches itself in the self-join, so the inner join drops no parts.
    return (
        left_df.join(right_df, ["text_key", "scope", "stretch"])
        .where(gap <= reach)
        .groupBy(*(f"own.{column}" for column in parts.columns))
        .agg(roles.alias("linked_roles"), F.bool_or(is_covered).alias("covered"))
    )


def find_credentials(
    docs: DataFrame,
    reach: int = 200,
    scope_break: str = BLANK_LINE,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per detected span, with ``kind``, ``role``, ``strong`` and ``linked_roles``.

    ``start`` and ``end`` are 0-based code point offsets; ``end`` is exclusive. Secrets link to
    identifiers and endpoints, and vice versa. Scopes are delimited by the ``scope_break`` pattern.
    Weak candidates contained in a strong span are redundant and are not reported.

    Each span references its document by ``doc_id`` and ``text_key``; the latter distinguishes texts
    with a shared or null id. Null texts, empty texts and empty tables produce no spans. Texts are
    scanned in full regardless of length, rows are deduplicated, and other columns are ignored. If
    spans of different kinds have the same offsets, both are kept.
    """
    linked_df = _link_nearby_parts(
        stage(_find_candidate_parts(docs, detectors, scope_break)), reach
    )
    is_strong, kind = F.col("strong"), F.col("kind")
    return (
        linked_df.where(is_strong | ((F.size("linked_roles") > 0) & ~F.col("covered")))
        .withColumn(
            "kind", F.when(is_strong, kind).otherwise(F.concat(F.lit("linked_"), kind))
        )
        .select("text_key.doc_id", "*")
        .drop("covered")
    )
