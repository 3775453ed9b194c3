"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import hashlib
import re

from cohortlens.llm.credentials import find_credentials
from cohortlens.llm.jobs import scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns
from tests.support import collect_sorted_tuples

ACCESS = "AKIA" + "MADEUP0123456789"
KEY = "madeUp/Key+9" * 3 + "XYZW"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STANDALONE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_standalone_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            STANDALONE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def assert_scan_matches_reference(result_df, texts):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = find_standalone_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("linked")
        ] == expected
        for kind in STANDALONE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def collect_reported_spans(spark, texts, **options):
    findings_df = find_credentials(make_texts_df(spark, enumerate(texts)), **options)
    spans = [[] for _ in texts]
    for doc_id, start, end, kind in collect_sorted_tuples(
        findings_df, "doc_id", "start", "end", "kind"
    ):
        spans[doc_id].append((kind, texts[doc_id][start:end]))
    return spans


def test_scan_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    assert_scan_matches_reference(scan_secrets(spark, sample_dir), sample_texts)


def test_scan_matches_reference_on_edge_cases_and_dense_matches(spark, tmp_path):
    adversarial_texts = [
        "\U0001f600é TOKEN = 'abcdef0123456789ab' and " + ACCESS,
        "token=secret: abcdefghijklm",
        "api_Key=abcdefghijklmnop paſſword=abcdefghijklmnop",
        "AKIA0123 AKIA01234567890123 0123456789abcde 0123456789abcdef",
        "user=me password=0123456789abcdef01\n" * 3000,
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS + adversarial_texts))
    make_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_scan_matches_reference(scan_secrets(spark, str(tmp_path)), texts)


def test_weak_matches_are_reported_only_near_complementary_matches(spark):
    texts = [
        f"a lone {KEY} means nothing, nor does password=hunter2",
        "user=ann host=db.example.test",
        "user=ann\npassword=hunter2",
        f"{ACCESS} {KEY}",
        "postgres://ann:hunter2@db.example.test/sales",
        "192.0.2.7:22 token=0123456789abXYZ",
    ]
    assert collect_reported_spans(spark, texts) == [
        [],
        [],
        [("linked_user", "user=ann"), ("linked_assign", "password=hunter2")],
        [("access", ACCESS), ("linked_key", KEY)],
        [("linked_url", texts[4]), ("linked_login", "://ann:hunter2@")],
        [("linked_address", "192.0.2.7:22"), ("assign", "token=0123456789abXYZ")],
    ]


def test_matches_are_not_linked_beyond_max_distance_or_across_blank_lines(spark):
    gaps = [" " * 30, " " * 31, "\n \n"]
    texts = [
        f"{'.' * offset} user=ann{gap}passwd=abcd"
        for offset in range(0, 62, 7)
        for gap in gaps
    ]
    assert [len(spans) for spans in collect_reported_spans(spark, texts, reach=30)] == [
        2,
        0,
        0,
    ] * 9


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    text = f"{ACCESS} then {ACCESS}"
    docs = with_conflicting_columns(
        make_texts_df(spark, [(1, text), (1, text), (None, text)]), "kind end"
    )
    spans = collect_sorted_tuples(find_credentials(docs), "doc_id", "start", "end")
    assert spans == [(None, 0, 20), (None, 26, 46), (1, 0, 20), (1, 26, 46)]
    assert find_credentials(docs.limit(0)).count() == 0


def test_texts_with_duplicate_or_null_ids_are_scanned_independently(spark, tmp_path):
    texts = [ACCESS, f"see {ACCESS}", "user=ann", "passwd=abcd", ACCESS]
    rows = [(doc_id, text) for doc_id in (None, 1) for text in texts]
    make_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = sorted(",".join(find_standalone_spans(text)) for text in texts)
    actual = collect_sorted_tuples(
        scan_secrets(spark, str(tmp_path)), "doc_id", "spans"
    )
    assert actual == [
        (doc_id, spans) for doc_id in (None, 1) for spans in expected_spans
    ]
