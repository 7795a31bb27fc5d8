"""Tests for secret scanning. All keys, passwords, names and addresses are fake."""

import hashlib
import random

from pagetide.llm.credentials import find_secrets, list_credentials, redact
from pagetide.llm.queries import secret_scan
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_input_columns

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BASE64_SECRET = "MadeUp0/" * 5
HEX_SECRET = "0123456789abcdef" * 2


def collect_findings(spark, *texts, **options):
    rows = (
        find_secrets(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(f.kind, row.text[f.start : f.end], f.linked) for f in row.findings]
        for row in rows
    ]


def test_standalone_findings_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "😀",
        "é",
        "\n\n",
    ]
    fragments += [
        "token=",
        "secret: ",
        "abcde",
        "x",
        "AKIA",
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:19],
        HEX_SECRET[:23],
        "ab",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token:abcdefgh", f"{HEX_SECRET} " * 3000]
    rows = find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    for row in rows:
        standalone = [
            finding[:3]
            for finding in row.findings
            if finding.kind in ("assign", "access", "hex")
        ]
        assert standalone == brute_force.find_standalone_secrets(row.text)
    assert sum(len(row.findings) for row in rows) > 3300


def test_low_confidence_matches_require_a_complementary_match(spark):
    texts = (
        f"key {BASE64_SECRET}",
        "user=ada host=db.example 10.0.0.1 https://db.example/x",
        f"{BASE64_SECRET} pwd=1234",
        f"😀 {ACCESS_KEY_ID} {BASE64_SECRET}",
        "host=db.example:5432\nuser=ada\npwd=made-up",
        f"10.0.0.1 {HEX_SECRET}",
    )
    assert collect_findings(spark, *texts) == [
        [],
        [],
        [],
        [("access", ACCESS_KEY_ID, True), ("blob", BASE64_SECRET, True)],
        [
            ("host", "host=db.example:5432", True),
            ("user", "user=ada", True),
            ("pass", "pwd=made-up", True),
        ],
        [("address", "10.0.0.1", True), ("hex", HEX_SECRET, True)],
    ]


def test_linking_stops_at_max_distance_and_scope_boundaries(spark):
    gaps = (" " * 50, " " * 51, "\n", "\n \r\n", "\n[other]\n")
    texts = [
        f"{'.' * offset}{ACCESS_KEY_ID}{gap}{BASE64_SECRET}"
        for gap in gaps
        for offset in (0, 29, 30, 49)
    ]
    linked = [("access", ACCESS_KEY_ID, True), ("blob", BASE64_SECRET, True)]
    unlinked = [("access", ACCESS_KEY_ID, False)]
    expected = [
        findings
        for findings in (linked, unlinked, linked, unlinked, unlinked)
        for _ in range(4)
    ]
    assert collect_findings(spark, *texts, reach=50) == expected


def test_matches_in_same_scope_are_linked_at_any_distance(spark):
    settings = "retries=3\n" * 500
    texts = (
        f"host=db.example\nuser=ada\n{settings}pwd=made-up",
        f"{BASE64_SECRET}\n{settings}{ACCESS_KEY_ID}",
        f"user=ada\n{settings}\npwd=made-up",
    )
    assert collect_findings(spark, *texts) == [
        [
            ("host", "host=db.example", True),
            ("user", "user=ada", True),
            ("pass", "pwd=made-up", True),
        ],
        [("blob", BASE64_SECRET, True), ("access", ACCESS_KEY_ID, True)],
        [],
    ]


def test_lists_each_secret_with_nearest_identifier_and_endpoint(spark):
    text = (
        "😀 host=one.example user=ada pwd=first user=bo pwd=second host=two.example\n\n"
        f"{ACCESS_KEY_ID} {BASE64_SECRET}\n\n10.0.0.1 {HEX_SECRET}\n\ntoken=unlinked"
    )
    credentials_df = list_credentials(
        find_secrets(make_documents_df(spark, [(1, text), (2, None), (3, "")]))
    )
    rows = collect_sorted_rows(credentials_df, "secret", "identifier", "endpoint")
    assert [[span and text[span.start : span.end] for span in row] for row in rows] == [
        ["pwd=first", "user=ada", "host=one.example"],
        ["pwd=second", "user=bo", "host=two.example"],
        [BASE64_SECRET, ACCESS_KEY_ID, None],
        [HEX_SECRET, None, "10.0.0.1"],
    ]
    assert "Python" not in get_physical_plan(credentials_df)


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "{HEX_SECRET}x" é {ACCESS_KEY_ID}',
        f"{HEX_SECRET}\nend",
        "clean",
        None,
    ]
    redacted_df = redact(find_secrets(make_documents_df(spark, enumerate(texts))), "#")
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        '😀 #" é #',
        "#\nend",
        "clean",
        None,
    ]
    assert "Python" not in get_physical_plan(redacted_df)


def test_query_counts_and_hashes_standalone_findings(spark, medium_dir):
    expected = []
    for doc_id, text in read_input_columns(medium_dir, "documents", "doc_id", "text"):
        spans = brute_force.find_standalone_secrets(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert collect_sorted_rows(secret_scan(spark, medium_dir), *columns) == sorted(
        expected
    )
