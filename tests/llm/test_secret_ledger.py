"""Tests for incremental secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import re

from quoteloom.folders import materialize
from quoteloom.llm import secret_ledger
from quoteloom.llm.queries import secret_spans
from quoteloom.llm.secret_ledger import BASE_RULES, RULES, Rule, SecretLedger
from tests.llm.corpora import to_multiset, frame, make_edge_case_rows, stored

VERSIONS_SCHEMA = "path string, commit int, text string"
KEYS = ["path", "commit"]
ACCESS_KEY_PREFIX = "AKIA" + "X" * 14


def brute_force_secret_spans(text):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_len in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_len
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def kinds_by_version(ledger, versions_df):
    rows = ledger.findings(versions_df, KEYS).collect()
    return {
        tuple(row.version): row.spans and [span.kind for span in row.spans]
        for row in rows
    }


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_all_paths(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    initial_rows = [
        ("a", 1, ACCESS_KEY_PREFIX),
        ("copy", 1, ACCESS_KEY_PREFIX),
        ("a", 2, "cafe0123"),
    ]
    updated_df = frame(
        spark,
        [*initial_rows, ("a", 3, ACCESS_KEY_PREFIX), ("b", 3, "0" * 16)],
        VERSIONS_SCHEMA,
    )
    ledger = SecretLedger(spark, ledger_path, BASE_RULES)
    assert ledger.scan(frame(spark, initial_rows, VERSIONS_SCHEMA), KEYS) == 2 * 3
    known_findings = {
        ("a", 1): ["access"],
        ("copy", 1): ["access"],
        ("a", 2): [],
        ("a", 3): ["access"],
    }
    assert kinds_by_version(ledger, updated_df) == known_findings | {("b", 3): None}
    assert [ledger.scan(updated_df, KEYS), ledger.scan(updated_df, KEYS)] == [3, 0]

    strict_ledger = SecretLedger(
        spark, ledger_path, [*BASE_RULES[:2], Rule("hex", "[a-f]{4}[0-9]{4}")]
    )
    assert strict_ledger.scan(updated_df, KEYS) == 3
    assert sorted(len(entry.rules) for entry in strict_ledger.entries().collect()) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert kinds_by_version(strict_ledger, updated_df) == known_findings | {
        ("a", 2): ["hex"],
        ("b", 3): [],
    }
    assert kinds_by_version(ledger, updated_df) == known_findings | {("b", 3): ["hex"]}


def test_incremental_scan_does_not_materialize_unrelated_ledger_entries(
    spark, tmp_path, monkeypatch
):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"), BASE_RULES)
    ledger.scan(
        frame(
            spark,
            [("old", n, f"{ACCESS_KEY_PREFIX} {n}") for n in range(500)],
            VERSIONS_SCHEMA,
        ),
        KEYS,
    )
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(secret_ledger, "materialize", materialize_spy)
    incremental_df = frame(
        spark,
        [("reverted", 500, f"{ACCESS_KEY_PREFIX} 7"), ("new", 500, "nothing")],
        VERSIONS_SCHEMA,
    )
    assert ledger.scan(incremental_df, KEYS) == 3
    assert kinds_by_version(ledger, incremental_df) == {
        ("reverted", 500): ["access"],
        ("new", 500): [],
    }
    assert max(df.count() for df in materialized_dfs) == 2


def test_edge_cases_match_brute_force(spark, tmp_path):
    texts = [
        f'😀 API_KEY" : "{"a" * 16}"',
        "token=secret = abcdefghijklmn",
        "ſecret=abcdefghijklmn",
        ACCESS_KEY_PREFIX[:-1],
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9005, "passwd=abcdefghijkl"),
        (None, "x " * 10**6 + ACCESS_KEY_PREFIX),
    ]
    docs_df = frame(spark, rows)
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    ledger.scan(docs_df, ["doc_id"])
    findings = ledger.findings(docs_df, ["doc_id"]).collect()
    expected = [
        (
            doc_id,
            hashlib.sha256((t or "").encode()).hexdigest(),
            brute_force_secret_spans(t or ""),
        )
        for doc_id, t in rows
    ]
    assert to_multiset(
        (row.version.doc_id, row.blob, tuple(map(tuple, row.spans))) for row in findings
    ) == to_multiset(expected)


def test_extended_rules_detect_their_secret_formats(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
        "service_token": "ghp_" + "X" * 36,
        "web_token": f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 20}",
        "url_password": "db://user:made-up@example.com",
    }
    versions_df = frame(
        spark, [(kind, 1, text) for kind, text in texts.items()], VERSIONS_SCHEMA
    )
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    assert ledger.scan(versions_df, KEYS) == len(texts) * len(RULES)
    assert kinds_by_version(ledger, versions_df) == {
        (kind, 1): [kind] for kind in texts
    }


def test_empty_input(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    versions_df = frame(spark, [], VERSIONS_SCHEMA)
    assert (ledger.scan(versions_df, KEYS), kinds_by_version(ledger, versions_df)) == (
        0,
        {},
    )


def test_secret_spans_query_matches_brute_force(spark, sample_dir):
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    for row in secret_spans(spark, sample_dir).collect():
        spans = brute_force_secret_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not texts
