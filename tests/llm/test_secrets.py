import re
from hashlib import sha256

import pytest

from stowline.llm import bloom, queries, secret_ledger
from stowline.llm.secret_ledger import SecretLedger, redact_secrets
from stowline.llm.secret_rules import RULES, Rule
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df

# All credentials in this file are fake test values.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X1" * 7
EDGE_CASE_TEXTS = [
    f'🧪é Token = "{HEX}"',
    f"API_KEY:{ACCESS} {ACCESS[:-1]} {HEX[:-1]} {HEX.upper()}",
    "token=secret = abcdefghijklmnop, paſſword=abcdefghijklmnop",
    "passwd' : 'abcdefghijkl' apikey=abcdefghijk",
]
HISTORY_SCHEMA = "path string, revision int, text string"


def base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_secret_report_matches_reference_scan(spark, write_corpus, sample_dir):
    docs = (
        sample_rows(sample_dir, "documents", "doc_id", "text")
        + EDGE_CASE_DOCS
        + list(enumerate(EDGE_CASE_TEXTS))
    )
    expected = []
    for doc_id, text in docs:
        spans = base_spans(text)
        spans_str = ",".join(span for _, _, span in spans)
        counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
        expected.append(
            (doc_id, *counts, sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    data_dir = write_corpus(
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    )
    assert_same_rows(queries.secret_report(spark, data_dir), expected)


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(
    spark, write_corpus
):
    data_dir = write_corpus(
        documents=[
            {"doc_id": 1, "text": EDGE_CASE_TEXTS[0]},
            {"doc_id": 2, "text": "password = elevenchars"},
        ]
    )
    spans_str = "assign:3:28,hex:12:28"
    expected = [
        (1, 1, 0, 1, sha256(spans_str.encode()).hexdigest(), spans_str),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
    assert_same_rows(queries.secret_report(spark, data_dir), expected)


def test_detects_standard_credential_formats():
    text = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{'Zz' * 20}\n-----END RSA PRIVATE KEY----- db://user:hunter2@host.example/"
        f" eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20} Bearer {'Q' * 30} https://host.example:8080/a@b"
    )
    detected_kinds = [rule.kind for rule in RULES for _ in rule.spans(text)]
    assert detected_kinds == ["private_key", "web_token", "bearer", "url_password"]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path, stop_before_commit):
    initial_rows = [("a", 1, HEX), ("b", 1, HEX), ("c", 1, "clean")]
    history = create_df(spark, HISTORY_SCHEMA, initial_rows)
    extended_history = create_df(
        spark, HISTORY_SCHEMA, [*initial_rows, ("a", 2, "clean"), ("c", 2, ACCESS)]
    )
    with stop_before_commit():
        SecretLedger(spark, tmp_path).update(history)
    assert SecretLedger(spark, tmp_path).update(history) == 2 * len(RULES)
    assert SecretLedger(spark, tmp_path).update(history) == 0
    assert SecretLedger(spark, tmp_path).update(extended_history) == len(RULES)

    revised_rules = [
        Rule("hex", "[0-9]{10}") if rule.kind == "hex" else rule for rule in RULES
    ]
    assert SecretLedger(spark, tmp_path, revised_rules).update(extended_history) == 3
    actual = (
        SecretLedger(spark, tmp_path, revised_rules)
        .scan(extended_history)
        .select("path", "revision", "findings.end")
    )
    assert_same_rows(
        actual,
        [("a", 1, [10]), ("b", 1, [10]), ("c", 1, []), ("a", 2, []), ("c", 2, [18])],
    )


@pytest.mark.parametrize("cells", [bloom.CELLS, 1])
def test_scans_each_pair_once_and_shuffles_only_bloom_filter_matches(
    spark, tmp_path, monkeypatch, cells
):
    shuffled_counts = []

    def spy_split_by_keys(*args):
        candidates, non_matches = bloom.split_by_keys(*args)
        shuffled_counts.append(candidates.count())
        return candidates, non_matches

    monkeypatch.setattr(bloom, "CELLS", cells)
    monkeypatch.setattr(secret_ledger, "split_by_keys", spy_split_by_keys)
    texts = [f"{i} {HEX}" for i in range(300)]
    old_rule = Rule("hex", "[0-9a-f]{16}")
    new_rule = Rule("digits", "[0-9]{10}")
    for batch, rules in (
        (texts[:270] + texts[:30], [old_rule]),
        (texts, [old_rule]),
        (texts, [old_rule, new_rule]),
    ):
        ledger = SecretLedger(spark, tmp_path, rules)
        ledger.update(documents(spark, enumerate(batch)))
    pairs = [
        (sha256(text.encode()).digest(), rule.version)
        for text in texts
        for rule in (old_rule, new_rule)
    ]
    assert_same_rows(
        ledger._scans().selectExpr("blob", "explode(findings.rule)"), pairs
    )
    if cells > 1:
        assert shuffled_counts == [60, 30, 0]
    else:
        assert 60 < shuffled_counts[0] < 300


def test_redaction_preserves_rows_without_secrets(spark, tmp_path, no_docs):
    ledger = SecretLedger(spark, tmp_path)
    assert ledger.scan(no_docs).count() == 0
    redacted = redact_secrets(
        with_colliding_columns(
            documents(spark, [*EDGE_CASE_DOCS, (20, f"{EDGE_CASE_TEXTS[0]} {ACCESS}")])
        ),
        ledger,
    )
    assert_same_rows(
        redacted,
        with_colliding_columns(
            documents(spark, [*EDGE_CASE_DOCS, (20, '🧪é Token = "[SECRET]" [SECRET]')])
        ),
    )
