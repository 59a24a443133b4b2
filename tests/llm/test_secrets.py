"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from corate.llm import queries, secrets
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_query_plan, rows

TRICKY = [
    '😀 é PassWord\' : "hunter22" and api_key=abc.def-123, apikey:short',
    "secret=token: abcdefgh then token=token=abcdefg",
    "AKIA" + "Q7" * 8 + " AKIASHORT " + "ab12" * 6 + " " + "ab12" * 5 + "abc",
    "token=" + "0" * 24 + "\npassword\n=abcdefgh ſecret=abcdefgh",
    "api_key=" + "a" * 30 + " " + "f" * 24 + "api_key=abcdefg",
    "passwd=123456 é" * 700,
    "Ab1" * 20_000,
]
BENIGN_TEXT = """internationalization getUserAccountSettings2 HttpServletRequestWrapper src/main/java/org/Example2Test
    1234567890123456789 release-candidate-2024-build7 MAX_RETRY_COUNT_FOR_V2 0123456789abcdefghijklmnop
    AbstractSingletonProxyFactoryBean aaaaaaaaaaaaaaaa1111 convertUtf8StringToLowerCase"""


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_matches_reference_regexes(spark, sample_dir, sample_texts, capsys):
    findings_df = queries.secret_findings(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(findings_df, capsys))
    for doc_id, *counts, digest, reported_spans in rows(findings_df):
        spans = [
            ":".join(map(str, span))
            for span in find_pattern_spans(sample_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in spans)
            for kind in secrets.PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(reported_spans.split(","))


def test_edge_case_rows_match_reference_regexes(spark):
    input_rows = [
        *enumerate(TRICKY + EDGE_CASE_TEXTS),
        (99, TRICKY[0]),
        (99, TRICKY[0]),
        (None, TRICKY[1]),
    ]
    actual = rows(secrets.find_secrets(create_documents_df(spark, input_rows)))
    pattern_matches = [
        (doc_id, [span for span in spans if span.kind in secrets.PATTERN_KINDS])
        for doc_id, spans in actual
    ]
    assert pattern_matches == [
        (doc_id, find_pattern_spans(text or "")) for doc_id, text in input_rows
    ]


def test_detects_random_keys_and_ignores_ordinary_identifiers(spark):
    rng = random.Random(4)
    keys = [
        (encoding.name, "".join(rng.choices(encoding.alphabet, k=64)))
        for encoding in secrets.ENCODINGS
        for _ in range(25)
    ]
    actual = rows(
        secrets.find_secrets(
            create_documents_df(
                spark, enumerate(f"é {key}\n{BENIGN_TEXT}" for _, key in keys)
            )
        )
    )
    random_key_spans = [
        [span for span in spans if span.kind.startswith("random_")]
        for _, spans in actual
    ]
    assert {span[1:] for spans in random_key_spans for span in spans} == {(2, 66)}
    assert sum(map(len, random_key_spans)) >= 0.95 * len(keys)
    assert {span.kind for spans in random_key_spans for span in spans} == {
        f"random_{name}" for name, _ in keys
    }


def test_many_candidates_suppress_short_keys_but_not_long_keys(spark):
    rng = random.Random(9)
    benign_candidates = " getUserAccountSettings2" * 200
    cases = [(18, ""), (18, benign_candidates), (60, benign_candidates)]
    alphabet = string.ascii_letters + string.digits
    input_rows = [
        (n, "".join(rng.choices(alphabet, k=length)) + suffix)
        for n, (length, suffix) in [*enumerate(cases)] * 20
    ]
    actual = rows(secrets.find_secrets(create_documents_df(spark, input_rows), 0.05))
    n_short_isolated, n_short_mixed, n_long_mixed = (
        sum(len(spans) for doc_id, spans in actual if doc_id == n) for n in range(3)
    )
    assert n_short_isolated >= 15 and n_short_mixed <= 3 and n_long_mixed == 20


def test_randomness_statistics_match_numpy(spark):
    token = "3fa09c41d27be85500f1"
    digits = np.array([int(character, 16) for character in token])
    products = (digits[1:] - 7.5) * (digits[:-1] - 7.5)
    expected = [
        ((np.bincount(digits // 2, minlength=8) - 2.5) ** 2 / 2.5).sum(),
        ((products < 0).sum() - 19 / 2) / np.sqrt(19 / 4),
        products.sum() / np.arange(16).var() / np.sqrt(19),
    ]
    actual = (
        spark.range(1)
        .select(secrets.randomness_tests(F.lit(token), F.lit("0123456789abcdef")))
        .first()[0]
    )
    assert list(actual) == pytest.approx(expected)


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = TRICKY + EDGE_CASE_TEXTS
    docs = create_documents_df(spark, enumerate(texts))
    redacted_df = secrets.redact_secrets(docs, "§")
    assert redacted_df.columns == docs.columns
    for text, (_, spans), (_, result) in zip(
        texts, rows(secrets.find_secrets(docs)), rows(redacted_df, "doc_id", "text")
    ):
        redacted_positions = {
            position for span in spans for position in range(span.start, span.end)
        }
        assert result == (
            text
            and re.sub(
                "§+",
                "§",
                "".join(
                    "§" if i in redacted_positions else c for i, c in enumerate(text)
                ),
            )
        )


def test_empty_table_returns_no_rows(spark):
    assert secrets.find_secrets(create_documents_df(spark, [])).isEmpty()
