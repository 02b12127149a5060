"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re
import string

import pytest

from tallyrank.llm import queries
from tallyrank.llm.character_models import (
    fit_randomness_model,
    generate_labelled_samples,
)
from tallyrank.llm.inputs import read_input
from tallyrank.llm.secret_scan import SecretScanner
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, read_table_rows, text

FAKE_API_KEY = "q7ZxV2mKp9WfJ3hTb8RcY5nLd1Gs"
KEYWORDS = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    ("assign", rf"""(?ai)({KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def known_shapes(content):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    samples_df = generate_labelled_samples(read_input(spark, sample_dir, "documents"))
    return SecretScanner(fit_randomness_model(samples_df))


def scan_spans(spark, scanner, texts):
    rows = sorted(scanner.find(make_documents_df(spark, enumerate(texts))).collect())
    return [[tuple(span)[:3] for span in row.spans] for row in rows]


def test_detects_known_patterns_in_any_context(spark, scanner):
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀é",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abcde", "\n", FAKE_API_KEY]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in scan_spans(spark, scanner, texts)
    ]
    assert actual == list(map(known_shapes, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, "ABCDEF"]
)
def test_detects_random_keys_without_a_keyword(spark, scanner, letters):
    alphabet = letters + string.digits
    rng = random.Random(alphabet)
    texts = [f"😀é {''.join(rng.choices(alphabet, k=32))}." for _ in range(300)]
    assert scan_spans(spark, scanner, texts).count([("random", 3, 35)]) >= 285


def test_ordinary_identifiers_are_not_flagged_as_random(spark, scanner):
    texts = [
        "getOrCreateSessionHandler MAX_RETRIES_BEFORE_RESTART internationalization",
        "/usr/share/doc/release-notes/index 2024-02-12_2024-03-10 4111-2222-3333-4444",
        f"{'-' * 80} {'a' * 5}{'h' * 3} 31415926535897932384626433 the-state-of-the-art-2024",
    ]
    assert "random" not in {
        span[0] for spans in scan_spans(spark, scanner, texts) for span in spans
    }


def test_randomness_model_learns_from_labels(spark):
    rows = [
        ("abab" * 8, True),
        ("xyxy" * 8, False),
        (None, True),
        ("", False),
        ("z", None),
    ] * 20
    model = fit_randomness_model(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    assert scan_spans(spark, SecretScanner(model), ["ab" * 9, "xy" * 9]) == [
        [("random", 0, 18)],
        [],
    ]


def test_redaction_replaces_only_secret_values(spark, scanner):
    texts = {1: f'é token = "{"0f" * 16}", {FAKE_API_KEY}!', 2: None, 3: "", 4: "plain"}
    assert_rows(
        make_documents_df(spark, texts).select("doc_id", scanner.redacted("text")),
        {**texts, 1: 'é token = "[SECRET]", [SECRET]!'}.items(),
    )


def test_handles_edge_case_rows(spark, scanner):
    long_text = text("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, FAKE_API_KEY),
        *[(3, f"{long_text} {FAKE_API_KEY}")] * 2,
    ]
    result_df = scanner.find(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "spans.start"
    )
    assert_rows(
        result_df, [(1, []), (2, []), (None, [0]), *[(3, [len(long_text) + 1])] * 2]
    )


def test_untrained_scanner_detects_only_known_patterns(spark):
    untrained_scanner = SecretScanner(
        fit_randomness_model(generate_labelled_samples(make_documents_df(spark, {})))
    )
    assert scan_spans(spark, untrained_scanner, [FAKE_API_KEY, "secret=123456"]) == [
        [],
        [("assign", 0, 13)],
    ]
    assert scan_spans(spark, untrained_scanner, []) == []


def test_secret_spans_query_on_sample_data(spark, larger_sample_dir):
    texts = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, larger_sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = known_shapes(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            [span[0] for span in spans].count(pattern[0]) for pattern in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(formatted_spans)
