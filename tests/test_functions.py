import itertools
import struct
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.functions import markup, text, titles
from tallyrank.operators.articles.records import parse_records
from tests.builders import make_lines_df

ASCII_WHITESPACE = " \t\n\x0b\f\r"
EDGE_CASE_LINES = st.lists(
    st.text("aZ9_é٣ぬ\U0001d400 \t\x0b\f,-'\xa0\u2028\u0301²\U0001f600İΣ", max_size=12),
    min_size=30,
    max_size=30,
)


def evaluate(spark, function, values):
    return [
        row[0]
        for row in make_lines_df(spark, values).select(function("line")).collect()
    ]


def in_run(character):
    category = unicodedata.category(character)
    return category.startswith("L") or category == "Nd" or character == "_"


def reference_boundary_tokens(line):
    tokens = ["".join(chars) for _, chars in itertools.groupby(line, in_run)]
    tokens[1:] = [token.lstrip(ASCII_WHITESPACE) for token in tokens[1:]]
    tokens[:-1] = [token.rstrip(ASCII_WHITESPACE) for token in tokens[:-1]]
    return [token for token in tokens if token]


def reference_page_id(key):
    hash_code = 0
    for (code_unit,) in struct.iter_unpack(">H", key.encode("utf-16-be")):
        hash_code = 31 * hash_code + code_unit
    return (hash_code + 2**31) % 2**32 - 2**31


@pytest.mark.parametrize(
    ("line", "words", "boundary_tokens"),
    [
        (
            "don't a_b 3.14",
            ["don't", "a_b", "3.14"],
            ["don", "'", "t", "a_b", "3", ".", "14"],
        ),
        ("für été", ["für", "été"], ["für", "été"]),
        ("a, - b", ["a,", "-", "b"], ["a", ", -", "b"]),
        (" , a . ", [",", "a", "."], [" ,", "a", ". "]),
        ("   ", [], ["   "]),
        ("a\xa0b", ["a\xa0b"], ["a", "\xa0", "b"]),
        ("a\x0bb", ["a\x0bb"], ["a", "b"]),
        ("", [], []),
        (None, None, None),
    ],
)
def test_word_and_boundary_tokenizers(spark, line, words, boundary_tokens):
    assert evaluate(spark, text.words, [line]) == [words]
    assert evaluate(spark, text.boundary_tokens, [line]) == [boundary_tokens]


@settings(max_examples=15, deadline=None, database=None)
@given(lines=EDGE_CASE_LINES)
def test_tokens_and_ids_match_reference_implementations(spark, lines):
    tokens = [reference_boundary_tokens(line) for line in lines]
    terms = [
        [token.lower() for token in line_tokens if in_run(token[0])]
        for line_tokens in tokens
    ]
    assert evaluate(spark, text.boundary_tokens, lines) == tokens
    assert evaluate(spark, text.terms, lines) == terms
    assert evaluate(spark, titles.page_id, lines) == [
        reference_page_id(line) for line in lines
    ]


def test_boundary_tokenizer_keeps_very_long_tokens_intact(spark):
    long_token = ", " * 200_000 + "-"
    line = " " * 200_000 + "a" + " " * 200_000 + long_token + " b"
    assert evaluate(spark, text.boundary_tokens, [line]) == [["a", long_token, "b"]]


@pytest.mark.parametrize(
    ("xml", "targets"),
    [
        ("<target>A</target><target>A</target>", ["A", "A"]),
        ("<target> A &amp; B </target>", [" A &amp; B "]),
        ("<target></target>", []),
        ("<target></target></target>", [""]),
        ("<target></target>x<target>B</target>", ["xB"]),
        ("<target></tar<target>get>x</target>", ["x"]),
        ('<target id="1">A</target>', []),
        ("<target>A\u2028<target>B</target>", ["B"]),
        (None, None),
    ],
)
def test_link_targets(spark, xml, targets):
    assert evaluate(spark, markup.link_targets, [xml]) == [targets]


def test_link_targets_skips_many_unclosed_tags(spark):
    xml = "<target>" * 300_000 + "\u2028<target>A</target>" + "<target>" * 300_000
    assert evaluate(spark, markup.link_targets, [xml]) == [["A"]]


def test_page_keys_and_ids(spark):
    keys = evaluate(
        spark, titles.page_key, ["Gamma Ray", "Gamma_Ray", "Été", "\U0001f600", ""]
    )
    assert keys == ["gammaray", "gamma_ray", "été", "\U0001f600", ""]
    assert evaluate(spark, titles.page_id, keys) == [
        -1761374429,
        1231417234,
        227742,
        1772899,
        0,
    ]
    assert evaluate(spark, titles.page_id, ["a~", "b_"]) == [3133, 3133]


def test_records_are_trimmed_but_not_unescaped(spark):
    lines_df = make_lines_df(
        spark, [" +01 \t A\x0b\td\t x\\n ", "-1\t\xa0\td\t\tbody\tmore"]
    )
    parsed_df = parse_records(lines_df).select(
        "reason", "article_id", "title", "xml", "body"
    )
    assert parsed_df.collect() == [
        (None, 1, "A", "x\\n", ""),
        (None, -1, "\xa0", "", "body"),
    ]


def test_parse_records_reports_rejection_reasons(spark):
    # Synthetic, deliberately malformed records.
    expected = {
        None: (0, "no_record"),
        "\t\t": (0, "no_record"),
        "7\t\t\t": (1, "no_record"),
        "x\tA\td\t": (3, "too_few_fields"),
        "1.5\tA\td\tx": (4, "bad_id"),
        f"{2**63}\tA\td\tx": (4, "bad_id"),
    }
    parsed_rows = parse_records(make_lines_df(spark, expected)).collect()
    assert {row.line: (row.n_fields, row.reason) for row in parsed_rows} == expected
