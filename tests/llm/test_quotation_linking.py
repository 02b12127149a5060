"""All messages in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from tallyrank.llm.quotation_linking import link_quotations, build_transcripts
from tallyrank.llm.quotes import get_unquoted_text, split_blocks
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import text, with_conflicting_columns

THREAD = [
    "Which tent should I buy? It must\nstand up to wind.",
    "Ana wrote:\n> Which tent should I buy?\n\nA tunnel tent.\nThey pack small",
    "> IT MUST STAND\n> UP TO WIND!\nThen take a dome.",
    "Cy wrote:\n> Ana wrote:\n> > Which tent should I buy?\n> They pack small\nHow small?",
    "> Nobody said this.\nAbout four litres.",
]


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


@pytest.mark.parametrize(
    ("message", "depths", "own"),
    [
        (">> a\r\n> > b\r\n> c\r\nd\n>e\n\nf", [2, 1, 0, 1, 0], "d\nf"),
        ("Hi.\nOn Monday, Ana wrote:\n\n> a", [0, 1], "Hi."),
        ("She wrote:\nnothing", [0], "She wrote:\nnothing"),
        ("```\n>>> 2 > 1\n```\n> a", [0, 1], "```\n>>> 2 > 1\n```"),
        ("", [], ""),
    ],
)
def test_parses_quote_depths_and_unquoted_text(message, depths, own):
    blocks = split_blocks(message)
    assert ([block.depth for block in blocks], get_unquoted_text(blocks)) == (
        depths,
        own,
    )


def test_links_trimmed_rewrapped_and_nested_quotes(spark):
    rows = [(7, turn, f"u{turn}", message) for turn, message in enumerate(THREAD)]
    linked_df = link_quotations(
        make_messages_df(spark, [*rows, (8, 0, "u", "Nobody said this.")])
    )
    assert_rows(
        linked_df.where("conv_id = 7").drop("conv_id", "role"),
        [
            (0, THREAD[0], None, 0, 0, 0, 0),
            (1, "A tunnel tent.\nThey pack small", 0, 1, 1, 1, 1),
            (3, "How small?", 1, 2, 2, 2, 2),
            (4, "About four litres.", 3, 3, 3, 1, 0),
            (2, "Then take a dome.", 0, 4, 1, 1, 1),
        ],
    )
    assert_rows(
        build_transcripts(linked_df, messages_per_part=3).where("part = 1"),
        [
            (
                7,
                1,
                [4, 2],
                [3, 0],
                2,
                1,
                "<|u4|>\nAbout four litres.\n<|u2|>\nThen take a dome.",
            )
        ],
    )


def test_deep_and_wide_reply_tree_is_ordered_depth_first(spark, as_if_large):
    rng = random.Random(3)
    turns = range(0, 60_000, 100)
    parent_candidates = {
        turn: [0, *[turn - 100] * 2, rng.randrange(0, turn, 100)] for turn in turns[1:]
    }
    parents = {
        turn: rng.choice(candidates) for turn, candidates in parent_candidates.items()
    }
    messages = {
        0: "point 0",
        **{t: f"> point {parent}\npoint {t}" for t, parent in parents.items()},
    }
    replies = defaultdict(list)
    expected = []
    stack = [(0, 0)]
    for turn, parent in parents.items():
        replies[parent].append(turn)
    while stack:
        turn, depth = stack.pop()
        expected.append((turn, parents.get(turn), len(expected), depth))
        stack += [(reply, depth + 1) for reply in reversed(replies[turn])]
    linked_df = link_quotations(
        make_messages_df(spark, [(1, t, "user", messages[t]) for t in turns])
    )
    assert_rows(linked_df.select("turn", "reply_to", "position", "depth"), expected)


def test_handles_edge_case_rows(spark):
    long_text = text("long", 100_000)
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, 1, None, None),
            (1, 2, "user", f"> {long_text}"),
        ]
        * 2,
        *[
            (2, 0, "user", "> later\nfirst"),
            (2, 1, "user", "later"),
            (2, None, "user", ""),
        ],
        *[(3, 5, "user", "one"), (3, 5, "user", "other"), (None, 0, "user", "lost")],
    ]
    linked_df = link_quotations(make_messages_df(spark, rows))
    assert_rows(
        build_transcripts(linked_df).drop("part", "transcript"),
        [
            (1, [0, 1, 2], [None, 0, 0], 1, 1),
            (2, [None, 0, 1], [None, None, 0], 1, 0),
            (3, [5, 5], [None, 5], 0, 0),
        ],
    )
    assert_rows(
        linked_df.where("conv_id = 1").select("turn", "text"),
        [(0, long_text), (1, ""), (2, "")],
    )


def test_empty_input(spark):
    assert (
        build_transcripts(link_quotations(make_messages_df(spark, []))).collect() == []
    )
