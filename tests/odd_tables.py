"""A small test dataset of edge-case rows. All rows, including the malformed ones, are synthetic."""

from tests.builders import (
    SIX_ARTICLES,
    timestamp_at_hour,
    make_article_record,
    make_article_records,
    make_redirect_record,
)

_LINES = [
    "the cat  the\tcat",
    "The cat, the hat.",
    "",
    None,
    "   ",
    "solo",
    "don't re-run a_b 3.14",
    " , a . ",
    "a, - b,\t- c",
    "a\xa0b a\x0bb a\fb a\u2028b a\u2003b",
    "für ÉTÉ été e\u0301te\u0301 İstanbul ΟΔΟΣ οδός ぬけき \U0001f600 \U0001d400x \uff5e",
    'null " \\ "" \\N ab.* [a]',
    "a a a a a a a a a a a a a",
    "the hat the hat the hat the hat the hat the hat the cat",
]
# Offsets on both sides of the boundary for each block size.
_OFFSETS = [
    0,
    7,
    2**20 - 1,
    2**20,
    2**21,
    2**33,
    2**42 - 1,
    2**42,
    2**43,
    2**50,
    2**62,
    2**63 - 1,
]

_CORPUS = [
    (
        file_id,
        offset,
        _LINES[(index + file_id) % len(_LINES)],
        timestamp_at_hour(event_hour),
        timestamp_at_hour(arrival_hour),
    )
    for file_id, event_hour, arrival_hour in [
        (1, 0, 1),
        (2, 23.9, 47.9),
        (5, 24, 168),
        (9, 72, 400),
    ]
    for index, offset in enumerate(_OFFSETS)
] + [
    (3, 0, "the undated cat", None, timestamp_at_hour(167.9)),
    (3, 20, "the early hat", timestamp_at_hour(30), timestamp_at_hour(2)),
    (3, 40, "\ufeffmarked \ufeff", timestamp_at_hour(30), timestamp_at_hour(2)),
    (6, 0, None, timestamp_at_hour(1), timestamp_at_hour(1)),
    (7, 0, "?!", timestamp_at_hour(1), timestamp_at_hour(1)),
]

_DUMP = [
    *make_article_records(SIX_ARTICLES),
    None,
    "",
    "no tabs",
    "7\t\t\t",
    "id\ttitle\tsaved\txml",
    "1\tCut\tshort\t",
    make_article_record("1.5", "Fraction"),
    make_article_record("١", "Arabic digit"),
    make_article_record(2**63, "Too large"),
    make_article_record(
        -(2**63), "Smallest", ["Alpha"], "the cat and the Gamma  Ray, gamma ray"
    ),
    make_article_record(
        " +020\x0b", " Padded\x01", [" Alpha ", "ALPHA", "Gamma_Ray"], " hat the "
    ),
    make_article_record(21, "", ["Alpha", "Untitled's wish"], "Delta the cat"),
    make_article_record(
        22, "GammaRay", ["Delta", "Nowhere", "nowhere", "No Where", " "], "a hat a a"
    ),
    make_article_record(
        22, "GammaRay", ["Delta", "Nowhere", "nowhere", "No Where", " "], "a hat a a"
    ),
    make_article_record(23, "a~", ["b_", "Été"], "Beta beta Beta Delta")
    + "\textra\tfields",
    make_article_record(24, "b_", ["\U0001f600", "c@", "Beta"], "Beta the cat"),
    make_article_record(25, "Été", ["ÉTÉ", "İstanbul", "\uff5e"]),
    make_article_record(26, "İstanbul", ["\U0001f600", "\uff5e", "Alpha", "Beta"]),
    make_article_record(27, "\U0001f600", ["Alpha", "Beta", "Été"]),
    make_article_record(28, "\uff5e", ["Alpha", "Beta", "Été"]),
    make_article_record(1, "Beta, second version", ["Echo"]),
    "29\tBare\t2024\t\tonly a body",
    "30\tMarkup\t2024\t<target></target>Al<target>pha</target><label>first</label>"
    '<target id="1">Beta</target><target>Beta</target><label>first</label>'
    "<target>Beta</target><label></label><target>Be\u2028ta</target><target>A &amp; B</target>"
    "<target>Beta</target> <label>apart</label><target>Beta</target><label>first</label><target>",
    make_redirect_record(31, "One", "two"),
    make_redirect_record(32, "Two", "Alpha"),
    make_redirect_record(33, "TWO", "Beta"),
    make_redirect_record(34, "Self", "self"),
    make_redirect_record(35, "Into self", "Self"),
    make_redirect_record(36, "Lost", "Nowhere"),
]

_ARTICLE_CHANGES = [
    (
        1,
        "upsert",
        timestamp_at_hour(5),
        timestamp_at_hour(5),
        make_article_record(0, "Alpha", ["Echo", "Beta"], "new"),
    ),
    (
        2,
        "upsert",
        timestamp_at_hour(2),
        timestamp_at_hour(9),
        make_article_record(0, "Alpha", ["Foxtrot"], "late and older"),
    ),
    (
        3,
        "delete",
        timestamp_at_hour(4),
        timestamp_at_hour(4),
        make_article_record(3, "Delta", ["Alpha"]),
    ),
    (
        4,
        "upsert",
        timestamp_at_hour(3),
        timestamp_at_hour(8),
        make_article_record(3, "Delta", ["Alpha"]),
    ),
    (
        5,
        "delete",
        timestamp_at_hour(1),
        timestamp_at_hour(1),
        make_article_record(4, "Echo"),
    ),
    (
        6,
        "upsert",
        timestamp_at_hour(1),
        timestamp_at_hour(1),
        make_article_record(4, "Echo renamed", ["Alpha", "Alpha", " "]),
    ),
    (
        7,
        "upsert",
        timestamp_at_hour(6),
        timestamp_at_hour(6),
        make_article_record(50, "Nowhere", ["Nowhere"]),
    ),
    (
        8,
        "delete",
        timestamp_at_hour(6),
        timestamp_at_hour(6),
        make_article_record(51, "Never was"),
    ),
    (
        9,
        "upsert",
        timestamp_at_hour(7),
        timestamp_at_hour(7),
        make_article_record(52, "Gamma Ray", ["Alpha", "Foxtrot"]),
    ),
    (
        15,
        "upsert",
        timestamp_at_hour(9),
        timestamp_at_hour(9),
        make_article_record(0, "Alpha", ["Foxtrot", "Beta", "Beta"]),
    ),
    (
        10,
        "UPSERT",
        timestamp_at_hour(8),
        timestamp_at_hour(8),
        make_article_record(5, "Shouted"),
    ),
    (
        11,
        None,
        timestamp_at_hour(8),
        timestamp_at_hour(8),
        make_article_record(5, "Kindless"),
    ),
    (12, "upsert", None, timestamp_at_hour(8), make_article_record(5, "Undated")),
    (13, "delete", timestamp_at_hour(8), timestamp_at_hour(8), "5\tCut"),
    (14, "upsert", timestamp_at_hour(8), timestamp_at_hour(8), None),
]

TABLES = {
    "corpus_lines": _CORPUS + _CORPUS[:3] + _CORPUS[:1],
    "corpus_files": [
        (1, "a.txt", "news", timestamp_at_hour(0)),
        (2, "b c.txt", "fiction", timestamp_at_hour(0)),
        (3, "é.txt", None, timestamp_at_hour(0)),
        (4, "no lines.txt", "legal", timestamp_at_hour(0)),
        (6, "unreadable.txt", "forum", timestamp_at_hour(0)),
        (7, "all.txt", "all", timestamp_at_hour(0)),
        (9, "d.txt", "news", timestamp_at_hour(0)),
    ],
    "text_uploads": [
        (1, "in/a.txt", "é\r\n\r\nb\rc\n\n\rd\x0c\x85\u2028e"),
        (2, "_in/b.txt", "one\n"),
        (3, "in/_SUCCESS", "marker"),
        (4, ".hidden", "hidden"),
        (5, "in/empty.txt", ""),
        (6, "in/null.txt", None),
        (7, "in/break.txt", "\r"),
    ],
    "documents": [
        (1, "a b\r\nb a b\n\n a", "en"),
        (2, "a b\r\nb a b\n\n a", "en"),
        (3, "a\x0cb\rc", None),
        (4, "a b", "unknown"),
        (5, None, "de"),
        (6, "", "de"),
    ],
    "vocabulary_lines": [
        *(
            ("watchlist", line)
            for line in ["cat, hat", "cat dog", "ab.* b,\t- c", "   ", "", None]
        ),
        *(("stopwords", line) for line in ["THE", "the, été", None]),
        *(("glossary", line) for line in ["cat", " cat ", "a.", "İstanbul", "unseen"]),
        *(
            ("phrases", line)
            for line in ["a a", "a  a", "the hat the", "solo", "cat the", " "]
        ),
        ("phrases", "a " * 12),
        ("phrases", "a " * 40),
    ],
    "article_dump": [(3 * index, line) for index, line in enumerate(_DUMP)],
    "article_changes": _ARTICLE_CHANGES + _ARTICLE_CHANGES[::3],
    "title_lists": [
        *(
            ("universities", title)
            for title in ["Beta", "Beta", "gamma ray", "Delta", "Nowhere"]
        ),
        *(("universities", title) for title in ["Alpha ", "", None, "b_"]),
        *(
            ("rivers", title)
            for title in ["Alpha", "Beta", "Gamma Ray", "Foxtrot", "?"]
        ),
    ],
}
