"""Convert email and forum threads into chat transcripts by linking quotes to their sources.

Quoted passages are hashed and joined to the message where they first appeared. A message's parent
is the source of its outermost quote, which defines a reply tree for each conversation. Transcripts
traverse that tree and omit all quoted text to avoid duplicating content.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.quotes import get_unquoted_text, split_blocks
from tallyrank.llm.reply_order import reply_order, with_previous
from tallyrank.llm.tasks import lookup, map_texts
from tallyrank.sources.scratch import Workspace, materialize

_MESSAGE_KEY = ["conv_id", "at"]
_PARSED_SCHEMA = (
    "conv_id bigint, at struct<turn: bigint, tag: bigint>, role string, text string, "
    "blocks array<struct<level: int, passages: array<struct<passage: bigint, length: bigint>>>>"
)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``(conv_id, turn, role, text)`` rows and place each in its reply tree.

    Adds ``reply_to`` (the parent's turn), zero-based ``position`` and ``depth`` in depth-first
    order, ``n_quotes``, and ``n_linked`` (quotes matched to an earlier message in the
    conversation). A quote links to the message that originated the largest share of it, with ties
    going to the latest. A message with no linked quote replies to the previous message.

    Duplicate rows are dropped. Distinct messages with the same turn are all kept, ordered by hash,
    and null turns sort first. Null texts are treated as empty, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input gives empty output.
    """
    with Workspace() as workspace:
        parsed = workspace.store(_parse_messages(messages))
        sources = (
            _sources(parsed)
            .groupBy(*_MESSAGE_KEY)
            .agg(
                F.expr("max_by(source, struct(-level, matched, source)) AS source"),
                F.count("*").alias("n_linked"),
            )
        )
        lagged = with_previous(parsed.select(*_MESSAGE_KEY), ["conv_id"])
        parent = F.coalesce("source", "previous").alias("parent")
        tree = lagged.join(sources, _MESSAGE_KEY, "left").select(
            *_MESSAGE_KEY, "n_linked", parent
        )
        ordered = parsed.join(
            reply_order(workspace.store(tree), workspace), _MESSAGE_KEY
        )
        return materialize(
            ordered.selectExpr(
                "conv_id",
                "at.turn",
                "role",
                "text",
                "parent.turn AS reply_to",
                "position",
                "depth",
                "bigint(size(array_remove(blocks.level, 0))) AS n_quotes",
                "zeroifnull(n_linked) AS n_linked",
            )
        )


def build_transcripts(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Render `link_quotations` output as transcripts, split into parts to limit row size.

    Parts are numbered consecutively from 0. Each has its ``turns`` in reply order, their
    ``reply_to`` values, ``n_quotes`` and ``n_linked`` totals, and the ``transcript``, in which a
    ``<|role|>`` line precedes each text.
    """
    render_expr = (
        "format_string('<|%s|>\\n%s', coalesce(role, 'unknown'), text) AS rendered"
    )
    parts = linked.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        F.expr(
            f"sort_array(collect_list(struct(position, turn, reply_to, {render_expr}))) AS said"
        ),
        *(F.sum(name).alias(name) for name in ("n_quotes", "n_linked")),
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "said.turn AS turns",
        "said.reply_to",
        "n_quotes",
        "n_linked",
        "array_join(said.rendered, '\\n') AS transcript",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> dict:
        message_blocks = [
            split_blocks(text or "") for text in batch["text"].to_pylist()
        ]
        return {
            **{name: batch[name] for name in (*_MESSAGE_KEY, "role")},
            "text": [get_unquoted_text(blocks) for blocks in message_blocks],
            "blocks": [
                [(block.depth, block.passages()) for block in blocks]
                for blocks in message_blocks
            ],
        }

    sort_key_expr = "struct(bigint(turn) AS turn, xxhash64(to_json(array(role, text))) AS tag) AS at"
    valid = messages.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text"
    )
    typed = valid.distinct().selectExpr(
        "bigint(conv_id)", sort_key_expr, "string(role)", "text"
    )
    return map_texts(typed, parse_batch, _PARSED_SCHEMA)


def _sources(parsed: DataFrame) -> DataFrame:
    """Return ``(conv_id, at, block, level, matched, source)`` for each quote with a source."""
    passages = parsed.select(
        *_MESSAGE_KEY, F.posexplode("blocks").alias("block", "content")
    ).select(*_MESSAGE_KEY, "block", "content.level", F.inline("content.passages"))
    join_key = ["conv_id", "passage"]
    quote_key = [*_MESSAGE_KEY, "block", "level"]
    originals = (
        passages.where("level = 0").groupBy(*join_key).agg(F.min("at").alias("source"))
    )
    return (
        lookup(passages.where("level > 0"), originals, join_key)
        .where("source < at")
        .groupBy(*quote_key, "source")
        .agg(F.sum("length").alias("matched"))
        .groupBy(*quote_key)
        .agg(F.max(F.struct("matched", "source")).alias("best"))
        .select(*quote_key, "best.*")
    )
