"""Split a message into quoted and unquoted blocks, tracking the quote depth of each."""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
_CODE_FENCE = re.compile(r" {0,3}(?:```[^`]*|~~~.*)")
_LINE_END = re.compile(r"\r\n|\r|\n")
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n[ \t]*\n")
_WORD = re.compile(r"\w+")

# Quote attribution lines from email clients and forums, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^\n]{0,120}:\s*\Z"
)


class Block(NamedTuple):
    """Consecutive lines at the same quote depth, with the ``>`` markers stripped."""

    depth: int
    text: str

    def passages(self) -> list[tuple[int, int]]:
        """Return the 64-bit hash and length of each normalised sentence and each line within it.

        Sentences still match when a quote is rewrapped, and lines still match when it is trimmed.
        """
        sentences = _SENTENCE_END.split(
            unicodedata.normalize("NFKC", self.text).casefold()
        )
        segments = {
            segment
            for sentence in sentences
            for segment in (sentence, *sentence.split("\n"))
        }
        normalised = {" ".join(_WORD.findall(segment)) for segment in segments} - {""}
        return [(_hash_passage(passage), len(passage)) for passage in normalised]


def split_blocks(message: str) -> list[Block]:
    """Split a message into blocks, dropping attribution lines that introduce a deeper quote."""
    blocks: list[Block] = []
    for depth, lines in groupby(_parse_lines(message), key=lambda line: line.depth):
        if blocks and blocks[-1].depth < depth:
            body, _, last_line = blocks[-1].text.rstrip().rpartition("\n")
            if _ATTRIBUTION.search(last_line):
                blocks[-1] = Block(blocks[-1].depth, body)
        blocks.append(Block(depth, "\n".join(line.text for line in lines)))
    return [block for block in blocks if block.text.strip()]


def get_unquoted_text(blocks: list[Block]) -> str:
    return "\n".join(block.text.strip("\n") for block in blocks if block.depth == 0)


def _parse_lines(message: str) -> Iterator[Block]:
    """Yield a block per line. In unquoted fenced code, ``>`` (e.g. a Python prompt) is literal."""
    in_code = False
    for line in _LINE_END.split(message):
        in_code ^= _CODE_FENCE.fullmatch(line) is not None
        prefix = "" if in_code else _QUOTE_MARKS.match(line)[0]
        yield Block(prefix.count(">"), line[len(prefix) :])


def _hash_passage(passage: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(passage.encode(), digest_size=8).digest(), signed=True
    )
