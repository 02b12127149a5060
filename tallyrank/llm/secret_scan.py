"""Detect and redact credentials: known formats by regex, all others by a randomness score.

Every long run of key characters is scored by two character-level Markov models, and is flagged if
it is much more likely under the random-string model than under the ordinary-identifier model. A
scan is a single pass over the texts with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.character_models import BYTE_TO_CODE, RandomnessModel
from tallyrank.llm.documents import select_texts
from tallyrank.llm.tasks import map_texts, slice_by_text_size
from tallyrank.llm.words import Words, get_utf8_buffers

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Maps each known kind to a regex that captures the secret value, and the value's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai:{_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
KINDS = (*_SECRET_PATTERNS, "random")

# Matches every text that any of the secret patterns match, but is much cheaper to evaluate.
_PREFILTER_PATTERN = f"(?i:{_KEYWORDS})|AKIA|[0-9a-f]{{24}}"

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


class Span(NamedTuple):
    """A secret's location in code points, ``end`` exclusive. A keyword may precede the value."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Finds known patterns, plus random runs meeting ``min_length`` and ``min_evidence`` (nats)."""

    model: RandomnessModel
    min_length: int = 16
    min_evidence: float = 15.0

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` with every `Span` in the text, sorted by start, then `KINDS`.

        Each pattern is matched independently, leftmost first and without overlap, so spans of
        different kinds may overlap. A random run is included unless a pattern match contains it.

        Returns one row per input row, including duplicates and rows with a null id. Null and empty
        texts have no spans. Other columns are ignored, and empty input gives empty output.
        """

        def scan_batch(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], "spans": self._spans(batch["text"])}

        return map_texts(
            select_texts(documents), scan_batch, f"doc_id bigint, spans {_SPANS_TYPE}"
        )

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each secret value reported by `find` with ``placeholder``, preserving nulls."""

        @F.arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            row_spans = [
                spans
                for chunk in slice_by_text_size(texts, texts)
                for spans in self._spans(chunk)
            ]
            redacted_texts = [
                _redact_spans(texts[row].as_py(), spans, placeholder)
                for row, spans in enumerate(row_spans)
                if spans
            ]
            has_secret = pa.array(map(bool, row_spans), pa.bool_())
            return pc.replace_with_mask(
                texts, has_secret, pa.array(redacted_texts, texts.type)
            )

        return redact(F.make_valid_utf8(text))

    def _spans(self, texts: pa.Array) -> list[list[Span]]:
        row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            row_spans[row] += _match_known_patterns(texts[row].as_py())
        for row, span in self._random_runs(texts):
            row_spans[row].append(span)
        return [
            list(_sort_and_filter_spans(spans)) if spans else spans
            for spans in row_spans
        ]

    def _random_runs(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        data, offsets = get_utf8_buffers(texts)
        runs = Words.marked(data, offsets, BYTE_TO_CODE[data] > 0)
        is_long = runs.ends - runs.starts >= self.min_length
        starts = runs.starts[is_long]
        ends = runs.ends[is_long]
        is_random = self.model.evidence(data, starts, ends) >= self.min_evidence
        starts, ends = starts[is_random], ends[is_random]

        rows = np.searchsorted(offsets, starts, "right") - 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        n_continuations = continuations.searchsorted(
            starts
        ) - continuations.searchsorted(offsets[rows])
        shift = offsets[rows] + n_continuations
        for row, start, end in np.column_stack(
            [rows, starts - shift, ends - shift]
        ).tolist():
            yield row, Span("random", start, end, start)


def _match_known_patterns(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(), match.start(1))


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    """Sort the spans and drop random runs that are contained in another span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind != "random" or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
