"""Detect and mask personal data (PII) and credentials using anchor expansion.

A single Aho-Corasick pass over each text finds the *anchors*: at-signs, plus signs, digits, URL schemes and keywords
such as ``password``. A small parser for each kind expands the anchor in both directions and validates the match.
Within a kind, candidates are matched left to right and don't overlap; an invalid candidate is not retried with a
shorter span. Spans of different kinds may overlap.
"""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.llm.anchor_parsers import KINDS, PARSERS
from wardlake.llm.batches import make_text_udf


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each match's ``kind``, ``start`` and exclusive ``end``, measured in code points.

    Spans are sorted by kind, in ``KINDS`` order, and then by start. Null or empty text has no spans. Rows are
    processed independently, so ids are ignored. An existing ``spans`` column is replaced.
    """

    def find_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        return [spans for _, spans in _scan(texts)]

    return docs.withColumn(
        "spans",
        make_text_udf(find_spans, "array<struct<kind: string, start: int, end: int>>")(
            "text"
        ),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder such as ``[email]``. Null text becomes empty.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """

    def mask_texts(texts: pa.Array) -> list[str]:
        return [_mask_spans(text, spans) for text, spans in _scan(texts)]

    return docs.withColumn("text", make_text_udf(mask_texts, "string")("text"))


def _scan(texts: pa.Array) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    automaton = _build_automaton()
    for text, lowercased in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist()):
        spans, cursors = [], dict.fromkeys(KINDS, 0)
        for last_index, (length, parsers) in automaton.iter(lowercased):
            start = last_index + 1 - length
            for kind, parse in parsers:
                if start >= cursors[kind] and (
                    candidate := parse(text, start, last_index + 1, cursors[kind])
                ):
                    cursors[kind] = candidate.end
                    if candidate.valid:
                        spans.append((kind, candidate.start, candidate.end))
        yield text, sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, parse, anchors in PARSERS:
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
