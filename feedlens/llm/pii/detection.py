"""PII detection in documents using offset-preserving deobfuscation.

Each text is first scanned as is, then normalized by a cascade of transducers and scanned again.
Additional matches are mapped back through the cascade to their offsets in the source text.

Both DataFrame functions scan texts without truncation and preserve all rows, including duplicates,
and all other columns, including nulls; existing output columns are replaced. Null and empty texts
have no spans, and empty input produces empty output. Neither function triggers a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.tasks import Columns, with_text_columns
from feedlens.llm.pii.identifiers import (
    KINDS,
    PLAIN_PREFILTER_PATTERN,
    Span,
    find_plain_spans,
)
from feedlens.llm.pii.transducers import transducers

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

# Matches at the end of an address that has an alphabetic TLD and is not another one's local part.
_DOMAIN_END_PATTERN = regex.compile(r"(?<=\.[A-Za-z]{2,63})(?![\w.%+-]{0,64}@)")


def _find_normalized_spans(text: str) -> list[Span]:
    """Find identifiers in the normalized text and map their spans back to source offsets."""
    rewrites = []
    for transducer in transducers():
        rewrites.append(transducer.apply(text))
        text = rewrites[-1].text
    spans = []
    for kind, start, end, _ in find_plain_spans(text):
        if kind != "email" or _DOMAIN_END_PATTERN.match(text, end):
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            spans.append(Span(kind, start, end, disguised=True))
    return spans


def find_spans(text: str, may_be_obfuscated: bool = True) -> list[Span]:
    """Return all plain spans, plus obfuscated spans not covered by a span of the same kind.

    Spans are ordered by start, then by kind as in `KINDS`, then plain before obfuscated.
    """
    candidates = [
        *find_plain_spans(text),
        *(_find_normalized_spans(text) if may_be_obfuscated else ()),
    ]
    spans = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for span in sorted(
        candidates, key=lambda span: (span.start, KINDS.index(span.kind))
    ):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return spans


def _find_in_batch(texts: pa.Array) -> list[list[Span]]:
    """Find each text's spans. Two vectorized regex prefilters skip the Python scan for most."""
    obfuscation_prefilter = "|".join(
        f"(?:{transducer.cue})" for transducer in transducers()
    )
    prefilter_hits = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (PLAIN_PREFILTER_PATTERN, obfuscation_prefilter)
    )
    return [
        (
            find_spans(texts[row].as_py(), obfuscated_hit)
            if plain_hit or obfuscated_hit
            else []
        )
        for row, (plain_hit, obfuscated_hit) in enumerate(
            zip(*prefilter_hits, strict=True)
        )
    ]


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with its kind, e.g. "[EMAIL]". Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add a `spans` column with the result of `find_spans` for each text."""
    return with_text_columns(
        documents, text, lambda texts: [_find_in_batch(texts)], SPANS_SCHEMA
    )


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `spans` and `masked`, the text with those spans redacted. Null texts stay null."""

    def mask_batch(texts: pa.Array) -> Columns:
        batch_spans = _find_in_batch(texts)
        pairs = zip(texts, batch_spans, strict=True)
        return batch_spans, [
            mask_spans(value.as_py(), spans) if spans else None
            for value, spans in pairs
        ]

    annotated = with_text_columns(
        documents, text, mask_batch, f"{SPANS_SCHEMA}, masked string"
    )
    return annotated.withColumn("masked", coalesce("masked", col(text).cast("string")))
