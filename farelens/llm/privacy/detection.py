"""Detect and mask plain or obfuscated PII, with exact offsets into the original text."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from farelens.llm.batches import map_texts
from farelens.llm.privacy.disguises import disguise_cue, deobfuscate
from farelens.llm.privacy.identifiers import PII_TYPES, find_identifiers

_FINDINGS = "findings array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(text: str, check_obfuscated: bool = True) -> list[Finding]:
    """Return all plain identifiers and those found only after deobfuscation, sorted by start offset, then kind."""
    plain_spans = set(find_identifiers(text))
    findings = [Finding(*span, disguised=False) for span in plain_spans]
    if check_obfuscated:
        normalised, to_source_span = deobfuscate(text)
        deobfuscated_spans = {
            (kind, *to_source_span(start, end))
            for kind, start, end in find_identifiers(normalised)
        }
        findings += [
            Finding(*span, disguised=True) for span in deobfuscated_spans - plain_spans
        ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, PII_TYPES.index(finding.kind), finding.end),
    )


def _detect_pii_batch(texts: pa.Array) -> list[list[Finding]]:
    # Every plain identifier contains a digit or an @, so skip texts with neither and no sign of obfuscation.
    plain_mask, obfuscated_mask = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in ("[0-9@]", disguise_cue())
    )
    flagged_texts = zip(texts, plain_mask, obfuscated_mask)
    return [
        (
            detect_pii(text.as_py(), maybe_obfuscated)
            if maybe_plain or maybe_obfuscated
            else []
        )
        for text, maybe_plain, maybe_obfuscated in flagged_texts
    ]


def find_pii(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return `passthrough_cols` and the `findings` of `detect_pii` on the full text of each row, including duplicates.

    Each finding has a `kind`, `start` and exclusive `end` offsets in code points, and a `disguised` flag. Null and
    empty texts have no findings. Empty input returns no rows, and other columns are ignored. Requires no shuffle.
    """
    return map_texts(
        docs,
        passthrough_cols,
        text,
        _FINDINGS,
        lambda texts: [_detect_pii_batch(texts)],
    )


def _mask_text(text: str, findings: list[Finding]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in findings:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _mask_texts(texts: pa.Array) -> list[list[str]]:
    return [list(map(_mask_text, texts.to_pylist(), _detect_pii_batch(texts)))]


def mask_pii(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Like `find_pii`, but return `text` with each finding replaced by a placeholder such as [EMAIL].

    Overlapping findings share the first one's placeholder. Null text becomes an empty string.
    """
    return map_texts(docs, passthrough_cols, text, "text string", _mask_texts)
