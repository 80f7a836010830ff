"""Recover records from a plain or gzipped WARC file, skipping corrupt data.

After a validation failure, the scanner resynchronizes by trying each subsequent gzip member or version line until
one passes validation. The skipped bytes are reported as a gap. Together, records and gaps cover the entire file.

A single-record member is rejected if its CRC fails. A multi-record member, such as a file gzipped as a whole, can be
any size. If it is corrupt, it is reported as a gap, but its individually valid records are still recovered.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice
from typing import NamedTuple

import pyarrow as pa

from farelens.llm.warc.content import (
    STEP_BYTES,
    WINDOW_BYTES,
    Content,
    FileContent,
    MemberContent,
)
from farelens.llm.warc.records import (
    VERSION_PREFIX,
    CorruptRecordError,
    Record,
    parse_record,
)

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_SIGNATURE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(VERSION_PREFIX))


@dataclass(frozen=True)
class Segment:
    """The byte range `[start, end)` of a file: either a record, or a gap with its first validation error.

    Segments from an intact gzip member all share the member's byte range. A record recovered from a corrupt member
    has an empty range at the member's start offset.
    """

    start: int
    end: int
    record: Record | None = None
    damage: str | None = None


class _ParseResult(NamedTuple):
    """Result of parsing at an offset. `resume` is the next record's offset, or the search start if `damage` is set."""

    stretches: Iterable[Segment]
    resume: int
    damage: str | None = None


def _find_next_signature(content: Content, offset: int) -> int:
    """Return the offset of the first gzip or WARC signature at or after `offset`, or the end offset if none exists."""
    for start in count(offset, STEP_BYTES):
        content.forget_before(start)
        chunk = content.read(start, STEP_BYTES + len(VERSION_PREFIX))
        if match := _SIGNATURE.search(chunk):
            return start + match.start()
        if len(chunk) <= STEP_BYTES:
            return start + len(chunk)


def _try_parse_record(content: Content, offset: int, max_bytes: int) -> _ParseResult:
    try:
        record, end = parse_record(content.read, offset, max_bytes)
    except CorruptRecordError as error:
        return _ParseResult([], offset + 1, str(error))
    return _ParseResult([Segment(offset, end, record)], end)


def _try_recover_corrupt_member(
    file: FileContent, offset: int, max_bytes: int, failed: MemberContent
) -> _ParseResult:
    def iter_records() -> Iterator[Segment]:
        return (
            segment
            for segment in _scan(
                MemberContent(file, offset, failed.position), max_bytes
            )
            if segment.record
        )

    last_start = max(
        (segment.start for segment in islice(iter_records(), 1, None)), default=None
    )
    if last_start is None:
        return _ParseResult([], offset + 1, failed.damage)
    # Deflate may store records uncompressed, so resuming the search any earlier could produce duplicates.
    member = MemberContent(file, offset, failed.position)
    member.skip_to(last_start + 1)
    return _ParseResult(
        (Segment(offset, offset, segment.record) for segment in iter_records()),
        member.position,
        failed.damage,
    )


def _try_parse_member(file: FileContent, offset: int, max_bytes: int) -> _ParseResult:
    member = content = MemberContent(file, offset)
    member.inflate_to(WINDOW_BYTES)
    if not member.has_ended:
        # A member too large to buffer is decompressed twice: to find its end and verify its CRC, then to parse it.
        member.skip_to(math.inf)
        content = MemberContent(file, offset)
    if member.damage:
        return _try_recover_corrupt_member(file, offset, max_bytes, member)
    segments = (
        Segment(offset, member.position, inner.record, inner.damage)
        for inner in _scan(content, max_bytes)
    )
    # Gaps are never consecutive, so if the member has any records, one is among its first two segments.
    first_segments = list(islice(segments, 2))
    if not any(segment.record for segment in first_segments):
        return _ParseResult(
            [],
            offset + 1,
            first_segments[0].damage if first_segments else "gzip member empty",
        )
    return _ParseResult(chain(first_segments, segments), member.position)


def _scan(content: Content, max_bytes: int) -> Iterator[Segment]:
    offset = gap_start = 0
    gap_reason = None
    while magic := content.read(offset, len(_GZIP_MAGIC)):
        content.forget_before(offset)
        is_member = magic == _GZIP_MAGIC and isinstance(content, FileContent)
        result = (_try_parse_member if is_member else _try_parse_record)(
            content, offset, max_bytes
        )
        if result.stretches and gap_reason:
            yield Segment(gap_start, offset, damage=gap_reason)
            gap_reason = None
        yield from result.stretches
        if result.damage and not gap_reason:
            gap_start, gap_reason = offset, result.damage
        offset = (
            _find_next_signature(content, result.resume)
            if result.damage
            else result.resume
        )
    if gap_reason:
        yield Segment(gap_start, offset, damage=gap_reason)


def recover_records(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Segment]:
    """Yield a file's records and gaps in order. Records larger than `max_record_bytes` are reported as gaps."""
    return _scan(FileContent(file), max_record_bytes)
