"""Serialize, parse and validate individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

VERSION_PREFIX = b"WARC/1."
MAX_HEADER_BYTES = 1 << 24

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

# Called as read(offset, length); returns at most `length` bytes.
ReadAt = Callable[[int, int], bytes]


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. `fields` has lowercase keys, and `payload` is the content block minus any HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in {**fields, **block_fields}.items()
    ).encode()
    return b"".join([_VERSIONS[-1], header, _BLANK_LINE, block, _BLANK_LINE])


def _read_header(read: ReadAt, offset: int) -> bytes:
    if read(offset, len(_VERSIONS[0])) not in _VERSIONS:
        raise CorruptRecordError("no version line")
    read_size = 1024
    while (end := (buffer := read(offset, read_size)).find(_BLANK_LINE)) < 0:
        if len(buffer) < read_size or read_size >= MAX_HEADER_BYTES:
            raise CorruptRecordError("header without end")
        read_size *= 4
    return buffer[:end]


def _fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in _FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]:
        match = _FIELD.fullmatch(line)
        # A duplicate required field indicates a truncated header that runs into the next record's header.
        if match is None or (
            (name := match[1].lower()) in _REQUIRED_FIELDS and name in fields
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = match[2].strip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS) or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise CorruptRecordError("mandatory field missing")
    return fields


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Check `content` against a hex or Base32 digest. A missing digest or unsupported algorithm counts as a match."""
    algorithm, _, expected = (
        (digest_header or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def parse_record(read: ReadAt, offset: int, max_bytes: int) -> tuple[Record, int]:
    """Parse and validate the record at `offset`, and return it with its exclusive end offset."""
    header = _read_header(read, offset)
    fields = _fields(header)
    start = offset + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise CorruptRecordError("record too large")
    if read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("length does not fit")
    block = read(start, length)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        is_valid = _digest_matches(fields["warc-block-digest"], block)
    else:
        # These records don't contain the full payload, so their payload digest can't be verified.
        is_partial = (
            fields["warc-type"] == "revisit"
            or "warc-truncated" in fields
            or "warc-segment-number" in fields
        )
        is_valid = is_partial or _digest_matches(
            fields.get("warc-payload-digest"), payload
        )
    if not is_valid:
        raise CorruptRecordError("digest does not fit")
    return Record(fields, payload), start + length + len(_BLANK_LINE)
