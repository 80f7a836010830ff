"""Token file format: a sequence of blocks that can each be verified and decoded independently.

    header    magic, table size in bytes, payload size in bytes, CRC-32 of the decoded IDs
    table     deflated JSON: [ID, token count] for each document that ends in this block
    payload   the block's token IDs, encoded by `codec.compress`
    trailer   CRC-32 of the header, table and payload

Integers are 32-bit little-endian. A document may span any number of blocks.
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

from farelens.llm.tokens import codec

BLOCK_IDS = 4_000_000

_MAGIC = b"FLT1"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")
_MAX_BLOCK_BYTES = 1 << 29

Document = tuple[int | str | None, np.ndarray]


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or corrupt."""


def _pack_block(ids: np.ndarray, doc_entries: list) -> bytes:
    table = zlib.compress(json.dumps(doc_entries, separators=(",", ":")).encode())
    payload = codec.compress(ids)
    block = (
        _HEADER.pack(_MAGIC, len(table), len(payload), zlib.crc32(ids))
        + table
        + payload
    )
    return block + _TRAILER.pack(zlib.crc32(block))


def write_documents(
    stream: BinaryIO, documents: Iterable[Document], ids_per_block: int = BLOCK_IDS
) -> tuple[int, int]:
    """Write the documents' token IDs in input order and return (document count, token count)."""
    buffer = np.empty(ids_per_block, "<u4")
    n_buffered = 0
    doc_entries = []
    n_documents = n_ids = 0
    for key, ids in documents:
        remaining = ids
        while n_buffered + len(remaining) > ids_per_block:
            buffer[n_buffered:], remaining = np.split(
                remaining, [ids_per_block - n_buffered]
            )
            stream.write(_pack_block(buffer, doc_entries))
            n_buffered, doc_entries = 0, []
        buffer[n_buffered : n_buffered + len(remaining)] = remaining
        n_buffered += len(remaining)
        doc_entries.append((key, len(ids)))
        n_documents = n_documents + 1
        n_ids = n_ids + len(ids)
    if doc_entries:
        stream.write(_pack_block(buffer[:n_buffered], doc_entries))
    return n_documents, n_ids


def read_blocks(stream: BinaryIO) -> Iterator[tuple[np.ndarray, list]]:
    """Yield each block's token IDs and table from the current position, verifying its checksum before decoding."""
    while header := stream.read(_HEADER.size):
        offset = stream.tell() - len(header)
        magic, table_bytes, payload_bytes, ids_checksum = _HEADER.unpack(
            header.ljust(_HEADER.size, b"\xff")
        )
        if magic != _MAGIC or table_bytes + payload_bytes > _MAX_BLOCK_BYTES:
            raise CorruptTokenFileError(f"No block begins at byte {offset}")
        body = stream.read(table_bytes + payload_bytes)
        if stream.read(_TRAILER.size) != _TRAILER.pack(
            zlib.crc32(body, zlib.crc32(header))
        ):
            raise CorruptTokenFileError(
                f"The block at byte {offset} fails its checksum"
            )
        ids = codec.decompress(body[table_bytes:])
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptTokenFileError(
                f"The block at byte {offset} decodes to other ids than were written"
            )
        yield ids, json.loads(zlib.decompress(body[:table_bytes]))


def read_documents(stream: BinaryIO) -> Iterator[Document]:
    """Yield all documents in a file, as originally passed to `write_documents`."""
    pending = np.zeros(0, "<u4")
    for ids, doc_entries in read_blocks(stream):
        pending = np.concatenate([pending, ids])
        for key, length in doc_entries:
            yield key, pending[:length]
            pending = pending[length:]
    if len(pending):
        raise CorruptTokenFileError("The file ends inside a document")
