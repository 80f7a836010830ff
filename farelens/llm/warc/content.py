"""Offset-based, bounded-memory readers for a file or a single gzip member within it."""

import math
import zlib
from abc import ABC, abstractmethod

import pyarrow as pa

WINDOW_BYTES, STEP_BYTES = 1 << 22, 1 << 14


class Content(ABC):
    @abstractmethod
    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes starting at `offset`, or fewer at the end of the content."""

    def forget_before(self, offset: int) -> None:
        """Allow buffered bytes before `offset` to be discarded. The caller must not read them again."""


class FileContent(Content):
    """Random-access file reader that buffers a single window."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._window = b""

    def read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._window):
            read_size = min(max(length, WINDOW_BYTES), self._size - offset)
            self._start, self._window = offset, self._file.read_at(read_size, offset)
        return self._window[offset - self._start : end - self._start]


class MemberContent(Content):
    """Reader that lazily decompresses a gzip member. `position` is the current offset in the compressed file.

    If decompression fails, the content ends early and `damage` holds the reason, which also covers a CRC or length
    mismatch. A failing chunk yields no output, so input is fed one byte at a time from `failure_offset`, where a
    previous attempt failed.
    """

    def __init__(
        self, file: FileContent, offset: int, failure_offset: float = math.inf
    ):
        self.position = offset
        self.damage = None
        self._suspect = failure_offset
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._start, self._held = 0, bytearray()

    @property
    def has_ended(self) -> bool:
        return self._inflater.eof or self.damage is not None

    def inflate_to(self, end: int) -> None:
        while (
            not self.has_ended
            and (bytes_needed := end - self._start - len(self._held)) > 0
        ):
            chunk = self._file.read(
                self.position, max(1, min(STEP_BYTES, self._suspect - self.position))
            )
            try:
                decompressed = self._inflater.decompress(chunk, bytes_needed)
            except zlib.error:
                self.damage = "gzip member corrupt"
                return
            self._held += decompressed
            self.position += len(chunk) - len(
                self._inflater.unused_data or self._inflater.unconsumed_tail
            )
            if not (chunk or decompressed or self._inflater.eof):
                self.damage = "gzip member cut off"

    def skip_to(self, offset: float) -> None:
        """Decompress and discard data up to `offset` or the end of the member, whichever comes first."""
        while not self.has_ended and self._start < offset:
            self.inflate_to(end := min(offset, self._start + WINDOW_BYTES))
            self.forget_before(end)

    def read(self, offset: int, length: int) -> bytes:
        self.inflate_to(offset + length)
        return bytes(
            memoryview(self._held)[offset - self._start : offset - self._start + length]
        )

    def forget_before(self, offset: int) -> None:
        n_bytes = min(offset - self._start, len(self._held))
        del self._held[:n_bytes]
        self._start += n_bytes
