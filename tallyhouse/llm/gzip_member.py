"""Seekable reader for a single gzip member of any size, decompressed one window at a time."""

import io
import zlib
from typing import BinaryIO, NamedTuple

CUT_OFF = "cut-off member"
CORRUPT = "corrupt member"

WINDOW_BYTES = 4 * 1024 * 1024

_CHUNK = 16 * 1024


class _Checkpoint(NamedTuple):
    """The decompressed position, file offset and decompressor state at the start of a window."""

    position: int
    offset: int
    inflater: object


class GzipMember(io.RawIOBase):
    """A stream over the recoverable content of the gzip member at file offset ``start``.

    Attributes:
        size: the decompressed size of the recoverable content, in bytes.
        fault: why the content is truncated or unreliable; ``None`` if the checksum is valid.
        end: the file offset where the member ends, if it is intact.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file, self._position = file, 0
        self.fault: str | None = None
        self.end = start
        self._anchor = self._origin = _Checkpoint(
            0, start, zlib.decompressobj(16 + zlib.MAX_WBITS)
        )
        self._unpack(self._origin)
        while self._next:
            self._unpack(self._next)
        self.size = self._mark.position + len(self._window)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Set the position. Backward seeks resume from the last seek's checkpoint when possible."""
        self._position = offset + (0, self._position, self.size)[whence]
        self._reach()
        self._anchor = self._mark
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._reach()
        window_offset = self._position - self._mark.position
        data = self._window[window_offset : window_offset + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _reach(self) -> None:
        if self._position < self._mark.position:
            self._unpack(
                self._anchor
                if self._anchor.position <= self._position
                else self._origin
            )
        while self._next and self._next.position <= self._position:
            self._unpack(self._next)

    def _unpack(self, checkpoint: _Checkpoint) -> None:
        decompressor = checkpoint.inflater
        offset = checkpoint.offset
        chunk_size = _CHUNK
        self._mark, self._window, self._next = checkpoint, bytearray(), None
        while len(self._window) < WINDOW_BYTES:
            self._file.seek(offset)
            if not (chunk := self._file.read(chunk_size)):
                self.fault = CUT_OFF if chunk_size else CORRUPT
                return
            decompressor_copy = decompressor.copy()
            try:
                self._window += decompressor_copy.decompress(chunk)
            except zlib.error:
                # Retry with smaller chunks to recover the data before the corruption.
                chunk_size //= 4
                continue
            decompressor = decompressor_copy
            offset = offset + len(chunk)
            if decompressor.eof:
                self.end = offset - len(decompressor.unused_data)
                return
        self._next = _Checkpoint(
            checkpoint.position + len(self._window), offset, decompressor
        )
