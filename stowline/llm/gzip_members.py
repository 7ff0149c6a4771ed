"""Read multi-member gzip files so that a corrupt member can be skipped without losing the others."""

import io
import re
import zlib
from collections.abc import Iterator

GZIP_WBITS = zlib.MAX_WBITS | 16
DECOMPRESSION_ERRORS = (EOFError, zlib.error)

# Matches the two magic bytes, the compression method and the flags byte.
_MEMBER_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_PADDING_PATTERN = re.compile(rb"\0*")
# Keep chunks small because the decompressor copies any input past the end of its member.
_INPUT_CHUNK_BYTES = 16 << 10
_WITHHELD_BYTES = 16


class GzipMemberReader(io.RawIOBase):
    """Decompressed stream of the gzip members from offset ``start``. ``delivered`` counts the bytes returned so far.

    A member's last bytes are withheld until its checksum is verified, so a record that ends with a corrupt
    member is never returned in full. Reading raises one of ``DECOMPRESSION_ERRORS`` instead.
    """

    def __init__(self, content: memoryview, start: int):
        self._content = content
        self._start = start
        self.delivered = 0
        self._parts = self._inflate()
        self._part = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        part = self._part or memoryview(next(filter(None, self._parts), b""))
        size = min(len(buffer), len(part))
        buffer[:size], self._part = part[:size], part[size:]
        self.delivered += size
        return size

    def next_start(self) -> int | None:
        """Return the offset of the first candidate gzip header after the corrupt member, or None if there is none."""
        header_match = _MEMBER_HEADER_PATTERN.search(self._content, self._start + 1)
        return header_match and header_match.start()

    def _inflate(self) -> Iterator[bytes]:
        while self._start < len(self._content):
            decompressor = zlib.decompressobj(GZIP_WBITS)
            offset = self._start
            pending = b""
            while not decompressor.eof:
                yield pending[:-_WITHHELD_BYTES]
                if not (chunk := self._content[offset : offset + _INPUT_CHUNK_BYTES]):
                    raise EOFError("the compressed data is cut short")
                offset = offset + len(chunk)
                pending = pending[-_WITHHELD_BYTES:] + decompressor.decompress(chunk)
            yield pending
            self._start = _PADDING_PATTERN.match(
                self._content, offset - len(decompressor.unused_data)
            ).end()
