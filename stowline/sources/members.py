"""Row-level decompression. A gzip, bzip2 or xz object is a sequence of independently decompressible members."""

import bz2
import lzma
import re
import sys
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_TYPE = pa.struct(
    {
        "object_key": pa.string(),
        "span_start": pa.int64(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "problem": pa.string(),
    }
)

# A decompressor copies any input past the end of its member, so keep input chunks small.
_FEED_BYTES = 16 << 10
_PADDING = re.compile(rb"\0*")
_DECOMPRESSION_ERRORS = (OSError, EOFError, zlib.error, lzma.LZMAError)
_DECOMPRESSORS = {
    "gz": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "bz2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, lzma.FORMAT_XZ),
}
# Magic bytes at the start of a member, by codec.
_MAGIC = {"gz": rb"\x1f\x8b\x08", "bz2": rb"BZh[1-9]1AY&SY", "xz": rb"\xfd7zXZ\x00"}


def find_candidate_offsets(
    content: memoryview, codec: str | None, span_bytes: int
) -> list[int]:
    """Return candidate split offsets, starting at 0 and at least ``span_bytes`` apart.

    Compressed content is split only where a member appears to start.
    """
    if codec is None:
        return list(range(0, len(content), span_bytes))
    magic = re.compile(_MAGIC[codec])
    offsets = [0]
    search_pos = span_bytes
    while match := magic.search(content, search_pos):
        if _is_member_start(content[match.start() :], codec):
            offsets.append(match.start())
            search_pos = match.start() + span_bytes
        else:
            search_pos = match.end()
    return offsets


def inflate_spans(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress each (object_key, codec, span_start, content) row into chunks.

    If a span is corrupt, its last chunk holds the error in ``problem``.
    """
    rows, buffered_bytes = [], 0
    for batch in batches:
        for key, codec, start, content in zip(
            *(batch[i].to_pylist() for i in range(3)), batch[3], strict=True
        ):
            for chunk_no, chunk in enumerate(
                _decompress_chunks(memoryview(content.as_buffer()), codec, chunk_bytes)
            ):
                rows.append((key, start, chunk_no, *chunk))
                buffered_bytes += len(key) + len(chunk[0])
                if buffered_bytes >= chunk_bytes:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, CHUNK_TYPE))
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, CHUNK_TYPE))


def inflate(
    content: memoryview, codec: str | None, max_bytes: int
) -> Iterator[bytes | memoryview]:
    """Yield the decompressed bytes of all members in order. Raises on truncation or non-zero trailing garbage."""
    if codec is None:
        for start in range(0, len(content), max_bytes):
            yield content[start : start + max_bytes]
        return
    offset = 0
    while offset < len(content):
        decompressor = _DECOMPRESSORS[codec]()
        while not decompressor.eof:
            input_chunk = content[offset : offset + _FEED_BYTES]
            if not input_chunk:
                raise EOFError("the compressed data is cut short")
            offset += len(input_chunk)
            while not decompressor.eof and (
                output_chunk := decompressor.decompress(input_chunk, max_bytes)
            ):
                yield output_chunk
                input_chunk = decompressor.unconsumed_tail if codec == "gz" else b""
        offset = _PADDING.match(content, offset - len(decompressor.unused_data)).end()


def _is_member_start(content: memoryview, codec: str) -> bool:
    """Check by trial decompression whether ``content`` starts with a member.

    The short gzip magic can occur by chance, and the bytes after it may parse as a long header, so a
    gzip candidate must also produce output or reach the end of its member.
    """
    decompressor = _DECOMPRESSORS[codec]()
    try:
        return (
            bool(decompressor.decompress(content[:_FEED_BYTES], _FEED_BYTES))
            or decompressor.eof
            or codec != "gz"
        )
    except _DECOMPRESSION_ERRORS:
        return False


def _decompress_chunks(
    content: memoryview, codec: str | None, chunk_bytes: int
) -> Iterator[tuple[bytes, bool, str | None]]:
    buffer = bytearray()
    try:
        for part in inflate(content, codec, chunk_bytes):
            if len(buffer) >= chunk_bytes:
                yield bytes(buffer), False, None
                buffer.clear()
            buffer += part
    except _DECOMPRESSION_ERRORS as error:
        yield b"", True, f"{type(error).__name__}: {error}"
    else:
        yield bytes(buffer), True, None
