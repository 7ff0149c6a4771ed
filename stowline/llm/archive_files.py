"""Read and write web archive files: sequences of records, each usually compressed as a separate gzip member.

I/O goes through Spark's built-in reader and writer, so any Hadoop file system is supported and task retries
leave no orphaned files. Each file is read as a single value, then decompressed one record at a time.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.batches import limit_arrow_batch_size
from stowline.llm.gzip_members import DECOMPRESSION_ERRORS, GZIP_WBITS, GzipMemberReader
from stowline.storage.locations import Location, replacing

# A parser is called again after each corrupt section, and may keep per-file state in the dict.
Parser = Callable[[BinaryIO, dict], Iterator[dict]]

_BLOCK_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at a path or glob into ``path`` and ``content`` columns."""
    return (
        spark.read.format("binaryFile")
        .load(str(path), recursiveFileLookup=True)
        .select("path", "content")
    )


def write_archives(
    records: DataFrame,
    path: str,
    suffix: str,
    opening: Callable[[bytes], bytes],
    level: int = 6,
    megabytes: int = 64,
) -> None:
    """Write single-column ``records`` to gzip files of about ``megabytes`` MB, with names ending in ``suffix``.

    Each file starts with a header record that ``opening`` builds from the file's first record. The output
    directory only appears once the write is complete.
    """
    spark = records.sparkSession
    limit_arrow_batch_size(spark)
    blocks = records.toDF("record").mapInArrow(
        partial(_compress, opening, level, megabytes), "block binary"
    )
    with replacing(spark, path) as staging_path:
        writer = blocks.select(col("block").cast("string")).write.option(
            "maxRecordsPerFile", megabytes
        )
        writer.text(staging_path, compression="none", lineSep="\0")
        for part_file in Location(spark, staging_path).files():
            if part_file.endswith(".txt"):
                Location(spark, part_file).rename(
                    Location(spark, part_file.removesuffix(".txt") + suffix)
                )


def parse_archives(archives: DataFrame, parser: Parser, schema: str) -> DataFrame:
    """Return one row per record, with ``archive``, the columns produced by ``parser``, and ``problem``.

    Null or empty content yields no records. Corrupt compressed data yields one row with a ``problem``,
    and parsing resumes at the next valid gzip member. Offsets count only the bytes that could be read.
    """
    limit_arrow_batch_size(archives.sparkSession)
    schema = f"archive string, {schema}, problem string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                yield from (
                    record | {"archive": path}
                    for record in _parse_file_records(content.as_buffer(), parser)
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _group_into_blocks(
            iter_records(batches), lambda record: len(record.get("payload", b"")) + 256
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(block, pa.struct(arrow_schema)))
            for block in blocks
        )

    return (
        archives.select("path", "content")
        .dropna(subset="content")
        .mapInArrow(parse_batches, schema)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF, in chunks so that an invalid length can't over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BLOCK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_response(block: bytes, is_http: bool) -> dict[str, bytes]:
    """Split an HTTP response into its ``head``, including the trailing blank line, and its raw ``payload``."""
    header_end = 0
    if is_http and block.startswith(b"HTTP/"):
        header_end = (
            match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
        )
    return {"head": block[:header_end], "payload": block[header_end:]}


def _parse_file_records(content: pa.Buffer, parser: Parser) -> Iterator[dict]:
    if content[:2].to_pybytes() != _GZIP_MAGIC:
        yield from parser(io.BytesIO(content), {})
        return
    start = 0
    offset = 0
    parser_state = {}
    error_reported = False
    while start is not None:
        reader = GzipMemberReader(memoryview(content), start)
        try:
            for record in parser(io.BufferedReader(reader), parser_state):
                record["offset"] += offset
                error_reported = False
                yield record
            return
        except DECOMPRESSION_ERRORS as error:
            start, offset = reader.next_start(), offset + reader.delivered
            if not error_reported:
                error_reported = True
                yield {"offset": offset, "problem": f"damaged compression: {error}"}


def _compress(
    opening: Callable[[bytes], bytes],
    level: int,
    blocks_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of gzip members minus the final byte, which the text writer restores as its line separator.

    That byte is the most significant byte of a member's uncompressed length, so it is zero below 16 MB. If a
    block ends with a larger member, an empty member is appended.
    """
    compress_member = partial(zlib.compress, level=level, wbits=GZIP_WBITS)
    members = (
        compress_member(record) for batch in batches for record in batch[0].to_pylist()
    )
    for block_no, block in enumerate(_group_into_blocks(members, len)):
        if block_no % blocks_per_file == 0:
            block.insert(
                0, compress_member(opening(zlib.decompress(block[0], GZIP_WBITS)))
            )
        if block[-1][-1]:
            block.append(compress_member(b""))
        yield pa.record_batch({"block": [b"".join(block)[:-1]]})


def _group_into_blocks(items: Iterable, size_of: Callable) -> Iterator[list]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_of(item)
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block
