"""Compute checksums of stored binary objects and decode them as text.

Content-addressed keys have no extension, so Spark's text reader can't detect their compression,
and it has no xz codec at all. This module infers the codec from the logical file name instead.

Large objects are split into spans at compressed member boundaries and decompressed in parallel. Candidate
offsets come from each format's magic bytes. A span that decompresses completely confirms that the next
one starts at a member boundary, so the offsets need no separate validation.
"""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    is_valid_utf8,
    left,
    length,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stowline.functions.file_types import compression
from stowline.functions.text import strip_prefix
from stowline.operators.keyed import skew_join, repartition_for_parallelism
from stowline.sources import members
from stowline.sources.inventory import Inventory, inspect_files
from stowline.storage.workspace import materialize, materialize_measuring

BLOCK_BYTES = 4 << 20
SPAN_BYTES = 4 << 20

_LARGEST_VALUE_BYTES = 64 << 20
_CHUNK = ["object_key", "span_start", "chunk_no"]
_NOT_TEXT = "the text is not UTF-8"


def digest_objects(blobs: DataFrame) -> DataFrame:
    """Return object_key, size_bytes and actual_md5 for each row's ``content_bytes``."""
    size = octet_length("content_bytes").cast("bigint")
    return blobs.select(
        "object_key",
        size.alias("size_bytes"),
        F.md5("content_bytes").alias("actual_md5"),
    )


def digest_object_tree(spark: SparkSession, root: str) -> DataFrame:
    """Apply :func:`digest_objects` to every file under ``root``, keyed by relative path.

    Files that Spark's reader skips, or that are too large for a single column value, are streamed instead.
    """
    inventory = Inventory.take(spark, root)
    files = spark.read.format("binaryFile").load(str(root), recursiveFileLookup=True)
    loadable_files = files.where(col("length").between(1, _LARGEST_VALUE_BYTES)).select(
        "path", "content"
    )
    uris_to_stream = {
        uri
        for uri, size in inventory.sizes.items()
        if not 0 < size <= _LARGEST_VALUE_BYTES
    }

    def digest_stream(stream: pa.NativeFile) -> tuple[str, int]:
        md5, size = hashlib.md5(), 0
        while block := stream.read(BLOCK_BYTES):
            md5.update(block)
            size += len(block)
        return md5.hexdigest(), size

    uris_to_stream |= inventory.unread_by(files)
    streamed = inspect_files(
        spark,
        uris_to_stream,
        digest_stream,
        "struct<md5: string, size: bigint>",
        inflate=False,
    )
    digests = digest_objects(loadable_files.toDF("object_key", "content_bytes"))
    digests = digests.union(streamed.select("uri", "finding.size", "finding.md5"))
    return digests.withColumn(
        "object_key", strip_prefix(col("object_key"), f"{inventory.root}/")
    )


def decode_objects(
    blobs: DataFrame, block_bytes: int = BLOCK_BYTES, span_bytes: int = SPAN_BYTES
) -> DataFrame:
    """Decompress objects into blocks of complete lines, inferring the codec from ``file_path``.

    Returns object_key, first_line_no, text and problem. An object that is empty, or isn't entirely
    decodable as UTF-8, produces one row with null text; in the latter case ``problem`` holds the error.
    Blocks limit task memory regardless of decompressed size. Neither size parameter affects the lines.
    """
    encoded = blobs.select(
        "object_key", compression(col("file_path")).alias("codec"), "content_bytes"
    )
    is_large = octet_length("content_bytes") > span_bytes
    observation = Observation()
    small_objects = encoded.observe(
        observation, count_if(is_large).alias("large")
    ).where(~is_large)
    is_single_chunk = (col("chunk_no") == 0) & col("is_last")
    chunks, metrics = materialize_measuring(
        _inflated(small_objects.withColumn("span_start", lit(0)), block_bytes),
        others=count_if(~is_single_chunk),
    )
    blocks = _single_chunk_blocks(chunks.where(is_single_chunk))
    multi_chunk = chunks.where(~is_single_chunk)
    if observation.get["large"]:
        multi_chunk = multi_chunk.union(
            _decompress_in_parallel(encoded.where(is_large), block_bytes, span_bytes)
        )
    return (
        blocks.union(_multi_chunk_blocks(multi_chunk))
        if metrics["others"] or observation.get["large"]
        else blocks
    )


def member_spans(encoded: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Split objects (object_key, codec, content_bytes) at candidate member offsets, returned as ``span_start``."""

    def find_span_starts(codecs: pa.Array, contents: pa.Array) -> pa.Array:
        pairs = zip(
            (memoryview(content.as_buffer()) for content in contents),
            codecs.to_pylist(),
            strict=True,
        )
        return pa.array(
            [members.find_candidate_offsets(*pair, span_bytes) for pair in pairs],
            pa.list_(pa.int32()),
        )

    def extract_span(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), octet_length("content_bytes"))
        content = substr("content_bytes", start + 1, end - start)
        return struct(start.alias("span_start"), content.alias("content_bytes"))

    indexed = encoded.withColumn(
        "starts", arrow_udf(find_span_starts, "array<int>")("codec", "content_bytes")
    )
    return indexed.select(
        "object_key", "codec", inline(transform("starts", extract_span))
    )


def text_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into object_key, line_no, line_text and problem. An object without lines keeps one row."""
    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return blocks.select(
        "*", posexplode_outer(split("text", "\n")).alias("no", "line")
    ).select(
        "object_key",
        (col("first_line_no") + col("no")).alias("line_no"),
        line_without_cr.alias("line_text"),
        "problem",
    )


def _inflated(spans: DataFrame, chunk_bytes: int) -> DataFrame:
    """Decompress spans into chunks with a ``line_feeds`` count, ``head``, ``body`` and ``tail``.

    Each chunk is split at its first and last line feed. It may start or end inside a multibyte
    character, so only byte-level functions are used.
    """
    chunks = spans.select(
        "object_key", "codec", "span_start", "content_bytes"
    ).mapInArrow(
        partial(members.inflate_spans, chunk_bytes), from_arrow_type(members.CHUNK_TYPE)
    )
    text = col("data").cast("string")
    size = octet_length("data")
    line_feeds = col("line_feeds")
    body = substr(
        "data",
        octet_length("head") + 2,
        size - octet_length("head") - octet_length("tail") - 2,
    )
    return (
        chunks.withColumn("line_feeds", size - octet_length(replace(text, lit("\n"))))
        .withColumn("head", substring_index(text, "\n", 1).cast("binary"))
        .withColumn(
            "tail", when(line_feeds > 0, substring_index(text, "\n", -1)).cast("binary")
        )
        .withColumn("body", when(line_feeds > 1, body))
        .withColumn(
            "is_text", coalesce(is_valid_utf8(col("body").cast("string")), lit(True))
        )
        .drop("data")
    )


def _decompress_in_parallel(
    encoded: DataFrame, chunk_bytes: int, span_bytes: int
) -> DataFrame:
    """Split objects into spans and decompress them in parallel.

    A failure may just mean a candidate offset was wrong, so the rest of that object is retried as one span.
    """
    spans = repartition_for_parallelism(
        member_spans(encoded, span_bytes), "object_key", "span_start"
    )
    chunks, metrics = materialize_measuring(
        _inflated(spans, chunk_bytes), failed=count("problem")
    )
    if not metrics["failed"]:
        return chunks
    failures = materialize(
        chunks.dropna(subset="problem")
        .groupBy("object_key")
        .agg(F.min("span_start").alias("at"))
    )
    verified = (
        skew_join(chunks, failures, ["object_key"], "left")
        .where("at IS NULL OR span_start < at")
        .drop("at")
    )
    rest = {
        "span_start": col("at"),
        "content_bytes": substr("content_bytes", col("at").cast("int") + 1),
    }
    return verified.union(
        materialize(
            _inflated(
                encoded.join(failures, "object_key").withColumns(rest), chunk_bytes
            )
        )
    )


def _single_chunk_blocks(chunks: DataFrame) -> DataFrame:
    """Build one text block per single-chunk object. A trailing line feed does not add an empty line."""
    head, body, tail = (col(part).cast("string") for part in ("head", "body", "tail"))
    is_utf8 = col("is_text") & is_valid_utf8(concat_ws("\n", head, tail))
    error = coalesce("problem", when(~is_utf8, _NOT_TEXT))
    has_lines = error.isNull() & ((head != "") | tail.isNotNull())
    text = when(has_lines, concat_ws("\n", head, body, nullif(tail, lit(""))))
    blocks = chunks.select(
        "object_key", when(error.isNull(), 1).cast("bigint"), text, error
    )
    return blocks.toDF("object_key", "first_line_no", "text", "problem")


def _multi_chunk_blocks(chunks: DataFrame) -> DataFrame:
    """Build text blocks for multi-chunk objects: one per chunk body and one per line at a chunk boundary."""
    object_window = Window.partitionBy("object_key")
    cumulative_line_feeds = F.sum("line_feeds").over(
        object_window.orderBy("span_start", "chunk_no")
    )
    line_numbers = chunks.select(
        *_CHUNK,
        (cumulative_line_feeds - col("line_feeds") + 1).alias("head_no"),
        (cumulative_line_feeds + 1).alias("tail_no"),
        (F.sum("line_feeds").over(object_window) + 1).alias("last_no"),
    )
    numbered = chunks.join(materialize(line_numbers), _CHUNK)
    fragments = numbered.selectExpr(
        *_CHUNK, "last_no", "stack(2, head_no, head, tail_no, tail) AS (line_no, part)"
    )
    parts = sort_array(collect_list(struct("span_start", "chunk_no", "part")))[
        "part"
    ].cast("array<string>")
    merged = (
        fragments.dropna()
        .groupBy("object_key", "line_no", "last_no")
        .agg(array_join(parts, "").alias("text"))
    )
    # Drop the empty line after a trailing line feed, but keep one row for an empty object.
    text = when(
        (col("text") != "") | (col("line_no") < col("last_no")), col("text")
    ).alias("text")
    lines = materialize(
        merged.select("object_key", "line_no", text).where(
            "text IS NOT NULL OR line_no = 1"
        )
    )
    errors = chunks.select(
        "object_key",
        coalesce("problem", when(~col("is_text"), _NOT_TEXT)).alias("problem"),
    )
    errors = errors.union(
        lines.where(~is_valid_utf8("text")).select("object_key", lit(_NOT_TEXT))
    )
    errors = materialize(
        errors.dropna().groupBy("object_key").agg(F.min("problem").alias("problem"))
    )
    bodies = numbered.dropna(subset="body").select(
        "object_key", col("head_no") + 1, col("body").cast("string")
    )
    valid_blocks = skew_join(
        lines.union(bodies), errors.drop("problem"), ["object_key"], "left_anti"
    )
    return valid_blocks.unionByName(errors, allowMissingColumns=True)
