"""Parse directory listings: JSON arrays of entries, either top-level or under an object's ``files`` key.

Listings are parsed in pieces of about one chunk, so most fit in a single piece and need no shuffle. For longer
listings, each piece is padded into a standalone JSON document. A listing is valid if and only if all of those
documents are, so the chunk size does not affect results.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from stowline.functions import json_values
from stowline.functions.text import evaluate_once
from stowline.sources.json_chunks import in_chunks, regroup_into_pieces, concat_chunks
from stowline.storage.workspace import materialize

CHUNK_SIZE = 1 << 20

# Sentinel marking where an array was split. It is random so that input data can't forge it.
_SPLIT_MARKER = f"cut{uuid.uuid4().hex}"
_ENTRY_ARRAY_FIELDS = {"*": dict.fromkeys(("relpath", "md5", "size"), {})}
_LISTING_FIELDS = {**_ENTRY_ARRAY_FIELDS, "files": _ENTRY_ARRAY_FIELDS}


def parse_listings(listings: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Parse listings into one row per entry: dir_hash, is_readable, entry_no, relpath, file_md5 and size_bytes.

    Non-object elements are skipped, and a missing size defaults to 0. A listing without entries
    keeps one row with a null ``entry_no``; if it is unreadable, that row retains its
    ``listing_json`` for quarantine. Listings are never partially parsed.
    """
    parsed_short = parse_short_listings(listings, chunk_size)
    if listings.filter(is_long(chunk_size)).isEmpty():
        return parsed_short
    return parsed_short.union(parse_long_listings(listings, chunk_size))


def parse_short_listings(
    listings: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Parse single-chunk listings without a shuffle. See :func:`parse_listings` for the output."""
    parsed = json_values.with_parsed_document(
        listings.filter(~is_long(chunk_size)), "listing_json", _LISTING_FIELDS
    )
    objects = col("objects")
    return (
        parsed.withColumn(
            "objects",
            evaluate_once(
                _objects(coalesce(_document_value(".files"), _document_value()))
            ),
        )
        .withColumn("listing_json", when(objects.isNull(), col("listing_json")))
        .withColumn("is_readable", objects.isNotNull())
        .select("*", posexplode_outer(objects).alias("entry_no", "entry"))
        .select(
            "dir_hash",
            "is_readable",
            "entry_no",
            *_entry_columns(col("entry")),
            "listing_json",
        )
    )


def parse_long_listings(listings: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Parse multi-chunk listings, distributing each across tasks. See :func:`parse_listings` for the output."""
    depth = array_depth(col("listing_json")).alias("array_depth")
    long_listings = listings.filter(is_long(chunk_size)).select(
        "dir_hash", depth, "listing_json"
    )
    return parse_chunked_listings(
        materialize(in_chunks(long_listings, "listing_json", chunk_size))
    )


def parse_chunked_listings(chunks: DataFrame) -> DataFrame:
    """Parse chunked listings (dir_hash, array_depth, text_id, chunk_no, chunk) like :func:`parse_listings`."""
    batches = materialize(_parse_entry_batches(regroup_into_pieces(chunks)))
    selected = materialize(_select_files_batches(batches.drop("entries")))
    exploded = batches.join(selected, ["text_id", "run_no"]).select(
        "*", posexplode_outer("entries").alias("no", "entry")
    )
    entry_no = (col("entries_before") + col("no")).cast("int").alias("entry_no")
    valid = exploded.select(
        "dir_hash", lit(True).alias("is_readable"), entry_no, "entry.*"
    )
    invalid = concat_chunks(
        chunks.join(selected, "text_id", "left_anti"), "text_id", "dir_hash"
    )
    invalid = invalid.select(
        "dir_hash", lit(False).alias("is_readable"), col("text").alias("listing_json")
    )
    return valid.unionByName(invalid, allowMissingColumns=True).fillna(
        0, ["size_bytes"]
    )


def entries(parsed: DataFrame) -> DataFrame:
    """Return only the entry rows from the output of :func:`parse_listings`."""
    return parsed.filter(col("entry_no").isNotNull()).drop(
        "is_readable", "listing_json"
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the listings that :func:`parse_listings` could not parse, with their raw text."""
    return parsed.filter(~col("is_readable")).select("dir_hash", "listing_json")


def is_long(chunk_size: int = CHUNK_SIZE) -> Column:
    """Return whether a row's listing may need more than one chunk."""
    return isnotnull("listing_json") & (octet_length("listing_json") > chunk_size)


def array_depth(prefix: Column) -> Column:
    """Return the nesting depth of the entry array in a listing that starts with ``prefix``."""
    return when(prefix.rlike(r"\A\s*+\{"), 2).otherwise(1)


def _parse_entry_batches(pieces: DataFrame) -> DataFrame:
    """Parse each piece into two batches of ``entries``: the array it continues, and the ``files`` array it starts.

    ``entries`` is null if there is no such array. ``is_open`` is true if the array continues in the next piece.
    """
    is_wrapped = col("array_depth") == 2
    is_first = col("piece_no") == 0
    prefix = (
        when(is_first, "").when(is_wrapped, f'{{"{_SPLIT_MARKER}":[0').otherwise("[0")
    )
    suffix = when(
        ~col("is_last"),
        concat_ws("", lit(f',{{"md5":"{_SPLIT_MARKER}"}}]'), when(is_wrapped, "}")),
    )
    padded = pieces.withColumn("json", concat_ws("", prefix, "text", suffix))
    continued_array = when(is_wrapped, _document_value(f".{_SPLIT_MARKER}")).when(
        ~is_first, _document_value()
    )
    new_array = when(is_wrapped, _document_value(".files")).when(
        is_first, _document_value()
    )
    is_open = try_element_at("entries", lit(-1))["file_md5"].eqNullSafe(_SPLIT_MARKER)
    entry_count = array_size("entries") - is_open.cast("int")
    return (
        json_values.with_parsed_document(
            padded, "json", {**_LISTING_FIELDS, _SPLIT_MARKER: _ENTRY_ARRAY_FIELDS}
        )
        .withColumn("is_json", _document_value().isNotNull())
        .select(
            "*",
            posexplode(F.array(continued_array, new_array)).alias("is_own", "array"),
        )
        .withColumn(
            "entries",
            transform(
                _objects(col("array")), lambda entry: struct(*_entry_columns(entry))
            ),
        )
        .select(
            "text_id",
            "dir_hash",
            "is_json",
            (2 * col("piece_no") + col("is_own")).alias("run_no"),
            ((col("is_own") == 1) & isnotnull("array")).alias("starts_files"),
            is_open.alias("is_open"),
            entry_count.alias("entry_count"),
            F.slice("entries", 1, entry_count).alias("entries"),
        )
    )


def _select_files_batches(batches: DataFrame) -> DataFrame:
    """Select the batches of each readable listing's last ``files`` array, with their ``entries_before`` offsets."""
    listing_window = Window.partitionBy("text_id")
    preceding = listing_window.orderBy("run_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_no = col("run_no")
    start = when(
        bool_and("is_json").over(listing_window),
        F.max(when(col("starts_files"), run_no)).over(listing_window),
    )
    return (
        batches.withColumn("start", start)
        .filter(
            (run_no == col("start"))
            | ((run_no > col("start")) & isnotnull("entry_count"))
        )
        .withColumn("end", F.min(when(~col("is_open"), run_no)).over(listing_window))
        .filter(
            (run_no <= col("end"))
            & (col("entry_count") >= when(col("starts_files"), 0).otherwise(1))
        )
        .select(
            "text_id",
            "run_no",
            zeroifnull(F.sum("entry_count").over(preceding)).alias("entries_before"),
        )
    )


def _document_value(path: str = "") -> Column:
    return json_values.document_value(col("document"), path)


def _objects(array: Column) -> Column:
    return F.filter(json_values.elements(array), json_values.is_object)


def _entry_columns(entry: Column) -> list[Column]:
    return [
        json_values.get_string_field(entry, "relpath").alias("relpath"),
        json_values.get_string_field(entry, "md5").alias("file_md5"),
        coalesce(json_values.get_integer_field(entry, "size"), lit(0)).alias(
            "size_bytes"
        ),
    ]
