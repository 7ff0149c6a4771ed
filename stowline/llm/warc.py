"""Convert legacy ARC crawls to WARC 1.1 (ISO 28500), and read WARC files.

ARC has no record ids, record types or digests, and uses a different date format, so these fields are derived
with column expressions. Duplicate payloads become ``revisit`` records that refer to a single response.
Deduplication aggregates digests rather than payloads, so a heavily duplicated payload doesn't cause skew.
Payloads are shuffled at most once, and only when there are too many duplicated digests for Spark to broadcast.
"""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rpad,
    sha2,
    struct,
    substring_index,
    try_element_at,
    when,
)

from stowline.functions.text import regexp_extract_or_null
from stowline.llm.arc import parse_arc
from stowline.llm.archive_files import (
    parse_archives,
    read_up_to,
    split_response,
    write_archives,
)
from stowline.operators.keyed import skew_join
from stowline.sinks.files import write_table
from stowline.storage.workspace import materialize, scratch_scope

# Maps record columns to WARC header field names.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "header_line": "ARC-Header-Line",
    "content_type": "Content-Type",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RAW_RECORD_SCHEMA = (
    "offset bigint, fields map<string,string>, head binary, payload binary"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


@scratch_scope()
def convert_archives(
    archives: DataFrame,
    output: str,
    revisit_bytes: int = 100,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert ARC files (path, content) to WARC files in ``<output>/warc``, and return their ``catalog``.

    Responses with identical payloads of at least ``revisit_bytes`` are deduplicated. The one with the lowest
    ``precedence``, an expression over the columns of :func:`convert_arc_to_warc`, is kept, with ties broken
    by record id. The others become revisit records that refer to it.

    The catalog lists every ARC record with its location, id and digest. Corrupt records are listed with a
    ``problem`` and aren't converted. Empty input produces an empty catalog. ``archives`` is read twice.
    """
    records = convert_arc_to_warc(parse_arc(archives))
    annotated = records.withColumn("payload_bytes", _payload_size_bytes()).withColumn(
        "precedence", struct(precedence)
    )
    catalog = write_table(
        annotated.drop("head", "payload", "header_line"), f"{output}/catalog"
    )
    valid_records = records.filter(isnull("problem"))
    write_warc(
        _replace_duplicates_with_revisits(
            valid_records, _find_original_responses(catalog, revisit_bytes)
        ),
        f"{output}/warc",
    )
    return catalog


def convert_arc_to_warc(records: DataFrame) -> DataFrame:
    """Convert the rows returned by :func:`~stowline.llm.arc.parse_arc` to WARC records.

    HTTP and DNS captures become responses, file descriptions become metadata, and everything else becomes a
    resource. The record id is a deterministic UUID derived from the archive path, offset and header line.
    Unparseable dates default to the Unix epoch; the original header line is always preserved.
    """
    scheme = lower(substring_index("url", ":", 1))
    date_digits = rpad("archive_date", 14, "0")
    date = regexp_replace(
        date_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    is_http = octet_length("head") > 0
    record_type = (
        when(is_http | (scheme == "dns"), "response")
        .when(scheme == "filedesc", "metadata")
        .otherwise("resource")
    )
    declared_type = when(col("content_type").contains("/"), col("content_type"))
    return records.select(
        "archive",
        "offset",
        "problem",
        record_type.alias("record_type"),
        _build_record_id(concat_ws("\n", "archive", "offset", "header_line")).alias(
            "record_id"
        ),
        when(date.try_cast("timestamp").isNotNull(), date)
        .otherwise(_UNKNOWN_DATE)
        .alias("date"),
        col("url").alias("target_uri"),
        when(~col("ip_address").isin("0", "0.0.0.0"), col("ip_address")).alias(
            "ip_address"
        ),
        coalesce(
            when(is_http, _HTTP_RESPONSE_CONTENT_TYPE),
            declared_type,
            lit("application/octet-stream"),
        ).alias("content_type"),
        _sha256_digest(col("payload")).alias("payload_digest"),
        "header_line",
        "head",
        "payload",
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as ``.warc.gz`` files, each starting with a ``warcinfo`` record. Null fields are omitted."""
    block = concat("head", "payload")
    records = records.withColumn("block_digest", _sha256_digest(block))
    lines = (
        concat(lit(f"{name}: "), column)
        for column, name in _HEADER_FIELDS.items()
        if column in records.columns
    )
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *lines,
        concat(lit("Content-Length: "), octet_length(block)),
    )
    sep = lit(b"\r\n\r\n")
    write_archives(
        records.select(concat(header.cast("binary"), sep, block, sep)),
        path,
        ".warc.gz",
        _build_warcinfo_record,
    )


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files (path, content) into the columns of :func:`convert_arc_to_warc` plus the revisit columns.

    A truncated record yields a row with a ``problem``. So does a malformed or corrupt section, after which
    parsing resumes.
    """
    records = parse_archives(archives, _iter_records, _RAW_RECORD_SCHEMA)
    header_columns = {
        column: try_element_at("fields", lit(name.lower()))
        for column, name in _HEADER_FIELDS.items()
    }
    return records.withColumns(header_columns).drop("fields")


def resolve_payloads(records: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and ``record_type`` for each response and revisit, with the stored payload's size and SHA-256.

    A revisit takes the size and hash from the response it refers to, whose key becomes ``original_key``. These are
    null if that response is missing. ``is_intact`` indicates whether the payload matches the record's declared SHA-256.
    """
    payload_info = struct(
        key.alias("key"),
        _payload_size_bytes().alias("bytes"),
        sha2("payload", 256).alias("sha256"),
    )
    is_revisit = col("record_type") == "revisit"
    captures = materialize(
        records.filter(col("record_type").isin("response", "revisit")).select(
            key.alias("key"),
            "record_type",
            regexp_extract_or_null(
                col("payload_digest"), r"\Asha256:([0-9a-f]{64})\z"
            ).alias("declared"),
            when(is_revisit, col("refers_to"))
            .otherwise(col("record_id"))
            .alias("holder"),
            when(~is_revisit, payload_info).alias("stored"),
        )
    )
    responses = captures.filter(~is_revisit)
    payload_lookup = responses.select("holder", "stored").distinct()
    revisits = skew_join(
        captures.filter(is_revisit).drop("stored"), payload_lookup, ["holder"], "left"
    )
    return responses.unionByName(revisits).select(
        "key",
        "record_type",
        col("stored.bytes").alias("payload_bytes"),
        col("stored.sha256").alias("payload_sha256"),
        when(is_revisit, col("stored.key")).alias("original_key"),
        (col("declared") == col("stored.sha256")).alias("is_intact"),
    )


def _find_original_responses(catalog: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the response to keep for each duplicated payload."""
    responses = catalog.filter(isnull("problem") & (col("record_type") == "response"))
    original = F.min(struct("precedence", "record_id", "target_uri", "date"))
    digest_groups = responses.filter(col("payload_bytes") >= revisit_bytes).groupBy(
        "record_type", "payload_digest"
    )
    digest_counts = digest_groups.agg(
        original.alias("original"), count("*").alias("copies")
    )
    return materialize(digest_counts.filter(col("copies") > 1).drop("copies"))


def _replace_duplicates_with_revisits(
    records: DataFrame, originals: DataFrame
) -> DataFrame:
    original = col("original")
    is_duplicate = original["record_id"] != col("record_id")
    revisit_columns = {
        "record_type": when(is_duplicate, "revisit").otherwise(col("record_type")),
        "payload": when(is_duplicate, lit(b"")).otherwise(col("payload")),
        "profile": when(is_duplicate, _IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": when(is_duplicate, original["record_id"]),
        "refers_to_uri": when(is_duplicate, original["target_uri"]),
        "refers_to_date": when(is_duplicate, original["date"]),
    }
    return skew_join(
        records, originals, ["record_type", "payload_digest"], "left"
    ).withColumns(revisit_columns)


def _build_record_id(name: Column) -> Column:
    """Build a name-based version 8 UUID (RFC 9562) from the SHA-256 of ``name``."""
    return regexp_replace(
        sha2(name, 256),
        "(.{8})(.{4}).(...).(...)(.{12}).+",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _sha256_digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _payload_size_bytes() -> Column:
    return octet_length("payload").cast("bigint")


def _build_warcinfo_record(first_record: bytes) -> bytes:
    """Build a ``warcinfo`` record, deriving its id and date from ``first_record`` so that task retries are deterministic."""
    fields = _parse_header_fields(first_record.partition(b"\r\n\r\n")[0])
    info = "software: stowline\r\nformat: WARC File Format 1.1\r\n"
    header = (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Date: {fields['warc-date']}\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, fields['warc-record-id']).urn}>\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(info)}\r\n"
    )
    return f"{header}\r\n{info}\r\n\r\n".encode()


def _iter_records(stream: BinaryIO, _known: dict) -> Iterator[dict]:
    offset, lines, is_resyncing = 0, [], False
    while (line := stream.readline()) or lines:
        if line.strip():
            lines.append(line)
            if lines[0].startswith(b"WARC/"):
                continue
        if header := b"".join(lines):
            length_match = header.startswith(
                b"WARC/"
            ) and _CONTENT_LENGTH_PATTERN.search(header)
            block = read_up_to(stream, int(length_match[1])) if length_match else b""
            if length_match and len(block) == int(length_match[1]):
                parts = split_response(
                    block, bool(_HTTP_CONTENT_TYPE_PATTERN.search(header))
                )
                yield {
                    "offset": offset,
                    "fields": list(_parse_header_fields(header).items()),
                    **parts,
                }
            elif length_match or not is_resyncing:
                yield {
                    "offset": offset,
                    "problem": "cut record" if length_match else "malformed header",
                }
            offset = offset + len(header) + len(block)
            lines = []
            is_resyncing = not length_match
        if not line.strip():
            offset += len(line)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}
