"""Parser for the legacy ARC web crawl format (Burner and Kahle, "Arc File Format", 1996), versions 1 and 2.

A record is one header line followed by the number of bytes it declares. The first record, whose
URL starts with ``filedesc:``, specifies the version of the header lines that follow.
"""

import re
import string
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame

from stowline.llm.archive_files import parse_archives, read_up_to, split_response

# Header line fields. Old crawlers left spaces in URLs and content types, and truncated or padded dates.
_HEADER_PREFIX_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) (?P<content_type>.*?)"
_V2_FIELDS_PATTERN = (
    rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_RECORD_SCHEMA = (
    "offset bigint, version int, header_line string, url string, ip_address string, archive_date string,"
    " content_type string, result_code string, checksum string, location string, head binary, payload binary"
)
_FILEDESC_PREFIX = b"filedesc:"
_HTTP_SCHEME_PATTERN = re.compile(rb"https?:", re.IGNORECASE)


def parse_arc(archives: DataFrame) -> DataFrame:
    """Parse ``archives`` (path, content) into one row per record. Files may be plain or gzip, and concatenated.

    Each row has the ``archive``, the record's uncompressed byte ``offset``, the ``version``, the header fields (null
    for ``-``), and the content split into HTTP ``head`` and ``payload``. Payloads may be empty or of any length.

    ``problem`` is set if a record's declared length doesn't end at a line break or the next header. A run of
    headerless data or corrupt gzip members yields a single row with a ``problem``, and parsing then resumes.
    Duplicate input rows are each parsed.
    """
    return parse_archives(archives, _parse_records, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO, known: dict) -> Iterator[dict]:
    version = known.get("version", 1)
    offset = 0
    is_resyncing = False
    line = stream.readline()
    while line:
        if header := _match_header(line, version):
            block = read_up_to(stream, int(header["length"]))
            if line.startswith(_FILEDESC_PREFIX):
                version = known["version"] = 2 if block.startswith(b"2 ") else 1
                header = _HEADER_PATTERNS[version].fullmatch(line) or header
            next_line = stream.readline()
            has_valid_length = len(block) == int(header["length"]) and (
                not next_line.strip() or _match_header(next_line, version)
            )
            is_resyncing = not has_valid_length
            metadata = {
                "offset": offset,
                "version": version,
                "problem": "wrong declared length" if is_resyncing else None,
            }
            yield metadata | _parse_header_fields(header) | split_response(
                block, bool(_HTTP_SCHEME_PATTERN.match(line))
            )
            offset = offset + len(line) + len(block)
            line = next_line
        else:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "problem": "no header line"}
            offset = offset + len(line)
            line = stream.readline()


def _match_header(line: bytes, version: int) -> re.Match | None:
    """Match a header line. ``filedesc:`` lines may be of either version, and the version 1 pattern matches both."""
    return _HEADER_PATTERNS[
        1 if line.startswith(_FILEDESC_PREFIX) else version
    ].fullmatch(line)


def _parse_header_fields(header: re.Match) -> dict[str, str]:
    raw_fields = {**header.groupdict(), "header_line": header.string.rstrip()}
    fields = {
        name: quote(value, string.punctuation + " ")
        for name, value in raw_fields.items()
        if value != b"-"
    }
    return fields | {"url": fields["url"].replace(" ", "%20")}
