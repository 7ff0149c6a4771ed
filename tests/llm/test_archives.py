"""Tests for ARC to WARC conversion. All crawl data, valid or corrupt, is synthetic."""

import gzip
import uuid
import zlib
from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql.functions import col, lit, substring

from stowline.llm.arc import parse_arc
from stowline.llm.archive_files import read_archives, write_archives
from stowline.llm.warc import convert_archives, parse_warc, resolve_payloads
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, create_df

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# This payload mimics the start of both an ARC record and a WARC record.
ADVERSARIAL_PAYLOAD = b"\xff\x00\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n".ljust(
    100, b"."
)


def record(header_prefix: bytes, block: bytes) -> bytes:
    return b"%s %d\n%s\n" % (header_prefix, len(block), block)


def make_capture_record(host: bytes, payload: bytes, year: int = 1999) -> bytes:
    return record(
        b"http://%s/ 192.0.2.7 %d0102030405 text/html" % (host, year),
        HTTP_HEADER + payload,
    )


ARC_V1_HEADER = record(
    b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Example\nURL ...\n"
)
ARC_V2_HEADER = record(
    b"filedesc://two.arc 0 19960923142103 text/plain 200 - - 0 two.arc",
    b"2 0 Example\nURL ...\n",
)


def make_archives_df(spark, **contents):
    return with_colliding_columns(
        create_df(spark, "path string, content binary", contents.items())
    ).withColumn("offset", lit(1))


def members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def read_warc_records(output_dir):
    for path in output_dir.glob("warc/*.warc.gz"):
        for idx, member in enumerate(members(path.read_bytes())):
            header, _, body = member.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert (
                uuid.UUID(fields["WARC-Record-ID"].strip("<>")).variant == uuid.RFC_4122
            )
            assert (fields["WARC-Type"] == "warcinfo") == (idx == 0)
            if idx:
                assert (
                    fields["WARC-Block-Digest"]
                    == f"sha256:{sha256(body[:-4]).hexdigest()}"
                )
                yield fields | {"block": body[:-4]}


def test_parses_header_lines_according_to_arc_version(spark):
    v1_record = record(
        b"http://a.example/x y\xe9 192.0.2.1 199901020304 text/html; charset=x",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    )
    v2_record = record(
        b"http://b.example/ - 20010203040506 no-type 302 c0ffee http://c.example/ 99 two.arc",
        b"bare",
    )
    parts = [ARC_V1_HEADER, v1_record, ARC_V2_HEADER, v2_record]
    parsed_df = parse_arc(
        make_archives_df(
            spark, plain=b"".join(parts), packed=b"".join(map(gzip.compress, parts))
        )
    )
    columns = (
        "offset",
        "version",
        "url",
        "ip_address",
        "content_type",
        "result_code",
        "location",
        "head",
        "payload",
    )
    expected = [
        (
            len(ARC_V1_HEADER),
            1,
            "http://a.example/x%20y%E9",
            "192.0.2.1",
            "text/html; charset=x",
            None,
            None,
            HTTP_HEADER,
            ADVERSARIAL_PAYLOAD,
        ),
        (
            len(b"".join(parts[:3])),
            2,
            "http://b.example/",
            None,
            "no-type",
            "302",
            "http://c.example/",
            b"",
            b"bare",
        ),
    ]
    assert_same_rows(
        parsed_df.filter("url NOT LIKE 'filedesc%' OR problem IS NOT NULL").select(
            *columns
        ),
        expected * 2,
    )


def test_reports_corruption_and_preserves_adjacent_records(spark):
    a = make_capture_record(b"a", b"first")
    b = make_capture_record(b"b", b"second")
    corrupt_df = make_archives_df(
        spark,
        junk=a + b"junk\nmore junk\n" + b,
        short=a.replace(b"first", b"longer than declared") + b,
        huge=a + b"http://b/ 0 19990102030405 text/html 999999999999999\ncut",
        torn=gzip.compress(a) + gzip.compress(b)[:-20],
        empty=b"",
        null=None,
    )
    expected = [(name, "http://a/", None) for name in ("junk", "huge", "torn")]
    expected += [
        ("junk", None, "no header"),
        ("junk", "http://b/", None),
        ("torn", None, "damaged c"),
    ]
    expected += [
        ("short", "http://a/", "wrong dec"),
        ("short", "http://b/", None),
        ("huge", "http://b/", "wrong dec"),
    ]
    assert_same_rows(
        parse_arc(corrupt_df).select("archive", "url", substring("problem", 1, 9)),
        expected,
    )


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :]


def test_bit_flip_in_gzip_member_does_not_affect_other_records(spark):
    payloads = {"a": b"first", "b": Random(0).randbytes(60), "c": b"third"}
    fields = b" 192.0.2.7 19990102030405 text/html 200 - - 0 two.arc"
    parts = [
        record(b"http://%s/" % host.encode() + fields, HTTP_HEADER + payload)
        for host, payload in payloads.items()
    ]
    header, a, b, c = map(gzip.compress, [ARC_V2_HEADER, *parts])
    files = {
        str(offset): header + a + flip_bit(b, offset) + c for offset in range(len(b))
    }
    results = defaultdict(list)
    for row in (
        parse_arc(make_archives_df(spark, **files)).filter("offset > 0").collect()
    ):
        results[row.archive].append(
            row.problem[:7]
            if row.problem
            else (row.version, row.result_code, row.payload)
        )
    first, second, third = ((2, "200", payload) for payload in payloads.values())
    assert results.keys() == files.keys()
    assert set(map(tuple, results.values())) == {
        (first, second, third),
        (first, "damaged", third),
    }


def test_conversion_skips_large_record_with_checksum_mismatch(spark, tmp_path):
    a, c = (gzip.compress(make_capture_record(host, host)) for host in (b"a", b"c"))
    corrupt = flip_bit(
        gzip.compress(make_capture_record(b"b", Random(0).randbytes(100_000))), 50_000
    )
    catalog_df = convert_archives(
        make_archives_df(spark, one=a + corrupt * 2 + b"junk" + c + bytes(9) + a),
        str(tmp_path),
    )
    assert_same_rows(
        catalog_df.dropna(subset="problem").select(substring("problem", 1, 7)),
        [("damaged",)],
    )
    uris_by_id = {
        fields["WARC-Record-ID"]: fields["WARC-Target-URI"]
        for fields in read_warc_records(tmp_path)
    }
    assert sorted(uris_by_id.values()) == ["http://a/", "http://a/", "http://c/"]


def test_warc_parser_recovers_after_corrupt_record(spark):
    valid_record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    malformed = b"junk\n\nWARC/1.1\r\nWARC-Type: lengthless\r\n\r\nmore\n"
    gzipped = gzip.compress(valid_record)
    parsed_df = parse_warc(
        make_archives_df(
            spark,
            plain=valid_record + malformed + valid_record,
            packed=gzipped + gzipped[:-12] + gzipped,
        )
    )
    expected = [(name, 0, b"ab", None) for name in ("plain", "packed")]
    expected += [
        ("plain", len(valid_record), None, "malform"),
        ("plain", len(valid_record + malformed), b"ab", None),
    ]
    expected += [
        ("packed", len(valid_record), None, "damaged"),
        ("packed", len(valid_record), b"ab", None),
    ]
    assert_same_rows(
        parsed_df.select("archive", "offset", "payload", substring("problem", 1, 7)),
        expected,
    )


def test_writes_valid_warc_with_duplicates_as_revisits_of_earliest_capture(
    spark, tmp_path
):
    first_arc = (
        ARC_V1_HEADER
        + make_capture_record(b"late", ADVERSARIAL_PAYLOAD, 2003)
        + make_capture_record(b"tiny", ADVERSARIAL_PAYLOAD[1:])
        + make_capture_record(b"none", b"")
    )
    second_arc = (
        make_capture_record(b"early", ADVERSARIAL_PAYLOAD)
        + make_capture_record(b"small", ADVERSARIAL_PAYLOAD[1:])
        + b"junk\n"
    )
    second_arc += record(b"dns:a 0 19991301000000 text/dns", b"A") + record(
        b"ftp://f/ 0 19990102 no-type", ADVERSARIAL_PAYLOAD
    )
    catalog_df = convert_archives(
        make_archives_df(spark, one=first_arc, two=gzip.compress(second_arc)),
        str(tmp_path),
    )
    assert_same_rows(
        catalog_df.dropna(subset="problem").select("archive", "problem"),
        [("two", "no header line")],
    )
    records_by_uri = {
        fields["WARC-Target-URI"]: fields for fields in read_warc_records(tmp_path)
    }
    original, revisit, dns_record, ftp_record = (
        records_by_uri[uri]
        for uri in ("http://early/", "http://late/", "dns:a", "ftp://f/")
    )
    assert len({fields["WARC-Record-ID"] for fields in records_by_uri.values()}) == 8
    assert (original["WARC-Date"], original["WARC-IP-Address"]) == (
        "1999-01-02T03:04:05Z",
        "192.0.2.7",
    )
    assert (original["block"], revisit["block"], revisit["WARC-Refers-To"]) == (
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        HTTP_HEADER,
        original["WARC-Record-ID"],
    )
    assert (dns_record["Content-Type"], dns_record["WARC-Date"]) == (
        "text/dns",
        "1970-01-01T00:00:00Z",
    )
    assert (
        ftp_record["WARC-Type"],
        records_by_uri["filedesc://one.arc"]["WARC-Type"],
    ) == ("resource", "metadata")

    payloads = {
        "early": ADVERSARIAL_PAYLOAD,
        "tiny": ADVERSARIAL_PAYLOAD[1:],
        "small": ADVERSARIAL_PAYLOAD[1:],
        "none": b"",
    }
    payloads_by_uri = {
        f"http://{host}/": payload for host, payload in payloads.items()
    } | {"dns:a": b"A"}
    expected = [
        (uri, "response", len(body), sha256(body).hexdigest(), None, True)
        for uri, body in payloads_by_uri.items()
    ]
    expected.append(
        (
            "http://late/",
            "revisit",
            100,
            sha256(ADVERSARIAL_PAYLOAD).hexdigest(),
            "http://early/",
            True,
        )
    )
    records_df = parse_warc(read_archives(spark, tmp_path / "warc"))
    assert_same_rows(resolve_payloads(records_df, col("target_uri")), expected)


def test_deduplicates_identical_captures_with_deterministic_ids(spark, tmp_path):
    for run in "ab":
        convert_archives(
            make_archives_df(
                spark, one=make_capture_record(b"same", ADVERSARIAL_PAYLOAD) * 300
            ),
            str(tmp_path / run),
        )
    first, second = (list(read_warc_records(tmp_path / run)) for run in "ab")
    assert (
        first == second
        and sorted(fields["WARC-Type"] for fields in first)
        == ["response"] + ["revisit"] * 299
    )


def test_rolls_over_files_at_size_limit_without_splitting_records(spark, tmp_path):
    records = [Random(seed).randbytes(600_000) for seed in range(5)] + [
        b"x" * (17 << 20)
    ]
    records_df = create_df(spark, "record binary", zip(records)).coalesce(1)
    write_archives(
        records_df,
        str(tmp_path / "out"),
        ".gz",
        lambda first_record: b"before " + first_record[:4],
        megabytes=1,
    )
    files = [
        gzip.decompress(path.read_bytes()) for path in sorted(tmp_path.glob("out/*.gz"))
    ]
    assert files == [
        b"before " + records[idx][:4] + records[idx] + records[idx + 1]
        for idx in (0, 2, 4)
    ]


def test_handles_empty_input_and_malformed_warc_files(spark, tmp_path):
    assert convert_archives(make_archives_df(spark), str(tmp_path)).count() == 0
    assert parse_warc(read_archives(spark, tmp_path / "warc")).count() == 0
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    )
    parsed_df = parse_warc(
        make_archives_df(
            spark, cut=valid_record + valid_record[:-5], other=b"plain text\n"
        )
    )
    expected = [
        ("cut", 0, "resource", None),
        ("cut", len(valid_record), None, "cut record"),
    ]
    expected.append(("other", 0, None, "malformed header"))
    assert_same_rows(
        parsed_df.select("archive", "offset", "record_type", "problem"), expected
    )
