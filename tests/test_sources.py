"""Tests for the listing, loader response, stored object and text readers. Malformed input is synthetic."""

import bz2
import gzip
import hashlib
import json
import lzma
import time
from functools import partial
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    octet_length,
    repeat,
    spark_partition_id,
    unix_seconds,
)

from stowline.jobs.stored_objects import scan_content, scan_text_objects
from stowline.sources import blobs as blob_source
from stowline.sources import members, ntriples
from stowline.sources.blobs import decode_objects, text_lines
from stowline.sources.listings import parse_listings
from stowline.sources.polls import parse_polls
from stowline.sources.tables import CONTENT_BLOBS, DIR_LISTINGS
from stowline.sources.text_files import read_lines, read_ranked_lines
from tests.support import assert_same_rows, create_df


def build_expected_line_rows(key: str, content: bytes) -> list[tuple]:
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return [(key, None, None, True)]
    lines = enumerate(text.removesuffix("\n").split("\n"), 1)
    return (
        [(key, i, line.removesuffix("\r"), False) for i, line in lines]
        if text
        else [(key, None, None, False)]
    )


@pytest.mark.parametrize(
    ("block_bytes", "span_bytes"), [(10**6, 10**6), (101, 10**6), (5, 30)]
)
def test_decoded_lines_are_independent_of_block_and_span_size(
    spark, block_bytes, span_bytes
):
    rng, blobs, expected = Random(0), [], []
    codecs = {
        "txt": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "xz": partial(lzma.compress, preset=0),
    }
    fragments = [b"\n", b"\r\n", "é🧪".encode(), b"x" * 150] * 20 + [b"\xff"]
    for i, (extension, compress) in product(range(40), codecs.items()):
        content = b"".join(rng.choices(fragments, k=i))
        bounds = pairwise([0, *sorted(rng.choices(range(len(content) + 1), k=6)), None])
        blobs.append(
            (
                f"{i}.{extension}",
                f"a.{extension}",
                b"".join(compress(content[start:end]) for start, end in bounds),
            )
        )
        expected += build_expected_line_rows(blobs[-1][0], content)
    member = gzip.compress(b"line\n")
    # Embed a complete gzip member in the header's extra field, where it must not count as a member boundary.
    nested_member = (
        member[:3]
        + b"\x04"
        + member[4:10]
        + bytes([40 + len(member), 0])
        + b"." * 40
        + member
        + member[10:]
    )
    blobs.append(("decoy", "a.gz", member * 3 + nested_member + member * 3))
    blobs.append(("torn", "a.gz", member * 9 + member[:-1] + member * 9))
    expected += [
        *build_expected_line_rows("decoy", b"line\n" * 7),
        ("torn", None, None, True),
    ]
    lines_df = text_lines(
        decode_objects(create_df(spark, CONTENT_BLOBS, blobs), block_bytes, span_bytes)
    )
    assert_same_rows(lines_df.withColumn("problem", isnotnull("problem")), expected)


def test_multi_member_object_is_decompressed_once_across_tasks(spark, monkeypatch):
    captured, original = [], blob_source._inflated
    monkeypatch.setattr(
        blob_source,
        "_inflated",
        lambda df, size: captured.append(df) or original(df, size),
    )
    content = b"".join(gzip.compress(b"%d\n" % i) for i in range(1, 2001))
    lines_df = text_lines(
        decode_objects(
            create_df(spark, CONTENT_BLOBS, [("key", "a.gz", content)]), span_bytes=1000
        )
    )
    assert_same_rows(
        lines_df.select("line_no", "line_text"), [(i, str(i)) for i in range(1, 2001)]
    )
    small_df, spans_df = captured
    partition_sizes = (
        spans_df.groupBy(spark_partition_id())
        .agg(F.sum(octet_length("content_bytes")))
        .collect()
    )
    assert (
        small_df.isEmpty()
        and len(partition_sizes) > 4
        and sum(size for _, size in partition_sizes) == len(content)
    )


def test_candidate_offsets_exclude_false_positive_long_gzip_header():
    header = b"\x1f\x8b\x08\x04" + bytes(6) + b"\xff\xff"
    member = gzip.compress(b"x" * 500 + header + b"y" * 500, compresslevel=0)
    assert members.find_candidate_offsets(
        memoryview(member + gzip.compress(b"z")), "gz", 100
    ) == [0, len(member)]


def test_undecodable_objects_are_quarantined(spark, tmp_path):
    blobs_df = create_df(
        spark,
        CONTENT_BLOBS,
        [("cut", "a.gz", gzip.compress(b"text")[:-4]), ("fine", None, b"text")],
    )
    result = scan_text_objects(blobs_df, str(tmp_path))
    assert_same_rows(result.rows, [("fine", 1, "text")])
    assert result.figures == {"undecodable_objects": 1}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "undecodable")).select("object_key"),
        [("cut",)],
    )


def test_scan_content_verifies_checksums_in_directory(spark, tmp_path):
    root, expected = tmp_path / "a cache", []
    for original, stored in (
        (b"good", b"good"),
        (b"whole", b"who"),
        (b"emptied", b""),
        (b"", b""),
    ):
        digest = hashlib.md5(original).hexdigest()
        key = f"files/md5/{digest[:2]}/{digest[2:]}"
        (root / key).parent.mkdir(parents=True)
        (root / key).write_bytes(stored)
        expected.append(
            (
                key,
                digest,
                len(stored),
                hashlib.md5(stored).hexdigest(),
                original == stored,
            )
        )
    for name in ("50% stray", "_hidden", *(f"many/.{i}/x" for i in range(70))):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x")
        expected.append((name, None, 1, hashlib.md5(b"x").hexdigest(), None))
    assert_same_rows(scan_content(spark, str(root)), expected)


def test_line_ranks_follow_file_and_split_order(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"{-i}\r" for i in range(400)]
    for name, file_lines in (("b", lines[30:]), ("a", lines[:30])):
        (tmp_path / name).write_bytes("\n".join(file_lines).encode())
    assert_same_rows(read_ranked_lines(spark, str(tmp_path)), enumerate(lines, 1))


def test_reads_special_filenames_and_bom_but_rejects_non_empty_hidden_file(
    spark, tmp_path
):
    lines = ["\ufeffmarked", "", "", "é" * 100, *(f"{i}\r" for i in range(60))]
    content = "\n".join(lines).encode()
    for name, stored in (
        ("a 5%", content),
        ("b+é", content + b"\n"),
        ("c.gz", gzip.compress(content)),
        ("_d", b""),
    ):
        (tmp_path / name).write_bytes(stored)
    assert_same_rows(read_ranked_lines(spark, str(tmp_path)), enumerate(lines * 3, 1))
    (tmp_path / "_d").write_bytes(content)
    with pytest.raises(ValueError, match="1 input file.*/_d"):
        read_lines(spark, str(tmp_path))


def test_predicate_filter_matches_relative_iris_and_ignores_object_position(spark):
    lines = ["<s> <p> <o1> .", "<s> <http://b/p> <o2> .", "<s> <q> <p> ."]
    matched_df = ntriples.statements(
        create_df(spark, "line_text string", zip(lines)), "http://b/", ["<http://b/p>"]
    )
    assert_same_rows(matched_df.select("obj"), [("<http://b/o1>",), ("<http://b/o2>",)])


@pytest.mark.parametrize("chunk_size", [9, 150])
def test_parsed_listings_are_independent_of_chunk_size(spark, data_dir, chunk_size):
    edge_cases = [
        '{"files": [{}], "\\u0066iles": [1, {"md5": "],"}, {}], "x": [{}]}',
        '{"files": [{}], "files": 1}',
    ]
    edge_cases += ["[{}, NaN]", "[{},]"]
    listings_df = DIR_LISTINGS.read(spark, data_dir).union(
        create_df(spark, DIR_LISTINGS, zip(edge_cases, edge_cases, strict=True))
    )
    assert_same_rows(
        parse_listings(listings_df, chunk_size), parse_listings(listings_df)
    )


def test_listing_over_variant_size_limit_is_parsed_across_tasks(spark):
    entry = json.dumps({"relpath": "x" * 10_000, "md5": "a"}) + ", 0, "
    json_col = concat(
        lit('{"files": ['),
        repeat(lit(entry), col("id").cast("int")),
        lit('{"size": 3}]}'),
    )
    listing_df = (
        spark.range(14_000, 14_001, numPartitions=1)
        .select(lit("a.dir"), json_col)
        .toDF("dir_hash", "listing_json")
    )
    parsed_df = parse_listings(listing_df)
    stats_df = parsed_df.withColumn("task", spark_partition_id()).agg(
        count_distinct("entry_no"),
        count("file_md5"),
        max_by("entry_no", "size_bytes"),
        count_distinct("task") > 1,
    )
    assert_same_rows(stats_df, [(14_001, 14_000, 14_000, True)])


def test_json_parsing_ignores_session_config_and_rejects_injected_end_sentinel(
    spark, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    documents = [
        '[{"x": 1, "x": 2, "md5": "a"}]',
        '[{"md5": "a"}],"end-of-document"',
        '[{"md5": "a"}],"end-of-document"]',
    ]
    parsed_df = parse_listings(
        create_df(spark, DIR_LISTINGS, zip("abc", documents, strict=True))
    )
    assert_same_rows(
        parsed_df.select("dir_hash", "is_readable"),
        [("a", True), ("b", False), ("c", False)],
    )
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    response = '{"x": 1, "x": 2, "payload": %s}' % json.dumps(
        {"overallStatus": {"startTime": 9 * 10**12}}
    )
    start_time_df = parse_polls(
        create_df(spark, "response_json string", [(response,)])
    ).select(unix_seconds("start_time"))
    assert_same_rows(start_time_df, [(9 * 10**12,)])


def test_multi_member_decompression_time_is_comparable_to_stdlib():
    content = gzip.compress(Random(0).randbytes(8000).hex().encode() + b"\n") * 4000
    inflate_start = time.process_time()
    decompressed = b"".join(
        members.inflate(memoryview(content), "gz", blob_source.BLOCK_BYTES)
    )
    inflate_end = time.process_time()
    with gzip.GzipFile(fileobj=pa.BufferReader(content)) as stdlib_reader:
        assert decompressed == stdlib_reader.read()
    assert inflate_end - inflate_start < 5 * (time.process_time() - inflate_end)
