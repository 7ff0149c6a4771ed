"""Tests for reading listing files from a content store. Malformed inputs and unrelated files are synthetic."""

import json
from codecs import BOM_UTF8
from hashlib import md5
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, octet_length

from stowline.cli import main
from stowline.operators.expansion import expand_directories
from stowline.sources import listing_files
from stowline.sources.listing_files import ListingFiles
from stowline.sources.locks import parse_locks
from tests.support import assert_same_rows, create_df, scanned
from tests.test_json_reading import reference_listing_rows, random_listing


def hash_of(name: object) -> str:
    return f"{md5(str(name).encode()).hexdigest()}.dir"


def put(store_dir: Path, dir_hash: str, content: bytes) -> None:
    path = store_dir / "files/md5" / dir_hash[:2] / dir_hash[2:]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def listing(**hashes: str) -> bytes:
    return json.dumps(
        [{"relpath": name, "md5": entry_hash} for name, entry_hash in hashes.items()]
    ).encode()


def test_random_and_edge_case_files_match_python_parser_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    store_dir = tmp_path / "a store+é"
    rng = Random(0)
    contents = [random_listing(rng).encode() for _ in range(80)]
    for count in (1, 40):
        array_json = listing(**{f"}}é{i}": "a" for i in range(count)})
        object_json = b'{"files": %s}' % array_json
        contents += [
            prefix + text
            for prefix in (b"", BOM_UTF8, b"}")
            for text in (array_json, object_json, object_json + b"\r\n")
        ]
        contents += [
            object_json[:-1],
            object_json + b"}",
            array_json.replace(b'"a"', b'"\xff"', 1),
        ]
    expected = []
    for i, content in enumerate(contents):
        put(store_dir, hash_of(i), content)
        expected += [
            row[:-1]
            for row in reference_listing_rows(
                hash_of(i), "" if b"\xff" in content else content.decode()
            )
        ]
    put(store_dir, hash_of("empty"), b"")
    put(store_dir, hash_of("no listing").removesuffix(".dir"), b"[]")
    put(store_dir, "stray.dir", b"[]")
    put(store_dir / "files/md5/backup", hash_of(0), b"[]")
    assert_same_rows(
        ListingFiles(spark, str(store_dir), chunk_size=100).parse(), expected
    )


def test_large_listing_is_read_in_bounded_chunks_from_multiple_splits(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    chunk_dfs = []
    original_parse = listing_files.parse_chunked_listings
    monkeypatch.setattr(
        listing_files,
        "parse_chunked_listings",
        lambda df: chunk_dfs.append(df) or original_parse(df),
    )
    put(tmp_path, hash_of(0), listing(**{str(i): "a" * 32 for i in range(30_000)}))
    parsed_df = ListingFiles(spark, str(tmp_path), chunk_size=1 << 16).parse()
    assert_same_rows(
        parsed_df.select("entry_no", "relpath"), [(i, str(i)) for i in range(30_000)]
    )
    num_splits, max_chunk_bytes = (
        chunk_dfs[0]
        .agg(count_distinct("chunk_no.split_start"), F.max(octet_length("chunk")))
        .first()
    )
    assert num_splits >= 9 and max_chunk_bytes <= 1 << 16
    assert (
        "collect_list" not in parsed_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_lookup_prunes_files_by_hash_prefix(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    target_hash, same_prefix_hash, *other_hashes = (
        f"{prefix:0<32}.dir" for prefix in ("abcd1", "abcd2", "abce", "ff")
    )
    for dir_hash in (target_hash, same_prefix_hash, *other_hashes):
        put(tmp_path, dir_hash, b"[]")
    reader = ListingFiles(spark, str(tmp_path))
    parsed_df = reader.parse(
        create_df(
            spark,
            "dir_hash string",
            zip([target_hash, hash_of("absent"), "') OR true --", None]),
        )
    )
    rows, num_files_scanned = scanned(parsed_df, "content")
    assert (
        [row.dir_hash for row in rows],
        num_files_scanned,
        len(parsed_df.inputFiles()),
    ) == ([target_hash], 2, 3)
    assert (
        reader.parse(create_df(spark, "dir_hash string", [("no-md5.dir",)])).count()
        == 0
    )


def test_expansion_indexes_reachable_listings_and_next_run_parses_only_the_rest(
    spark, tmp_path, capsys
):
    store_dir = tmp_path / "store"
    index_dir = str(tmp_path / "index")
    put(store_dir, hash_of(0), listing(top="a", inner=hash_of(1)))
    put(store_dir, hash_of(1), listing(leaf="b"))
    put(store_dir, hash_of(2), listing())
    lock_text = f"stages: {{s: {{outs: [{{path: d, md5: {hash_of(0)}}}]}}}}"
    locks_df = parse_locks(create_df(spark, "lock_text string", [(lock_text,)]))
    files_df = expand_directories(
        locks_df, ListingFiles(spark, str(store_dir)), index_dir, reached_only=True
    ).files()
    assert_same_rows(files_df.select("file_path"), [("d/top",), ("d/inner/leaf",)])
    assert (
        main(
            [
                "index-listings",
                "--data",
                str(tmp_path),
                "--state",
                index_dir,
                "--listing-files",
                str(store_dir),
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"parsed_listings": 1}


def test_directory_without_store_layout_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="files/md5"):
        ListingFiles(spark, str(tmp_path))


@pytest.mark.parametrize("wanted", [None, range(1, 50)])
def test_only_large_files_are_listed_on_driver(spark, tmp_path, monkeypatch, wanted):
    for i in range(60):
        put(tmp_path, hash_of(i), listing(**{"n" * (200 if i < 2 else 1): str(i)}))
    listed_files = []
    original_scan = ListingFiles._scan

    def scan_spy(*args, **kwargs):
        df = original_scan(*args, **kwargs)
        listed_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(ListingFiles, "_scan", scan_spy)
    reader = ListingFiles(spark, str(tmp_path), chunk_size=100)
    parsed_df = reader.parse(
        wanted and create_df(spark, "dir_hash string", zip(map(hash_of, wanted)))
    )
    assert_same_rows(
        parsed_df.select("dir_hash", "file_md5"),
        [(hash_of(i), str(i)) for i in wanted or range(60)],
    )
    assert_same_rows(reader.hashes(), zip(map(hash_of, range(60))))
    assert len(listed_files) == (1 if wanted else 2)


def test_file_listing_falls_back_to_spark_when_pyarrow_cannot_access_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ListingFiles, "_arrow_uri", "unknown://store")
    put(tmp_path, hash_of(0), listing(top="a"))
    reader = ListingFiles(spark, str(tmp_path))
    assert_same_rows(reader.parse().select("relpath"), [("top",)])
    assert_same_rows(reader.hashes(), [(hash_of(0),)])
