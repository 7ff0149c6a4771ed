"""Tests for the manifest, source resolution and graph set jobs."""

import csv
import hashlib
import io
import json
from datetime import UTC, datetime

import pytest

from stowline.jobs import manifests
from stowline.operators.content_store import filter_files_by_presence
from stowline.operators.listings import find_files
from stowline.sources.tables import (
    BUCKET_OBJECTS,
    CONTENT_BLOBS,
    DATASET_REVISIONS,
    DIR_LISTINGS,
)
from stowline.storage.saved_tables import SavedTables
from tests.support import assert_same_rows, create_df, read_output_lines, pieces

HOST = "code.example"
REF = "https://code.example/org/atlas"
DIGEST = hashlib.md5(b"bytes").hexdigest()


def revision(revision_id: int, lock_text: str | None, **overrides) -> dict:
    committed_at = datetime(2025, 1, revision_id, tzinfo=UTC)
    defaults = {
        "revision_id": revision_id,
        "dataset": "atlas",
        "rev": f"r{revision_id}",
        "dataset_ref": f"{REF}#r{revision_id}",
    }
    return defaults | {"committed_at": committed_at, "lock_text": lock_text} | overrides


@pytest.fixture
def tables(spark):
    revisions = [
        revision(1, "not: [a lock"),
        revision(2, "stages: {s: {outs: [{path: old.hdt, md5: aa11, size: 3}]}}"),
        revision(3, "stages: {s: {outs: [{path: out, md5: dd.dir}]}}"),
    ]
    entries = [
        {"relpath": ' a,"b".nt', "md5": DIGEST},
        {"relpath": "back\\slash", "md5": "bb22"},
    ]
    bucket_objects = [
        {"object_key": f"files/md5/{DIGEST[:2]}/{DIGEST[2:]}", "size_bytes": 5}
    ]
    return (
        create_df(spark, DATASET_REVISIONS, revisions),
        create_df(
            spark, DIR_LISTINGS, [("dd.dir", json.dumps(entries)), ("cut.dir", "[{")]
        ),
        create_df(spark, BUCKET_OBJECTS, bucket_objects),
    )


def export(tables, output, **options):
    return manifests.export_manifest(
        *tables, str(output), store_uri="s3://v", host=HOST, **options
    )


def test_export_manifest_supports_multiple_formats_and_reruns(tables, tmp_path):
    assert export(tables, tmp_path).figures == {"problems": 1}
    export(tables, tmp_path, refs=[REF, f"{REF}#r3"], formats=["csv", "json", "md5sum"])
    rows = [
        row
        for part in pieces(tmp_path / "csv")
        for row in csv.DictReader(io.StringIO(part))
    ]
    assert list(rows[0]) == ["stage", "path", "type", "hash", "size", "s3_uri", "ref"]
    assert {row["path"]: row["size"] for row in rows} == {
        'out/ a,"b".nt': "5",
        "out/back\\slash": "",
    }
    assert {
        json.loads(line)["size_bytes"] for line in read_output_lines(tmp_path / "json")
    } == {5, None}
    assert set(read_output_lines(tmp_path / "md5sum")) == {
        f'{DIGEST}  out/ a,"b".nt',
        r"\bb22  out/back\\slash",
    }


@pytest.mark.parametrize(
    "options", [{"refs": ["atlas"]}, {"refs": [f"{REF}#r9"]}, {"formats": "yaml"}]
)
def test_export_manifest_rejects_invalid_options_before_writing(
    tables, tmp_path, options
):
    with pytest.raises(ValueError):
        export(tables, tmp_path, **options)
    assert not list(tmp_path.iterdir())


def test_verification_reports_failed_and_missing_files(spark, tables, tmp_path):
    blobs = create_df(
        spark, CONTENT_BLOBS, [(f"files/md5/{DIGEST[:2]}/{DIGEST[2:]}", None, b"byt")]
    )
    result = manifests.verify_downloads(*tables[:2], blobs, str(tmp_path))
    assert result.figures == {"failed_files": 1, "missing_files": 1}
    assert len(read_output_lines(tmp_path / "md5sum")) == 2


def test_malformed_locks_and_listings_are_quarantined(spark, tables, tmp_path):
    manifests.scan_locks(tables[0], str(tmp_path), store_uri="s3://v")
    entries = manifests.scan_listings(tables[1], str(tmp_path)).rows
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable_locks")), [(1, "not: [a lock")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable_listings")), [("cut.dir", "[{")]
    )
    assert [find_files(entries, pattern).count() for pattern in ("slash", None)] == [
        1,
        0,
    ]


def test_files_are_filtered_by_presence_in_content_store(spark, tables):
    files = create_df(spark, "file_hash string", [(DIGEST,), ("bb22",)])
    assert_same_rows(filter_files_by_presence(files, tables[2]), [(DIGEST,)])
    assert_same_rows(
        filter_files_by_presence(files, tables[2], present=False), [("bb22",)]
    )


def test_register_graph_sets_is_idempotent(spark, tables, tmp_path):
    created_at = datetime(2025, 7, 1, tzinfo=UTC)
    runs = [
        manifests.register_graph_sets(*tables, str(tmp_path), created_at=created_at)
        for _ in range(2)
    ]
    assert [run.figures["new_sets"] for run in runs] == [1, 0]
    schema = "set_name string, version int, created_at timestamp, file_path string, md5 string"
    records = SavedTables(spark, tmp_path).read("graph_sets", schema)
    assert_same_rows(records, [("old.hdt_md5-aa11", 1, created_at, "old.hdt", "aa11")])


@pytest.mark.parametrize(
    ("options", "expected", "unknown"),
    [
        ({"pins_first": True}, [f"{REF}#r0"], 1),
        ({}, [f"{REF}#r1"], 1),
        ({"names": ["atlas"]}, [f"{REF}#r1"], 0),
        ({"all_pins": True}, [f"{REF}#r0", f"{REF}-2"], 0),
    ],
)
def test_source_resolution_modes(spark, tmp_path, options, expected, unknown):
    consumer = revision(
        1, None, pins=[f"{REF}-2", f"{REF}#r0", "junk"], wanted=["ghost", "atlas"]
    )
    result = manifests.resolve_source_datasets(
        create_df(spark, DATASET_REVISIONS, [consumer]),
        str(tmp_path),
        host=HOST,
        **options,
    )
    assert [json.loads(line) for line in read_output_lines(tmp_path / "sources")] == [
        {"revision_id": 1, "sources": expected}
    ]
    assert result.figures == {"unknown_names": unknown}


@pytest.mark.parametrize("options", [{"pins_first": True}, {"names": ["atlas"]}])
def test_all_pins_is_mutually_exclusive_with_other_options(tables, tmp_path, options):
    with pytest.raises(ValueError):
        manifests.resolve_source_datasets(
            tables[0], str(tmp_path), host=HOST, all_pins=True, **options
        )
