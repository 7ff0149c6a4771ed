"""Tests for the persisted index of parsed listings. The truncated listing is synthetic."""

import json

from stowline.jobs.manifests import index_listings
from stowline.operators.expansion import expand_directories
from stowline.sources.locks import parse_locks
from stowline.sources.tables import DIR_LISTINGS
from stowline.storage import listing_index
from stowline.storage.listing_index import ListingIndex
from stowline.storage.saved_tables import Bucketing
from tests.support import assert_same_rows, create_df


def listing(no: int, *hashes: str) -> tuple[str, str]:
    return f"{no}.dir", json.dumps(
        [{"relpath": entry_hash, "md5": entry_hash} for entry_hash in hashes]
    )


def test_incremental_run_parses_only_new_and_unreadable_listings(
    spark, tmp_path, stop_before_commit
):
    initial_df = create_df(
        spark,
        DIR_LISTINGS,
        [listing(0, "1.dir", "2.dir", "3.dir"), listing(1), ("2.dir", "[{")],
    )
    with stop_before_commit():
        index_listings(initial_df, str(tmp_path))
    result = index_listings(initial_df, str(tmp_path))
    assert result.figures == {"parsed_listings": 3}
    assert_same_rows(
        result.rows.select("target_state"),
        [("readable",), ("unreadable",), ("absent",)],
    )
    # Null out the JSON of already indexed listings so that reparsing them would fail the test.
    updated_df = create_df(
        spark,
        DIR_LISTINGS,
        [("0.dir", None), ("1.dir", None), listing(2, "a"), listing(3)],
    )
    runs = [index_listings(updated_df, str(tmp_path)) for _ in range(2)]
    assert [run.figures["parsed_listings"] for run in runs] == [2, 0]
    assert_same_rows(runs[1].rows.select("target_state"), [("readable",)] * 3)


def test_single_lookup_prunes_buckets_and_needs_no_raw_json(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing_index, "BUCKETING", Bucketing("dir_hash", 8000))
    listings = [
        listing(0, "top", "1.dir", "absent.dir"),
        *(listing(i, f"file-{i}") for i in range(1, 5000)),
    ]
    ListingIndex(spark, tmp_path).add(create_df(spark, DIR_LISTINGS, listings))
    index = ListingIndex(spark, tmp_path)
    matched_df = index.listings(create_df(spark, "dir_hash string", [("0.dir",)]))
    assert len(matched_df.inputFiles()) == 1 and len(index.listings().inputFiles()) >= 8
    locks_df = parse_locks(
        create_df(
            spark,
            "lock_text string",
            [("stages: {s: {outs: [{path: d, md5: 0.dir}]}}",)],
        )
    )
    files_df = expand_directories(
        locks_df, create_df(spark, DIR_LISTINGS, []), str(tmp_path), reached_only=True
    ).files()
    assert_same_rows(files_df.select("file_path"), [("d/top",), ("d/1.dir/file-1",)])
