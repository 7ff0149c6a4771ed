"""Tests for diffing and merging trees using path range digests."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, concat, lit, when

from stowline.jobs import versioning as versioning_jobs
from stowline.operators import snapshots
from stowline.operators.path_ranges import RangeDigests
from stowline.plans import versioning, versioning_sql
from stowline.storage.saved_tables import SavedTables
from tests.support import assert_same_rows, create_df, run_sql

MERGE_SCHEMA = "repo string, branch_name string, base_id string, source_id string, destination_id string"


def tree(spark, commit_id: str, num_paths: int, changed_index: int = -1):
    return spark.range(num_paths).select(
        lit(commit_id).alias("commit_id"),
        concat(lit("data/"), "id").alias("object_path"),
        when(col("id") == changed_index, commit_id).alias("checksum"),
        col("id").alias("size_bytes"),
        lit(datetime(2025, 1, 1, tzinfo=UTC)).alias("modified_at"),
        lit(commit_id).alias("physical_address"),
        lit("text/plain").alias("content_type"),
    )


def test_large_tree_merge_joins_only_the_changed_range(spark, tmp_path):
    num_paths = 1 << 20
    # The destination's extra path doubles its number of ranges.
    objects = (
        tree(spark, "base", num_paths)
        .union(tree(spark, "source", num_paths, 7))
        .union(tree(spark, "main", num_paths + 1, 8))
    )
    merges = create_df(spark, MERGE_SCHEMA, [("r", "b", "base", "source", "main")])
    saved_tables = SavedTables(spark, tmp_path)
    changes = snapshots.find_source_changes(merges, RangeDigests(objects, saved_tables))
    merged = snapshots.merged_trees(
        snapshots.diff_three_way(merges, objects, changes=changes), source_wins=False
    ).collect()
    assert changes.changed.count() == 1 and len(merged) < 400
    assert [row.object_path for row in merged if row.taken_from == "source"] == [
        "data/7"
    ]
    untouched_counts = (
        snapshots.get_untouched_paths(changes, objects)
        .groupBy("physical_address")
        .count()
    )
    assert_same_rows(untouched_counts, [("main", num_paths + 1 - len(merged))])
    from_saved_digests = snapshots.find_source_changes(
        merges, RangeDigests(objects.limit(0), saved_tables)
    )
    assert_same_rows(from_saved_digests.changed, changes.changed)


@pytest.mark.parametrize("name", ["branch_merge", "merge_preview", "snapshot_diff"])
def test_queries_match_sql_when_only_some_trees_have_digests(
    spark, sample_dir, monkeypatch, name
):
    for module in (versioning, versioning_jobs):
        monkeypatch.setattr(
            module, "RangeDigests", partial(RangeDigests, range_paths=2, least_paths=12)
        )
    expected = run_sql(sample_dir, getattr(versioning_sql, name.upper()))
    assert_same_rows(getattr(versioning, name)(spark, sample_dir), expected)
