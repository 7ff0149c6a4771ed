"""Tests for saved tables and output overwrites, with a focus on interrupted runs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from stowline.sinks.files import write_table
from stowline.storage.locations import Location
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import Bucketing, KeyedTable, SavedTables
from stowline.storage.workspace import (
    materialize,
    materialize_steps,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, create_df


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    writer = SavedTables(spark, tmp_path)
    writer.append("a", spark.range(1))
    writer.append("b", spark.range(2))
    assert SavedTables(spark, tmp_path).read("a", "id bigint").isEmpty()
    writer.commit(step=1)
    writer.replace("b", spark.range(5))
    reader = SavedTables(spark, tmp_path)
    assert (reader.notes, reader.read("b", "id bigint").count()) == ({"step": 1}, 2)


def test_reads_latest_of_many_commits(spark, tmp_path):
    for commit_no in range(1, 12):
        SavedTables(spark, tmp_path).commit(no=commit_no)
        assert SavedTables(spark, tmp_path).notes == {"no": commit_no}


def test_stale_writer_fails_to_commit(spark, tmp_path):
    stale_writer = SavedTables(spark, tmp_path)
    SavedTables(spark, tmp_path).commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_keyed_table_compacts_parts(spark, tmp_path):
    totals = KeyedTable(
        "t",
        "key string, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    store = SavedTables(spark, tmp_path)
    for key in "abaa":
        totals.upsert(store, create_df(spark, totals.schema, [(key, 1), (key, 1)]))
        assert store.part_count("t") <= 2
    assert_same_rows(totals.read(store), [("a", 6), ("b", 2)])


def test_upserts_keep_part_count_bounded_and_lookup_prunes_buckets(spark, tmp_path):
    schema = "key bigint, n bigint"
    bucketing = Bucketing("key", 500)
    totals = KeyedTable(
        "t",
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
        bucketing,
    )
    for _ in range(16):
        store = SavedTables(spark, tmp_path)
        totals.upsert(store, create_df(spark, schema, [(key, 1) for key in range(5)]))
        store.commit()
        assert store.part_count("t") <= 4
    store = SavedTables(spark, tmp_path)
    matched_df = totals.look_up(store, spark.range(1).toDF("key"))
    assert_same_rows(totals.read(store), [(key, 16) for key in range(5)])
    assert_same_rows(matched_df, [(0, 16)])
    buckets = {tuple(file.split("/")[-3:-1]) for file in matched_df.inputFiles()}
    assert len(buckets) == store.part_count("t") and all(
        name.startswith("bucket=") for _, name in buckets
    )


def test_output_is_replaced_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path / "out")
    original_df = write_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(1).select(raise_error("stopped").cast("bigint").alias("id")),
            path,
        )
    assert_same_rows(
        write_table(original_df.select((col("id") + 5).alias("id")), path), [(5,), (6,)]
    )
    (backup_path,) = tmp_path.glob("out.replaced-*")
    assert_same_rows(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(1)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Location(spark, uri) for uri in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 1


def test_materialize_steps_keeps_only_final_table(spark):
    intermediate_files = []

    def double_rows(df):
        assert not any(file.exists() for file in intermediate_files)
        doubled_df = materialize(df.union(df))
        intermediate_files.extend(
            Location(spark, uri) for uri in (*df.inputFiles(), *doubled_df.inputFiles())
        )
        return doubled_df

    assert materialize_steps(spark.range(1), [double_rows] * 3).count() == 8
    assert not any(file.exists() for file in intermediate_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
