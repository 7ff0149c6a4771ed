"""Tests for physical plan properties that affect performance on large and skewed data."""

import json
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    input_file_name,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stowline.jobs.manifests import find_orphans
from stowline.jobs.rdf import encode_store
from stowline.operators import dictionary, keyed, rdf_profiles, snapshots
from stowline.operators.expansion import expand_directories
from stowline.operators.keyed import fan_out_join, last_per_key, skew_join
from stowline.operators.ordering import (
    page,
    with_global_row_number,
    with_group_row_number,
)
from stowline.operators.patterns import both, join_optional
from stowline.plans import ledger, manifests, rdf, transfers, versioning
from stowline.plans.graph_queries import SAME_AS
from stowline.plans.inputs import read_rdf_statements
from stowline.sources.locks import parse_locks
from stowline.sources.tables import BUCKET_OBJECTS, DIR_LISTINGS
from stowline.storage.workspace import materialize
from tests.support import assert_same_rows, create_df


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have the key ``hot``."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(6000, numPartitions=6).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.fixture
def low_skew_thresholds(configure):
    """Disable broadcast joins and lower the AQE thresholds so small test data triggers skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    skewed, low_skew_thresholds, capsys
):
    min_values = skewed.groupBy("key").agg(F.min("value").alias("least"))
    baseline, skew_optimized = (
        joined.groupBy("key").agg(count_if(col("value") > col("least")))
        for joined in (
            skewed.join(min_values, "key"),
            skew_join(skewed, min_values, ["key"]),
        )
    )
    assert "skew=true" not in get_final_plan(baseline, capsys)
    assert "skew=true" in get_final_plan(skew_optimized, capsys)
    assert_same_rows(skew_optimized, baseline)


def test_skew_join_splits_hot_key_between_last_per_key_calls(
    skewed, low_skew_thresholds, capsys
):
    last_values = last_per_key(skewed, ["key"], ["value"]).toDF("key", "last")
    assert "skew=true" in get_final_plan(
        last_per_key(skew_join(skewed, last_values, ["key"]), ["key"], ["value"]),
        capsys,
    )


def test_join_optional_splits_hot_key(spark, skewed, low_skew_thresholds, capsys):
    keys = create_df(spark, "key string", [("hot",), ("alone",)])
    joined = join_optional(both(keys, keys), skewed)
    assert "skew=true" in get_final_plan(joined, capsys)
    assert joined.count() == 2001


def test_fan_out_join_salts_key_skewed_only_in_output(spark, skewed, many_partitions):
    key = when(col("id") > 3, "hot").otherwise(col("id").cast("string"))
    members = spark.range(50, numPartitions=1).select(key.alias("key"), "id")
    joined = fan_out_join(skewed, members, ["key"], per_slice=40)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert_same_rows(joined, skewed.join(members, "key"))


def test_directory_expansion_can_exceed_session_recursion_limits(spark, configure):
    configure(
        {"spark.sql.cteRecursionRowLimit": "3", "spark.sql.cteRecursionLevelLimit": "3"}
    )
    listings = [
        (
            f"{i}.dir",
            json.dumps([{"relpath": "d", "md5": f"{i + 1}.dir"}, {"md5": "f"}]),
        )
        for i in range(12)
    ]
    locks = parse_locks(
        create_df(
            spark,
            "lock_text string",
            [("stages: {s: {outs: [{path: d, md5: 0.dir}]}}",)] * 300,
        )
    )
    files = expand_directories(locks, create_df(spark, DIR_LISTINGS, listings)).files()
    assert_same_rows(
        files.select("file_path"),
        [("/".join("d" * depth),) for depth in range(1, 13)] * 300,
    )


def create_listings_df(spark, entries_by_hash: dict[str, list[tuple]]) -> DataFrame:
    rows = [
        (dir_hash, json.dumps([{"relpath": path, "md5": md5} for path, md5 in entries]))
        for dir_hash, entries in entries_by_hash.items()
    ]
    return create_df(spark, DIR_LISTINGS, rows)


@pytest.mark.parametrize(("reached_only", "parsed"), [(True, "01"), (False, "0123")])
def test_expansion_avoids_redundant_work_and_pushes_down_filters(
    spark, capsys, reached_only, parsed
):
    entries = {
        "0.dir": [("sub.hdt", "1é.dir"), ("a.nt", "a")],
        "1é.dir": [("/", "b")],
        "2.dir": [("x", "3.dir")],
    }
    locks = parse_locks(
        create_df(
            spark,
            "lock_text string",
            [("stages: {s: {outs: [{path: d, md5: 0.dir}]}}",)] * 50,
        )
    )
    expansion = expand_directories(
        locks,
        create_listings_df(spark, entries | {"3.dir": []}),
        reached_only=reached_only,
    )
    assert sorted(
        row.dir_hash[0] for row in expansion.listing_states().collect()
    ) == list(parsed)
    assert expansion.walks.count() == 2
    hdt_files = expansion.files(named=lambda path: path.endswith(".hdt"))
    assert re.search(
        r"DataFilters: [^\n]*relpath|Filter [^\n]*EndsWith\(relpath",
        get_final_plan(hdt_files, capsys),
    )
    assert_same_rows(hdt_files.select("file_path"), [("d/sub.hdt",)] * 50)


def test_find_orphans_excludes_objects_referenced_by_large_listing(spark):
    listings = create_listings_df(
        spark, {"10.dir": [("x" * 5000, f"{i}") for i in range(1000, 2000)]}
    )
    revisions = create_df(
        spark, "lock_text string", [("stages: {s: {outs: [{path: d, md5: 10.dir}]}}",)]
    )
    bucket_objects = create_df(
        spark,
        BUCKET_OBJECTS,
        [{"object_key": f"files/md5/{prefix}/99"} for prefix in (10, 19, 20)],
    )
    assert_same_rows(
        find_orphans(revisions, listings, bucket_objects).rows.select("object_key"),
        [("files/md5/20/99",)],
    )


def test_find_orphans_does_not_enumerate_paths_through_shared_directories(spark):
    listings = create_listings_df(
        spark,
        {f"{i}.dir": [(name, f"{i + 1}.dir") for name in "ab"] for i in range(10, 40)},
    )
    revisions = create_df(
        spark, "lock_text string", [("stages: {s: {outs: [{path: d, md5: 10.dir}]}}",)]
    )
    bucket_objects = create_df(
        spark,
        BUCKET_OBJECTS,
        [{"object_key": f"files/md5/{prefix}/.dir"} for prefix in (40, 41)],
    )
    assert_same_rows(
        find_orphans(revisions, listings, bucket_objects).rows.select("object_key"),
        [("files/md5/41/.dir",)],
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"])


def test_skewed_group_is_ranked_across_multiple_tasks(skewed, many_partitions):
    ranked = with_group_row_number(skewed, ["key"], [desc("value")], "rank")
    expected_rank = row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_same_rows(ranked, skewed.withColumn("rank", expected_rank))
    hot_key_rows = with_global_row_number(skewed, ["key", "value"], "place").filter(
        col("key") == "hot"
    )
    assert hot_key_rows.select(input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("window_limit", ["1000", "1"])
def test_pagination_returns_each_key_once(spark, configure, window_limit):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": window_limit})
    keys = ["p/A", "p/a", "p/\uffee", "p/🧪"]
    df = create_df(
        spark, "owner int, key string", [(0, key) for key in ["other", *reversed(keys)]]
    )
    assert_same_rows(
        page(df, ["owner"], "key", 2, "p/"),
        [(0, keys[0], 1, True), (0, keys[1], 2, True)],
    )
    assert_same_rows(
        page(df, ["owner"], "key", 2, "p/", keys[1]),
        [(0, keys[2], 1, False), (0, keys[3], 2, False)],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (transfers.transfer_filter, r"PushedFilters: [^\n]*EqualTo\(bucket_name,vault"),
        (
            versioning.object_page,
            r"PushedFilters: [^\n]*StringStartsWith\(object_path,data/\)",
        ),
        (versioning.object_page, r"WindowGroupLimit [^\n]*Partial"),
        (
            ledger.job_status_counts,
            r"struct<write_id:\w+,removed:\w+,source_uri:\w+,graph_uri:\w+,status:\w+>",
        ),
        (
            lambda *args: read_rdf_statements(*args, SAME_AS),
            rf"StringContains\(line_text,{SAME_AS}\)",
        ),
    ],
)
def test_pushdown_and_column_pruning_apply_before_shuffle(
    spark, odd_dir, configure, capsys, query, expected
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(expected, get_final_plan(query(spark, odd_dir), capsys))


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (rdf.store_header, "regexp_replace"),
        (manifests.stage_lineage_edges, "ArrowEvalPython"),
    ],
)
def test_text_is_parsed_once(spark, odd_dir, capsys, query, parser):
    assert get_final_plan(query(spark, odd_dir), capsys).count(parser) == 1


def test_skew_join_ignores_field_nullability_in_struct_keys(spark):
    non_nullable_df = spark.range(3).select(struct("id").alias("key"))
    nullable_df = spark.createDataFrame([((1,),), ((None,),)], "key struct<id: bigint>")
    assert [
        row.key.id for row in skew_join(non_nullable_df, nullable_df, ["key"]).collect()
    ] == [1]
    with pytest.raises(TypeError):
        skew_join(
            non_nullable_df,
            nullable_df.select(col("key").cast("struct<id: int>")),
            ["key"],
        )


def test_trees_are_compared_in_slices_and_never_broadcast(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(snapshots, "_PATHS_PER_SLICE", 7, raising=False)
    root = {str(i): (None, 1) for i in range(50)}
    trees = {
        "root": root,
        "same": root,
        "edit": root | {"3": ("c", 1), "4": (None, 3), "x": (None, 1)},
    }
    trees["cut"] = {"3": ("c", 1), "30a": (None, 1)}
    rows = [
        (commit, path, *metadata)
        for commit, tree in trees.items()
        for path, metadata in tree.items()
    ]
    schema = "commit_id string, object_path string, checksum string, size_bytes bigint"
    create_df(spark, schema, rows).write.parquet(str(tmp_path / "objects"))
    commit_rows = [
        ("same", "r", ["root"]),
        ("edit", "r", ["root"]),
        ("cut", "r", ["edit", "root"]),
        ("none", "r", ["cut"]),
    ]
    commits = create_df(
        spark, "commit_id string, repo string, parents array<string>", commit_rows
    )
    counts = snapshots.count_commit_changes(
        commits, spark.read.parquet(str(tmp_path / "objects"))
    ).drop("repo")
    assert not re.search(
        r"BroadcastHashJoin [^\n]*object_path", get_final_plan(counts, capsys)
    )
    expected = [
        ("same", 0, 0, 0, 0),
        ("edit", 1, 0, 2, 3),
        ("cut", 1, 50, 0, -51),
        ("none", 0, 2, 0, -2),
    ]
    assert_same_rows(counts, expected)


@pytest.fixture
def hub_triples(spark) -> DataFrame:
    """Return 30,000 triples, half of which share one predicate and object. All other terms occur once."""

    def make_unique_term(prefix: str):
        return concat(lit(f"<x:{prefix}"), "id", lit(">"))

    pred, obj = (
        when(col("id") % 2 == 0, f"<x:{prefix}>").otherwise(make_unique_term(prefix))
        for prefix in "po"
    )
    return materialize(
        spark.range(30_000)
        .select(lit(0), make_unique_term("s"), pred, obj)
        .toDF("part", "subj", "pred", "obj")
    )


def test_triples_with_frequent_term_are_spread_across_partitions(
    hub_triples, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 2000, raising=False)
    terms = materialize(dictionary.build_dictionary(hub_triples))
    encoded = dictionary.encode(hub_triples, terms)
    reencoded = dictionary.reencode_triples(
        materialize(encoded), terms, terms, ["part"]
    )
    decoded = dictionary.decode(materialize(reencoded), terms)
    for triples in (encoded, reencoded, decoded):
        assert (
            max(
                count
                for _, count in triples.groupBy(spark_partition_id()).count().collect()
            )
            < 3000
        )
    assert_same_rows(decoded.select(hub_triples.columns), hub_triples)


def test_dictionary_encoding_round_trips_without_use_counts(hub_triples):
    terms = materialize(
        dictionary.build_dictionary(hub_triples).withColumn(
            "use_count", lit(None).cast("bigint")
        )
    )
    decoded = dictionary.decode(
        materialize(dictionary.encode(hub_triples, terms)), terms
    )
    assert_same_rows(decoded.select(hub_triples.columns), hub_triples)


@pytest.mark.parametrize("part_by", [None, "dump_no"])
def test_decoded_triples_are_deduplicated_only_for_multipart_stores(
    spark, tmp_path, capsys, part_by
):
    duplicates = create_df(
        spark,
        "dump_no int, subj string, pred string, obj string",
        [(dump_no, *"spo") for dump_no in (1, 2)],
    )
    matched = encode_store(
        duplicates, str(tmp_path), base_iri="x:", part_by=part_by
    ).match()
    assert ("Aggregate" in get_final_plan(matched, capsys)) == bool(part_by)
    assert_same_rows(matched, [tuple("spo")])


@pytest.mark.parametrize(("length", "last"), [(1, "subj"), (1000, "obj")])
def test_longer_terms_are_decoded_last(
    spark, tmp_path, configure, capsys, length, last
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    triple = ("<x:subject>", "<x:p>", f'"{"o" * length}"')
    store = encode_store(
        create_df(spark, "subj string, pred string, obj string", [triple]),
        str(tmp_path),
        base_iri="x:",
    )
    matched = store.match()
    matched.explain()
    assert (
        re.search(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)[1]
        == last
    )
    assert_same_rows(matched, [triple])


def test_header_counts_scale_partitions_and_skip_map_side_aggregation(
    hub_triples, monkeypatch, capsys
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 2000, raising=False)
    counts = rdf_profiles.compute_header_counts(
        hub_triples.union(hub_triples), ["part"]
    )
    first_shuffle, *scan_stage = (
        get_final_plan(counts, capsys).rpartition("Exchange")[2].splitlines()
    )
    assert ", 90)" in first_shuffle and "Aggregate" not in "".join(scan_stage)
    assert_same_rows(counts, [(0, 30_000, 30_000, 15_001, 15_001, 0)])
