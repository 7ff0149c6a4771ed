import zlib
from collections import Counter
from itertools import permutations
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from stowline.llm import queries, sharding
from stowline.llm.hypergeometric import multivariate_hypergeometric
from stowline.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCS, sample_rows
from tests.support import assert_same_rows


def assert_even_and_gapless(sharded, num_shards):
    sizes = [
        len(sharded) // num_shards + (shard < len(sharded) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert_same_rows(sharded.select(["shard", "slot"]), expected_slots)


def test_sharding_preserves_every_document(spark, corpus_dir):
    sharded = queries.document_shards(spark, corpus_dir).toArrow()
    assert_even_and_gapless(sharded, queries.SHARDS)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sample_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows(sharded.select(["doc_id", "size", "text_crc32"]), expected)


def test_handles_edge_case_rows_and_colliding_columns(odd_docs, no_docs):
    sharded = shuffle_into_shards(odd_docs, 3).toArrow()
    assert_even_and_gapless(sharded, 3)
    assert_same_rows(
        sharded.select(["doc_id", "text", "ticket"]),
        [(*row, "ticket") for row in EDGE_CASE_DOCS],
    )
    assert shuffle_into_shards(no_docs, 3).count() == 0


def test_skewed_partitions_are_shuffled_uniformly_into_subpartitioned_shards(spark):
    df = spark.range(0, 3000, numPartitions=1).union(
        spark.range(3000, 9000, numPartitions=70)
    )
    sharded = shuffle_into_shards(df, 2, from_files=True).toArrow().sort_by("id")
    assert_even_and_gapless(sharded, 2)
    for column in ("shard", "slot"):
        assert abs(np.corrcoef(sharded["id"], sharded[column])[0, 1]) < 0.04
    assert sharded == shuffle_into_shards(df, 2, from_files=True).toArrow().sort_by(
        "id"
    )
    assert sharded != shuffle_into_shards(
        df, 2, seed=1, from_files=True
    ).toArrow().sort_by("id")


def test_row_counts_match_communication_matrix_with_and_without_broadcast(
    spark, configure, monkeypatch
):
    df = spark.range(0, 6000, numPartitions=3)
    sharded = shuffle_into_shards(df, 100, from_files=True).toArrow()
    assert_even_and_gapless(sharded, 100)
    row_counts = np.zeros((3, 100), int)
    np.add.at(
        row_counts, (sharded["id"].to_numpy() // 2000, sharded["shard"].to_numpy()), 1
    )
    assert_same_rows(
        sample_communication_matrix(spark, [2000] * 3, [60] * 100, 0),
        enumerate(row_counts.tolist()),
    )

    monkeypatch.setattr(sharding, "_BROADCAST_CELLS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(shuffle_into_shards(df, 100, from_files=True), sharded)


def test_matrix_row_and_column_sums_are_exact_beyond_32_bits(spark):
    sizes = [5 * 10**9, 0, 7, 10**6]
    quotas = [3 * 10**9, 2 * 10**9 + 10**6, 0, 7]
    counts = np.array(
        [
            row.counts
            for row in sample_communication_matrix(spark, sizes, quotas, 0)
            .sort("partition")
            .collect()
        ]
    )
    assert (
        counts.min() >= 0
        and list(counts.sum(axis=1)) == sizes
        and list(counts.sum(axis=0)) == quotas
    )


def test_samples_follow_hypergeometric_distribution(spark):
    category_sizes, trials = [3, 5, 4], 20_000
    sample_col = expr(multivariate_hypergeometric("array(3L, 5L, 4L)", "6", "id"))
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    for outcome, count in observed.items():
        expected = (
            trials * np.prod(list(map(comb, category_sizes, outcome))) / comb(12, 6)
        )
        assert count == pytest.approx(expected, abs=4 * expected**0.5)


@pytest.mark.parametrize(
    ("good", "bad", "draws"),
    [(900, 100, 700), (2, 10**12, 3 * 10**11), (10**12, 10**12, 60)],
)
def test_samples_from_large_and_skewed_populations_are_hypergeometric(
    spark, good, bad, draws
):
    sample_col = expr(
        multivariate_hypergeometric(f"array({good}L, {bad}L)", str(draws), "id")
    )[0]
    observed, (smaller, larger) = dict(
        spark.range(40_000).groupBy(sample_col).count().collect()
    ), sorted((good, draws))
    for outcome in range(smaller + 1):
        expected = (
            40_000
            * comb(larger, outcome)
            * comb(good + bad - larger, smaller - outcome)
            / comb(good + bad, smaller)
        )
        assert observed.get(outcome, 0) == pytest.approx(
            expected, abs=4 * expected**0.5 + 1
        )


def test_sample_frequencies_match_enumerated_permutations(spark):
    population = [0, 0, 1, 2, 2, 2]
    expected = Counter(
        tuple(map(permutation[:3].count, range(3)))
        for permutation in permutations(population)
    )
    sample_col = expr(multivariate_hypergeometric("array(2L, 1L, 3L)", "3", "id"))
    observed = Counter(
        tuple(row[0]) for row in spark.range(30 * 720).select(sample_col).collect()
    )
    assert {
        outcome: count / 30 for outcome, count in observed.items()
    } == pytest.approx(dict(expected), rel=0.1)


def test_plan_shuffles_rows_once_without_python_udfs(spark, sample_dir):
    plan = (
        queries.document_shards(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.partition("BroadcastExchange")[0].count("Exchange") == 1
        and "Python" not in plan
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))
