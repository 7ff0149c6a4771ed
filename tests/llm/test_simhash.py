import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash

from stowline.llm import queries, simhash
from stowline.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lower,
    prose,
    sample_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(nodes, distance):
    return [
        (left, right)
        for left in nodes
        for right in nodes
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]


def test_groups_match_all_pairs_comparison(spark, corpus_dir):
    docs = [
        (doc_id, fingerprint(text))
        for doc_id, text in sample_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = {value for _, value in docs}
    components = reference_connected_components(
        fingerprints, pairs_within_distance(fingerprints, 4)
    )
    docs_with_id = [(doc_id, value) for doc_id, value in docs if doc_id is not None]
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in docs
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("stretch_bytes", [1, 7, 50])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    rng = random.Random(0)
    for text in ("".join(rng.choices("aBé \n\x0b\x1c", k=size)) for size in range(150)):
        assert simhash._compute_fingerprint(text.encode(), 4) % 2**64 == fingerprint(
            text
        )


def test_peak_memory_is_below_input_size_for_long_text():
    sentence = " ".join(word * 12 for word in prose(1, 101).split()) + " "
    suffix = " ".join(sentence.split()[:3])
    text = (sentence * (50_000_000 // len(sentence)) + suffix).encode()
    tracemalloc.start()
    try:
        actual, (_, peak) = (
            simhash._compute_fingerprint(text, 4),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual % 2**64 == fingerprint(sentence + suffix) and peak < len(text) / 10


@pytest.mark.parametrize(
    ("distance", "claimed_count"), [(4, 1000), (4, 10**10), (0, 1000), (7, 1000)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, configure, distance, claimed_count
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(distance)
    nodes = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        nodes.append(rng.choice(nodes) ^ sum(1 << bit for bit in flipped_bits))
    nodes = {node - 2**63 for node in nodes}
    fingerprints = create_df(spark, "fingerprint bigint", [(node,) for node in nodes])
    edges = cluster_fingerprints(
        fingerprints, claimed_count, distance, slice_rows=16
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs_within_distance(nodes, distance))


def test_tiling_skips_comparisons_within_largest_component(spark):
    skewed_bucket = spark.range(100_000).selectExpr(
        "0 AS cell", "id AS fingerprint", "least(id, 3) AS group"
    )
    assert simhash._tile_skewed_buckets(skewed_bucket, 100).count() == 99_997 + 3 * 1001


def test_dense_group_yields_spanning_tree_instead_of_all_pairs():
    nodes = np.arange(1024)
    assert (
        len(
            simhash._build_spanning_forest(
                np.zeros(1024, int), np.zeros(1024, np.int8), nodes, 4
            )
        )
        == 1023
    )


def test_deduplication_keeps_one_row_per_group(spark, no_docs):
    near_duplicates = [(20, prose(6, 60_000) + " and more"), (0, prose(10, 40).upper())]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_DOCS + near_duplicates))
    )
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_DOCS) if row[0] not in (2, 3, None)
    ] + near_duplicates[1:]
    assert_same_rows(deduplicated, with_colliding_columns(documents(spark, expected)))
    assert (
        find_near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, [(i, prose(i % 5, 30)) for i in range(8)])
    )
    assert_same_rows(deduplicated.select("doc_id"), zip(range(5)))
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
