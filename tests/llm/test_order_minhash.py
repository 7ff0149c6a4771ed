from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowline.llm.order_minhash import (
    signature_similarity,
    signature_to_hex,
    with_signature,
)
from tests.llm.corpus import EDGE_CASE_DOCS, prose
from tests.support import create_df


def compute_similarities(spark, pairs, **options):
    df = with_signature(create_df(spark, "text string, other string", pairs), **options)
    df = with_signature(df, "other", "other_signature", **options)
    return [
        row[0]
        for row in df.select(
            signature_similarity(col("signature"), col("other_signature"))
        ).collect()
    ]


def selected_tuples(text, k, num_hashes):
    """Yield the two lowest-ranked k-mers for each hash rotation, in text order. Each occurrence is ranked separately."""

    def chain_hash(*values):
        digest = 42
        for value in values:
            digest = xxhash.xxh64_intdigest(value, digest)
        return digest

    word_hashes = [
        chain_hash(word).to_bytes(8, "little") for word in text.encode().split()
    ]
    kmers = [
        chain_hash(*word_hashes[start : start + k]) >> 32
        for start in range(max(len(word_hashes) - k + 1, 1))
    ]
    occurrences, ranks = Counter(), []
    for kmer in kmers:
        ranks.append(
            chain_hash(
                ((kmer << 32) + occurrences[kmer]).to_bytes(8, "little"), bytes(4)
            )
            >> 32
        )
        occurrences[kmer] += 1
    for i in range(num_hashes):
        ranked_positions = sorted(
            range(len(kmers)),
            key=lambda pos: (ranks[pos] - (i << 32) // num_hashes + 2**31) % 2**32,
        )
        yield [kmers[pos] for pos in sorted(ranked_positions[:2])]


def test_similarity_matches_reference(spark):
    rng = np.random.default_rng(1)
    texts = [
        " ".join(rng.choice(list("abc"), size))
        for size in (1, 2, 3, 8, 9, 30, 31, 200, 210)
    ]
    pairs = [(text, other) for text in texts for other in texts]
    tuples = {text: list(selected_tuples(text, 2, 16)) for text in texts}
    expected = [
        np.mean([a == b for a, b in zip(tuples[text], tuples[other], strict=True)])
        for text, other in pairs
    ]
    assert compute_similarities(spark, pairs, k=2, hashes=16) == expected


def test_similarity_decreases_with_edit_distance(spark):
    words = prose(1, 1000).split()
    edited = [
        " ".join(word if i % interval else "x" for i, word in enumerate(words, 1))
        for interval in (2000, 100, 15)
    ]
    identical, close, far, unrelated = compute_similarities(
        spark, [(prose(1, 1000), other) for other in (*edited, prose(2, 1000))]
    )
    assert 1 == identical > close > far > unrelated == 0


def test_text_without_spaces_remains_similar_after_small_edit(spark):
    text, other = (
        "".join(map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9000, 3000)))
        for seed in (0, 1)
    )
    close, unrelated = compute_similarities(
        spark, [(text, f"{text[:1500]}🧪{text[1501:]}"), (text, other)]
    )
    assert close > 0.9 and unrelated == 0


def test_reordering_and_repetition_reduce_similarity(spark):
    first, second = prose(1, 500), prose(2, 500)
    swapped, repeated = compute_similarities(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    assert swapped == pytest.approx(0.5, abs=0.2) and repeated < 0.25


def test_handles_edge_case_rows_and_colliding_columns(odd_docs, no_docs):
    signatures = with_signature(odd_docs)
    assert "Python" not in signatures._jdf.queryExecution().executedPlan().toString()
    rows = signatures.select(
        "words", signature_to_hex(col("signature")).alias("shown")
    ).collect()
    assert {row.words for row in rows} == {"words"} and {
        len(row.shown) for row in rows
    } == {512}
    assert len({row.shown for row in rows}) == len(
        {tuple((text or "").split()) for _, text in EDGE_CASE_DOCS}
    )
    assert with_signature(no_docs).count() == 0


def test_with_signature_preserves_partitioning(odd_docs):
    signatures = (
        with_signature(odd_docs.repartition("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("signature"))
    )
    assert (
        signatures._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
