from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from stowline.llm import spelling
from stowline.llm.spelling import group_spellings, extract_word_occurrences
from stowline.llm.trie_nodes import with_shared_nodes
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_colliding_columns
from tests.llm.plain_spelling import reference_spelling_groups, extract_letter_runs
from tests.support import assert_same_rows, create_df


def occurrences(spark, counts):
    counts_df = create_df(spark, "word string, n int", counts.items())
    return counts_df.withColumn("place", explode(sequence(lit(1), "n")))


def dense_counts(seed: int) -> dict[str, int]:
    rng = Random(seed)
    words = ("".join(rng.choices("aaé￮🧪", k=rng.randrange(7))) for _ in range(1500))
    return {word: rng.choice([1, 2, 2, 4, 8, 16, 32, 64]) for word in words}


def test_prefixes_map_one_to_one_to_trie_nodes_across_blocks(spark):
    words = list(dense_counts(0))
    rows = with_shared_nodes(
        create_df(spark, "word string", zip(words)), col("word"), "nodes", 13
    ).collect()
    prefix_nodes = {
        (row.word[:length], node)
        for row in rows
        for length, node in enumerate(row.nodes)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:length] for word in words for length in range(len(word) + 1)
    )
    assert all(
        len(row.nodes) > len(row.word) or prefix_counts[row.word[: len(row.nodes)]] == 1
        for row in rows
    )
    assert [row.word for row in sorted(rows, key=lambda row: row.place)] == sorted(
        words
    )
    assert len({row.place >> 40 for row in rows}) == 13


@pytest.mark.parametrize(
    ("min_length", "min_count", "block_words"), [(0, 1, 50), (3, 2, 200_000)]
)
def test_spelling_groups_match_all_pairs_reference(
    spark, min_length, min_count, block_words
):
    counts = dense_counts(min_length)
    groups_df = group_spellings(
        occurrences(spark, counts), min_length, min_count, 2, block_words
    )
    assert_same_rows(
        groups_df, reference_spelling_groups(counts, min_length, min_count, 2)
    )


def test_handles_ties_repeated_letters_chains_and_long_words(spark):
    long_word = "ab" * 20_000
    counts = {
        "letter": 125,
        "leter": 25,
        "lete": 5,
        "lets": 25,
        "later": 24,
        long_word: 25,
        long_word[1:]: 5,
        None: 9,
        "rare": 4,
    }
    assert_same_rows(
        group_spellings(
            with_colliding_columns(occurrences(spark, counts)), min_length=4
        ),
        [
            ("letter", None, "letter", 125, 1, None),
            ("leter", "letter", "letter", 25, 3, 125),
            ("lete", "leter", "letter", 5, 2, 25),
            ("lets", None, "lets", 25, 1, None),
            ("later", None, "later", 24, 1, None),
            (long_word, None, long_word, 25, 1, None),
            (long_word[1:], long_word, long_word, 5, 1, 25),
        ],
    )


def test_extracts_whole_words_from_edge_case_docs_across_chunk_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "_STRETCH", 7)
    rows = [*EDGE_CASE_DOCS, (12, "ÀB×c Straße, ÉTÉ\nAb1cD")]
    expected = [
        (doc_id, word) for doc_id, text in rows for word in extract_letter_runs(text)
    ]
    docs_df = with_colliding_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(("word", "run", "stretch"), lit(1))
    )
    assert_same_rows(extract_word_occurrences(docs_df), expected)


def test_empty_input_returns_no_rows_and_ratio_of_one_raises(no_docs):
    assert group_spellings(extract_word_occurrences(no_docs)).count() == 0
    with pytest.raises(ValueError):
        group_spellings(extract_word_occurrences(no_docs), ratio=1)
