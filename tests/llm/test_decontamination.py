import random
from collections import defaultdict
from hashlib import sha256

from stowline.llm import queries
from stowline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def benchmark(spark, items):
    return with_colliding_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def test_overlap_report_matches_brute_force(spark, corpus_dir):
    docs = sample_rows(corpus_dir, "documents", "doc_id", "text")
    items = sample_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_handles_small_vocabulary_with_no_rare_shingles(spark):
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(150)]
    items = [
        (i, " ".join(rng.choices("ab", k=size)))
        for i, size in enumerate((6, 9, 10, 11, 25))
    ] + [(9, "b c")]
    docs += [(200, "a b"), (201, "c a"), (202, "a B, c")]
    actual = find_contamination(documents(spark, docs), benchmark(spark, items)).drop(
        "spans"
    )
    assert_same_rows(actual, list(brute_force(docs, items)))


def test_exact_match_spans_and_word_substitutions(spark):
    item = prose(1, 10).split()
    docs = [(1, f"x {' '.join(item * 2)} y {' '.join(item)}"), (2, " ".join(item[:-1]))]
    docs += [
        (10 + i, " ".join([*item[:i], "changed", *item[i + 1 :]])) for i in range(10)
    ]
    tables = documents(spark, docs), benchmark(spark, [(None, " ".join(item))])
    exact_matches = (
        find_contamination(*tables)
        .filter("n_hit > 0")
        .select("doc_id", "spans", "item_ids")
    )
    assert_same_rows(exact_matches, [(1, [(1, 21), (22, 32)], [])])
    assert [
        row.doc_id
        for row in drop_contaminated(
            *tables, OverlapConfig(containment=5 / 8)
        ).collect()
    ] == [2]


def test_skewed_join_key_is_split_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    docs = spark.range(0, 8000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'a leaked line' AS text"
    )
    report = find_contamination(docs, benchmark(spark, [(1, "leaked line")]))
    task_hits = report.selectExpr("n_hit", "spark_partition_id() AS task").toArrow()
    assert (
        task_hits["n_hit"].to_pylist() == [2] * 8000
        and len(task_hits["task"].unique()) > 1
    )


def test_drops_contaminated_docs_and_handles_empty_inputs(spark, odd_docs, no_docs):
    items = benchmark(spark, [(1, prose(8, 10)), (2, prose(10, 20))])
    clean_rows = [
        row for row in EDGE_CASE_DOCS if row[1] not in (prose(8, 40), prose(10, 40))
    ]
    assert_same_rows(
        drop_contaminated(odd_docs, items),
        with_colliding_columns(documents(spark, clean_rows)),
    )
    assert find_contamination(odd_docs, benchmark(spark, [])).filter(
        "n_hit = 0"
    ).count() == len(EDGE_CASE_DOCS)
    assert find_contamination(no_docs, items).count() == 0
