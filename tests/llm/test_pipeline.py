import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stowline.llm import queries
from stowline.storage.workspace import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, with_colliding_columns
from tests.support import assert_same_rows


def with_edge_case_columns(docs):
    return with_colliding_columns(docs).withColumns(
        {"n_chars": lit(None).cast("bigint"), "stays": lit(False)}
    )


def test_each_stage_drops_or_redacts_expected_docs(spark, write_corpus):
    # The toxic phrase and the password are synthetic test data.
    texts = {i: prose(i, 300) + " you toad" * (i % 4 == 0) for i in range(200)}
    texts |= {
        200: texts[1].upper(),
        201: f"{prose(201, 50)} {prose(900, 12)}",
        202: "password=zyxwvutsrqponm here",
    }
    data_dir = write_corpus(
        documents=[
            (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
        ],
        labels=[(i, 1, int(i % 4 == 0)) for i in range(160)],
        benchmark=[(0, prose(900, 30))],
    )
    docs = source = queries.read(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 200, 4), [200], [201], []], strict=False
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == source.dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)
    assert docs.filter("doc_id = 202").first() == (
        202,
        "password=[SECRET] here",
        "en",
        None,
        22,
    )


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus_dir, write_corpus):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, odd_corpus_dir).collect()
    }
    assert packed_ids and packed_ids <= {1, 5, 6, 8, 11, None, -(2**62)}
    assert corpus_pipeline.run(spark, write_corpus()).count() == 0


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", EDGE_CASE_DOCS),
        (
            "near_duplicates",
            [row for row in dict.fromkeys(EDGE_CASE_DOCS) if row[0] not in (2, 3)],
        ),
        ("decontamination", [row for row in EDGE_CASE_DOCS if row[1] != prose(9, 40)]),
        ("secrets", EDGE_CASE_DOCS),
    ],
)
def test_stage_handles_edge_case_rows_and_colliding_columns(
    spark, write_corpus, name, kept
):
    data_dir = write_corpus(
        labels=[(None, 1, 1), (4, None, None)],
        benchmark=[(None, prose(9, 10)), (1, None)],
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_edge_case_columns(documents(spark, EDGE_CASE_DOCS)), data_dir
    )
    expected = with_edge_case_columns(documents(spark, kept))
    assert result.dtypes == expected.dtypes
    assert_same_rows(materialize(result), expected)


def test_pack_stage_includes_every_edge_case_row(spark, write_corpus):
    pieces = corpus_pipeline.pack(
        spark, with_edge_case_columns(documents(spark, EDGE_CASE_DOCS)), write_corpus()
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in pieces if row.piece == 0],
        [row[:1] for row in EDGE_CASE_DOCS],
    )
    assert [row.length for row in pieces if row.doc_id in (1, 2, 3)] == [1, 1, 1]
