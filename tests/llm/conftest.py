import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, with_colliding_columns
from tests.support import arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    def write(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("corpus")
        for table, schema in SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, rows_by_table.get(table, [])),
                output_dir / f"{table}.parquet",
            )
        return str(output_dir)

    return write


@pytest.fixture(scope="session")
def odd_corpus_dir(write_corpus):
    return write_corpus(
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS],
        labels=[
            (1, 0, 0),
            (2, 0, 0),
            (5, 1, 0),
            (4, None, None),
            (8, 1, 0),
            (8, 1, 1),
            (None, 1, 1),
            (99, 0, 1),
        ],
        benchmark=[
            (1, None),
            (2, ""),
            *[(3, "ONE!")] * 2,
            (10, prose(8, 12)),
            (9, prose(8, 15)),
            (4, "again " * 11),
        ],
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark):
    return with_colliding_columns(documents(spark, EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
