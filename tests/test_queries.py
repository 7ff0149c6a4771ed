"""Check the built-in queries against independent reference implementations on sample and edge-case tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pytest

from stowline.plans.index import all_queries
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
APPROXIMATE_QUERIES = {
    "store_header_approx",
    "object_size_quantiles",
    "load_duration_model",
    "load_failure_model",
}
# Building a triple store requires at least one RDF statement.
TRIPLE_STORE_QUERIES = {
    name for name in QUERIES if name.startswith("triple_store_")
} | {"class_property_usage"}


def get_sql_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(BruteForce, name)]
get_brute_force = cache(BruteForce)


@pytest.fixture(scope="module")
def answers(spark, data_dir, request):
    """Yield a future per selected query. Queries on small tables are mostly idle, so they run concurrently."""
    selected = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(answer, spark, data_dir, name)
        for name in dict.fromkeys(selected)
        if name in QUERIES
    }
    pool.shutdown(cancel_futures=True)


def answer(spark, data_dir, name):
    return QUERIES[name](spark, data_dir).toArrow()


def test_every_query_has_a_reference_or_is_approximate():
    assert set(QUERIES) == {
        *QUERIES_WITH_SQL,
        *QUERIES_WITH_BRUTE_FORCE,
        *APPROXIMATE_QUERIES,
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(answers, data_dir, query):
    actual = answers[query].result()
    expected = run_sql(data_dir, get_sql_statement(query))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0


@pytest.mark.parametrize("query", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(answers, data_dir, query):
    actual = answers[query].result()
    assert_same_rows(actual, getattr(get_brute_force(data_dir), query)())
    assert actual.num_rows > 0


def test_empty_tables_produce_empty_results(spark, empty_dir):
    names = sorted(set(QUERIES) - TRIPLE_STORE_QUERIES)
    with ThreadPoolExecutor(4) as pool:
        results = dict(zip(names, pool.map(partial(answer, spark, empty_dir), names)))
    assert_same_rows(results.pop("store_header_approx"), [(True, "", 0, 0, 0)])
    assert [name for name, table in results.items() if table.num_rows] == []
