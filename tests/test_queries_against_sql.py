"""Compare each query's rows and schema with its reference SQL, if any, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, run_sql, sql_of
from watchbook.plans.index import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"sample": str(data_dir / "sf0.001"), "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because each leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(sql_of(name), folders[tables])
    actual = results[name, tables].result()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        len(actual) > 0 or tables != "odd"
    ), "the awkward tables should exercise every query"
